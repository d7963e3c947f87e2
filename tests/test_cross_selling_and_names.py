"""Reports without SQL of their own, against plain Python over small tables."""

import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from ledgerline.plans.baskets import basket_rules
from ledgerline.plans.identity import customer_identity_clusters, misspelt_customers
from ledgerline.plans.model import SalesModel
from ledgerline.plans.sales import product_pairs_in_orders
from ledgerline.sources.tables import RAW_SCHEMA
from oracle import data_dir


def raw_rows(spark, rows):
    """Made-up raw rows from dicts of their fields."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)


def test_basket_rules_of_any_size(spark):
    orders = ["abcd", "abcd", "abc", "ab", "ab", "cd", "e", "e", "", "bd", "abd"]
    rows = [{"row_id": i, "order_id": f"O{i}", "product_id": p} for i, o in enumerate(orders) for p in (o + o[:1]) or [None]]
    got = {(tuple(r.given), r.added): (r.orders, r.confidence_pct, r.lift) for r in basket_rules(SalesModel(raw_rows(spark, rows))).collect()}
    holding = lambda items: sum(set(items) <= set(o) for o in orders)
    expected = {}
    for n in range(2, 6):
        for items in combinations("abcde", n):
            if holding(items) >= 3:
                for added in items:
                    given = tuple(i for i in items if i != added)
                    sure = 100 * holding(items) / holding(given)
                    expected[given, added] = (holding(items), sure, sure / (100 * holding(added) / len(orders)))
    assert got.keys() == expected.keys() and (("a", "b"), "d") in got
    assert all(got[k] == pytest.approx(expected[k]) for k in got)
    assert basket_rules(SalesModel(raw_rows(spark, rows[:2]))).count() == 0
    assert basket_rules(SalesModel(raw_rows(spark, []))).count() == 0


def test_pairs_agree_with_the_pair_report(spark):
    model = SalesModel.load(spark, data_dir("sf0.01"))
    rules = basket_rules(model).where("size(given) = 1").collect()
    pairs = {(r.product_a, r.product_b): r.orders for r in product_pairs_in_orders(model).collect()}
    assert {tuple(sorted([r.given[0], r.added])): r.orders for r in rules} == pairs
    assert len(rules) == 2 * len(pairs) > 0


def one_slip(a, b):
    if a == b:
        return False
    if abs(len(a) - len(b)) == 1:
        short, long = sorted([a, b], key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    wrong = [i for i in range(min(len(a), len(b))) if a[i] != b[i]]
    if len(a) != len(b) or len(wrong) > 2:
        return False
    return len(wrong) == 1 or (wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])


NAMES = ["Ana Silva", "Ana Sliva", "ana  silva", "Anna Silva", "Ana Silv", "Ana Siiva", "Bo", "Ob", "B", "", "Zoé", "Zoe", "Zoé", "aab", "aba", "ab"]


def test_misspelt_names_equal_comparing_all(spark):
    rows = [
        {"row_id": i, "order_id": "O", "customer_id": f"C{i % 23}", "customer_name": NAMES[i % len(NAMES)], "postal_code": f"{i % 3}"}
        for i in range(60)
    ]
    rows += [{"customer_id": "C1", "postal_code": "1"}, {"customer_name": "Ana", "postal_code": "1"}, rows[0]]
    rows = [{"row_id": 1, "order_id": "O"} | r for r in rows]
    model = SalesModel(raw_rows(spark, rows))
    key = lambda n: " ".join(unicodedata.normalize("NFC", n).casefold().split())
    known = {(r["customer_id"], key(r["customer_name"]), r["postal_code"]) for r in rows if len(r) == 5}
    cluster = {r.customer_id: r.cluster_id for r in customer_identity_clusters(model).collect()}
    expected = {}
    for (c, n, p), (d, m, q) in combinations(sorted(known), 2):
        if p == q and c != d and cluster[c] != cluster[d] and one_slip(n, m):
            a, b = ((c, n), (d, m)) if c < d else ((d, m), (c, n))
            expected[a[0], b[0]] = min(expected.get((a[0], b[0]), ("￿",)), (a[1], b[1]))
    got = Counter(map(tuple, misspelt_customers(model).collect()))
    assert got == Counter((*pair, *names) for pair, names in expected.items())
    # With each row a place of its own, no cluster hides what the comparison finds.
    alone = [r | {"customer_id": f"D{i}", "postal_code": "9"} for i, r in enumerate(rows[:16])]
    found = {(r.name_a, r.name_b) for r in misspelt_customers(SalesModel(raw_rows(spark, alone))).collect()}
    assert {tuple(sorted(p)) for p in found} == {
        (a, b) for a, b in combinations(sorted({key(n) for n in NAMES}), 2) if one_slip(a, b)
    }
