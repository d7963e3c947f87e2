"""Approximate answers stay within their bounds; models meet their quality bars."""

import math
import unicodedata
from collections import defaultdict

import duckdb
import pytest

from oracle import data_dir, duck
from ledgerline.plans import approx, identity
from ledgerline.plans.customers_sql import CUSTOMER_TOTALS_SQL
from ledgerline.plans.model_sql import ORDER_LINES_SQL


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_distinct_customers_within_five_percent(spark, folder):
    exact = dict(
        duck(folder).execute("SELECT region, count(DISTINCT customer_id) FROM order_rows GROUP BY region").fetchall()
    )
    got = {r.region: r.customers_approx for r in approx.approx_distinct_customers_by_region(spark, folder).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= max(0.05 * n, 1), region


def test_quantiles_within_rank_error(spark, folder):
    totals = sorted(
        float(r[3]) for r in duck(folder).execute(CUSTOMER_TOTALS_SQL).fetchall() if r[3] is not None
    )
    n = len(totals)
    for row in approx.approx_customer_total_quantiles(spark, folder).collect():
        target = math.ceil(row.percentile * n)
        positions = [i + 1 for i, v in enumerate(totals) if v == float(row.total_sales)]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_top_products_bounds(spark, folder):
    lines = duck(folder).execute(
        f"SELECT product_id, count(*) FROM ({ORDER_LINES_SQL}) WHERE product_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    true = dict(lines)
    total = sum(true.values())
    kth = sorted(true.values(), reverse=True)[19]
    got = {r.product_id: r.lines_approx for r in approx.approx_top_products(spark, folder).collect()}
    assert len(got) == 20
    for p, c in got.items():
        assert abs(c - true[p]) <= 0.001 * total and true[p] >= kth - 0.002 * total
    for p, c in true.items():
        if c > kth + 0.002 * total:
            assert p in got


def test_stratified_sample_rates(spark, folder):
    lines = duck(folder).execute(f"SELECT sale_region, count(*) FROM ({ORDER_LINES_SQL}) GROUP BY 1").fetchall()
    a = approx.stratified_line_sample(spark, folder, seed=1)
    b = approx.stratified_line_sample(spark, folder, seed=2)
    got = defaultdict(int)
    for r in a.collect():
        got[r.sale_region] += 1
    for region, n in lines:
        assert abs(got[region] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    assert a.subtract(b).count() > 0
    assert a.count() == a.distinct().count()


def _name_key(name):
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


def test_identity_clusters_equal_union_find(spark):
    folder = data_dir("odd")
    rows = duckdb.connect().execute(
        f"SELECT customer_id, customer_name, postal_code FROM read_parquet('{folder}/order_rows.parquet') "
        "WHERE customer_id IS NOT NULL"
    ).fetchall()
    parent = {cid: cid for cid, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first_at = {}
    for cid, name, postal in rows:
        if name is None or postal is None:
            continue
        key = (_name_key(name), postal)
        if key in first_at:
            a, b = find(first_at[key]), find(cid)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_at[key] = cid
    want = {cid: find(cid) for cid in parent}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.customer_identity_clusters(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    sizes = defaultdict(int)
    for c in want.values():
        sizes[c] += 1
    assert all(size == sizes[cluster] for cluster, size in got.values())
    assert max(sizes.values()) > 1


def _auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))
