import random
import re

from ledgerline.llm import jaccard_join
from ledgerline.llm.jaccard_join import near_duplicate_groups


def brute(docs, width, percent):
    sets = []
    for _, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                new, old = root[j], root[i]
                root = [new if r == old else r for r in root]
    ids = lambda i: [docs[j][0] for j in range(len(docs)) if root[j] == root[i] and docs[j][0] is not None]
    return [(d[0], len(s), min(ids(i), default=None)) for i, (d, s) in enumerate(zip(docs, sets))]


def test_equals_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    word = lambda: rng.choice("abcdefghij") + rng.choice(["É", "é", "X", "x", "1"])
    docs = [(None, "a b"), (3, "a b"), (4, None), (5, ""), (6, " \n"), (7, "solo"), (7, "solo"), (8, "\xa0"), (9, "A  B")]
    docs += [(10, "same id, other text of words"), (10, "one more text under the id")]
    for group in range(6):
        base = [word() for _ in range(rng.choice([20, 90, 200]))]
        for _ in range(40):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = word()
            docs.append((100 + len(docs), " ".join(text)))
    d = spark.createDataFrame([(*x, "clash") for x in docs], "doc_id long, text string, node string")
    key = lambda r: tuple((x is None, x) for x in r)
    expected = sorted(brute(docs, 4, 85), key=key)
    for block in (256, 7):
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        assert sorted(map(tuple, near_duplicate_groups(d, 4, 85).collect()), key=key) == expected
    assert near_duplicate_groups(d.limit(0)).count() == 0


def test_very_many_repeated_rows(spark):
    near = " ".join(f"w{i}" for i in range(100))
    rows = spark.range(100_000).selectExpr("null as doc_id", f"'{near}' as text")
    other = spark.createDataFrame([(5, near + " more"), (6, "none of it")], "doc_id long, text string")
    got = near_duplicate_groups(rows.unionByName(other)).groupBy("component_id").count().collect()
    assert {tuple(r) for r in got} == {(5, 100_001), (6, 1)}
