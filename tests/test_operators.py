"""The scale-safe operators equal their single-task or brute-force versions."""

import random
from decimal import Decimal

import pytest
from ledgerline.operators.components import connected_components


def _tie_heavy(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    values = [None] + [Decimal(v) / 4 for v in range(-8, 30)]
    rows = [(f"k{i:05d}", rnd.choice(values)) for i in range(n)]
    return spark.createDataFrame(rows, "key string, v decimal(18,2)").repartition(7)


def _union_find(entities, links):
    parent = {e: e for e in entities}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for e, k in links:
        by_key.setdefault(k, []).append(e)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {e: find(e) for e in entities}


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(3)
    entities = [f"e{i:03d}" for i in range(300)]
    links = [(rnd.choice(entities), f"k{rnd.randrange(200)}") for _ in range(260)]
    # a long chain, to need several rounds
    links += [(f"e{i:03d}", f"chain{i}") for i in range(250, 299)] + [(f"e{i + 1:03d}", f"chain{i}") for i in range(250, 299)]
    got = connected_components(
        spark.createDataFrame([(e,) for e in entities], "entity string"),
        spark.createDataFrame(links, "entity string, key string"),
    )
    assert {r.entity: r.component for r in got.collect()} == _union_find(entities, links)


def test_a_long_chain_is_one_component(spark):
    ids = spark.range(300).selectExpr("id as entity")
    links = ids.selectExpr("entity", "explode(array(entity, entity + 1)) as key")
    assert {r.component for r in connected_components(ids, links).collect()} == {0}
