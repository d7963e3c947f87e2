"""Linking near-equal embeddings through collisions on one-dimensional projections.

Vectors are projected on many random directions.  On each one they are sorted in
thought, and only the tails are of use: there few vectors stand, and those near
each other stand together.  So each vector keeps its ``tail`` most extreme
projections, and a pair counts as many collisions as it shares of them.  Pairs
with ``COLLISIONS`` or more are verified by their cosine.

Rather than count collisions pair by pair, vectors meet under every combination
of ``COLLISIONS`` of their projections, which only such pairs share.  Directions
grow with the square root of the number of vectors, so unrelated vectors that
meet stay in proportion to the vectors.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.runs import runs, spanning_links
from ledgerline.operators.components import component_roots
from ledgerline.sources.tables import pin

COLLISIONS = 2
#: Vectors of one combination that are compared at once; more are taken block against block.
BLOCK = 512


@functools.lru_cache(maxsize=4)
def _directions(size: int, count: int) -> np.ndarray:
    return np.random.default_rng([size, count]).standard_normal((size, count), np.float32)


def extremes(vectors: np.ndarray, count: int, tail: int) -> np.ndarray:
    """The ``tail`` directions of ``count`` on which each vector lies farthest out, negative ends numbered apart."""
    projected = vectors.astype(np.float32) @ _directions(vectors.shape[1], count)
    far = np.argpartition(-np.abs(projected), tail, axis=1)[:, :tail]
    return np.sort(far + count * (np.take_along_axis(projected, far, axis=1) < 0), axis=1)


def calibrated_tail(size: int, count: int, cosine: float, recall: float) -> int:
    """The shortest tail with which pairs at just this cosine collide often enough, by trial on random pairs."""
    rng = np.random.default_rng(1)
    x, y = rng.standard_normal((2, 2000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-9)
    y = cosine * x + math.sqrt(1 - cosine**2) * y
    for tail in range(4, 24):
        shared = (extremes(x, count, tail)[:, :, None] == extremes(y, count, tail)[:, None, :]).sum(axis=(1, 2))
        if (shared >= COLLISIONS).mean() >= recall:
            break
    return tail


def _project(count: int, tail: int):
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.reset_index(drop=True)
            vectors = [np.zeros(0) if v is None else np.asarray(v, np.float64) for v in batch["vector"]]
            norms = [float(np.linalg.norm(v)) if len(v) and np.isfinite(v).all() else 0.0 for v in vectors]
            out = pd.DataFrame({"id": batch["id"], "node": None, "unit": None, "ends": None})
            for size in {len(v) for v, n in zip(vectors, norms, strict=True) if n}:
                own = [i for i, n in enumerate(norms) if n and len(vectors[i]) == size]
                for at in range(0, len(own), 1000):
                    part = own[at : at + 1000]
                    units = np.stack([vectors[i] / norms[i] for i in part])
                    for i, unit, ends in zip(part, units, extremes(units, count, tail), strict=True):
                        out.at[i, "node"] = hashlib.blake2b(vectors[i].tobytes(), digest_size=16).digest()
                        out.at[i, "unit"] = unit.tobytes()
                        out.at[i, "ends"] = ends.tolist()
            yield out

    return project


def _compare(cosine: float, count: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in runs(batches, ["size", "meeting", "low", "high"]):
            if len(block) < 2:
                continue
            units = np.stack([np.frombuffer(u) for u in block["unit"]])
            near = units @ units.T >= cosine
            if block["low"].iloc[0] != block["high"].iloc[0]:
                own = block["own"].to_numpy()
                near &= own[:, None] != own
            np.fill_diagonal(near, False)
            linked = np.flatnonzero(near.any(axis=1))
            if not len(linked):
                continue
            near = near[np.ix_(linked, linked)]
            ends, member = np.stack(block["ends"].to_numpy()[linked]), np.zeros((len(linked), 2 * count), np.float32)
            np.put_along_axis(member, ends, 1, axis=1)
            shared = (member[:, member.any(axis=0)] @ member[:, member.any(axis=0)].T).astype(np.float64)
            # A pair meets under each combination of what it shares: together these count as one link.
            meetings = np.maximum(shared * (shared - 1) / 2, 1)
            copies, nodes = block["copies"].to_numpy()[linked], block["node"].to_numpy()[linked]
            a, b = spanning_links(near)
            links = (near / meetings) @ copies.astype(np.float64)
            yield pd.DataFrame({"node": nodes, "links": links, "other": nodes})
            yield pd.DataFrame({"node": nodes[a], "links": 0.0, "other": nodes[b]})

    return compare


def link_near_vectors(
    vectors: DataFrame, cosine: float = 0.9, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``.

    Every vector is compared with all that collide with it; ``recall`` is the
    share of pairs at just the threshold that do, and closer ones hardly ever
    fail to.  Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether the
    vector is the one that stands for its component).

    Equal vectors are compared as one.  Vectors that are null, zero or hold a null
    or non-finite number link with nothing, and vectors link only with those of
    their length.  Repeated rows are copies of each other.
    """
    source = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    n, size = source.agg(F.count("*"), F.max(F.size("vector"))).first()
    count = 2 ** max(8, math.ceil(math.log2(8 * math.sqrt(n + 1))))
    tail = calibrated_tail(max(size or 1, 2), count, cosine, recall)
    signed = pin(source.mapInPandas(_project(count, tail), "id long, node binary, unit binary, ends array<long>"))
    nodes = (
        signed.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.any_value("unit").alias("unit"), F.any_value("ends").alias("ends"))
    )
    pairs = F.array(*[F.get("ends", F.lit(i)) * 2 * count + F.get("ends", F.lit(j)) for i, j in combinations(range(tail), 2)])
    entries = nodes.select("node", F.octet_length("unit").alias("size"), F.explode(pairs).alias("meeting"))
    groups = entries.groupBy("size", "meeting").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = (
        entries.join(groups, ["size", "meeting"])
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("other", "members")
    )
    order = ["size", "meeting", "low", "high"]
    found = pin(
        placed.join(nodes.drop("least"), "node")
        .repartition(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(_compare(cosine, count), "node binary, links double, other binary")
    )
    links = found.groupBy("node").agg(F.round(F.sum("links")).cast("long").alias("links"))
    roots = component_roots(found, "node", "other")
    names = nodes.join(roots, "node").groupBy("root").agg(F.min("least").alias("component"))
    named = roots.join(names, "root").select("node", "component")
    facts = nodes.select("node", "copies", "least").join(links, "node", "left").join(named, "node", "left").select(
        "node",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "least").alias("component_id"),
    )
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return signed.select("id", "node").join(facts, "node", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
