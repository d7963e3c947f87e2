"""Joining documents whose sets of word shingles are nearly equal.

Shingles are put in several global orders.  Two documents are candidates only if
they share their first shingle under every order of a group of ``ORDERS``
orders; ``GROUPS`` independent groups see to it that hardly any pair at the
threshold escapes.  At a similarity s the first shingles under one order agree
with probability s, so a pair is missed with (1 - s**ORDERS)**GROUPS: 4 in ten
million at 0.85, fewer above.  Candidates are verified on their whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.runs import runs, spanning_links
from ledgerline.operators.components import component_roots
from ledgerline.sources.tables import pin

ORDERS, GROUPS = 4, 20
#: Candidates that one block holds; larger groups are compared block against block.
BLOCK = 256

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: An odd factor for each order.
_FACTORS = np.random.default_rng(20).integers(1, 2**63, ORDERS * GROUPS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; of the whole text if it has fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i : i + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def first_shingles(tokens: np.ndarray) -> np.ndarray:
    """For each group of orders, a hash of the set's first shingle under every one of them."""
    least = np.array([(tokens * f).min() for f in _FACTORS]).reshape(GROUPS, ORDERS)
    out = np.arange(GROUPS, dtype=np.uint64)
    for i in range(ORDERS):
        out = (out ^ least[:, i]) * _MIX
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def _signatures(width: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                rows = []
                for text in part["text"]:
                    tokens = shingles(text, width)
                    node = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
                    rows.append((len(tokens), node, first_shingles(tokens) if len(tokens) else []))
                out = pd.DataFrame(rows, columns=["n", "node", "firsts"])
                yield pd.concat([part[["id", "h"]].reset_index(drop=True), out], axis=1)

    return sign


def _sets(width: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                yield pd.DataFrame({"node": part["node"], "tokens": [shingles(t, width).tobytes() for t in part["text"]]})

    return build


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections within one block, by a product of membership matrices."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    row, out = row[shared], np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 8192):
        own = (column >= low) & (column < low + 8192)
        member = np.zeros((len(sets), 8192), np.float32)
        member[row[own], column[own] - low] = 1
        out += member @ member.T
    return out


def _links(percent: int):
    """Links enough to connect what is connected within each block."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in runs(batches, ["first", "low", "high"]):
            if len(block) < 2:
                continue
            nodes = block["node"].to_numpy()
            sets = [np.frombuffer(t, np.uint64) for t in block["tokens"]]
            size = np.array([len(s) for s in sets])
            common = _common(sets)
            near = 100 * common >= percent * (size[:, None] + size - common)
            a, b = spanning_links(near)
            yield pd.DataFrame({"a": nodes[a], "b": nodes[b]})

    return link


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by near-equal sets of ``width``-word shingles.

    Words are parted by white space and compared with A-Z in lower case; a text
    of fewer words is one shingle.  Two documents link when their common shingles
    are at least ``percent`` per cent of all that either has.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents with equal sets are compared as one, so copies cost nothing more.
    Null and blank texts have no shingles and link with nothing.  Repeated rows
    give repeated results; rows with one id and several texts are documents of
    their own; null ids never name a component unless it has no other.
    """
    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    keyed = source.withColumn("h", F.xxhash64("text"))
    signed = pin(keyed.mapInPandas(_signatures(width), "id long, h long, n long, node binary, firsts array<long>"))
    nodes = (
        signed.where("n > 0")
        .groupBy("node")
        .agg(F.min(F.struct("id", "h")).alias("doc"), F.min("id").alias("least"), F.any_value("firsts").alias("firsts"))
    )
    entries = nodes.select("node", "doc", F.explode("firsts").alias("first"))
    who = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"who{i}") for i in range(2)]
    groups = entries.groupBy("first").agg(F.count("*").alias("members"), *who).where("members > 1")
    # Near copies meet under many groups of orders: documents that met once needn't be sent again.
    groups = groups.groupBy("members", "who0", "who1").agg(F.min("first").alias("first")).select("first", "members")
    candidates = pin(entries.join(groups, "first"))
    wanted = candidates.select("node", F.col("doc.id").alias("id"), F.col("doc.h").alias("h")).distinct()
    texts = keyed.join(wanted, (keyed["h"] == wanted["h"]) & keyed["id"].eqNullSafe(wanted["id"])).select("node", "text")
    # Repeated rows give their text once each; one set for all of them is enough.
    sets = texts.mapInPandas(_sets(width), "node binary, tokens binary").dropDuplicates(["node"])
    # A member of a large group meets each of its blocks once.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    placed = candidates.select("node", "first", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    blocked = placed.select(
        "node", "first", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    ).join(sets, "node")
    links = (
        blocked.repartition("first", "low", "high")
        .sortWithinPartitions("first", "low", "high")
        .mapInPandas(_links(percent), "a binary, b binary")
    )
    roots = component_roots(links)
    rooted = nodes.select("node", "least").join(roots, "node")
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(names, "root").select("node", "component_id")
    single = nodes.select("node", "least").join(named, "node", "left")
    # Pinned, so that the rows of a text with very many copies can be split among tasks when joined.
    labels = pin(single.select("node", F.coalesce("component_id", "least").alias("component_id")))
    return signed.join(labels, "node", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
