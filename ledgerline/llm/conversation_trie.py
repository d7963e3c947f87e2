"""The tree of beginnings that conversations share, with what sharing them saves.

Every distinct beginning of a conversation is a node, named by a digest of its
turns.  Conversations are dealt into shards.  A shard enumerates the digests of its
own conversations' beginnings and gives each a slot by a minimal perfect hash, so
that all it knows of a node stands in flat arrays at that slot.

* Counting adds each conversation to the slots along its way.  Sums over shards give
  the whole node, so a beginning that very many conversations share is no burden to
  any one shard.
* Each node then belongs to the conversation with the smallest id that has it, and
  only that one's shard carries its weight.  Slots of parents lead the weights up,
  deepest nodes first; again sums over shards give what stands below each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import new_work_folder

#: The beginning without turns.
ROOT = bytes(16)
#: Beginnings in one table of slots, about; a conversation is never divided.
SHARD_ROWS = 500_000


def _placed(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (keys[:, 0] ^ keys[:, 1] * np.uint64(2 * level + 3)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ x >> np.uint64(29)) % np.uint64(size)).astype(np.int64)


class Slots:
    """A minimal perfect hash: n distinct digests get the slots 0 to n - 1.

    Digests alone at their place of a level get a slot there; the others go on to
    the next level.  Each slot keeps its digest, so that others are told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels, taken = np.zeros_like(keys), [], 0
        left = keys
        while len(left):
            place = _placed(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            first = alone[place]
            self.keys[slots[place[first]]] = left[first]
            taken += int(alone.sum())
            left = left[~first]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that have none."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            found = slots[_placed(keys[left], level, len(slots))]
            here = found >= 0
            same = (self.keys[found[here]] == keys[left[here]]).all(axis=1)
            out[left[here][same]] = found[here][same]
            left = left[~here]
        return out


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


class _Nodes:
    """The distinct beginnings of one shard, as arrays by slot."""

    def __init__(self, ways: pd.DataFrame):
        keys = _keys(ways["node"])
        order = np.lexsort(keys.T)
        new = np.r_[True, (np.diff(keys[order], axis=0) != 0).any(axis=1)]
        self.slots = Slots(keys[order][new])
        #: The slot of each row, and a row of each slot.
        self.slot = self.slots.of(keys)
        self.row = np.zeros(int(new.sum()), np.int64)
        self.row[self.slot] = np.arange(len(keys))
        self.depth = ways["depth"].to_numpy()[self.row]

    def added(self, values: np.ndarray) -> np.ndarray:
        """The sum of the rows' values for each slot."""
        out = np.zeros(len(self.row), np.int64)
        np.add.at(out, self.slot, values)
        return out

    def below(self, parents: pd.Series, *weights: np.ndarray) -> list[np.ndarray]:
        """For each slot, the sums of the weights of all slots in its subtree."""
        parent = self.slots.of(_keys(parents.iloc[self.row]))
        totals = [w.copy() for w in weights]
        order = np.argsort(self.depth, kind="stable")
        for level in reversed(np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1)[1:]):
            for total in totals:
                np.add.at(total, parent[level], total[level])
        return totals


def _ways(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each beginning of each conversation; turns come in order."""
    names = ["conv_id", "depth", "node", "parent", "size", "last"]
    conv, held = None, None
    for batch in batches:
        rows = []
        for at, digest, size in zip(batch["conv_id"], batch["digest"], batch["size"], strict=True):
            if at != conv:
                if held:
                    rows.append((*held, True))
                conv, held = at, (at, 0, ROOT, ROOT, 0)
            if digest is not None:
                rows.append((*held, False))
                node = hashlib.blake2b(held[2] + digest, digest_size=16).digest()
                held = (at, held[1] + 1, node, held[2], size)
        yield pd.DataFrame(rows, columns=names)
    if held:
        yield pd.DataFrame([(*held, True)], columns=names)


def _shards(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Whole conversations, as many as make up about so many rows."""
    held, size = [], 0
    for batch in batches:
        if size >= rows and len(batch):
            ends = np.flatnonzero(batch["conv_id"].to_numpy() != held[-1]["conv_id"].iloc[-1])
            if len(ends):
                yield pd.concat([*held, batch.iloc[: ends[0]]], ignore_index=True)
                held, size, batch = [], 0, batch.iloc[ends[0] :]
        if len(batch):
            held.append(batch)
            size += len(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def _count(shard_rows: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ways in _shards(batches, shard_rows):
            nodes = _Nodes(ways)
            least = np.full(len(nodes.row), np.iinfo(np.int64).max)
            np.minimum.at(least, nodes.slot, ways["conv_id"].to_numpy())
            out = ways[["node", "parent", "depth", "size"]].iloc[nodes.row]
            yield out.assign(n_convs=nodes.added(np.ones(len(ways), np.int64)), conv_id=least)

    return count


def _add_up(shard_rows: int):
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ways in _shards(batches, shard_rows):
            nodes = _Nodes(ways)
            own = nodes.added(ways["leaf"].to_numpy()), nodes.added(ways["saved"].to_numpy())
            leaves, saved = nodes.below(ways["parent"], *own)
            yield pd.DataFrame({"node": ways["node"].to_numpy()[nodes.row], "n_leaves": leaves, "saved_tokens": saved})

    return add_up


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ids of each node as pieces of text."""
    for batch in batches:
        ids = batch["conv_id"].astype(str).groupby(batch["node"], sort=False).agg(",".join)
        first = batch.groupby("node", sort=False)["conv_id"].first()
        yield pd.DataFrame({"node": ids.index, "first": first.to_numpy(), "ids": ids.to_numpy()})


def _digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each node's pieces, which come in order, joined by commas."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for at, ids in zip(batch["node"], batch["ids"], strict=True):
            if at != node:
                if node is not None:
                    rows.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(rows, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning (the first ``depth`` turns) of the conversations.

    ``turns`` has conv_id, turn, role and text; turns are equal if role and text are.
    ``conversations`` may name further conv_ids, without turns.  A beginning is named
    by the smallest conv_id that has it (``conv_id``) and its ``depth``; the root has
    no turns.  With it come the conv_id that names its parent, its conversations and
    children, the leaves below it (itself, if it is one), ``saved_tokens``: what
    keeping each turn at or below it once instead of for each conversation saves, in
    bytes of UTF-8, and ``ends_sha256``: SHA-256 of the ids of the conversations that
    end there, ascending and joined by commas.

    A null role or text is empty.  Null turns come first; turns of one number are
    ordered by a hash of what they say, repeated ones count as often as they stand.
    Rows without a conv_id are left out; without conversations there is no row.
    Other columns are not read.
    """
    folder = new_work_folder(turns.sparkSession, "trie")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return turns.sparkSession.read.parquet(f"{folder}/{name}")

    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)))
    known = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"),
        turns["turn"].alias("turn"),
        said.alias("digest"),
        F.octet_length(text).cast("long").alias("size"),
    )
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).distinct()
        known = known.unionByName(silent, allowMissingColumns=True).fillna(0, subset=["size"])
    in_order = (
        known.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    )
    ways = kept(
        in_order.select("conv_id", "digest", "size").mapInPandas(
            _ways, "conv_id long, depth long, node binary, parent binary, size long, last boolean"
        ),
        "ways",
    )

    counted = ways.repartition("conv_id").sortWithinPartitions("conv_id").mapInPandas(
        _count(SHARD_ROWS), "node binary, parent binary, depth long, size long, n_convs long, conv_id long"
    )
    nodes = kept(
        counted.groupBy("node").agg(
            F.first("parent").alias("parent"),
            F.first("depth").alias("depth"),
            F.first("size").alias("size"),
            F.sum("n_convs").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
        ),
        "nodes",
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = kept(nodes.join(children, "node", "left").fillna(0, subset=["n_children"]), "families")

    owned = nodes.select(
        "conv_id",
        "depth",
        (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    weighed = ways.join(owned, ["conv_id", "depth"], "left").fillna(0, subset=["leaf", "saved"])
    below = (
        weighed.select("conv_id", "depth", "node", "parent", "leaf", "saved")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id")
        .mapInPandas(_add_up(SHARD_ROWS), "node binary, n_leaves long, saved_tokens long")
        .groupBy("node")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )

    ends = ways.where("last").select("node", "conv_id").repartitionByRange("node", "conv_id")
    pieces = ends.sortWithinPartitions("node", "conv_id").mapInPandas(_joined, "node binary, first long, ids string")
    digests = (
        pieces.repartition("node")
        .sortWithinPartitions("node", "first")
        .select("node", "ids")
        .mapInPandas(_digested, "node binary, ends_sha256 string")
    )

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.withColumn("parent", F.when(F.col("depth") > 0, F.col("parent")))
        .join(parents, "parent", "left")
        .join(below, "node")
        .join(digests, "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
