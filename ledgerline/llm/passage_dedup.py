"""Removing every byte of passages that the corpus holds more than once.

A byte goes if it is covered by a string of ``length`` bytes that also starts
elsewhere.  Looking up each of those strings would take a row for every byte of
the corpus, so texts are parsed into phrases: a rolling hash picks a trigger for
each string from the string's own bytes alone, and neighbouring strings with one
trigger form a phrase.  Equal strings have the same trigger at the same place, so
equal passages are cut alike wherever they stand, and comparing phrases decides
about all strings of a phrase at once:

* the bytes common to all strings of a phrase occur once: none of them repeats;
* the whole phrase occurs again: all of them repeat;
* otherwise the phrase, and one copy of each repeated phrase like it, is parsed
  again into shorter phrases, at last single strings.

Only whether strings are equal matters, not which sorts first, so the order of
the corpus is kept as hashes of the phrases rather than as ranks of suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import new_work_folder

#: Strings that can share a trigger, at each level of phrases.
REACH = (128, 8, 1)
#: Bytes of the rolling hash that triggers.
TRIGGER = 16
#: Starts of strings looked at together; longer texts take several turns.
PIECE = 1 << 17

_U = np.uint64
_BASE = _U(0xD1342543DE82EF95)
_BYTES = np.random.default_rng(8).integers(0, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0x9E3779B97F4A7C15)
    return x ^ (x >> _U(29))


class _Rolling:
    """Hashes of any part of a piece of text in constant time."""

    up = down = np.ones(0, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(_Rolling.up) < n:
            _Rolling.up = _powers(int(_BASE), n)
            _Rolling.down = _powers(pow(int(_BASE), -1, 2**64), n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[data] * self.up[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])


def phrases(text: bytes, length: int, reach: int, ranges: np.ndarray | None = None) -> np.ndarray:
    """Rows (core, full, first start, last start) of the phrases of a text, or of those within ranges of starts."""
    data, out = np.frombuffer(text, np.uint8), []
    for at in range(0, len(data) - length + 1, PIECE):
        piece = data[at : at + PIECE + length - 1]
        n = len(piece) - length + 1
        wanted = None
        if ranges is not None:
            edges = np.zeros(n + 1, np.int32)
            lo, hi = np.clip(ranges[:, 0] - at, 0, n), np.clip(ranges[:, 1] + 1 - at, 0, n)
            np.add.at(edges, lo, 1)
            np.add.at(edges, hi, -1)
            wanted = np.cumsum(edges[:n]) > 0
            if not wanted.any():
                continue
        rolling, starts = _Rolling(piece), np.arange(n)
        if reach == 1:
            first = last = starts if wanted is None else starts[wanted]
            core = full = rolling.of(first, first + length)
        else:
            places = np.arange(len(piece) - TRIGGER + 1)
            # The place in the low bits settles ties, and tells which hash was the least.
            least = rolling.of(places, places + TRIGGER) >> _U(18) << _U(18) | places.astype(np.uint64)
            step = 1
            while step < reach:
                least = np.minimum(least[:-step], least[step:])
                step *= 2
            trigger = (least[:n] & _U((1 << 18) - 1)).astype(np.int64)
            new = np.diff(trigger) != 0
            if wanted is not None:
                new |= np.diff(wanted)
            first = np.r_[0, np.flatnonzero(new) + 1]
            last = np.r_[first[1:] - 1, n - 1]
            if wanted is not None:
                first, last = first[wanted[first]], last[wanted[first]]
            trigger = trigger[first]
            core = rolling.of(trigger, trigger + length - reach + 1)
            full = rolling.of(first, last + length) ^ _mix((trigger - first).astype(np.uint64) + _U(1))
        out.append(np.stack([core.view(np.int64), full.view(np.int64), first + at, last + at], axis=1))
    return np.concatenate(out) if out else np.zeros((0, 4), np.int64)


def _parse(length: int, reach: int):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = batch["ranges"] if "ranges" in batch else [None] * len(batch)
            rows, size = [], 0
            for doc, text, own in zip(batch["doc"], batch["text"], ranges, strict=True):
                found = phrases(text.encode(), length, reach, None if own is None else _pairs(own))
                rows.append(np.c_[found, np.full(len(found), doc)])
                size += len(found)
                if size > 100_000:
                    yield _frame(rows)
                    rows, size = [], 0
            if rows:
                yield _frame(rows)

    return parse


def _frame(rows: list[np.ndarray]) -> pd.DataFrame:
    core, full, first, last, doc = np.concatenate(rows).T
    return pd.DataFrame({"core": core, "full": full, "doc": doc, "span": first << 20 | last - first})


def _pairs(spans) -> np.ndarray:
    spans = np.asarray(spans, np.int64)
    return np.stack([spans >> 20, (spans >> 20) + (spans & (1 << 20) - 1)], axis=1)


def _cut(length: int):
    def left(text: bytes, spans) -> tuple[int, int, int, bytes]:
        if spans is None:
            return len(text), 0, 0, text
        data = np.frombuffer(text, np.uint8)
        edges = np.zeros(len(data) + 1, np.int64)
        lo, hi = _pairs(spans).T
        np.add.at(edges, lo, 1)
        np.add.at(edges, hi + length, -1)
        gone = np.cumsum(edges[:-1]) > 0
        runs = np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1)
        return len(data), int(gone.sum()), runs, data[~gone].tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = [left(t.encode(), s) for t, s in zip(part["text"], part["spans"], strict=True)]
                out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield out

    return cut


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What is left of each text without the strings of ``length`` bytes that the corpus repeats.

    Strings are those of the UTF-8 text as given; none goes over the end of a
    document, and all copies go, the first included.  Returns for each document
    the number of its bytes, of those removed and of the runs they form, and the
    rest itself as ``kept``: bytes, as a cut can go through a character.

    A null text is empty.  Rows with equal id and text are copies of each other
    like any two documents, so both lose all (from ``length`` bytes up).  Other
    columns are not read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs[text_col], F.lit(""))
    whole = docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"))
    keyed = whole.withColumn("doc", F.xxhash64(F.coalesce("doc_id", F.lit(-1)), "text"))
    folder = new_work_folder(spark, "passages")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    schema = "core long, full long, doc long, span long"
    source, repeated = keyed.where(F.octet_length("text") >= length).select("doc", "text"), None
    for level, reach in enumerate(REACH):
        items = source.mapInPandas(_parse(length, reach), schema)
        again = items.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
        # Read from files, a very common phrase can be split among tasks when joined.
        again = kept(again, f"again-{level}")
        known = kept(items.join(again, "core"), f"phrases-{level}")
        alike = known.groupBy("core", "full").agg(F.count("*").alias("n"), F.min(F.struct("doc", "span")).alias("one"))
        alike = kept(alike, f"alike-{level}")
        found = known.join(alike.where("n > 1").select("core", "full"), ["core", "full"]).select("doc", "span")
        repeated = found if repeated is None else repeated.unionByName(found)
        if reach > 1:
            mixed = alike.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
            unclear = alike.join(mixed, "core").groupBy("one.doc").agg(F.collect_list("one.span").alias("ranges"))
            texts = source.select("doc", "text")
            source = kept(texts.join(unclear, "doc").dropDuplicates(["doc"]), f"texts-{level}")
    spans = repeated.groupBy("doc").agg(F.collect_list("span").alias("spans"))
    return keyed.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInPandas(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
