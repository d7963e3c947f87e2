"""Finding stretches of text that repeat themselves with a fixed period.

Inside a run of period q every word equals the one q words later, and so do hashes
of several words and the least hash of any window.  Hashes of as many words as a
period or more are different at each place of a period, so two equal window minima
that follow each other stand exactly one period apart.  Periods are taken scale by
scale, each with a window that fits runs of three periods: equal neighbouring minima
give candidate periods, and comparing the words themselves gives the runs.  Periods
too short for windows are compared directly, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_hashes import RollingHash, mixed

#: A run has so many periods at least.
REPEATS = 3
#: Periods up to this one are compared directly.
SHORT = 8
#: Words worked through together; a text is never divided.
TURN_WORDS = 300_000


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places of the values that are the least of some window."""
    least = _sliding(values, width, np.minimum)
    ends = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(_sliding(np.r_[ends, least, ends], width, np.maximum) == values)


def _stretches(same: np.ndarray, least: int) -> np.ndarray:
    """Start and end of each stretch of at least so many true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, same, False].astype(np.int8))).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= least]


def _candidates(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> set[tuple[int, int]]:
    """Pairs (text, period) that may have runs, for all periods above the short ones.

    Texts stand one after the other, longest first, each with a value of its own behind it.
    """
    found, low = set(), SHORT
    while len(sizes) and sizes[0] >= REPEATS * (low + 1):
        high = low * 3 // 2
        n_texts = int(np.searchsorted(-sizes, -REPEATS * (low + 1), side="right"))
        part = words[: starts[n_texts - 1] + sizes[n_texts - 1] + 1]
        places = np.arange(max(0, len(part) - high + 1))
        hashes = RollingHash(part).of(places, places + high)
        # A run of three periods holds two windows of this width that are a period apart.
        width = 2 * (low + 1) - high + 1
        if len(hashes) >= width:
            at = _minima(hashes, width)
            order = np.lexsort((at, hashes[at]))
            at, value = at[order], hashes[at][order]
            gap = np.diff(at)
            pair = np.flatnonzero((np.diff(value) == 0) & (gap > low) & (gap <= high))
            text = np.searchsorted(starts, at[pair], side="right") - 1
            inside = at[pair + 1] < starts[text] + sizes[text]
            found.update(zip(text[inside].tolist(), gap[pair[inside]].tolist(), strict=True))
        low = high
    return found


def periodic_runs(texts: list[list[bytes]], min_length: int = 24) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, smallest period) of each list of words, by start, then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.r_[0, np.cumsum(sizes + 1)][:-1]
    numbers: dict[bytes, int] = {}
    every = chain.from_iterable(chain(texts[i], (None,)) for i in order)
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) if w is not None else -1 for w in every), np.int64)
    ends = starts + sizes
    ids[ends] = -1 - np.arange(len(ends))

    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    for period in range(1, SHORT + 1):
        least = max(min_length, REPEATS * period) - period
        # Equal words over the end of a text make up less than a period.
        for a, z in _stretches(ids[:-period] == ids[period:], least).tolist():
            text = int(np.searchsorted(starts, a, side="right")) - 1
            a -= int(starts[text])
            z -= int(starts[text])
            found[order[text]].setdefault((a, z + period), period)
    hashed = mixed(ids.view(np.uint64) + np.uint64(len(ids)))
    for text, period in sorted(_candidates(hashed, starts, sizes)):
        own = ids[starts[text] : ends[text]]
        least = max(min_length, REPEATS * period) - period
        for a, z in _stretches(own[:-period] == own[period:], least).tolist():
            # What repeats with a shorter period, too, was found with that one before.
            found[order[text]].setdefault((a, z + period), period)
    return [sorted((a, z - a, p) for (a, z), p in runs.items()) for runs in found]


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    edges = np.zeros(len(words) + 1, np.int32)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not n]


def _turns(texts: list[str], words: int) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        held.append(text.encode().split())
        size += len(held[-1])
        if size >= words:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_periodic_runs(
    docs: DataFrame, min_length: int = 24, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The stretches of each text that repeat a passage three times or more, and the text with each kept once.

    A run is a stretch of ``min_length`` words at least in which words one period
    apart are equal, as long as it can get; its period is the smallest there is.
    Words are separated by blanks, tabs and line ends.  Returns ``runs`` (start, by
    words from 0, length and period) and ``collapsed``: the words outside what
    follows the first period of a run, joined by blanks.

    A null or empty text has no runs.  Each row is taken by itself, so repeated rows
    and rows without an id give a result each.  Other columns are not read.
    ``min_length`` is 16 at least.
    """
    if min_length < 2 * SHORT:
        raise ValueError(f"runs need {2 * SHORT} words at least")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in _turns(list(batch["text"]), TURN_WORDS):
                runs = periodic_runs(texts, min_length)
                left = [_without_repeats(w, r) if r else w for w, r in zip(texts, runs, strict=True)]
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[at : at + len(texts)].to_numpy(),
                        "runs": [[{"start": a, "length": n, "period": p} for a, n, p in r] for r in runs],
                        "collapsed": [b" ".join(w).decode() for w in left],
                    }
                )
                at += len(texts)

    narrow = docs.select(docs[id_col].cast("string").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    found = narrow.mapInPandas(
        scan, "doc_id string, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
