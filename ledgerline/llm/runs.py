"""Working through sorted partitions group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each run of equal keys, also where a run goes over several batches.

    Needs input sorted by ``keys`` that hold no nulls.  Keeps one run in memory.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held)
            held = []
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if start:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[start:end])
    if held:
        yield pd.concat(held)


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links in a matrix, just enough to connect the rows that they connect."""
    left, a, b = np.ones(len(near), bool), [], []
    for start in range(len(near)):
        if not left[start]:
            continue
        left[start] = False
        front = [start]
        while front:
            at = front.pop()
            new = np.flatnonzero(near[at] & left)
            left[new] = False
            a += [at] * len(new)
            b += new.tolist()
            front += new.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)
