"""Finding benchmark questions and answers in training documents.

Texts are brought to lower-case words; every run of ``window`` words of a
benchmark item is a pattern.  One Aho-Corasick automaton over words holds the
patterns and goes over each document once.  A benchmark of more text than one
automaton may hold is taken in blocks, an automaton each, which goes over many
documents before the next is built.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerline.llm.row_filters import rows_where
from ledgerline.llm.word_automaton import WordAutomaton

#: A-Z become lower case; all but 0-9, a-z and what is beyond ASCII become blanks.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Characters of benchmark text that one automaton holds.
BLOCK_CHARS = 1_000_000
#: Characters of documents that an automaton goes over before the next one does.
TURN_CHARS = 30_000_000

_SCHEMA = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean,"
    " hits array<struct<start: int, end: int>>"
)


def _windows(items: tuple[tuple[int | None, str], ...], window: int) -> Iterator[tuple[list[bytes], frozenset]]:
    for item, text in items:
        words, known = normal_bytes(text).split(), frozenset([item])
        for at in range(max(1, len(words) - window + 1) if words else 0):
            yield words[at : at + window], known


@functools.lru_cache(maxsize=2)
def _patterns(items: tuple[tuple[int | None, str], ...], window: int) -> WordAutomaton:
    """Built once for each block and worker process; two at most stay in memory."""
    return WordAutomaton(_windows(items, window), frozenset.union)


def _turns(batches: Iterator[pd.DataFrame], chars: int) -> Iterator[pd.DataFrame]:
    """Documents of about so many characters at a time."""
    held, size = [], 0
    for batch in batches:
        sizes, at = np.cumsum([len(t or "") for t in batch["text"]]), 0
        while at < len(batch):
            before = sizes[at - 1] if at else 0
            end = min(len(batch), int(np.searchsorted(sizes, before + chars - size)) + 1)
            held.append(batch.iloc[at:end])
            size += sizes[end - 1] - before
            at = end
            if size >= chars:
                yield pd.concat(held)
                held, size = [], 0
    if held:
        yield pd.concat(held)


def normal_bytes(text: str | None) -> bytes:
    """The text's UTF-8 bytes, lower-cased and with blanks between words, each at its old place."""
    return (text or "").encode().translate(_NORMAL)


def _original_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Start and end (exclusive), in characters of the text, of each run of hit words."""
    edges = np.flatnonzero(np.diff(np.r_[0, hit, 0]))
    places = [m.span() for m in re.finditer(rb"[^ ]+", normal_bytes(text))]
    source, spans, at, chars = text.encode(), [], 0, 0
    for first, after in edges.reshape(-1, 2):
        ends = []
        for byte in (places[first][0], places[after - 1][1]):
            chars += len(source[at:byte].decode())
            at = byte
            ends.append(chars)
        spans.append({"start": ends[0], "end": ends[1]})
    return spans


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple]:
    block, size = [], 0
    rows = benchmark.select(benchmark[id_col].cast("long"), benchmark[text_col]).na.drop(subset=[text_col])
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def _scanner(benchmark: DataFrame, window: int, id_col: str, text_col: str):
    """Looks for the texts of a benchmark in batches of documents (doc_id, text), which keep their order."""
    context = benchmark.sparkSession.sparkContext
    shared = [context.broadcast(block) for block in _blocks(benchmark, id_col, text_col)]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _turns(batches, TURN_CHARS):
            texts = list(part["text"])
            hits: dict[int, np.ndarray] = {}
            items: dict[int, set] = {}
            sizes = [0] * len(texts)
            for block in shared or [None]:
                patterns = _patterns(block.value if block else (), window)
                for i, text in enumerate(texts):
                    words = normal_bytes(text).split()
                    sizes[i] = len(words)
                    for start, end, found in patterns.search(words):
                        if i not in hits:
                            hits[i], items[i] = np.zeros(len(words), np.int8), set()
                        hits[i][start:end] = 1
                        items[i] |= found
            rows = []
            for i, (doc, text) in enumerate(zip(part["doc_id"], texts, strict=True)):
                ids = sorted(str(x) for x in items.get(i, ()) if x is not None)
                n = int(hits[i].sum()) if i in hits else 0
                digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
                rows.append((doc, sizes[i], n, len(ids), digest, n > 0, _original_spans(text, hits[i]) if n else []))
            names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "hits"]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": part["doc_id"].dtype})

    return scan


def without_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The documents in which :func:`find_benchmark_text` finds nothing, with all their columns.

    Every row is decided by its own text, whether its id is missing, repeated or neither.
    """
    scan = _scanner(benchmark, window, item_id_col, item_text_col)
    return rows_where(docs, text_col, scan, lambda found: ~found["contaminated"])


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The words of every document that stand in a run of ``window`` words of a benchmark item.

    An item of fewer words is a run as a whole.  Returns for each document its
    words, those hit, the items found (number, and SHA-256 of their ids sorted as
    strings and joined by commas), whether any word is hit, and where the hits
    are in the original text.

    Null texts have no words; an item without words is never found; one without
    an id taints words but isn't counted.  Repeated rows give repeated results;
    other columns are not read.
    """
    scan = _scanner(benchmark, window, item_id_col, item_text_col)
    narrow = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return narrow.mapInPandas(scan, _SCHEMA)
