"""Removing passages that an earlier document has, with automata of the passages that recur.

A passage is a run of ``length`` words.  Three steps:

1. *Find what recurs.*  Every passage is named after an anchor, the stretch of its
   words that starts at the least hash among its first ones, so equal passages have
   equal anchors.  Neighbouring passages with one anchor form a segment.  Only
   segments whose anchor stands in two documents go on; counting their passages
   tells which ones recur, and in which document first.
2. *Compile automata.*  Documents are dealt into blocks of bounded size.  Each block
   has an Aho-Corasick automaton of the recurring passages whose anchors its
   documents hold, so a passage of many documents goes to each block once, and no
   automaton grows with the corpus.
3. *Locate every occurrence.*  Each document goes once, whole, through its block's
   automaton, which compares words, not hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.word_automaton import WordAutomaton
from ledgerline.llm.word_hashes import RollingHash, hash_words
from ledgerline.sources.tables import new_work_folder

#: First words of a passage among which its anchor starts.
REACH = 32
#: Words whose hash decides where the anchor starts.
GRAM = 3
#: Words worked through together; longer texts take several turns.
PIECE = 200_000
#: Words of shorter texts that are worked through side by side.
TOGETHER = 20_000
#: Segments of all the documents of one block, about.
BLOCK_SEGMENTS = 30_000
#: Stands for the id of rows without one: they come after all others.
_NO_ID = 2**63 - 1


class Windows:
    """All passages of some texts: ``text``, and ``start`` within it, of each, with hashes of any words in them.

    Texts are worked through side by side, as most are too short to be worth it alone.
    """

    def __init__(self, texts: list[list[bytes]], length: int):
        sizes = np.array([len(words) for words in texts], np.int64)
        ends = np.cumsum(sizes)
        self.length, self.first_words = length, ends - sizes
        self.rolling = RollingHash(hash_words([w for words in texts for w in words]))
        self.n = int(ends[-1]) if len(ends) else 0
        counts = np.maximum(sizes - length + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.start = np.arange(len(self.text)) - np.repeat(np.cumsum(counts) - counts, counts)
        #: Where each stands among the words of all texts.
        self.at = self.start + self.first_words[self.text]

    def hashes(self) -> np.ndarray:
        return self.rolling.of(self.at, self.at + self.length).view(np.int64)

    def segments(self) -> np.ndarray:
        """Rows (text, anchor, kind, first start, last start); ``kind`` stands for all words of the segment."""
        if not len(self.at):
            return np.zeros((0, 5), np.int64)
        places = np.arange(self.n - GRAM + 1)
        least = self.rolling.of(places, places + GRAM) >> np.uint64(20) << np.uint64(20) | places.astype(np.uint64)
        step = 1
        while step < REACH:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        anchor = (least[self.at] & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.r_[0, np.flatnonzero(np.diff(anchor)) + 1]
        last = np.r_[first[1:] - 1, len(anchor) - 1]
        anchor = anchor[first]
        core = self.rolling.of(anchor, anchor + self.length - REACH + 1)
        kind = self.rolling.of(self.at[first], self.at[last] + self.length)
        return np.stack(
            [self.text[first], core.view(np.int64), kind.view(np.int64), self.start[first], self.start[last]], axis=1
        )


def _side_by_side(texts: Iterable[str], length: int, piece: int) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Numbers and words of texts, several at a time; long texts in pieces that overlap by all but one word of a passage."""
    owners, parts, size = [], [], 0
    for number, text in enumerate(texts):
        words = text.encode().split()
        for at in range(0, max(1, len(words) - length + 1), piece):
            owners.append(number)
            parts.append(words[at : at + piece + length - 1])
            size += len(parts[-1])
            if size >= TOGETHER:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def _parse(length: int, piece: int):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            doc, row = batch["doc"].to_numpy(), batch["row"].to_numpy()
            for owners, parts in _side_by_side(batch["text"], length, piece):
                text, anchor, kind, _, _ = Windows(parts, length).segments().T
                owner = np.array(owners)[text]
                yield pd.DataFrame({"anchor": anchor, "kind": kind, "doc": doc[owner], "row": row[owner]})

    return parse


def _texts(length: int, piece: int):
    """The words of one segment of each kind, cut from the documents that have them."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted = [
                {(k["anchor"], k["kind"]): (k["least"], k["greatest"], k["alone"]) for k in kinds} for kinds in batch["kinds"]
            ]
            for owners, parts in _side_by_side(batch["text"], length, piece):
                rows = []
                for text, anchor, kind, first, last in Windows(parts, length).segments().tolist():
                    about = wanted[owners[text]].pop((anchor, kind), None)
                    if about:
                        rows.append((anchor, kind, *about, b" ".join(parts[text][first : last + length]).decode()))
                yield pd.DataFrame(rows, columns=["anchor", "kind", "least", "greatest", "alone", "words"])

    return cut


def _passages(length: int):
    """A row for every passage of a segment."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                windows = Windows([text.encode().split() for text in part["words"]], length)
                out = part[["anchor", "kind", "least", "greatest"]].iloc[windows.text].reset_index(drop=True)
                yield out.assign(passage=windows.hashes(), start=windows.start.astype(np.int32))

    return split


def _earlier(automaton: WordAutomaton, words: list[bytes], doc: int) -> np.ndarray | None:
    """Which of the words stand in a phrase that a document before this one has; None if none do."""
    edges = None
    for start, end, source in automaton.search(words):
        if source < doc:
            if edges is None:
                edges = np.zeros(len(words) + 1, np.int32)
            edges[start] += 1
            edges[end] -= 1
    return None if edges is None else np.cumsum(edges[:-1]) > 0


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's phrases come before its documents."""
    block, phrases, automaton = None, [], None
    for batch in batches:
        for start in range(0, len(batch), 500):
            rows = []
            part = batch.iloc[start : start + 500]
            for at, phrase, least, doc, text in zip(
                part["block"], part["phrase"], part["least"], part["doc"], part["text"], strict=True
            ):
                if at != block:
                    block, phrases, automaton = at, [], None
                if phrase is not None:
                    phrases.append((phrase.encode().split(), int(least)))
                    continue
                if automaton is None:
                    automaton, phrases = WordAutomaton(phrases, min), []
                words = text.encode().split()
                gone = _earlier(automaton, words, int(doc))
                left = words if gone is None else [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                known = None if doc == _NO_ID else int(doc)
                rows.append((known, len(words), len(words) - len(left), b" ".join(left).decode()))
            if rows:
                out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])
                yield out.astype({"doc_id": "Int64"})


def remove_recurring_passages(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What is left of each text without passages of ``length`` words that a document with a smaller id has.

    Words are separated by blanks, tabs and line ends, and compared as they are.
    What recurs is judged on the texts as given.  Returns for each document its
    words, how many of them went, and the others joined by blanks as ``kept``.

    A null text has no words.  Rows without an id come after all others, and rows
    with equal ids (or none) never take words from each other.  Other columns are
    not read; an empty table gives an empty result.  ``length`` is 32 at least.
    """
    if length < REACH + GRAM - 1:
        raise ValueError(f"passages need {REACH + GRAM - 1} words at least")
    spark = docs.sparkSession
    folder = new_work_folder(spark, "phrases")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    whole = docs.select(
        F.coalesce(docs[id_col].cast("long"), F.lit(_NO_ID)).alias("doc"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    ).withColumn("row", F.xxhash64("doc", "text"))
    parsed = whole.select("doc", "row", "text").mapInPandas(
        _parse(length, PIECE), "anchor long, kind long, doc long, row long"
    )
    found = kept(parsed, "segments")
    n_blocks = found.count() // BLOCK_SEGMENTS + 1

    # Written to files, the segments of a very common anchor can be split among tasks when joined.
    shared = found.groupBy("anchor").agg(
        F.min("doc").alias("a"), F.max("doc").alias("z"), (F.min("kind") == F.max("kind")).alias("alone")
    )
    shared = kept(shared.where("a < z").select("anchor", "alone"), "shared")
    found = kept(found.join(shared, "anchor"), "candidates")
    kinds = found.groupBy("anchor", "kind", "alone").agg(
        F.min("doc").alias("least"), F.max("doc").alias("greatest"), F.min("row").alias("row")
    )
    one = F.struct("anchor", "kind", "least", "greatest", "alone")
    wanted = kinds.groupBy("row").agg(F.collect_list(one).alias("kinds"))
    sources = whole.select("row", "text").join(wanted, "row").dropDuplicates(["row"]).select("text", "kinds")
    texts = kept(
        sources.mapInPandas(
            _texts(length, PIECE), "anchor long, kind long, least long, greatest long, alone boolean, words string"
        ),
        "texts",
    )

    # Passages that stand in the same kinds of segments always come together: one phrase holds them all.
    passages = texts.where("not alone").mapInPandas(
        _passages(length), "anchor long, kind long, least long, greatest long, passage long, start int"
    )
    equal = Window.partitionBy("anchor", "passage")
    together = passages.select(
        "anchor",
        "kind",
        "start",
        F.min("least").over(equal).alias("least"),
        F.max("greatest").over(equal).alias("greatest"),
        F.bit_xor(F.xxhash64("kind")).over(equal).alias("company"),
    ).where("least < greatest")
    parts = together.groupBy("anchor", "kind", "company").agg(
        F.min("least").alias("least"), F.min("start").alias("start"), F.max("start").alias("end")
    )
    whole_segments = texts.where("alone").selectExpr("anchor", "kind", "0L company", "least", "0 start", "null end")
    held = kept(parts.unionByName(whole_segments), "held")
    phrases = held.groupBy("anchor", "company").agg(
        F.min("least").alias("least"), F.min(F.struct("kind", "start", "end")).alias("at")
    )
    phrases = phrases.select("anchor", "company", "least", "at.*").join(texts.select("anchor", "kind", "words"), ["anchor", "kind"])
    part = F.slice(F.split("words", " "), F.col("start") + 1, F.col("end") - F.col("start") + length)
    phrase = F.coalesce(F.array_join(part, " "), "words").alias("phrase")

    block = F.pmod("row", F.lit(n_blocks)).alias("block")
    holders = found.select("anchor", "kind", "doc", block).join(held, ["anchor", "kind"]).where("doc > least")
    needed = (
        holders.select("block", "anchor", "company")
        .distinct()
        .join(phrases.select("anchor", "company", "least", phrase), ["anchor", "company"])
    )
    stream = needed.selectExpr("block", "phrase", "least", "null as doc", "null as text").unionByName(
        whole.select(block, F.lit(None).alias("phrase"), F.lit(None).alias("least"), "doc", "text")
    )
    dealt = stream.repartition("block").sortWithinPartitions("block", F.col("phrase").isNull())
    # Ids stay whole numbers: a column with nulls would reach pandas as rounded floats.
    dealt = dealt.select("block", "phrase", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("least", "doc")), "text")
    return dealt.mapInPandas(_scan, "doc_id long, n_words long, n_removed long, kept string")
