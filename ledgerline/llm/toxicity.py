"""Scoring documents for insults, also gapped ones and ones with characters slipped in.

A support vector machine on sentences with a subsequence string kernel.  Words
are compared by the character triples they share, where a triple may skip up to
two characters at a price; a sentence's kernel with a landmark word is the sum
over its words.  The landmarks span the Nyström approximation of the kernel's
space.  As sentences add up their words, the machine gives each distinct word one
number, and scoring a corpus looks most of its words up.

Labels belong to documents, the insults to a few of their sentences.  Training
takes the sentences of toxic documents that hold words telling them from clean
ones, and those of clean documents that look worst to the machine so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.row_filters import rows_where

#: Letters of a word at most this far apart form a triple; each letter skipped costs a factor.
REACH, GAP = 4, 0.6
#: A word's likeness to a landmark counts to this power, so that chance likeness adds up to little.
POWER = 4
LANDMARKS = 48
#: Lengths of word beginnings that can be landmarks.
STEMS = (5, 6, 7)
#: Longer sentences are scored in parts of so many words.
SENTENCE = 30
#: Words whose number is remembered; most of the others never come again.
CACHE_ENTRIES = 100_000

_PATTERNS = [(j, k, GAP ** (k - 2)) for k in range(2, REACH + 1) for j in range(1, k)]
#: Numbers below 32 for characters: 0 ends a word, -1 goes, digits and signs count as the letters they stand for.
_NUMBERS = np.full(128, -1, np.int8)
_NUMBERS[[ord(c) for c in " abcdefghijklmnopqrstuvwxyz"]] = range(27)
_NUMBERS[[ord(c) for c in "01345@$"]] = [ord(c) - 96 for c in "oieasas"]


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, triple and weight of everything the words hold."""
    signs = np.frombuffer(f" {' '.join(words).lower()} ".encode("utf-32-le"), np.uint32)
    codes = np.where(signs < 128, _NUMBERS[np.minimum(signs, 127)], 27 + signs % 5).astype(np.int32)
    flat = codes[codes >= 0]
    owner = np.cumsum(flat == 0) - 1
    found = []
    for j, k, weight in _PATTERNS:
        n = max(len(flat) - k, 0)
        # The blank between two words ends one and starts the next.
        whole = owner[:n] == owner[k - 1 : n + k - 1]
        triple = (flat[:n] << 10 | flat[j : n + j] << 5 | flat[k:])[whole]
        found.append((owner[:n][whole], triple, np.full(len(triple), weight, np.float32)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


@dataclass
class Landmarks:
    """The landmark words in the space of triples, scaled so that each is like itself by 1."""

    table: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Landmarks:
        owner, triple, weight = _triples(words)
        table = np.zeros((1 << 15, len(words)), np.float32)
        np.maximum.at(table, (triple, owner), weight)
        return cls(table / np.maximum((table**2).sum(axis=0), 1e-9))

    def likeness(self, words: list[str]) -> np.ndarray:
        """Kernel of each word with each landmark."""
        out = np.zeros((len(words), self.table.shape[1]), np.float32)
        held = self.table.any(axis=1)
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            owner, triple, weight = _triples(part)
            shared = np.flatnonzero(held[triple])
            key = owner[shared] << 15 | triple[shared]
            order = np.argsort(key, kind="stable")
            # A triple counts once, where it has the fewest gaps: "bobobobob" is no more like "bob" than "bobo" is.
            shared = shared[order[np.diff(key[order], prepend=-1) != 0]]
            owner, triple, weight = owner[shared], triple[shared], weight[shared]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            if len(first):
                own = np.add.reduceat(self.table[triple] * weight[:, None], first)
                out[at + owner[first]] = np.minimum(own, 1) ** POWER
        return out


@dataclass
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


class _Words:
    """Numbers for words, with whether each ends a sentence and is a single letter."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.ends = self.single = np.zeros(0, bool)

    def learn(self, texts: list[list[str]]) -> list[str]:
        new = list(set().union(*texts).difference(self.number))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
        self.ends = np.r_[self.ends, np.array([w[-1] in ".!?" for w in new], bool)]
        self.single = np.r_[self.single, np.array([len(w.strip(".,!?")) == 1 for w in new], bool)]
        return new

    def sentences(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words without immediate repeats, and where sentences start."""
        ids = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        # A word said over and over counts once.
        ids = ids[np.diff(ids, prepend=-1) != 0]
        new = np.r_[True, self.ends[ids[:-1]]]
        first = np.flatnonzero(new)
        place = np.arange(len(ids)) - np.repeat(first, np.diff(np.r_[first, len(ids)]))
        return ids, np.flatnonzero(place % SENTENCE == 0)


def _split(text: str | None) -> list[str]:
    """Words of a text; letters written apart, four or more, become one word."""
    words = (text or "").split()
    single = [len(w) == 1 for w in words]
    if sum(single) < 4:
        return words
    out: list[str] = []
    at = 0
    while at < len(words):
        end = at
        while end < len(words) and single[end]:
            end += 1
        if end - at >= 4:
            out.append("".join(words[at:end]))
            at = end
        else:
            out += words[at : max(end, at + 1)]
            at = max(end, at + 1)
    return out


def _machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, classes of equal weight) by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * cost * 100
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * weight[active, None]
        new = np.linalg.solve(a.T @ x[active] + np.eye(x.shape[1]), a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _slip_in(word: str, seed: int) -> str:
    """The word with a letter more somewhere inside, for the machine to learn from."""
    at = 1 + seed % max(len(word) - 1, 1)
    return word[:at] + "abcdefghijklmnopqrstuvwxyz"[seed * 7 % 26] + word[at:]


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit landmarks, machine and calibration on labelled documents."""
    once: dict[str, str] = {}
    docs = [[once.setdefault(w, w) for w in _split(t)] for t in texts]
    keep = [i for i, d in enumerate(docs) if d]
    docs, y = [docs[i] for i in keep], np.array([toxic[i] for i in keep]) > 0
    if not y.any() or y.all():
        prior = float(np.mean(np.array(toxic) > 0)) if toxic else 0.0
        return ToxicityModel(Landmarks.of(["a"]), np.zeros(1), 0.0, 0.0, 4.0 if prior == 1 else -4.0)
    plain = lambda w: w.strip(".,;:!?()\"'").lower()
    # Stems count as well as whole words: insults are also built by adding endings.
    held = lambda d: {w[:n] for w in set(map(plain, d)) for n in (*STEMS, None) if len(w) > 2}
    bad, good = Counter(), Counter()
    for d, t in zip(docs, y, strict=True):
        if t:
            bad.update(held(d))
    for d, t in zip(docs, y, strict=True):
        if not t:
            good.update(held(d) & bad.keys())
    rate = {w: (n + 0.5) / (y.sum() + 1) / ((good[w] + 0.5) / ((~y).sum() + 1)) for w, n in bad.items()}
    worth = {w: math.sqrt(bad[w]) * math.log(r) for w, r in rate.items()}
    telling: list[str] = []
    for w in sorted(worth, key=lambda w: (-worth[w], -len(w), w)):
        if len(telling) == LANDMARKS // 2 or worth[w] <= 0:
            break
        if not any(w.startswith(t[: STEMS[0]]) for t in telling):
            telling.append(w)
    common = [w for w, _ in good.most_common(10 * LANDMARKS) if w not in telling][: LANDMARKS - len(telling)]
    landmarks = Landmarks.of(telling + common)
    slipped = [[_slip_in(w, i) if plain(w) in telling else w for w in d] for i, d in enumerate(docs) if y[i] and i % 2]
    docs, y = docs + slipped, np.r_[y, np.ones(len(slipped), bool)]
    words = _Words()
    known = landmarks.likeness(words.learn(docs))
    sums, owner = [], []
    for i, d in enumerate(docs):
        ids, first = words.sentences(d)
        sums.append(np.add.reduceat(known[ids], first))
        owner += [i] * len(first)
    kernel, owner = np.concatenate(sums).astype(np.float64), np.array(owner)
    # Nyström: the inverse root of the landmarks' own kernel matrix maps kernel values to features.
    unit = landmarks.table / np.maximum(np.linalg.norm(landmarks.table, axis=0), 1e-9)
    own = (unit.T @ unit).astype(np.float64) ** POWER
    values, vectors = np.linalg.eigh(own)
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    x, starts = kernel @ root, np.flatnonzero(np.diff(owner, prepend=-1))
    worst = lambda score: np.array(
        [s + int(score[s:e].argmax()) for s, e in zip(starts, [*starts[1:], len(owner)], strict=True)]
    )
    # Of toxic documents those sentences train that hold a telling word, or else come nearest to one.
    telltale = kernel[:, : len(telling)].sum(axis=1)
    chosen = worst(telltale)
    rows = np.unique(np.r_[chosen, np.flatnonzero(y[owner] & (telltale > 0.5))])
    for _ in range(8):
        w = _machine(x[rows], np.where(y[owner[rows]], 1.0, -1.0))
        before, chosen = chosen, worst(x @ w[:-1] + w[-1])
        # Every sentence of a clean document is clean; those that look worst so far are the ones that matter.
        rows = np.unique(np.r_[rows, chosen[~y[owner[chosen]]]])
        if (before == chosen).all():
            break
    score = (x @ w[:-1] + w[-1])[chosen]
    slope, offset = _calibrate(score, y)
    return ToxicityModel(landmarks, root @ w[:-1], float(w[-1]), slope, offset)


def _calibrate(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic curve from machine output to the chance of label 1."""
    x, w = np.c_[np.clip(score, -5, 5), np.ones(len(score))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (y - p) - 0.05 * w)
    return float(max(w[0], 0.0)), float(w[1])


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str, text_col: str) -> DataFrame:
    """At most ``per_class`` documents of each label, taken evenly by a hash of the id."""
    known = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most")
        .select("doc_id", "toxic")
    )
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = [known.where(F.col("toxic") == t).orderBy(*order).limit(per_class) for t in (0, 1)]
    ids = picked[0].unionByName(picked[1])
    # Twice ``per_class`` ids at most.
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).join(F.broadcast(ids), "doc_id")


def _scorer(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str, text_col: str):
    """Trained on labelled documents, scores batches of documents (doc_id, text), which keep their order."""
    rows = training_sample(docs, labels, per_class, id_col, text_col).select("text", "toxic").collect()
    model = docs.sparkSession.sparkContext.broadcast(train([r.text for r in rows], [r.toxic for r in rows]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = model.value
        words, value = _Words(), np.zeros(0)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                if len(value) > CACHE_ENTRIES:
                    words, value = _Words(), np.zeros(0)
                texts = [_split(t) for t in part["text"]]
                value = np.r_[value, m.landmarks.likeness(words.learn(texts)) @ m.weights]
                worst = np.full(len(part), m.bias)
                for i, text in enumerate(texts):
                    if text:
                        ids, first = words.sentences(text)
                        worst[i] += np.add.reduceat(value[ids], first).max()
                chance = 1 / (1 + np.exp(-(m.slope * np.clip(worst, -5, 5) + m.offset)))
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": chance, "predicted": (chance >= 0.5).astype("int32")})

    return score


def without_toxic(
    docs: DataFrame, labels: DataFrame, per_class: int = 1500, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents that :func:`score_toxicity` doesn't predict to be toxic, with all their columns.

    Every row is decided by its own text, whether its id is missing, repeated or neither.
    """
    score = _scorer(docs, labels, per_class, id_col, text_col)
    return rows_where(docs, text_col, score, lambda found: found["predicted"] == 0)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 1500, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How likely each document is labelled toxic, after training on labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); ``per_class`` bounds the
    documents of either label that training takes.  Ids and labels are used for
    nothing else.  Returns ``doc_id``, ``score`` from 0 to 1 and ``predicted``
    (1 from 0.5 up).

    Null and empty texts score as documents without a bad sentence.  Documents
    with contradicting labels don't train.  Without labels of both kinds every
    score is near the only one known, or 0.  Repeated rows give repeated results.
    """
    score = _scorer(docs, labels, per_class, id_col, text_col)
    narrow = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return narrow.mapInPandas(score, "doc_id long, score double, predicted int")
