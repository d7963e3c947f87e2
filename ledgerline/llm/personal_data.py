"""Finding personal data: e-mail and IP addresses, payment cards and telephone numbers.

Strict patterns find what is written the usual way.  A semi-Markov conditional
random field adds what is not, such as numbers without a country code or
addresses spelt with "(at)".  It scores whole candidate segments by features of
the segment and its surroundings, and dynamic programming over segments of
bounded length chooses boundaries and kinds together.  It is trained on lines
written for the purpose, in which the place of each item is known.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
#: Longest segment the field considers, in parts (runs of digits or letters, and single signs).
LONGEST = 24

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Where the field looks: longer runs of digits and what parts them, and spelt-out addresses.
_NUMBERS = re.compile(r"[+(]?[0-9][0-9\x20().+/-]{6,}")
_SPELT = re.compile(r"[\w.+-]{1,64}[ ]?[\[({][ ]?at[ ]?[\])}][ ]?[\w-]{1,64}(?:(?:\.|[ ]?[\[({][ ]?dot[ ]?[\])}][ ]?)[\w-]{1,64}){1,4}", re.I)
_PART = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)
_CUES = (
    re.compile(r"mail|contact|write", re.I),
    re.compile(r"\bip\b|host|server|node", re.I),
    re.compile(r"card|visa|pay|credit", re.I),
    re.compile(r"phone|tel|call|fax|mobile|ring", re.I),
)
_DATE = re.compile(r"(?:19|20)\d\d[-/. ]\d\d?[-/. ]\d\d?|\d\d?[-/.]\d\d?[-/.](?:19|20)?\d\d")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all that the strict patterns accept, by kind and place."""
    found = [(0, *span) for span in _emails(text)]
    if not re.search("[0-9]", text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


# --- the conditional random field ---------------------------------------------------


def _features(text: str, start: int, end: int, kind: int) -> np.ndarray | None:
    """What speaks for or against a segment's being of a kind; nothing if it can't be."""
    part, digits = text[start:end], _digits(text[start:end])
    n = len(digits)
    if kind == 0:
        possible = _SPELT.fullmatch(part) is not None
    elif kind == 1:
        possible = re.fullmatch(r"\d{1,3}(?: ?\. ?\d{1,3}){3}", part) and all(int(x) < 256 for x in part.replace(" ", "").split("."))
    elif kind == 2:
        possible = 13 <= n <= 19 and re.fullmatch(r"\d[\d ./-]*\d", part)
    else:
        possible = 7 <= n <= 15 and re.fullmatch(r"[+(]?\d[\d ()./-]*\d", part)
    if not possible:
        return None
    before, near = text[start - 1 : start], text[max(0, start - 24) : start]
    groups = re.findall(r"\d+", part)
    return np.array([
        1,
        bool(_CUES[kind].search(near)),
        any(c.search(near) for i, c in enumerate(_CUES) if i != kind),
        before.isalnum() or text[end : end + 1].isalnum(),
        before in ("-", ".", "/", "+", "(") or bool(re.match(r"[-./ ]?\d", text[end : end + 2])),
        kind > 1 and luhn(digits),
        part[0] in "+(" or part[0] == "0",
        len(groups) == 1,
        kind == 3 and len(groups) in (3, 4) and all(2 <= len(g) <= 4 for g in groups),
        bool(_DATE.search(part)),
        n in (10, 11) if kind == 3 else n == 16,
        any(part.count(a) and part.count(b) for a, b in ("./", ".-", "/-")),
    ], float)


def _segments(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int, int, np.ndarray]]]:
    """Places between the parts of a stretch, and every possible segment (from, to, kind, features)."""
    places = [start, *(m.end() for m in _PART.finditer(text, start, end))]
    found = []
    for i, a in enumerate(places[:-1]):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        for j in range(i + 1, min(i + LONGEST, len(places) - 1) + 1):
            if text[places[j] - 1].isalnum():
                for kind in range(len(KINDS)):
                    f = _features(text, a, places[j], kind)
                    if f is not None:
                        found.append((i, j, kind, f))
    return places, found


def _sums(n: int, segments: list, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of the summed weight of all labellings up to, and from, each place."""
    ahead, back = np.full(n, -np.inf), np.full(n, -np.inf)
    ahead[0] = back[-1] = 0
    ends: list[list[int]] = [[] for _ in range(n)]
    starts: list[list[int]] = [[] for _ in range(n)]
    for k, (i, j, _, _) in enumerate(segments):
        ends[j].append(k)
        starts[i].append(k)
    for j in range(1, n):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[segments[k][0]] + scores[k] for k in ends[j])])
    for i in range(n - 2, -1, -1):
        back[i] = np.logaddexp.reduce([back[i + 1], *(back[segments[k][1]] + scores[k] for k in starts[i])])
    return ahead, back


def _made_up_lines(count: int) -> Iterator[tuple[str, set[tuple[int, int, int]]]]:
    """Lines invented for training; no number or address in them is anyone's."""
    rng = random.Random(7)
    some = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("aeionrstl", k=rng.randint(2, 7)))

    def card() -> str:
        body = rng.choice("3456") + some(14)
        number = next(body + c for c in "0123456789" if luhn(body + c))
        return rng.choice([" ", "-", ".", "/", ""]).join(re.findall("....", number))

    items = [
        (0, lambda: f"{word()}{rng.choice([' (at) ', '[at]', ' [at] '])}{word()}{rng.choice(['.', ' [dot] ', ' (dot) '])}com"),
        (1, lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4))),
        (2, card),
        (3, lambda: f"({some(3)}) {some(3)}-{some(4)}"),
        (3, lambda: rng.choice(["-", ".", " "]).join(["0" + some(2), some(3), some(4)])),
        (3, lambda: rng.choice(["-", "."]).join([rng.choice("23456789") + some(2), some(3), some(4)])),
        (3, lambda: f"+{rng.randint(1, 99)} {some(3)} {some(3)} {some(3)}"),
        (None, lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"),
        (None, lambda: f"{rng.randint(10, 28)}/{rng.randint(10, 12)}/{rng.randint(1900, 2030)} {some(2)}"),
        (None, lambda: some(rng.randint(7, 20))),
        (None, lambda: rng.choice("123456789") + some(3) + "." + some(rng.randint(4, 9))),
        (None, lambda: " ".join(some(rng.randint(1, 6)) for _ in range(rng.randint(3, 8)))),
        (None, lambda: f"{rng.randint(1800, 2030)}-{rng.randint(1800, 2030)}"),
        (None, lambda: "-".join([some(rng.randint(1, 6)), some(rng.randint(5, 9)), some(rng.randint(1, 2))])),
    ]
    cues = ["mail", "ip", "card", "phone"]
    for _ in range(count):
        kind, make = rng.choice(items)
        item = make()
        cue = cues[kind] if kind is not None and rng.random() < 0.4 else word()
        line = f"{word()} {cue} "
        yield f"{line}{item}{rng.choice(['', '.', ','])} {word()}", set() if kind is None else {(len(line), len(line) + len(item), kind)}


@functools.lru_cache(maxsize=1)
def trained_field(lines: int = 500, rounds: int = 120) -> np.ndarray:
    """Weights of the features for each kind, by gradient ascent on the likelihood of the training lines."""
    cases = []
    for text, truth in _made_up_lines(lines):
        for a, b in _stretches(text):
            places, segments = _segments(text, a, b)
            if segments:
                kinds = np.array([s[2] for s in segments])
                right = np.array([(places[i], places[j], k) in truth for i, j, k, _ in segments], float)
                cases.append((len(places), segments, kinds, np.stack([s[3] for s in segments]), right))
    w = np.zeros((len(KINDS), cases[0][3].shape[1]))
    total = np.full_like(w, 1e-6)
    for _ in range(rounds // 10):
        for n, segments, kinds, f, right in cases:
            scores = (w[kinds] * f).sum(axis=1)
            ahead, back = _sums(n, segments, scores)
            i, j = np.array([s[:2] for s in segments]).T
            chance = np.exp(ahead[i] + scores + back[j] - ahead[-1])
            step = -0.002 * w
            np.add.at(step, kinds, (right - chance)[:, None] * f)
            total += step**2
            w += 0.5 * step / np.sqrt(total)
    return w


#: How a spelt-out @ begins.
_AT_SIGN = re.compile(r"[(\[{] ?at", re.I)


def _stretches(text: str) -> list[tuple[int, int]]:
    """Where anything may be found; between these no segment is possible."""
    found = [m.span() for m in _NUMBERS.finditer(text)]
    if _AT_SIGN.search(text):
        found += [m.span() for m in _SPELT.finditer(text)]
    return found


def field_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Kind, start and end of the segments in the likeliest labelling."""
    out = []
    for a, b in _stretches(text):
        places, segments = _segments(text, a, b)
        best, via = np.zeros(len(places)), [None] * len(places)
        ends: dict[int, list] = {}
        for i, j, kind, f in segments:
            ends.setdefault(j, []).append((i, kind, float(weights[kind] @ f)))
        for j in range(1, len(places)):
            best[j] = best[j - 1]
            for i, kind, score in ends.get(j, ()):
                if best[i] + score > best[j]:
                    best[j], via[j] = best[i] + score, (i, kind)
        at = len(places) - 1
        while at > 0:
            if via[at] is None:
                at -= 1
            else:
                i, kind = via[at]
                out.append((kind, places[i], places[at]))
                at = i
    return out


def all_spans(text: str, weights: np.ndarray) -> tuple[list, list]:
    """Strict spans, and those with what the field adds where no strict one is."""
    strict = strict_spans(text)
    free = lambda a, b: not any(a < e and s < b for _, s, e in strict)
    return strict, sorted({*strict, *(x for x in field_spans(text, weights) if free(*x[1:]))})


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", weights: Callable[[], np.ndarray] = trained_field
) -> DataFrame:
    """Personal data in every text, as kind:start:end in characters (end exclusive), by kind and place.

    Counts and ``base_sha256`` are of what the strict patterns find; ``spans``
    also has what the trained field adds.  Null texts count as empty.  Repeated
    rows give repeated results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights())
    name = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                strict, every = all_spans(text or "", shared.value)
                counts = [sum(s[0] == k for s in strict) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(name(strict).encode()).hexdigest(), name(every)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    schema = f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string"
    narrow = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return narrow.mapInPandas(find, schema)
