"""Finding licence notices in documents, paragraph by paragraph.

Paragraphs end at blank lines, so a notice may be wrapped and stand in comments.
Logistic regressions on word pairs and single words, one for each licence family,
look at overlapping passages of a paragraph.  They are trained on notices with
words dropped and others put around them, on the licences' names as they stand in
headings and short notices, and on ordinary legal and other sentences.  A family
counts only if the passage also holds most of one of the family's notices, or one of
its names.  One more regression tells notices of all other licences, which
are reported as unknown.  Probabilities are calibrated on passages held out from
training.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Notices by family, as their owners recommend them or as they are commonly shortened; # is any number.
NOTICES = {
    "AGPL": [
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Affero General Public License, version #",
        "SPDX-License-Identifier: AGPL-#",
    ],
    "Apache": [
        "Licensed under the Apache License, Version #",
        "SPDX-License-Identifier: Apache-#",
        "you may not use this file except in compliance with the License",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD-#-Clause",
    ],
    "CC": [
        "Licensed under CC BY #",
        "Licensed under CC BY-SA #",
        "Licensed under CC BY-NC #",
        "This work is licensed under a Creative Commons Attribution # International License",
    ],
    "EPL": [
        "made available under the terms of the Eclipse Public License #",
        "Licensed under the Eclipse Public License, version #",
        "SPDX-License-Identifier: EPL-#",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version #",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-#",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "Released under the ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License, version #",
        "SPDX-License-Identifier: LGPL-#",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. #",
        "SPDX-License-Identifier: MPL-#",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
        "Released under the Unlicense",
        "SPDX-License-Identifier: Unlicense",
    ],
}
FAMILIES = tuple(NOTICES)
#: What licences are called.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "AGPL", "AGPLv#", "GNU AGPL"],
    "Apache": ["Apache License", "Apache License #", "Apache # License", "Apache Software License"],
    "BSD": ["BSD License", "#-Clause BSD License", "BSD #-Clause License", "BSD-style license"],
    "CC": ["Creative Commons Attribution License", "Creative Commons Attribution-ShareAlike", "CC BY", "CC BY-SA"],
    "EPL": ["Eclipse Public License", "EPL"],
    "GPL": ["GNU General Public License", "GPL", "GPLv#", "GNU GPL"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "LGPL", "LGPLv#", "GNU LGPL"],
    "MIT": ["MIT License", "MIT-style license", "The MIT License (MIT)"],
    "MPL": ["Mozilla Public License", "MPL"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}
#: What makes a name a notice; ^ and $ are the ends of a paragraph.
NOTICE_OF = [
    "^ {} $",
    "^ {} Version #",
    "^ {} Copyright",
    "License: {}",
    "licensed under the {}",
    "licensed under {}",
    "This project is licensed under the {} see the license file for details",
    "released under the {} version #",
    "available under the {}",
    "distributed under the {} v#",
    "under the terms of the {}",
    "source code is governed by a {} that can be found in the license file",
    "subject to the terms of the {}",
]
#: Names that are only mentioned.
MENTION_OF = [
    "See the {} for more details",
    "a copy of the {} along with this program",
    "She read the {} and wrote about it",
    "it differs from the {} in one section",
    "people talk about the {} at the meeting",
]
#: What a notice of any other licence is called in results.
UNKNOWN = "unknown"
#: How notices of other licences are worded; * is a name of one to three words, & an abbreviation.
UNNAMED = [
    "Licensed under the * License",
    "Licensed under the &",
    "This software is licensed under & #",
    "Released under the * License",
    "Released under the & License",
    "Released under the * Public License, version #",
    "Distributed under the * Software License, version #",
    "This software is distributed under the terms of the * License",
    "This program is made available under the * License",
    "This file is licensed under the * License, version #",
    "This work is licensed under the * License",
    "Use of this source code is governed by the * License",
    "This project is covered by the * License #",
    "SPDX-License-Identifier: *",
    "SPDX-License-Identifier: *-#",
]
#: Sentences that share words with notices but are none: permits, mentions, and what follows a notice.
OTHERS = [
    "The shop was opened under the street trading license of the town",
    "Released under the license of the town council",
    "Fishing is allowed under the * license of the state",
    "He lost the license of the city to sell * in the street",
    "The * license was renewed by the ministry",
    "She applied for a * license and paid the fee",
    "The council issued a * license to the owner of the *",
    "They were granted a new * license last year",
    "The * had no license to *",
    "Without a * license nobody may * in this town",
    "The license of the * was revoked after the accident",
    "The * kept its * license in spite of the complaints",
    "Bars are licensed under the * act of the state",
    "The * was released under a new name",
    "You may obtain a copy of the License at",
    "software distributed under the License is distributed on an as is basis without warranties",
    "See the License for the specific language governing permissions and limitations under the License",
    "You should have received a copy of the license along with this program",
    "The above copyright notice and this permission notice shall be included in all copies",
    "If a copy of the license was not distributed with this file, you can obtain one at",
    "A driving license is required for the general public to use this road",
    "The work was released under pressure and the source of the form is not known",
    "All rights reserved by the owner of this work",
    "The version of the file that you may use is free of charge",
    "Licensed premises are permitted to serve the public under the terms of the act",
    "Permission to use the software was not granted to any person",
    "He went to MIT to work on a version of the apache helicopter",
]
#: Share of a notice's word pairs that a passage must hold.
CONFIRMED = 0.7
#: Words of a passage, and from one to the next: a notice of up to 17 words lies whole in one of them.
SPAN, STEP = 24, 8
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")


#: Between paragraphs: a line without words, such as an empty comment.
_BREAK = re.compile(r"\n[^\w\n]*\n")


def _words(text: str) -> list[str]:
    """Words with numbers alike, in lower case but for abbreviations; comment signs and line ends part words like blanks."""
    return ["#" if w[0].isdigit() else w if w.isupper() and len(w) > 2 else w.lower() for w in _WORD.findall(text)]


def _terms(words: list[str]) -> set[str]:
    """Words and pairs of neighbours."""
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def _notice(text: str) -> list[str]:
    """Words of a notice or sentence; those that stand for others become ``*`` or ``&``."""
    return [{"qq": "*", "zz": "&", "aa": "^", "yy": "$"}.get(w, w) for w in map(str.lower, _words(text.translate(_SIGNS)))]


_SIGNS = str.maketrans({"#": "0", "*": " qq ", "&": " zz ", "^": " aa ", "$": " yy "})
_PAIRS = {f: [{t for t in _terms(_notice(n)) if " " in t} for n in notices] for f, notices in NOTICES.items()}
#: Pairs of a name, or the name itself if it is one word: all must be there.
_CALLED = {f: [{t for t in _terms(w) if " " in t or len(w) == 1} for w in map(_notice, names)] for f, names in NAMES.items()}
#: Pairs that alone tell apart licences worded alike: a notice that has one is only confirmed by it.
_TELLING = {"gnu general", "affero general", "lesser general"}
#: A passage with no word that begins so can't hold most of any notice.
CUES = ("licens", "licenc", "permission", "redistribution", "mozilla", "gnu", "gpl", "agpl", "lgpl", "unlicense", "unencumbered")
_CUE = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(CUES)})", re.I)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class LicenseModel:
    """Logistic regressions over the notices' own terms, one for each family and one for other licences."""

    def __init__(self, rounds: int = 100):
        self.rng = random.Random(2)
        none = len(FAMILIES) + 1
        notices = [(_notice(n), k) for k, f in enumerate(FAMILIES) for n in NOTICES[f]]
        named = [(_notice(c.format(n)), k) for k, f in enumerate(FAMILIES) for n in NAMES[f] for c in NOTICE_OF]
        mentions = [(_notice(c.format(n)), none) for f in FAMILIES for n in NAMES[f] for c in MENTION_OF]
        unnamed, others = [(_notice(t), none - 1) for t in UNNAMED], [(_notice(t), none) for t in OTHERS]
        parts = [(notices, 30), (named, 3), (mentions, 3), (unnamed, 60), (others, 30)]
        self.known = {w for part, _ in parts for c, _ in part for w in c} - {"*", "&"}
        terms = {t for part, _ in parts for c, _ in part for t in _terms(c)}
        self.vocabulary = {t: i for i, t in enumerate(sorted(terms))}
        # To calibrate by, every fourth wording of what has no family is kept from a first training.
        seen = parts[:2] + [([c for i, c in enumerate(part) if i % 4], n) for part, n in parts[2:]]
        held_out = parts[:2] + [(part[::4], n) for part, n in parts[2:]]
        first = self._train(*self._passages(seen), rounds)
        x, y = self._passages(held_out)
        self.weights = self._train(*self._passages(parts), rounds)
        self.scale, self.offset = self._calibrate(x @ first, y)

    def _plain(self, words: list[str]) -> list[str]:
        """Words that no notice or sentence of the training has are all alike, as names are; so are abbreviations."""
        return [w.lower() if w.lower() in self.known else "&" if w.isupper() or w == "&" else "*" for w in words]

    def _passages(self, parts: list[tuple[list[tuple[list[str], int]], int]]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and kinds of made-up passages; some hold two notices, or a notice and another sentence."""
        cases = [c for part, copies in parts for c in part * copies]
        rng, x, y = self.rng, [], np.zeros((len(cases), len(FAMILIES) + 2))
        for row, case in enumerate(cases):
            words: list[str] = []
            for text, kind in [case, *rng.sample(cases, rng.random() < 0.2)]:
                words += ["*"] * (rng.randint(0, 8) if text[0] != "^" else 0)
                for word in text:
                    if word == "*":
                        words += ["*"] * rng.randint(1, 3)
                    elif rng.random() > 0.03:
                        words.append(word)
                words += ["*"] * (rng.randint(0, 6) if text[-1] != "$" else 0)
                y[row, kind] = 1
            x.append(self._vector(words))
        return np.stack(x), y[:, :-1]

    @staticmethod
    def _train(x: np.ndarray, y: np.ndarray, rounds: int) -> np.ndarray:
        """Gradient descent with momentum."""
        x, y = x.astype(np.float32), y.astype(np.float32)
        weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
        step = np.zeros_like(weights)
        for _ in range(rounds):
            step = 0.9 * step + x.T @ (y - _logistic(x @ weights)) / len(x) - 1e-4 * weights
            weights += step
        return weights

    @staticmethod
    def _calibrate(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Platt scaling: scale and offset of each score that make it a probability on held-out passages."""
        n = y.sum(axis=0)
        goal = np.where(y > 0, (n + 1) / (n + 2), 1 / (len(y) - n + 2))
        scale, offset = np.ones(y.shape[1]), np.zeros(y.shape[1])
        for _ in range(1000):
            error = goal - _logistic(z * scale + offset)
            scale += 0.1 * (error * z).mean(axis=0)
            offset += 0.1 * error.mean(axis=0)
        return scale, offset

    def _vector(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(self.vocabulary) + 1)
        out[[self.vocabulary[t] for t in _terms(self._plain(words)) if t in self.vocabulary]] = 1
        out[-1] = 1
        return out

    def classify(self, words: list[str]) -> dict[str, float]:
        """Families of a passage, or unknown, with probabilities: those likelier than not; a notice confirms a family."""
        held = _terms([w.lower() for w in words])
        chances = _logistic(self._vector(words) @ self.weights * self.scale + self.offset)
        likely = {f: float(p) for f, p in zip((*FAMILIES, UNKNOWN), chances) if p >= 0.5}
        return {
            f: p for f, p in likely.items()
            if f == UNKNOWN
            or any(n <= held for n in _CALLED[f])
            or any(len(n & held) >= CONFIRMED * len(n) and n & _TELLING <= held for n in _PAIRS[f])
        }

    def notices(self, text: str) -> list[tuple[str, float]]:
        """Family and probability of every notice; passages that overlap tell of one notice of a family."""
        out = []
        for paragraph in _BREAK.split(text) if _CUE.search(text) else []:
            if not _CUE.search(paragraph):
                continue
            words, last = ["^", *_words(paragraph), "$"], {}
            cues = [i for i, w in enumerate(words) if w.lower().startswith(CUES)]
            starts = sorted({k * STEP for i in cues for k in range(max(0, i - SPAN + STEP) // STEP, i // STEP + 1)})
            found = {at: self.classify(words[at : at + SPAN]) for at in starts}
            named = {at for at, families in found.items() if families.keys() - {UNKNOWN}}
            for at, families in found.items():
                # Part of a known notice can look like one of another licence.
                if any(near in named for near in range(at - SPAN + STEP, at + SPAN, STEP)):
                    families.pop(UNKNOWN, None)
                for family, chance in families.items():
                    if family in last and at - last[family][0] < SPAN:
                        k = last[family][1]
                        out[k] = family, max(chance, out[k][1])
                    else:
                        k = len(out)
                        out.append((family, chance))
                    last[family] = at, k
        return out


@functools.lru_cache(maxsize=1)
def license_model() -> LicenseModel:
    """Trained once for each worker process."""
    return LicenseModel()


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence families each document names, in how many notices, and how sure the surest is.

    Notices of no known family count as ``unknown``.  ``families`` is sorted and joined by
    commas, and empty for a document without notices, also for null and empty
    texts.  Repeated rows give repeated results; other columns are not read.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = license_model()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = model.notices(text or "")
                rows.append((",".join(sorted({f for f, _ in found})), len(found), max((p for _, p in found), default=0.0)))
            out = pd.DataFrame(rows, columns=["families", "n_notices", "confidence"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    narrow = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return narrow.mapInPandas(find, "doc_id long, families string, n_notices long, confidence double")
