"""Texts, insults and personal data here are made up for the tests."""

import random
import re

from ledgerline.llm.licenses import find_licenses, license_model
from ledgerline.llm.personal_data import all_spans, find_personal_data, luhn, strict_spans, trained_field
from ledgerline.llm.toxicity import Landmarks, score_toxicity
from license_samples import NO_NOTICES, NOTICES


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices(["ti", "on", "re", "the", "an", "er"], k=rng.randint(1, 4)))
    insults, docs, labels = ["idiot", "moron", "scumbag"], [], []
    for i in range(600):
        words = [word() + rng.choice(["", "", "", "."]) for _ in range(60)]
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(insults if i < 400 else ["i.d.i.o.t", "m0ron", "scummbag", "idiot"])
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 4 == 0)))
    docs += [(1000, None, "x"), (1001, "", "x"), (None, "a b c", "x"), (1001, "", "x")]
    d = spark.createDataFrame(docs, "doc_id long, text string, score string")
    known = spark.createDataFrame(labels[:400] + [(1, 1), (None, 1), (2, None)], "doc_id long, toxic int")
    got = score_toxicity(d, known).collect()
    assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 190
    assert {r.predicted for r in got if r.doc_id is None or r.doc_id >= 1000} == {0}
    assert {r.predicted for r in score_toxicity(d, known.limit(0)).collect()} == {0}
    assert score_toxicity(d.limit(0), known).count() == 0


def test_repetition_does_not_make_a_word_an_insult():
    moron = Landmarks.of(["moron"])
    whole, slipped, part, repeated = moron.likeness(["moron", "morxon", "oron", "oronoronoron"])[:, 0]
    assert whole > 0.99 and slipped > part and repeated < 1.5 * part


def plain_patterns(text):
    """The four patterns as they are defined, without care for speed."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]


def test_strict_spans_follow_the_patterns():
    rng = random.Random(2)
    parts = ["a", "@", ".", "b.c", "1", "25", "300", " ", "-", "+", "(", ")", "é", "4111 1111 1111 1111", "1.2.3.4", "+49 30 1234567", "²"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert strict_spans(text) == plain_patterns(text), repr(text)


def test_field_adds_other_spellings(spark):
    weights = trained_field()
    for text, item in {
        "call (415) 555-0132 now": "(415) 555-0132",
        "tel 020 7946 0958.": "020 7946 0958",
        "bob (at) site.org wrote": "bob (at) site.org",
        "MAIL JOHN (AT) SITE.ORG NOW": "JOHN (AT) SITE.ORG",
        "card 4111.1111.1111.1111 ok": "4111.1111.1111.1111",
    }.items():
        assert not strict_spans(text)
        assert [text[a:b] for _, a, b in all_spans(text, weights)[1]] == [item]
    for text in ("on 2021-03-04 at 12", "in 1990-1995", "order 20210304", "3.14159265 and 2.718"):
        assert all_spans(text, weights)[1] == []
    d = spark.createDataFrame([(1, None), (2, ""), (3, "x é a@b.c 1.2.3.4"), (3, "")], "doc_id long, text string")
    assert sorted(r.spans for r in find_personal_data(d).collect()) == ["", "", "", "email:4:9,ip:10:17"]
    assert find_personal_data(d.limit(0)).count() == 0


def test_license_notices(spark):
    docs = {
        1: ("words\nReleased under the MIT License.", "MIT"),
        2: ("Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.", "Apache,CC"),
        3: ("This work is licensed under the GNU General Public License, version 3.", "GPL"),
        4: ("A driving license is needed by the general public", ""),
        5: (None, ""),
        6: ("", ""),
        7: ("Released under the Oak Street License of the town", ""),
    }
    d = spark.createDataFrame([(i, t) for i, (t, _) in docs.items()], "doc_id long, text string")
    assert {r.doc_id: r.families for r in find_licenses(d).collect()} == {i: f for i, (_, f) in docs.items()}


def test_wrapped_license_notices():
    gpl = "modify it under the terms of the GNU General Public License\nas published by the Free Software Foundation"
    mit = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated"
    families = lambda text: [f for f, _ in license_model().notices(text)]
    assert families(gpl) == ["GPL"] and families(mit) == ["MIT"]
    assert families("# " + gpl.replace("\n", "\n# ") + "\n#\n# " + mit.replace("\n", "\n# ")) == ["GPL", "MIT"]
    assert families("/*\n * " + mit.replace(" ", "\n * ") + "\n */") == ["MIT"]
    assert families("SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0") == ["Apache", "MIT"]


def test_notices_of_other_licenses():
    families = lambda text: [f for f, _ in license_model().notices(text)]
    for text, family in {
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "ISC",
        "are made available under the terms of the Eclipse Public License 2.0": "EPL",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "LGPL",
        "This library is released under the Quillfeather License, version 2.": "unknown",
        "The code is distributed under the terms of the Brambleworks Public License.": "unknown",
    }.items():
        assert families(text) == [family], text
    for text in ("Her driving license was renewed in May", "You may obtain a copy of the License at the address below"):
        assert families(text) == []


def test_notices_as_they_stand_in_files():
    families = lambda text: sorted({f for f, _ in license_model().notices(text)})
    assert len(NOTICES) > 50
    assert {text: families(text) for text, _ in NOTICES} == {text: [family] for text, family in NOTICES}
    assert [text for text in NO_NOTICES if families(text)] == []
