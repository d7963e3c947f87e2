import hashlib
import random
import re
import tempfile

import pytest

from ledgerline.llm import repeated_phrases
from ledgerline.llm.queries import recurring_passages_removed
from ledgerline.llm.repeated_phrases import remove_recurring_passages

LATEST = 2**63


def brute(docs, length):
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    first = {}
    for doc, words in split:
        for i in range(len(words) - length + 1):
            key = tuple(words[i : i + length])
            first[key] = min(first.get(key, LATEST), LATEST if doc is None else doc)
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i : i + length])] < (LATEST if doc is None else doc):
                gone.update(range(i, i + length))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_documents():
    rng = random.Random(11)
    vocabulary = [f"w{i}é" for i in range(40)] + ["a", "A", "ß", " ", " x", "-", "--"]
    say = lambda n: rng.choices(vocabulary, k=n)
    shared = [say(n) for n in (49, 50, 51, 60, 90, 150, 400)]
    docs = [(1, None), (2, ""), (3, " \t\r\n"), (4, "x " * 300), (5, "x\t" * 120), (6, "a b " * 100), (7, "b a " * 60)]
    for i in range(80):
        parts = [say(rng.randint(0, 60)) for _ in range(rng.randint(1, 4))] + rng.choices(shared, k=rng.randint(0, 3))
        parts.append(list(rng.choice(shared))[rng.randint(0, 40) :])
        if i % 4 == 0:
            near = list(shared[-1])
            for _ in range(rng.randint(1, 4)):
                near[rng.randrange(len(near))] = "changed"
            parts.append(near)
        rng.shuffle(parts)
        docs.append((1000 - i, rng.choice([" ", "\n", "\r\n", "\x0b "]).join(w for p in parts for w in p)))
    docs += [docs[20], docs[20], (None, docs[21][1]), (None, docs[21][1]), (docs[22][0], docs[23][1]), (-5, docs[24][1])]
    rng.shuffle(docs)
    return docs


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize(("piece", "block"), [(200_000, 30_000), (70, 40)])
def test_equals_looking_up_every_passage(spark, monkeypatch, piece, block):
    monkeypatch.setattr(repeated_phrases, "PIECE", piece)
    monkeypatch.setattr(repeated_phrases, "BLOCK_SEGMENTS", block)
    docs = made_up_documents()
    d = spark.createDataFrame([(*x, 5, "p") for x in docs], "doc_id long, text string, doc int, phrase string")
    expected = in_order(brute(docs, 50))
    assert sum(r[2] for r in expected) > 5000
    assert in_order(remove_recurring_passages(d).collect()) == expected

    folder = tempfile.mkdtemp(prefix="ledgerline-test-")
    d.write.parquet(f"{folder}/documents.parquet")
    digests = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in expected]
    assert in_order(recurring_passages_removed(spark, folder).collect()) == in_order(digests)


def test_empty_table_and_short_passages(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert remove_recurring_passages(d.limit(0)).count() == 0
    with pytest.raises(ValueError, match="34 words"):
        remove_recurring_passages(d, length=10)


def test_many_copies_of_a_long_text(spark):
    text = " ".join(random.Random(3).choices(["red", "green", "blue", "grey"], k=30_000))
    d = spark.range(40).selectExpr("id as doc_id", f"'{text}' as text")
    got = {r.doc_id: (r.n_removed, len(r.kept)) for r in remove_recurring_passages(d).collect()}
    assert got == {i: (30_000, 0) if i else (0, len(text)) for i in range(40)}
