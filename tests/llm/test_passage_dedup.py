import hashlib
import random
import tempfile
from collections import Counter

import numpy as np

from ledgerline.llm import passage_dedup
from ledgerline.llm.passage_dedup import phrases, remove_repeated_passages
from ledgerline.llm.queries import repeated_passages_removed


def brute(docs, length):
    data = [(t or "").encode() for _, t in docs]
    count = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for (doc, _), b in zip(docs, data):
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if count[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        rest = bytes(x for x, g in zip(b, gone) if not g)
        out.append((doc, len(b), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), rest))
    return out


def test_equals_counting_every_string(spark):
    rng = random.Random(4)
    say = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = [say(n) for n in (150, 199, 200, 201, 230, 400, 900)]
    docs = [(1, None), (2, ""), (3, "x" * 500), (4, "ab" * 300), (5, "y" * 200), (6, say(3000)), (7, "z" * 199)]
    for i in range(60):
        parts = [say(rng.randint(0, 200)) for _ in range(rng.randint(1, 4))] + rng.choices(shared, k=rng.randint(0, 3))
        cut = rng.choice(shared)[rng.randint(0, 80) :]
        rng.shuffle(parts)
        docs.append((10 + i, "".join([*parts, cut, say(5)])))
    docs += [docs[20], docs[20], (None, docs[21][1]), (99, docs[22][1] + "!")]
    d = spark.createDataFrame([(*x, 5) for x in docs], "doc_id long, text string, doc int")
    key = lambda r: (r[0] is None, r)
    expected = sorted(brute(docs, 200), key=key)
    got = remove_repeated_passages(d).collect()
    assert sorted(((*r[:4], bytes(r.kept)) for r in got), key=key) == expected
    assert remove_repeated_passages(d.limit(0)).count() == 0

    folder = tempfile.mkdtemp(prefix="ledgerline-test-")
    d.write.parquet(f"{folder}/documents.parquet")
    digests = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in expected]
    assert sorted(map(tuple, repeated_passages_removed(spark, folder).collect()), key=key) == sorted(digests, key=key)


def test_long_texts_take_several_turns(monkeypatch):
    text = random.Random(6).randbytes(5000)
    at_once = phrases(text, 200, 1)
    some = np.array([[10, 700], [650, 900], [4000, 4800]])
    monkeypatch.setattr(passage_dedup, "PIECE", 300)
    assert (phrases(text, 200, 1)[:, :1] == at_once[:, :1]).all()
    starts = lambda found: [i for _, _, lo, hi in found.tolist() for i in range(lo, hi + 1)]
    for reach in (128, 8, 1):
        assert starts(phrases(text, 200, reach)) == list(range(4801))
        assert starts(phrases(text, 200, reach, some)) == [*range(10, 901), *range(4000, 4801)]
