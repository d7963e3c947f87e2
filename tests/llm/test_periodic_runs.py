import random

import pytest

from ledgerline.llm.periodic_runs import find_periodic_runs, periodic_runs


def brute(words, min_length=24):
    """Every period compared at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + period - start >= max(min_length, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((a, n, p) for (a, n), p in found.items())


def made_up_texts():
    rng = random.Random(12)
    texts = [[], [b"x"], [b"x"] * 23, [b"x"] * 24, [b"a", b"b"] * 40, [b"a", b"b", b"a"] * 7]
    for i in range(600):
        vocabulary = [b"w%d" % w for w in range(rng.choice([1, 2, 3, 50]))]
        words = []
        for _ in range(rng.randint(1, 4)):
            part = rng.choices(vocabulary, k=rng.randint(1, 60))
            repeats = rng.choice([1, 1, 2, 3, 3, 4, 9])
            words += part * repeats + part[: rng.randint(0, len(part))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = b"slip"
        texts.append(words)
    # Runs of exactly three periods, of every length of period.
    for period in range(1, 90):
        part = [b"%d" % rng.randrange(10**6) for _ in range(period)]
        texts.append([b"before"] * (period % 3) + part * 3 + [b"after"])
    return texts


def test_equals_comparing_every_period():
    texts = made_up_texts()
    expected = [brute(t) for t in texts]
    assert sum(map(len, expected)) > 500
    assert periodic_runs(texts) == expected
    assert [periodic_runs([t])[0] for t in texts[:200]] == expected[:200]
    assert periodic_runs([]) == []


def test_rows_of_a_table(spark):
    long = " ".join(random.Random(1).choices("abcdefgh", k=4000))
    rows = [
        (1, None),
        (2, ""),
        (3, "say \t it\r\nagain " * 10 + "now"),
        (3, "say it again " * 10 + "now"),
        (None, "no repeats here"),
        (5, f"{long} " * 5),
    ]
    d = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(d).collect()]
    again = (3, [(0, 30, 3)], "say it again now")
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(got, key=key) == [
        (1, [], ""),
        (2, [], ""),
        again,
        again,
        (5, [(0, 20_000, 4000)], long),
        (None, [], "no repeats here"),
    ]
    assert find_periodic_runs(d.limit(0)).count() == 0
    with pytest.raises(ValueError, match="16 words"):
        find_periodic_runs(d, min_length=3)
