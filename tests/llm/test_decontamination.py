import hashlib
import random
import re

from ledgerline.llm import decontamination
from ledgerline.llm.decontamination import find_benchmark_text


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        own = words_of(body)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            part = own[at : at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(item)
    ids = ",".join(sorted(map(str, found)))
    return len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


def test_equals_search_by_hand(spark, monkeypatch):
    rng = random.Random(3)
    say = lambda n: "".join(rng.choice(["A", "b", "É", "é", "7", "x"]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, say(rng.randint(1, 9))) for i in range(12)] + [(20, None), (21, ""), (3, "b b"), (22, "?!")]
    docs = [(i, say(rng.randint(0, 60))) for i in range(200)] + [(900, None), (901, ""), (5, "a É b"), (5, "a É b")]
    d = spark.createDataFrame([(*x, "clash") for x in docs], "doc_id long, text string, n_hit string")
    b = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((i, *brute(t, items, 4)) for i, t in docs)
    for chars in (10**6, 15):  # one automaton, then several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        got = find_benchmark_text(d, b, 4).collect()
        assert sorted(tuple(r)[:6] for r in got) == expected
    texts = dict(docs)
    for r in (r for r in got if r.doc_id != 5):  # 5 has several texts
        assert sum(len(words_of(texts[r.doc_id][h.start : h.end])) for h in r.hits) == r.n_hit
    assert {r.n_hit for r in find_benchmark_text(d, b.limit(0), 4).collect()} == {0}
    assert find_benchmark_text(d.limit(0), b, 4).count() == 0
