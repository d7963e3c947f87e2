import hashlib
import random

import numpy as np

from ledgerline.llm import conversation_trie as module
from ledgerline.llm.conversation_trie import Slots, conversation_trie


def brute(conversations):
    """conversations: turns by id, in order."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                children(node),
                sum(children(n) == 0 for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(out, key=lambda r: r[:2])


def made_up_conversations():
    """Chat turns invented for the test, with beginnings in common."""
    rng = random.Random(13)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no", "où?", "", "10"]))
    found = {i: [say() for _ in range(rng.randint(0, 5))] for i in range(-5, 90)}
    for i in range(90, 140):
        known = found[rng.randrange(90)]
        found[i] = known[: rng.randint(0, 5)] + [say() for _ in range(rng.randint(0, 2))]
    return found | {200: [("user", "again")] * 30, 201: [("user", "again")] * 30}


def rows_of(conversations):
    rows = [(c, None if t == 0 else t, *turn, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rows = [(c, t, r or None, x or None, e) for c, t, r, x, e in rows]
    random.Random(1).shuffle(rows)
    return rows


SCHEMA = "conv_id long, turn long, role string, text string, node string"


def test_equals_comparing_all_beginnings(spark, monkeypatch):
    conversations = made_up_conversations()
    turns = spark.createDataFrame([*rows_of(conversations), (None, 1, "user", "lost", "x")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    expected = brute(conversations)
    for rows in (module.SHARD_ROWS, 20):
        monkeypatch.setattr(module, "SHARD_ROWS", rows)
        assert sorted(map(tuple, conversation_trie(turns, ids).collect()), key=lambda r: r[:2]) == expected
    told = {c: t for c, t in conversations.items() if t}
    assert sorted(map(tuple, conversation_trie(turns).collect()), key=lambda r: r[:2]) == brute(told)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_tell_others_apart():
    keys = np.random.default_rng(2).integers(0, 2**63, (20_000, 2), dtype=np.uint64)
    slots = Slots(keys[:15_000])
    assert sorted(slots.of(keys[:15_000])) == list(range(15_000))
    assert (slots.of(keys[15_000:]) == -1).all()
