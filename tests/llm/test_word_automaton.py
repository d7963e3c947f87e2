import random

from ledgerline.llm.word_automaton import ALPHABET, WordAutomaton


def test_finds_phrases_among_very_many_words():
    rng = random.Random(4)
    words = [b"w%d" % i for i in range(100_000)]
    phrases = [(words[i : i + 1 + i % 4], {i}) for i in range(0, 99_990, 3)]
    found = WordAutomaton([*phrases, (words[:1], {-1})], set.union)
    for _ in range(50):
        i = rng.randrange(0, 99_990, 3)
        text = [b"other", *words[i : i + 1 + i % 4], b"and", words[i + 1]]
        assert (1, 2 + i % 4, {i} if i else {0, -1}) in list(found.search(text))
    assert list(found.search([b"none", b"of", b"them"])) == []
    # No state has more branches than there are second characters, or than thousands of words need first ones.
    assert len({c[0] for c in found.codes.values()}) <= len(words) // ALPHABET + 1


def test_without_phrases():
    assert list(WordAutomaton([], max).search([b"a"])) == []
