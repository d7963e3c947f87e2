"""Finding many phrases in texts at once, word by word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import TypeVar

import ahocorasick

T = TypeVar("T")
#: Second characters; there is a first one for as many words each.
ALPHABET = 256


class _Codes(dict):
    """Writes each new word as two characters, the next ones of two alphabets."""

    def __missing__(self, word: bytes) -> str:
        code = self[word] = chr(0x10000 + len(self) // ALPHABET) + chr(0x20000 + len(self) % ALPHABET)
        return code


class WordAutomaton:
    """An Aho-Corasick automaton over words.

    It goes through the branches of a state one by one, and as many phrases begin
    with different words, single words would give the first state very many.  So
    each word is written as two characters from alphabets of their own.
    """

    def __init__(self, phrases: Iterable[tuple[list[bytes], T]], both: Callable[[T, T], T]):
        """Phrases with what is known of each; ``both`` puts together what is known of equal ones."""
        self.codes, self.found = _Codes(), ahocorasick.Automaton()
        for words, known in phrases:
            key = "".join(map(self.codes.__getitem__, words))
            before = self.found.get(key, None)
            self.found.add_word(key, (len(words), both(before[1], known) if before else known))
        if len(self.found):
            self.found.make_automaton()

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, T]]:
        """First word, word after the last, and what is known, of each phrase that stands in ``words``."""
        if len(self.found):
            for end, (size, known) in self.found.iter("".join(map(self.codes.get, words, repeat("--")))):
                yield end // 2 + 1 - size, end // 2 + 1, known
