"""Byte-level byte-pair vocabularies: where texts may be cut, and results kept per distinct chunk.

The vocabulary file is the JSON of the ``tokenizers`` library.  Its path must be readable on every node.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from copy import copy
from functools import cache
from typing import Any

import regex

# The published split pattern of byte-level vocabularies: contractions, words, numbers, symbols, white space.
TOKEN_PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPACE_RUN = regex.compile(r"\s\s")
# Distinct tokens and chunks remembered per process; beyond it the memory starts afresh.
REMEMBERED_TOKENS, REMEMBERED_CHUNKS = 1 << 20, 1 << 19


class Remembered(dict):
    """``compute(prefix + text)`` per text, remembered while at most ``limit`` texts are held."""

    def __init__(self, compute: Callable[[str], Any], limit: int, prefix: str = ""):
        super().__init__()
        self.compute, self.limit, self.prefix = compute, limit, prefix

    def __missing__(self, text: str) -> Any:
        if len(self) >= self.limit:
            self.clear()
        value = self[text] = self.compute(self.prefix + text)
        return value


class ChunkedText:
    """Maps a text to the values of its chunks, cut only where no token can cross.

    A blank between two other characters starts a token of its own or joins the word behind it, so
    a text without runs of white space may be cut before every blank.  Texts with such runs are cut
    by the split pattern itself.  Strings of special tokens stand alone, as the library treats them.
    ``compute`` gives the value of one token and ``total`` that of several in a row.
    """

    def __init__(self, vocabulary: dict, compute: Callable[[str], Any], total: Callable[[Iterable[Any]], Any],
                 special: Callable[[int], Any]):
        self.compute, self.total = compute, total
        self._remember_nothing()
        added = {t["content"]: special(t["id"]) for t in vocabulary.get("added_tokens", [])}
        self.added = added
        self.cut = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def _remember_nothing(self) -> None:
        total, tokens = self.total, Remembered(self.compute, REMEMBERED_TOKENS)
        self.plain = tokens
        self.after_blank = Remembered(lambda chunk: total(map(tokens.__getitem__, TOKEN_PATTERN.findall(chunk))),
                                      REMEMBERED_CHUNKS, " ")

    def afresh(self) -> ChunkedText:
        """The same map with a memory of its own, which goes with it: workers outlive the tasks that need it."""
        other = copy(self)
        other._remember_nothing()
        return other

    def values(self, text: str) -> Iterable[Any]:
        if self.cut and (found := self.cut.findall(text)):
            out = []
            for part, token in zip(self.cut.split(text), [*found, None]):
                out.extend(self._ordinary(part))
                if token is not None:
                    out.append(self.added[token])
            return out
        return self._ordinary(text)

    def _ordinary(self, text: str) -> Iterable[Any]:
        if not text:
            return []
        if SPACE_RUN.search(text):
            return map(self.plain.__getitem__, TOKEN_PATTERN.findall(text))
        first, *rest = text.split(" ")
        return [*map(self.plain.__getitem__, TOKEN_PATTERN.findall(first)), *map(self.after_blank.__getitem__, rest)]


@cache
def load_vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@cache
def byte_letters() -> list[str]:
    """The letter that stands for each byte in such a vocabulary: printable Latin-1 as is, the rest from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@cache
def letter_bytes() -> dict[str, int]:
    return {letter: byte for byte, letter in enumerate(byte_letters())}
