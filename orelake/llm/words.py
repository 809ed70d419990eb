"""Streaming word splitting. A full word list would use ten times as much memory as the text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

_BLOCK_BYTES = 256 * 1024
_WORD_SEPARATOR = re.compile(rb"\s|\Z")


class Words:
    """Lazily splits a text on ASCII whitespace, one block at a time.

    After iteration completes, `count` holds the total number of words.
    """

    def __init__(self, text: bytes, block_bytes: int = _BLOCK_BYTES):
        self.count = 0
        self._text, self._block_bytes = text, block_bytes

    def __iter__(self) -> Iterator[bytes]:
        return chain.from_iterable(self._blocks())

    def _blocks(self) -> Iterator[list[bytes]]:
        self.count = start = 0
        while start < len(self._text):
            stop = _WORD_SEPARATOR.search(self._text, start + self._block_bytes).start()
            words = self._text[start:stop].split()
            self.count += len(words)
            start = stop
            yield words
