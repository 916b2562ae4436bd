"""Cheap counts over one whole text, shared by the rule cascade and the
quality model.

Texts are handled as UTF-8 bytes: a word is a run of bytes other than ASCII
white space, which is what ``bytes.split`` yields, and one histogram of byte
values answers every question about single characters.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

SYMBOLS = b"#*$%&|<>"
_SPACE = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
_SYMBOL = np.frombuffer(SYMBOLS, np.uint8)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class TextProfile:
    """Counts over one text, each computed when first asked for."""

    def __init__(self, data: bytes | None):
        self.data = data or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def bytes_by_value(self) -> np.ndarray:
        return np.bincount(np.frombuffer(self.data, np.uint8), minlength=256)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words: all bytes but white space and the
        continuation bytes of multi-byte characters."""
        n = self.bytes_by_value
        return int(n.sum() - n[_SPACE].sum() - n[0x80:0xC0].sum())

    @cached_property
    def n_symbols(self) -> int:
        return int(self.bytes_by_value[_SYMBOL].sum())

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [x for x in self.data.split(b"\n") if x and not x.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64)

    def repeated_words(self, width: int = 5) -> int:
        """Words inside windows of ``width`` words that occur twice or more."""
        h = self.word_hashes
        n = len(h) - width + 1
        if n < 2:
            return 0
        window = np.zeros(n, np.uint64)
        for i in range(width):
            window = (window ^ h[i : i + n]) * _MIX
            window ^= window >> np.uint64(29)
        _, inverse, counts = np.unique(window, return_inverse=True, return_counts=True)
        if len(counts) == n:
            return 0
        starts = np.flatnonzero(counts[inverse] > 1)
        edge = np.zeros(len(h) + 1, np.int64)
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + width, -1)
        return int((np.cumsum(edge) > 0).sum())
