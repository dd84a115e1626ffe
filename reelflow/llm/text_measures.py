"""Measures of one text, each computed when first asked for."""

from __future__ import annotations

from collections import Counter
from functools import cached_property

import numpy as np

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


class TextMeasures:
    """A text as the sum of its words, symbols, lines and repetitions; None is an empty text."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of characters other than the six ASCII blanks, as UTF-8."""
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(BLANKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_counts(self) -> Counter:
        return Counter(self.words)

    @cached_property
    def top_word_count(self) -> int:
        return max(self.word_counts.values(), default=0)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that stand in a window of eight words found twice or more."""
        if self.n_words <= WINDOW_WORDS:
            return 0
        number = dict(zip(self.words, range(self.n_words)))
        ids = np.fromiter(map(number.__getitem__, self.words), np.uint64, self.n_words)
        ids = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        ids ^= ids >> np.uint64(29)
        n = self.n_words - WINDOW_WORDS + 1
        windows = np.zeros(n, np.uint64)
        for k in range(WINDOW_WORDS):
            windows = windows * np.uint64(0xD6E8FEB86659FD93) + ids[k:k + n]
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            return 0
        starts = np.flatnonzero(np.isin(windows, twice))
        edges = np.zeros(self.n_words + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW_WORDS, -1)
        return int((np.cumsum(edges) > 0).sum())
