"""Exact token ids at the speed of a dictionary.

Byte-level tokenizers split a text before they merge, and never merge across a
space. A text in which a visible character follows every space can therefore
be encoded word by word, each word with the space before it, and words repeat.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

#: A space that does not open a word: the tokenizer then joins or divides white space.
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")

#: Blanks in a row that are too many for the faster encoder, which tries every end of a run.
_LONG_BLANK = re.compile(r"(?<!\s)\s{10000}")

#: A line break between two visible characters, which is a token of its own.
_LONE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")

#: How byte-level tokenizers split a text before they merge.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words that one Python worker remembers before it starts anew.
CACHED_WORDS = 500_000

#: Characters of the longest word remembered: longer ones seldom return.
CACHED_LENGTH = 100


def tokenizer_path(name: str) -> str:
    """File ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, small enough to travel with a task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Words(dict):
    """Word -> little-endian 32-bit ids of the word with ``before`` in front.

    A line break and a final stop or comma are tokens apart, so words that
    differ only in these are put together from their parts. ``inner`` has the
    words that follow a line break.
    """

    def __init__(self, encode: Callable[[str], list[int]], before: str, inner: _Words | None = None):
        super().__init__()
        self.encode, self.before, self.inner = encode, before, self if inner is None else inner
        self.marks = {mark: packed(encode(mark)) for mark in "\n.,"}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        line, *more = _LONE_BREAK.split(word)
        if more:
            return self.marks["\n"].join([self[line], *map(self.inner.__getitem__, more)])
        if word[-1:] in self.marks and word[:-1].isalpha():
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = packed(self.encode(self.before + word))
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Whether the tokenizer is byte-level without a normaliser, so that words stand alone."""
    spec = json.loads(tokenizer_json)
    before = spec.get("pre_tokenizer") or {}
    spaced = any(" " in t["content"] or t.get("lstrip") or t.get("rstrip") for t in spec.get("added_tokens", []))
    return (spec.get("normalizer") is None and before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space") and before.get("use_regex", True) and not spaced)


def byte_alphabet() -> dict[str, int]:
    """Letter of a byte-level vocabulary -> byte: printable Latin-1 stands for itself, the rest follows from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def word_encoder(tokenizer_json: str) -> Callable[[str], list[int]] | None:
    """A faster encoder of single words with the same merges, or None if the ids don't follow the order of the merges."""
    model = json.loads(tokenizer_json)["model"]
    joined = [model["vocab"][m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in model.get("merges", [])]
    if model.get("type") != "BPE" or joined != sorted(joined) or model.get("ignore_merges") or model.get("dropout"):
        return None
    letters, merged = byte_alphabet(), set(joined)
    ranks = {bytes(map(letters.__getitem__, piece)): id_ for piece, id_ in model["vocab"].items()
             if piece in letters or id_ in merged}
    if sum(len(piece) == 1 for piece in ranks) < 256:
        return None
    return tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class TextEncoder:
    """Encodes whole texts; equal to the library's own ``encode`` without added specials."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = splits_at_spaces(tokenizer_json)
        self.special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
        self.encode_word = self.by_word and word_encoder(tokenizer_json) or self.encode_ids
        self.first = _Words(self.encode_word, "")
        self.rest = _Words(self.encode_word, " ", self.first)

    def encode_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def words(self, text: str) -> list[str] | None:
        """The words to look up, or None for a text to encode as a whole."""
        if (not self.by_word or _LOOSE_SPACE.search(text) or _LONG_BLANK.search(text)
                or any(s in text for s in self.special)):
            return None
        return text.split(" ")

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        words = self.words(text)
        if words is None:
            return packed(self.encode_ids(text))
        head = self.first[words[0]] if words[0] else b""
        return head + b"".join(map(self.rest.__getitem__, words[1:]))


_ENCODERS: dict[int, TextEncoder] = {}


def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The worker's encoder for a tokenizer, kept between tasks with its word cache."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]
