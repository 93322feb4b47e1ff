"""The subword vocabulary file, split into words the way its tokenizer does.

A text's tokens never cross white space, so each space-free chunk can be handled
once and remembered: running text repeats most of its chunks.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Chunks without letters outside the Latin blocks have one lower-case form per character
#: and are in composed form, so Python's own string functions give the normalizer's result.
LATIN_CHUNK = regex.compile("[\\x00-\\u012F\\u0132-\\u024F]*")
SPECIAL_MARK = "<|"
MEMORY_CHUNKS = 400_000


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=1)
def _byte_symbols() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and number the others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordSplitter:
    """Cuts a chunk into the words its tokenizer would see, written in byte symbols."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        self._pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self._symbols = _byte_symbols()

    def words(self, chunk: str) -> list[str]:
        if LATIN_CHUNK.fullmatch(chunk):
            found = self._pattern.findall(chunk.lower())
            return [w if w.isascii() and w.isprintable() else self._written(w) for w in found]
        normal = self._tokenizer.normalizer.normalize_str(chunk)
        return [word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _written(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self._symbols)


class Memory(dict):
    """Remembers a function of a string; forgets everything when full, so its size stays bounded."""

    def __init__(self, function: Callable, limit: int = MEMORY_CHUNKS):
        super().__init__()
        self._function = function
        self._limit = limit

    def __missing__(self, key: str):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._function(key)
        return value


@lru_cache(maxsize=1)
def remembered(make: Callable[[str], Callable], path: str, limit: int = MEMORY_CHUNKS) -> Memory:
    """The memory of ``make(path)`` in this Python worker. Workers outlive tasks; a new function replaces the last one's."""
    return Memory(make(path), limit)


def chunks(text: str | None) -> list[str]:
    """Space-free parts of a text; null has none but the empty one."""
    return (text or "").replace("\n", " ").split(" ")
