"""Exact token ids at word speed: a tokenizer file behind a bounded cache of chunks.

Byte-level BPE never merges across the blank before a word or across a line
break, so a text is a row of such chunks and its ids are those of the chunks.
Most chunks repeat, so each worker asks the tokenizers library only for those
that it has not met lately.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

#: A file name below the folder that TOKENIZER_DIR names.
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_GAP = "\x00"
_STOPS = ".,;:!?*#$&%"
_WIDE_GAP = re.compile(r"\s\s|\x00")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
#: Letters below this one have been letters in every version of Unicode in use.
_LATER_LETTERS = "\u0530"


def _byte_letters() -> str:
    """The character that byte-level BPE writes for each byte: itself if it is visible, else the next free one."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


_BYTE_LETTERS = _byte_letters()


class Memo(dict):
    """A function's results by argument.

    At ``limit`` results the older half of them is forgotten, but for those asked for since.
    """

    def __init__(self, function: Callable, limit: int = 1_000_000):
        super().__init__()
        self._function, self._half, self._older = function, limit // 2, {}

    def __missing__(self, key):
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        if value is None:
            value = self._function(key)
        self[key] = value
        return value


def chunks(text: str) -> list[str]:
    """Pieces whose ids, put in a row, are the ids of ``text``; joined they are the text."""
    if not text:
        return []
    if _WIDE_GAP.search(text):  # runs of white space stay inside one chunk
        return _WORD_START.split(text)
    return text.replace(" ", _GAP + " ").replace("\n", _GAP + "\n").split(_GAP)


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """``name`` below TOKENIZER_DIR, or ``name`` itself if it is a full path."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load(name: str):
    """The library's tokenizer, once per worker. Its splitting rule must be byte-level BPE's."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path(name))


def _library_ids(tokenizer) -> Callable[[str], list[int]]:
    """The library's ids of a chunk. A plain word cannot be split, so its merges are asked for at once."""
    encode, merge = tokenizer.encode, tokenizer.model.tokenize

    def ids(chunk: str) -> list[int]:
        if chunk.removeprefix(" ").isalpha() and (chunk.isascii() or max(chunk) < _LATER_LETTERS):
            return [t.id for t in merge(codecs.charmap_decode(chunk.encode(), "strict", _BYTE_LETTERS)[0])]
        return encode(chunk, add_special_tokens=False).ids

    return ids


def _chunk_memo(name: str, of: Callable) -> Memo:
    """What ``of`` makes of a chunk's ids; the results of two chunks must add up to that of both."""
    ids = _library_ids(load(name))

    def value(chunk: str):
        word = chunk.rstrip(_STOPS)
        if word != chunk and word[-1:].isalnum():  # nor does it merge a word with what ends it
            return memo[word] + memo[chunk[len(word) :]]
        if chunk[:1] == "\n" and chunk[1:2].strip():  # or with the line break before it
            return memo["\n"] + memo[chunk[1:]]
        return of(ids(chunk))

    memo = Memo(value)
    return memo


@lru_cache(maxsize=2)
def chunk_ids(name: str) -> Memo:
    """Chunk to its ids, as little-endian unsigned 32-bit integers."""
    return _chunk_memo(name, lambda ids: struct.pack(f"<{len(ids)}I", *ids))


@lru_cache(maxsize=2)
def chunk_lengths(name: str) -> Memo:
    """Chunk to its number of tokens."""
    return _chunk_memo(name, len)


def encode(text: str | None, name: str = DEFAULT_TOKENIZER) -> bytes:
    """The ids that the library gives for the whole text, without added special tokens."""
    return b"".join(map(chunk_ids(name).__getitem__, chunks(text or "")))
