"""Hashes of all runs of words in a batch of texts, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed together up to this many bytes; a longer one goes by itself.
SLICE_BYTES = 1 << 21

_LETTERS = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of consecutive texts: where each begins and ends in ``data``, its text and its hash."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    def runs(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each word on, also where they run into the next text."""
        n = max(len(self.hashes) - size + 1, 0)
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out = out * _STEP + self.hashes[k : k + n]
        out ^= out >> np.uint64(31)
        return out * _STEP

    def whole(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each word on belong to one text."""
        n = max(len(self.text) - size + 1, 0)
        return self.text[:n] == self.text[size - 1 :][:n]


def _split(texts: pa.Array) -> Words:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0] : bounds[-1]] if held else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = (data != 32) & (data - np.uint8(9) > 4)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    letters = np.flatnonzero(inside)
    begin = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(begin, len(letters)))
    place = np.arange(len(letters)) - np.repeat(begin, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max(initial=0)) + 1, _STEP, np.uint64))
    values = _LETTERS[data[letters]] * powers[place]
    hashes = np.add.reduceat(values, begin) if len(begin) else np.zeros(0, np.uint64)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _STEP
    return Words(data, starts, starts + lengths, np.searchsorted(bounds, starts, "right") - 1, hashes ^ (hashes >> np.uint64(32)))


def split_words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """The words of all ``texts``, in parts; each part comes with the number of its first text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield start, _split(texts.slice(start, i - start))
            start, held = i, 0
        held += int(size)
    if start < len(texts):
        yield start, _split(texts.slice(start))


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values
