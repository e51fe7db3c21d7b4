"""Simple-8b coding of unsigned integers in 64-bit words, vectorised by block.

The top four bits of a word select how many values it holds and how wide they
are; the other sixty hold the values, the first in the lowest bits. A value too
wide for the packed selectors escapes into a word of its own. Blocks of a fixed
number of values start at a word of their own, so blocks can be read alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024

#: Values per word, by selector; each gets 60 // count bits. The last is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
LARGEST = (1 << 60) - 1


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each place of (blocks, BLOCK) values, the selector that packs most values from there on."""
    # Bits of each value: comparisons are exact where logarithms are not.
    widths = np.searchsorted(np.uint64(1) << np.arange(60, dtype=np.uint64), values, "right").astype(np.uint8)
    span, most = 1, widths  # most: the widest of the next ``span`` values
    best = np.full(values.shape, len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        count, room = int(COUNTS[selector]), values.shape[1] - int(COUNTS[selector]) + 1
        while span * 2 <= count:
            most = np.maximum(most[:, :-span], most[:, span:])
            span *= 2
        widest = np.maximum(most[:, :room], most[:, count - span : count - span + room])
        best[:, :room][widest <= WIDTHS[selector]] = selector
    return best


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``values`` (up to LARGEST), and the first word of every block."""
    n_blocks = -(-len(values) // BLOCK)
    if not n_blocks:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    padded = np.zeros((n_blocks, BLOCK), np.uint64)
    padded.ravel()[: len(values)] = values
    selectors = _selectors(padded).ravel()
    flat, first = padded.ravel(), np.zeros(padded.size, bool)
    at, ends = np.arange(n_blocks) * BLOCK, (np.arange(n_blocks) + 1) * BLOCK
    while len(at):  # all blocks go forward together, a word at a time
        first[at] = True
        at = at + COUNTS[selectors[at]]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.flatnonzero(first)
    chosen = selectors[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        rows = np.flatnonzero(chosen == selector)
        for k in range(count):
            words[rows] |= flat[starts[rows] + k] << np.uint64(k * width)
    return words, np.searchsorted(starts, np.arange(n_blocks) * BLOCK)


def unpack(words: np.ndarray, n_values: int) -> np.ndarray:
    """The first ``n_values`` values of whole blocks of words."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(chosen):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        rows, mask = np.flatnonzero(chosen == selector), np.uint64((1 << width) - 1)
        for k in range(count):
            out[ends[rows] - count + k] = words[rows] >> np.uint64(k * width) & mask
    return out[:n_values]
