"""Words and word shingles of whole Arrow text columns, hashed with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Its hash is 64 bits wide and the same on every
machine, so hashes from different tasks can be joined. Nothing here loops over
words in Python, and working memory is bounded by ``PIECE`` bytes of text at a
time, whatever the length of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
SLICE = 2 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the ``len + 1`` offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_slices(texts: pa.Array, max_bytes: int = SLICE) -> Iterator[pa.Array]:
    """Consecutive slices of a text column, each of about ``max_bytes`` or of one longer text."""
    _, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield texts[row:stop]
        row = stop


def count_per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about ``PIECE`` bytes that end after white space, so that no word is cut."""
    at = 0
    while at < len(data):
        stop = min(at + PIECE, len(data))
        if stop < len(data):
            spaces = np.flatnonzero(SPACE[data[at:stop]])
            reach = PIECE
            while not len(spaces) and stop < len(data):
                # One word longer than a piece: look ever further ahead for its end.
                reach *= 2
                stop = min(at + reach, len(data))
                spaces = np.flatnonzero(SPACE[data[at:stop]])
            if len(spaces):
                stop = at + int(spaces[-1]) + 1
        yield at, stop
        at = stop


def _powers(base: int, most: int) -> np.ndarray:
    """``base`` to the powers 0 to ``most``, modulo 2**64."""
    factors = np.full(most + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def word_hashes(texts: pa.Array, *, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the ``len + 1`` bounds of each row's words among them.

    With ``fold_case`` the letters A-Z count as a-z.
    """
    hashes, _, bounds = word_and_ending_hashes(texts, 1, fold_case=fold_case)
    return hashes, bounds


def word_and_ending_hashes(
    texts: pa.Array, ending: int, *, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, with a hash of the last ``ending`` bytes of each word in between."""
    data, offsets = text_buffer(texts)
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    found: list[np.ndarray] = []
    endings: list[np.ndarray] = []
    bounds = np.zeros(len(offsets), np.int64)
    powers = inverse = np.ones(1, np.uint64)
    for at, stop in _pieces(data):
        piece = data[at:stop]
        size = len(piece)
        if len(powers) < size + 1:
            powers, inverse = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        space = SPACE[piece]
        first = offsets[np.searchsorted(offsets, at, side="right") : np.searchsorted(offsets, stop)] - at
        opens = np.concatenate(([True], space[:-1]))
        closes = np.concatenate((space[1:], [True]))
        opens[first] = True
        closes[first - 1] = True
        starts = np.flatnonzero(opens & ~space)
        ends = np.flatnonzero(closes & ~space) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[piece] * powers[:size], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        last = np.maximum(starts, ends - ending)
        endings.append((sums[ends] - sums[last]) * inverse[last])
        bounds += np.searchsorted(starts + at, offsets)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), bounds
    return np.concatenate(found), np.concatenate(endings), bounds


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` consecutive words, ignoring row bounds."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out += words[k : k + n] * np.uint64(((2 * k + 3) * _BASE | 1) & _MASK)
    return mix(out)


def shingle_hashes(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash per shingle of ``width`` words, in text order, and the bounds of each row's shingles.

    A text with fewer words than that has one shingle, of all its words; a text
    without words has none.
    """
    words, bounds = word_hashes(texts)
    sizes = np.diff(bounds)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    out_bounds = np.concatenate(([0], np.cumsum(counts)))
    windows = window_hashes(words, width)
    row = np.repeat(np.arange(len(sizes)), counts)
    start = bounds[:-1][row] + np.arange(out_bounds[-1]) - out_bounds[:-1][row]
    whole = sizes[row] >= width
    out = np.zeros(len(row), np.uint64)
    out[whole] = windows[start[whole]]
    for k in np.flatnonzero(~whole):
        few = words[bounds[row[k]] : bounds[row[k] + 1]]
        out[k] = window_hashes(few, len(few))[0]
    return out, out_bounds
