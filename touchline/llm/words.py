"""Vectorised word and shingle hashing over Arrow string columns.

A word is a maximal run of bytes other than space and the ASCII controls 0x09 to 0x0D; A to Z count
as lower case. All of these are single bytes in UTF-8, so words can be found on the raw column
buffer. Every function takes whole texts; blocks only bound the memory of the intermediate arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values, so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base``. A worker keeps those for one block, but not the longer table of a very long text."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= BLOCK_BYTES + 1:
            _powers[name] = have
    return have


def column_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = 1 << 15) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets) of consecutive rows; a longer text is a block of its own.

    Null texts count as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = min(max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1), row + block_rows)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of a block, and the number of words in each row."""
    inside = np.zeros(len(data) + 2, bool)
    # Below 9 the difference wraps round to a large number.
    np.logical_and(data != 0x20, data - np.uint8(0x09) > 4, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    cut = np.unique(borders[inside[borders] & inside[borders + 1]])
    starts, ends = edges[::2], edges[1::2]
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, A to Z counted as lower case; equal ranges hash alike in any block."""
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = _BYTE_CODES.take(data)
    codes *= _power_table("up", _BASE, len(data))[: len(data)]
    np.cumsum(codes, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", _BASE_INVERSE, len(data) + 1)[starts])


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``width`` words of a block, repeats included, in text order.

    A text with fewer words has its whole word sequence as one shingle; a text without words has none.
    """
    starts, ends, counts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    n_words = len(words)
    rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    if width == 1:
        return rows, mix(words + np.uint64(1))
    last = np.cumsum(counts)
    after = np.repeat(last, counts) - np.arange(n_words)
    shingles = np.zeros(n_words, np.uint64)
    for k in range(width):
        part = np.zeros(n_words, np.uint64)
        part[: n_words - k] = words[k:]
        part[after <= k] = 0
        shingles = mix(shingles * np.uint64(0xD6E8FEB86659FD93) + part + np.uint64(k + 1))
    keep = after >= width
    keep[(last - counts)[counts > 0]] = True
    return rows[keep], shingles[keep]


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, sorted distinct shingle hashes of all rows of a block, row offsets into them)."""
    for first, _, data, offsets in column_blocks(column):
        rows, shingles = shingle_hashes(data, offsets, width)
        order = np.argsort(shingles)
        order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
        rows, shingles = rows[order], shingles[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])
        rows, shingles = rows[new], shingles[new]
        yield first, shingles, np.searchsorted(rows, np.arange(len(offsets)))
