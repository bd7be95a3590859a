"""Words of UTF-8 text columns as 64-bit hashes, computed for a whole Arrow batch at once.

A word is a run of ASCII digits, ASCII letters (A-Z lower-cased) and non-ASCII characters. In UTF-8
that is a rule on single bytes, so numpy finds and hashes every word of a batch without a Python loop
over words. Equal words always get equal hashes, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _word_bytes() -> np.ndarray:
    """Per byte: the byte a word takes from it, or 0 when it separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)]
    return table


WORD_BYTES = _word_bytes()


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 16 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the byte offset of each row's text; null rows are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into parts of about ``max_bytes`` of text, so memory follows the part."""
    offsets = text_buffer(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def span_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the bytes ``values[first:last]`` of every span; the spans are in order and don't overlap.

    It is a polynomial over the bytes, taken from running sums, so it costs the same for any number of
    spans. The sums run over CHUNK_BYTES at a time, which keeps them in the processor's cache.
    """
    out, at = np.empty(len(first), dtype=np.uint64), 0
    while at < len(first):
        low = first[at]
        stop = max(at + 1, int(np.searchsorted(last, low + CHUNK_BYTES, side="right")))
        n = int(last[stop - 1] - low)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[low:low + n] * _powers_of(_BASE, n), dtype=np.uint64, out=sums[1:])
        begin, end = first[at:stop] - low, last[at:stop] - low
        out[at:stop] = (sums[end] - sums[begin]) * _powers_of(_BASE_INVERSE, n + 1)[begin]
        at = stop
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of every row: all hashes in order, and the index of each row's first word (n rows + 1)."""
    data, offsets = text_buffer(column)
    values = WORD_BYTES[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = values != 0
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    joined = offsets[inside[offsets] & inside[offsets + 1]]  # one row ends in a word, the next starts with one
    begins[joined] = True
    ends[joined] = True
    first = np.flatnonzero(begins)
    return span_hashes(values, first, np.flatnonzero(ends)), np.searchsorted(first, offsets)


def shingle_hashes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's shingles of ``size`` consecutive words, in order, and the index of each row's first.

    A row with fewer words, but not none, has one shingle of all its words.
    """
    words, rows = word_hashes(column)
    counts = np.diff(rows)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        total += padded[k:k + len(words)] * np.uint64(pow(_BASE, k + 2, 1 << 64))
    keep = np.zeros(len(words) + 1, dtype=np.int32)
    full = counts >= size
    np.add.at(keep, rows[:-1][full], 1)
    np.add.at(keep, (rows[1:] - size + 1)[full], -1)
    for row in np.flatnonzero((counts > 0) & ~full):
        own = words[rows[row]:rows[row + 1]]
        total[rows[row]] = np.sum(own * _powers_of(_BASE, size + 2)[2:2 + len(own)], dtype=np.uint64)
        keep[rows[row]] += 1
        keep[rows[row] + 1] -= 1
    chosen = np.cumsum(keep[:-1]) > 0
    return mix(total[chosen]), np.concatenate([[0], np.cumsum(np.where(full, counts - size + 1, counts > 0))])
