"""Hash the words of whole Arrow columns of text at once, without a Python loop over words.

A word is a maximal run of bytes other than the six ASCII white-space characters. Its hash is a
polynomial in its bytes, read off a running sum over the text, and then mixed; equal words have equal
hashes everywhere, whatever the batch they came in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes hashed at a time; a block ends at a word boundary, so only a longer word exceeds it.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 ... base**(size - 1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 4096), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset where each text starts, plus the end; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if texts.offset:
        texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never runs from one text into the next."""
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(raw)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    last = inside
    last[:-1] &= ~inside[1:] | first[1:]
    return starts, np.flatnonzero(last) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of every span of bytes; the spans are in order and may be parts of words."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        size = int(ends[at:stop].max() - base)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((raw[base : base + size].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, size), out=sums[1:])
        begin = starts[at:stop] - base
        out[at:stop] = (sums[ends[at:stop] - base] - sums[begin]) * _power_table(_INVERSE, size)[begin]
        at = stop
    return mix(out)


class SpanHasher:
    """Hashes any spans of one short run of bytes, in any order, as ``span_hashes`` does."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(raw)), out=self.sums[1:])
        self.shift = _power_table(_INVERSE, len(raw) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a string column, and where each text's words start in it, plus the end."""
    raw, offsets = text_bytes(texts)
    if lower:
        raw = LOWER[raw]
    starts, ends = word_spans(raw, offsets)
    return span_hashes(raw, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, lower: bool = True, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as its one run; a text without words has none.
    """
    words, bounds = word_hashes(texts, lower)
    runs = shingle_hashes(words, size)
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= size:
            yield np.unique(runs[begin : end - size + 1])
        elif end > begin:
            yield shingle_hashes(words[begin:end], int(end - begin))
        else:
            yield np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive word hashes; it depends on the order of the words."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into smaller ones, so that working memory stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
