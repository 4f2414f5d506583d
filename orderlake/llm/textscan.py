"""Vectorised scans over Arrow text columns: words, tokens, and hashes of word runs.

Texts are read as UTF-8 bytes straight from the Arrow buffers and hashed with numpy, so a
task touches no Python string.  Work runs in blocks of ``BLOCK`` bytes, which bounds memory
for very long texts.  All hashes are fixed functions of the bytes: equal text gives equal
hashes in every task, run and machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RNG = np.random.default_rng(20240607)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SPACE, LETTER, DIGIT, SYMBOL = 0, 1, 2, 3
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_KIND = np.full(256, SYMBOL, dtype=np.uint8)
_KIND[0x80:] = LETTER
_KIND[65:91] = LETTER
_KIND[97:123] = LETTER
_KIND[48:58] = DIGIT
_KIND[~_IS_WORD] = SPACE


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts back to back as bytes, and each text's first byte (plus the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``most_bytes`` together; a longer text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse."""
    out = []
    for base in (int(_BASE), pow(int(_BASE), -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


def prefix_sums(data: np.ndarray, lower: bool, rising: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a block: entry i covers its first i bytes."""
    values = _BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * rising[: len(data)], out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hash of each span [start, end); spans are in order of start, ASCII case folded if ``lower``."""
    out = np.empty(len(starts), np.uint64)
    first, rising, falling = 0, None, None
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, at + BLOCK)))
        stop = int(ends[first:last].max())
        if rising is None or len(rising) <= stop - at:
            rising, falling = powers(max(stop - at + 1, min(BLOCK, len(data)) + 1024))
        sums = prefix_sums(data[at:stop], lower, rising)
        begin, end = starts[first:last] - at, ends[first:last] - at
        out[first:last] = (sums[end] - sums[begin]) * falling[begin]
        first = last
    return mix(out)


def _spans(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of one non-zero kind that stay within a text."""
    cut = np.empty(len(kinds) + 1, bool)
    cut[0] = cut[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=cut[1:-1])
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    keep = kinds[edges[:-1]] != 0
    return edges[:-1][keep], edges[1:][keep]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space): start, end, and each text's first word (plus the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    starts, ends = _spans(_IS_WORD[data].view(np.uint8), offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters, digits or symbols: start, end, and each text's first token (plus the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    starts, ends = _spans(_KIND[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, ASCII case folded, and each text's first one (plus the end)."""
    data, offsets = text_bytes(column)
    starts, ends, first = words(data, offsets)
    return span_hashes(data, starts, ends), first


def runs(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``width`` words: first word, words left in the text, and each text's first run (plus the end).

    A text with fewer words has one run, its whole word sequence; one without words has none.
    """
    counts = np.diff(first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.zeros(len(made) + 1, np.int64)
    np.cumsum(made, out=bounds[1:])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], made)
    return at, np.repeat(first[1:], made) - at, bounds


def run_hashes(hashed: np.ndarray, at: np.ndarray, left: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of words."""
    padded = np.concatenate([hashed, np.zeros(width, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        out = out * _BASE + np.where(left > k, padded[at + k], np.uint64(k + 1))
    return mix(out)


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, in text order, and each text's first one (plus the end)."""
    hashed, first = hashed_words(column)
    at, left, bounds = runs(first, width)
    return run_hashes(hashed, at, left, width), bounds


def distinct_sets(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct hashes, ascending."""
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per array."""
    ends = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=ends[1:])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(kind.to_pandas_dtype(), copy=False), kind))
