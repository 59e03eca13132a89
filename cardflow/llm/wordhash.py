"""Vectorised hashing of words and of runs of words, over whole Arrow batches.

A batch of texts is one byte buffer with offsets, so words are found and
hashed with a few numpy passes instead of a Python loop.  Runs of words are
hashed by a rolling polynomial: any run costs one subtraction and one
multiplication, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters tab to carriage return end a word.
SPACES = bytes([0x20, *range(0x09, 0x0E)])

U64 = np.uint64


class Words(NamedTuple):
    """Words of a batch: ``first[i]:first[i + 1]`` are the words of text ``i``.

    ``data[starts[w]:ends[w]]`` are the bytes of word ``w``, and
    ``data[bounds[i]:bounds[i + 1]]`` those of text ``i``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(33))
    x *= U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def rolling(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums and inverse powers from which any run's hash follows."""
    prefix = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _powers(base, len(values))[:-1], out=prefix[1:])
    return prefix, _powers(_inverse(base), len(values))


def run_hashes(rolled: tuple[np.ndarray, np.ndarray], starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Hash of the runs beginning at ``starts``; equal runs have equal hashes."""
    prefix, inverse = rolled
    return mix((prefix[starts + length] - prefix[starts]) * inverse[starts])


#: Bytes hashed at a time; a piece takes some forty times its size for a moment.
PIECE = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every slice ``data[start:end]``; slices are in order and don't overlap."""
    hashes = np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = int(np.searchsorted(ends, low + PIECE, side="right"))
        if stop > at:
            rolled = rolling(data[low : ends[stop - 1]].astype(U64) + U64(1), BYTE_BASE)
            hashes[at:stop] = run_hashes(rolled, starts[at:stop] - low, ends[at:stop] - starts[at:stop])
        else:
            # One slice longer than a piece: the same sum, piece by piece.
            stop, total = at + 1, 0
            for begin in range(low, int(ends[at]), PIECE):
                values = data[begin : min(begin + PIECE, int(ends[at]))].astype(U64) + U64(1)
                part = int((values * _powers(BYTE_BASE, len(values))[:-1]).sum())
                total += part * pow(BYTE_BASE, begin - low, 1 << 64)
            hashes[at] = mix(np.array([total % (1 << 64)], U64))[0]
        at = stop
    return hashes


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``most`` bytes, or one row.

    What is kept of a text's words takes some ten times its size, so a task's memory
    is bounded by this or by its longest text.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = 0
        while at < len(batch):
            stop = max(int(np.searchsorted(total, total[at] + most, side="right")) - 1, at + 1)
            yield batch.slice(at, stop - at)
            at = stop


def plain_bytes() -> np.ndarray:
    """A byte map to lower-case words without ASCII punctuation."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    plain = (table >= 128) | ((table >= 97) & (table <= 122)) | ((table >= 48) & (table <= 57))
    table[~plain] = 0x20
    return table


def hash_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """Hash every word of every text, after changing its bytes by ``table``."""
    data, bounds = text_buffer(texts)
    if table is not None:
        data = table[data]
    is_word = np.ones(256, bool)
    is_word[list(SPACES)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]
    finishes[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(finishes) + 1
    return Words(hash_slices(data, starts, ends), np.searchsorted(starts, bounds), starts, ends, data, bounds)
