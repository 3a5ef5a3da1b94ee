"""Text columns as byte arrays: words, lines and their hashes in numpy.

The operators of this package receive Arrow batches from Spark.  A string
column is one UTF-8 buffer with offsets, so words of thousands of documents
are found and hashed by a few vectorised passes, without a Python object per
text or word.  Batches are cut into slices of bounded size first, so memory
follows the slice size and the longest single text, not the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
LONG_SPAN = 1024
PADDING = 8

_C1 = np.uint64(0x9E3779B97F4A7C15)
_C2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(32)
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)

SPACE_TABLE = np.ones(256, dtype=bool)
SPACE_TABLE[[0x20, *range(0x09, 0x0E)]] = False
"""Bytes of words that end at a blank, tab or line break."""


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` text bytes, or one row."""
    _, offsets = text_bytes(batch.column(column), copy=False)
    start, rows = 0, batch.num_rows
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array, copy: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, padded at the end, and each text's offsets (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    if not len(column) or places is None:
        return np.zeros(PADDING, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if not copy:
        return np.zeros(0, np.uint8), offsets
    size = int(offsets[-1] - offsets[0])
    out = np.zeros(size + PADDING, np.uint8)
    if size:
        out[:size] = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return out, offsets - offsets[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds; no run crosses a text's end."""
    n = int(offsets[-1])
    inside = inside[:n]
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = offsets[(offsets > 0) & (offsets < n)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, read eight bytes at a time for all spans at once.

    ``data`` carries ``PADDING`` spare bytes.  Two different spans agree with a
    chance of about 2**-64.
    """
    lengths = ends - starts
    out = lengths.astype(np.uint64) * _C2
    if not len(starts):
        return out
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    at, left, active = starts, lengths, None
    short = lengths <= LONG_SPAN
    if not short.all():
        for i in np.flatnonzero(~short):
            digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
            out[i] = np.frombuffer(digest, np.uint64)[0]
        active = np.flatnonzero(short)
        at, left = starts[active], lengths[active]
    while len(at):
        word = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
        word *= _C1
        word ^= word >> _SHIFT
        now = out if active is None else out[active]
        now = (now ^ word) * _C2
        now ^= now >> _SHIFT
        if active is None:
            out = now
        else:
            out[active] = now
        more = np.flatnonzero(left > 8)
        active = more if active is None else active[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and products of them stay distinct."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring words, by its first word."""
    count = max(len(words) - length + 1, 0)
    out = np.full(count, length, np.uint64)
    for k in range(length):
        out = out * _C1 + words[k:k + count]
        out ^= out >> _SHIFT
    return out


def per_text(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For sorted ``places``, where each text's own begin and end among them."""
    return np.searchsorted(places, offsets, side="left")


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text, given its bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = twice[np.concatenate([[True], twice[1:] != twice[:-1]])]
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys
