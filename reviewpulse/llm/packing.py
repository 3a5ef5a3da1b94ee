"""Documents packed into token sequences of fixed length by the sum-of-squares rule.

A training sequence holds ``length`` tokens, so partly filled ones waste
compute on padding.  Documents come one after the other and each goes at once
into an open sequence: of all fill levels with room, the one after which the
squared counts of open sequences per level sum to the least.  That keeps the
levels evenly used, so whatever comes next finds a gap that it fills exactly.
The counts per level are one array, and choosing a level is one pass over it.

Every task packs its own part of the table as a stream, without a shuffle.
When ``MAX_OPEN`` sequences are open, and at the end, the open ones are joined
into full ones by cutting documents.  The last sequence of a task is cut at
powers of two, lengths that need no padding.

Defined results: a null or empty text is its end token alone; a document longer
than a sequence fills whole ones and its rest is packed like a document; repeated
rows and rows without a key are packed one by one; an empty table gives no rows;
other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from reviewpulse.llm import textarrays as ta
from reviewpulse.llm.pretokens import PretokenTable

LENGTH = 4096
END_ID = 2
MAX_OPEN = 1024
"""Open sequences that a task keeps in memory."""
SEQUENCES = ("sequence_id long, ids binary, "
             "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>")
_PIECE = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")])
_ROWS_PER_BATCH = 256
_FULL = np.iinfo(np.int64).max

_KIND = np.zeros(257, np.int8)
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[[ord(c) for c in ".,;:!?()\""]] = -1
"""Letters and signs between which no token and no composed character reaches."""


class Sequence:
    """Tokens put together so far, and which document each run of them comes from."""

    def __init__(self, length: int):
        self.ids, self.filled, self.pieces = np.empty(length, "<u4"), 0, []

    def add(self, key: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        self.pieces.append((key, start, len(ids), doc_tokens, self.filled))
        self.ids[self.filled:self.filled + len(ids)] = ids
        self.filled += len(ids)

    def parts(self) -> Iterator[tuple[int | None, int, np.ndarray, int]]:
        for key, start, length, doc_tokens, offset in self.pieces:
            yield key, start, self.ids[offset:offset + length], doc_tokens


class LevelPacker:
    """Open sequences by fill level; ``add`` and ``finish`` return those that are complete."""

    def __init__(self, length: int = LENGTH, max_open: int = MAX_OPEN):
        self.length, self.max_open, self.n_open = length, max_open, 0
        self.counts = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[Sequence]] = {}

    def level_for(self, size: int) -> int:
        """Fill level that a piece of ``size`` tokens goes to; 0 opens a sequence."""
        # Moving a sequence from level h to h + size changes the sum of squares by
        # 2 * (count[h + size] - count[h]) + 2; opening one, or completing one, changes one term alone.
        before, after = self.counts[:self.length - size + 1], self.counts[size:]
        change = np.where(before > 0, 2 * (after - before) + 2, _FULL)
        if before[-1]:
            change[-1] = 1 - 2 * before[-1]
        change[0] = 2 * after[0] + 1
        return len(change) - 1 - int(change[::-1].argmin())  # of equal changes, the fullest sequence

    def add(self, key: int | None, ids: np.ndarray) -> list[Sequence]:
        done, total = [], len(ids)
        whole = total - total % self.length
        for start in range(0, whole, self.length):
            done.append(Sequence(self.length))
            done[-1].add(key, start, ids[start:start + self.length], total)
        if whole < total:
            level = self.level_for(total - whole)
            own = self._take(level) if level else Sequence(self.length)
            own.add(key, whole, ids[whole:], total)
            if own.filled == self.length:
                done.append(own)
            else:
                self._keep(own)
            if self.n_open > self.max_open:
                done += self._join()
        return done

    def finish(self) -> list[Sequence]:
        """Join what is open; cut the last sequence at powers of two."""
        done = self._join()
        for last in [own for stack in self.open.values() for own in stack]:
            sizes = [1 << bit for bit in range(self.length.bit_length()) if last.filled >> bit & 1]
            done += _cut(last.parts(), sizes[::-1])
        self.open, self.n_open = {}, 0
        self.counts[:] = 0
        return done

    def _take(self, level: int) -> Sequence:
        self.counts[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def _keep(self, own: Sequence) -> None:
        self.counts[own.filled] += 1
        self.n_open += 1
        self.open.setdefault(own.filled, []).append(own)

    def _join(self) -> list[Sequence]:
        """Full sequences from all open ones; what doesn't fill another stays open."""
        held = [own for level in sorted(self.open) for own in self.open[level]]
        self.open, self.n_open = {}, 0
        self.counts[:] = 0
        total = sum(own.filled for own in held)
        sizes = [self.length] * (total // self.length) + [total % self.length] * (total % self.length > 0)
        done = _cut((part for own in held for part in own.parts()), sizes)
        if done and done[-1].filled < self.length:
            rest = Sequence(self.length)
            for part in done.pop().parts():
                rest.add(*part)
            self._keep(rest)
        return done


def _cut(parts: Iterator[tuple[int | None, int, np.ndarray, int]], sizes: list[int]) -> list[Sequence]:
    """Lay the parts end to end and cut them into sequences of the given sizes."""
    done = [Sequence(size) for size in sizes]
    at = 0
    for key, start, ids, doc_tokens in parts:
        while len(ids):
            if done[at].filled == sizes[at]:
                at += 1
            room = sizes[at] - done[at].filled
            done[at].add(key, start, ids[:room], doc_tokens)
            start, ids = start + min(room, len(ids)), ids[room:]
    return done


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PretokenTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum())), counts

    return PretokenTable(encode)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, starts and ends of the pieces to encode, and the texts' offsets.

    Signs next to a word are pieces of their own and plain capitals become small,
    so that fewer different pieces are left to encode.
    """
    data, offsets = ta.text_bytes(texts)
    starts, ends = ta.spans(ta.SPACE_TABLE[data], offsets)
    kind = _KIND[data]
    cuts = np.flatnonzero(kind[1:] * kind[:-1] < 0) + 1
    marks = np.zeros((2, len(data) + 1), bool)
    marks[0, starts] = marks[1, ends] = marks[:, cuts] = True
    if b"<|" not in data.tobytes():  # special tokens keep their letter case
        # A capital before a combining mark may have no small counterpart of one character.
        capital = (data[:-1] >= 0x41) & (data[:-1] <= 0x5A) & (data[1:] < 0x80)
        data[:-1] += capital.astype(np.uint8) * np.uint8(32)
    return data, np.flatnonzero(marks[0]), np.flatnonzero(marks[1]), offsets


def word_token_ids(texts: pa.Array, definition: str, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and each text's bounds among them.

    For tokenizers that drop white space, so that no token crosses a blank and
    each distinct word has to be encoded only once.
    """
    data, starts, ends, offsets = _words(texts)
    table = _encoder(definition)
    ids, begins = table.gather(table.find(data, starts, ends))
    bounds = ta.per_text(starts, offsets)
    return np.insert(ids, begins[bounds[1:]], end_id), begins[bounds] + np.arange(len(bounds))


def pack_documents(documents: DataFrame, definition: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: its ids (little-endian, 32 bits each) and the pieces of documents in it.

    ``definition`` is the content of a tokenizer file that drops white space.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = LevelPacker(length), TaskContext.get().partitionId() << 40
        done: list[Sequence] = []

        def batch() -> pa.RecordBatch:
            nonlocal number
            number += len(done)
            return pa.RecordBatch.from_arrays([
                pa.array(range(number - len(done), number), pa.int64()),
                pa.array([s.ids[:s.filled].tobytes() for s in done], pa.binary()),
                pa.array([[dict(zip(_PIECE.names, piece)) for piece in s.pieces] for s in done], pa.list_(_PIECE)),
            ], ["sequence_id", "ids", "pieces"])

        for rows in batches:
            for part in ta.slices(rows):
                ids, bounds = word_token_ids(part.column("text"), shared.value, end_id)
                for key, begin, end in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    done += packer.add(key, ids[begin:end])
                    if len(done) >= _ROWS_PER_BATCH:
                        yield batch()
                        done = []
        done += packer.finish()
        if done:
            yield batch()

    return documents.select(documents["doc_id"].cast("long").alias("doc_id"),
                            documents["text"].cast("string").alias("text")).mapInArrow(packed, SEQUENCES)


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of a document in ``pack_documents``' sequences, with the checksum of its ids."""
    with_sums = F.transform("pieces", lambda p: F.struct(
        p["doc_id"].alias("doc_id"), p["start"].alias("start"), p["length"].alias("length"),
        F.crc32(F.substring("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))).alias("ids_crc32"),
        p["doc_tokens"].alias("doc_tokens"), p["offset"].alias("offset")))
    return sequences.select("sequence_id", F.explode(with_sums).alias("p")).select(
        "p.doc_id", "p.start", "p.length", "p.ids_crc32", "p.doc_tokens", "sequence_id", "p.offset")
