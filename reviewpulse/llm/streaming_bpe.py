"""Byte-pair encoding as a stream with bounded lookahead, and decoding byte by byte.

A token can be emitted once no later byte may still change it.  How many bytes
that takes follows from the merge list alone: a merge can only be prevented by
an earlier one to its right, which an earlier one still may prevent, and so on;
``sufficient_lookahead`` follows these chains.  A pre-token longer than a
window is therefore encoded window by window, and a long text block by block,
with memory that doesn't grow with either.  Decoding feeds the tokens' bytes to
an incremental UTF-8 state machine.

Defined results: a null or empty text has no tokens and decodes to an empty
text; special strings inside a text become their special token; rows with
repeated keys are encoded one by one; other columns are ignored.
"""

from __future__ import annotations

import codecs
import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewpulse.llm import textarrays as ta
from reviewpulse.llm.pretokens import PretokenTable, Vocabulary, cut_texts

BLOCK_BYTES = 1 << 20
"""Bytes of one text that are encoded at a time."""
ROUND_TRIP = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
ENCODED = "doc_id long, n_tokens long, ids array<int>, decodes_to_text boolean"
_NEVER = np.int64(1 << 30)
_PLACE = np.int64((1 << 32) - 1)


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token boundary that decide whether it stays one."""
    made: dict[bytes, int] = {}
    by_left: dict[bytes, tuple[list[int], list[int]]] = {}
    most = 1
    for rank, (left, right) in enumerate(merges):
        needed, part, before = 0, right, rank
        while True:  # the right side must stay whole, and so must the last part of everything it was built from
            ranks, reach = by_left.get(part, ((), ()))
            rivals = bisect_left(ranks, before)
            if rivals:
                needed = max(needed, reach[rivals - 1])
            if part not in made:
                break
            before = made[part]
            part = merges[before][1]
        made.setdefault(left + right, rank)
        ranks, reach = by_left.setdefault(left, ([], []))
        ranks.append(rank)
        reach.append(max(len(right) + needed, reach[-1] if reach else 0))
        most = max(most, len(right) + needed)
    return most


class StreamingEncoder:
    """Merges pre-tokens to token ids; many short ones run side by side, long ones window by window."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self.special = vocabulary.special
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in vocabulary.merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in vocabulary.merges], np.int64)
        self.lengths = np.zeros(max(vocabulary.tokens) + 1, np.int64)
        for token, text in vocabulary.tokens.items():
            self.lengths[token] = len(text)
        self.lookahead = sufficient_lookahead(vocabulary.merges)
        self.window = 4 * max(self.lookahead, int(self.lengths.max()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces back to back, and the number of ids of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbol = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbol), _NEVER)
        inside = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inside] = self._rank(symbol[inside], symbol[inside + 1])
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            best = np.minimum.reduceat((rank << 32) | np.arange(len(rank)), first)
            going = (best >> 32) < _NEVER
            if not going.all():
                over = np.repeat(~going, np.diff(np.append(first, len(symbol))))
                done.append((piece[over], symbol[over]))
                left_before = np.cumsum(over)
                best = best[going]
                at = (best & _PLACE) - left_before[best & _PLACE]
                symbol, piece, rank = symbol[~over], piece[~over], rank[~over]
            else:
                at = best & _PLACE
            if not len(at):
                break
            symbol[at] = self.merged[best >> 32]
            rank[at] = rank[at + 1]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbol, piece, rank = symbol[keep], piece[keep], rank[keep]
            for k in (at - 1, at):
                k = k[(k >= 0) & (k + 1 < len(symbol))]
                k = k[piece[k] == piece[k + 1]]
                rank[k] = self._rank(symbol[k], symbol[k + 1])
            ends = at[(at + 1 == len(symbol)) | (piece[np.minimum(at + 1, len(symbol) - 1)] != piece[at])]
            rank[ends] = _NEVER
        owner = np.concatenate([p for p, _ in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(pieces))

    def stream(self, piece: bytes) -> Iterator[np.ndarray]:
        """Ids of one long pre-token, each emitted as soon as it is stable."""
        pending = b""
        for start in range(0, len(piece), self.window):
            pending += piece[start:start + self.window]
            ids, _ = self.merge([pending])
            if start + self.window < len(piece):
                ends = np.cumsum(self.lengths[ids])
                stable = int(np.searchsorted(ends, len(pending) - self.lookahead, side="right"))
                pending = pending[int(ends[stable - 1]) if stable else 0:]
                ids = ids[:stable]
            yield ids

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``merge``, for pieces of any length and special strings."""
        odd = {k: np.array([self.special[p]]) if p in self.special else np.concatenate([*self.stream(p)])
               for k, p in enumerate(pieces) if len(p) > self.window or p in self.special}
        ids, counts = self.merge([b"" if k in odd else p for k, p in enumerate(pieces)] if odd else pieces)
        if odd:
            parts, begins = [], np.concatenate([[0], np.cumsum(counts)])
            last = 0
            for k, own in odd.items():
                parts += [ids[last:begins[k]], own]
                last, counts[k] = begins[k], len(own)
            ids = np.concatenate([*parts, ids[last:]])
        return ids, counts


class Codec:
    """A tokenizer file's encoder and decoder over Arrow columns."""

    def __init__(self, definition: str):
        vocabulary = Vocabulary(definition)
        self.encoder = StreamingEncoder(vocabulary)
        self.table = PretokenTable(self.encoder.encode)
        self.special = tuple(vocabulary.special)
        size = max(vocabulary.tokens) + 1
        self.token_bytes = pa.array([vocabulary.tokens.get(i, b"") for i in range(size)], pa.large_binary())
        self.decimals = pa.array([f"{i},".encode() for i in range(size)], pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ids of a column in parts of bounded size: (first row, ids, each row's bounds among them).

        A text longer than a block comes in several parts of one row.
        """
        data, offsets = ta.text_bytes(texts)
        row, count = 0, len(offsets) - 1
        while row < count:
            upto = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
            if upto > row:
                yield row, *self._ids(data[offsets[row]:offsets[upto] + ta.PADDING], offsets[row:upto + 1] - offsets[row])
                row = upto
            else:
                for ids in self._long(data, int(offsets[row]), int(offsets[row + 1])):
                    yield row, ids, np.array([0, len(ids)])
                row += 1

    def _ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = cut_texts(data, offsets, self.special)
        ids, begins = self.table.gather(self.table.find(data, starts, np.append(starts[1:], offsets[-1])[:len(starts)]))
        return ids, begins[ta.per_text(starts, offsets)]

    def _long(self, data: np.ndarray, at: int, end: int) -> Iterator[np.ndarray]:
        """One text block by block; the last pre-tokens of a block wait for the next."""
        size, margin = BLOCK_BYTES, 64 + max(map(len, self.special), default=0)
        while at < end:
            upto = min(at + size, end)
            while upto < end and (data[upto] & 0xC0) == 0x80:
                upto += 1
            part = np.concatenate([data[at:upto], np.zeros(ta.PADDING, np.uint8)])
            offsets = np.array([0, upto - at])
            starts = cut_texts(part, offsets, self.special)
            if upto < end:
                sure = int(np.searchsorted(starts, upto - at - margin))
                if sure < 2:  # a pre-token as long as the block
                    size *= 2
                    continue
                offsets = np.array([0, starts[sure - 1]])
                starts = starts[:sure - 1]
            ends = np.append(starts[1:], offsets[-1])
            yield self.table.gather(self.table.find(part, starts, ends))[0]
            at, size = at + int(offsets[-1]), BLOCK_BYTES

    def decode(self, ids: np.ndarray, machine: codecs.IncrementalDecoder, final: bool = True) -> str:
        """Text of the next ids; bytes of an unfinished character wait in ``machine``."""
        return machine.decode(_joined(self.token_bytes, ids), final)


def _joined(values: pa.Array, ids: np.ndarray) -> memoryview:
    """The entries at ``ids`` back to back."""
    if not len(ids):
        return memoryview(b"")
    found = values.take(pa.array(ids))
    _, offsets, data = found.buffers()
    bounds = np.frombuffer(offsets, np.int64)[found.offset:found.offset + len(found) + 1]
    return memoryview(data)[int(bounds[0]):int(bounds[-1])]


def utf8_machine() -> codecs.IncrementalDecoder:
    """A byte-to-text state machine that keeps the bytes of a character until it is complete."""
    return codecs.getincrementaldecoder("utf-8")("replace")


@lru_cache(maxsize=1)
def codec(definition: str) -> Codec:
    """The codec of a tokenizer file, built once in each worker."""
    return Codec(definition)


def round_trips(texts: pa.Array, definition: str) -> tuple[list[int], list[str], list[str]]:
    """Number of ids of each text, the digest of the ids and that of the text decoded from them."""
    tool = codec(definition)
    count = len(texts)
    tokens, written, read = [0] * count, [hashlib.sha256() for _ in range(count)], [hashlib.sha256() for _ in range(count)]
    machines = {}
    for first, ids, bounds in tool.encode(texts):
        decimals = _joined(tool.decimals, ids)
        widths = np.concatenate([[0], np.cumsum(2 + (ids >= 10) + (ids >= 100) + (ids >= 1000) + (ids >= 10000))])
        for k, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if begin == end:
                continue
            row = first + k
            if tokens[row]:
                written[row].update(b",")
            tokens[row] += end - begin
            written[row].update(decimals[widths[begin]:widths[end] - 1])
            machine = machines.setdefault(row, utf8_machine())
            read[row].update(tool.decode(ids[begin:end], machine, final=False).encode())
    for row, machine in machines.items():
        read[row].update(machine.decode(b"", True).encode())
    return tokens, [d.hexdigest() for d in written], [d.hexdigest() for d in read]


def round_trip_report(documents: DataFrame, definition: str) -> DataFrame:
    """One row per document: its number of ids and digests of the ids and of the text decoded from them."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                columns = round_trips(part.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)],
                                                 ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(documents["doc_id"].cast("long"), documents["text"].cast("string")).mapInArrow(
        report, ROUND_TRIP)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text again."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                tool, texts = codec(shared.value), part.column("text").fill_null("").to_pylist()
                ids, counts = [], np.zeros(len(texts), np.int64)
                decoded = [[] for _ in texts]
                machines = [utf8_machine() for _ in texts]
                for first, some, bounds in tool.encode(part.column("text")):
                    ids.append(some)
                    for k, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                        counts[first + k] += end - begin
                        decoded[first + k].append(tool.decode(some[begin:end], machines[first + k], final=False))
                bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                values = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32())
                exact = ["".join(parts) + machine.decode(b"", True) == text
                         for parts, machine, text in zip(decoded, machines, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(bounds, values), pa.array(exact)],
                    ["doc_id", "n_tokens", "ids", "decodes_to_text"])

    return documents.select(documents["doc_id"].cast("long"), documents["text"].cast("string")).mapInArrow(
        encoded, ENCODED)


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and the text that the token ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else codec(shared.value).decode(np.array(ids, np.int64), utf8_machine())
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")
