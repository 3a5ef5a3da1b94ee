"""Token ids as binary shards with a minimal perfect hash index from document key to place.

Documents are encoded in ascending key order and cut into shards.  A shard is
one row of a Parquet table: the raw ids as little-endian integers, where each
document begins, and an index.  The index hashes the shard's keys to the
numbers 0 to n-1 without gaps or collisions, level by level: a key settles on
the first level where its bit is its own.  A stored fingerprint tells keys that
the shard doesn't hold.  The index is read in place, with stored counts of the
bits before each word of 64, so finding a document costs a few hashes, whatever
the shard's size.

Defined results: a null or empty text is stored as the end id alone; a null key
sorts first and can be read in order but not looked up; of rows with one key,
which are ordered by their text's hash, lookups give the first; an empty table
gives an empty store.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from reviewpulse.llm import textarrays as ta
from reviewpulse.llm.pretokens import PretokenTable, Vocabulary, pretoken_rows
from reviewpulse.llm.staging import new_folder

END_ID = 0
SHARD_IDS = 1 << 20
"""Ids after which a shard is closed; a longer document is a shard of its own."""
SHARD = ("part int, number int, first_key long, last_key long, n_ids long, id_bytes int, ids binary, "
         "keys array<long>, bounds array<long>, levels array<int>, bits binary, ranks array<int>, places array<int>, fingerprints array<int>")
KEY_RANGES = 32
"""Ranges of wanted keys by which shards are left out unread."""
_MAX_LEVELS = 64


class KeyIndex:
    """A minimal perfect hash over distinct keys, with the place and a fingerprint of each."""

    def __init__(self, levels: np.ndarray, bits: np.ndarray, ranks: np.ndarray, places: np.ndarray,
                 fingerprints: np.ndarray):
        """``bits`` come 64 to a number, and ``ranks`` tell how many are set before each of these."""
        self.levels, self.bits, self.ranks, self.places, self.fingerprints = levels, bits, ranks, places, fingerprints

    @staticmethod
    def _hash(keys: np.ndarray, level: int) -> np.ndarray:
        return ta.mix(keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))

    @classmethod
    def build(cls, keys: np.ndarray, places: np.ndarray) -> KeyIndex:
        levels, bits, left = [], [], keys
        while len(left):
            assert len(levels) < _MAX_LEVELS, "keys must be distinct"
            size = 2 * len(left)
            at = (cls._hash(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            left = left[~alone[at]]
        packed = np.packbits(np.concatenate([np.zeros(0, bool), *bits, np.zeros(-sum(levels) % 64, bool)]),
                             bitorder="little").view("<u8")
        ranks = np.cumsum(np.bitwise_count(packed), dtype=np.int32) - np.bitwise_count(packed)
        index = cls(np.array(levels, np.int32), packed, ranks.astype(np.int32),
                    np.zeros(len(keys), np.int32), np.zeros(len(keys), np.int32))
        slot = index.slots(keys)
        index.places[slot], index.fingerprints[slot] = places, cls._fingerprint(keys)
        return index

    @classmethod
    def _fingerprint(cls, keys: np.ndarray) -> np.ndarray:
        return (cls._hash(keys, _MAX_LEVELS) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some of the keys that the index doesn't hold."""
        out, going, begin = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels.tolist()):
            at = begin + (self._hash(keys[going], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            own = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[going[own]] = self.ranks[at[own] >> 6] + before[own]
            going, begin = going[~own], begin + size
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; -1 if its fingerprint isn't there."""
        if not len(self.places):
            return np.full(len(keys), -1)
        slot = self.slots(keys)
        return np.where((slot >= 0) & (self.fingerprints[slot] == self._fingerprint(keys)), self.places[slot], -1)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> tuple[PretokenTable, tuple[bytes, ...]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int64, int(counts.sum())), counts

    return PretokenTable(encode), tuple(Vocabulary(definition).special)


def token_ids(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by the end id, and each text's bounds among them."""
    table, special = _encoder(definition)
    rows, bounds = pretoken_rows(texts, table, special)
    ids, begins = table.gather(rows)
    return np.insert(ids, begins[bounds[1:]], END_ID), begins[bounds] + np.arange(len(bounds))


def _shard(part: int, number: int, keys: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    known = np.flatnonzero(keys.is_valid().to_numpy(zero_copy_only=False))
    distinct, first = np.unique(keys.drop_null().to_numpy(), return_index=True)
    index = KeyIndex.build(distinct, known[first])
    narrow = ids.max(initial=0) < 1 << 16
    row = {"part": part, "number": number, "first_key": int(distinct[0]) if len(distinct) else None,
           "last_key": int(distinct[-1]) if len(distinct) else None, "n_ids": len(ids), "id_bytes": 2 if narrow else 4,
           "ids": ids.astype("<u2" if narrow else "<u4").tobytes(), "keys": keys, "bounds": bounds,
           "levels": index.levels, "bits": index.bits.tobytes(), "ranks": index.ranks, "places": index.places,
           "fingerprints": index.fingerprints}
    types = {"part": pa.int32(), "number": pa.int32(), "first_key": pa.int64(), "last_key": pa.int64(),
             "n_ids": pa.int64(), "id_bytes": pa.int32(), "ids": pa.binary(), "keys": pa.list_(pa.int64()),
             "bounds": pa.list_(pa.int64()), "levels": pa.list_(pa.int32()), "bits": pa.binary(),
             "ranks": pa.list_(pa.int32()), "places": pa.list_(pa.int32()), "fingerprints": pa.list_(pa.int32())}
    return pa.RecordBatch.from_arrays([pa.array([row[name]], kind) for name, kind in types.items()], list(types))


def write_store(documents: DataFrame, definition: str, path: str) -> None:
    """Encode all documents and write them as shards in ascending key order to ``path``."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        counts = []

        def closed() -> pa.RecordBatch:
            return _shard(part, number, pa.concat_arrays(keys), np.concatenate(ids),
                          np.concatenate([[0], np.cumsum(np.concatenate(counts))]))

        for batch in batches:
            for piece in ta.slices(batch):
                found, bounds = token_ids(piece.column("text"), shared.value)
                if keys and size + len(found) > SHARD_IDS:
                    yield closed()
                    number, keys, ids, counts, size = number + 1, [], [], [], 0
                keys.append(piece.column("doc_id"))
                ids.append(found)
                counts.append(np.diff(bounds))
                size += len(found)
        if keys:
            yield closed()

    order = ["doc_id", "tie"]
    (documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].cast("string").alias("text"),
                      F.xxhash64(documents["text"].cast("string")).alias("tie"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(shards, SHARD).write.parquet(path))


def _opened(shard: dict[str, pa.Scalar]) -> tuple[KeyIndex, np.ndarray, np.ndarray]:
    """Index, ids and bounds of a shard, as views of the batch that holds it."""
    lists = [shard[name].values.to_numpy() for name in ("levels", "ranks", "places", "fingerprints", "bounds")]
    levels, ranks, places, fingerprints, bounds = lists
    index = KeyIndex(levels, np.frombuffer(shard["bits"].as_buffer(), "<u8"), ranks, places, fingerprints)
    return index, np.frombuffer(shard["ids"].as_buffer(), f"<u{shard['id_bytes'].as_py()}"), bounds


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def _key_ranges(wanted: np.ndarray) -> list[tuple[int, int]]:
    """First and last key of at most ``KEY_RANGES`` ranges that cover sorted keys, parted at the widest gaps."""
    if not len(wanted):
        return []
    widest = np.argsort(-np.diff(wanted.astype(np.float64)), kind="stable")[:KEY_RANGES - 1]
    cuts = np.sort(widest)
    return list(zip(wanted[np.append(0, cuts + 1)].tolist(), wanted[np.append(cuts, len(wanted) - 1)].tolist()))


def look_up(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents with the given keys, of which there may be very many.

    Shards outside the keys' ranges aren't read, and those that can't hold one aren't opened.
    """
    keys = np.unique(np.array(keys, np.int64))
    shared = spark.sparkContext.broadcast(keys)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for shard in _shards(batches):
            own = wanted[np.searchsorted(wanted, shard["first_key"].as_py()):
                         np.searchsorted(wanted, shard["last_key"].as_py(), side="right")]
            if not len(own):
                continue
            index, ids, bounds = _opened(shard)
            place = index.find(own)
            own, place = own[place >= 0], place[place >= 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array([ids[bounds[p]:bounds[p + 1]].astype(np.int32) for p in place],
                                         pa.list_(pa.int32()))], ["doc_id", "ids"])

    near = F.lit(False)
    for first, last in _key_ranges(keys):
        near |= (F.col("first_key") <= last) & (F.col("last_key") >= first)
    return spark.read.parquet(path).filter(near).mapInArrow(found, "doc_id long, ids array<int>").dropDuplicates(["doc_id"])


def store_digest(spark: SparkSession, path: str) -> DataFrame:
    """Every document as read back from the shards: where its ids begin, how many there are, and their checksum."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            index, ids, bounds = _opened(shard)
            keys = shard["keys"].values
            place = np.arange(len(keys))
            known = np.flatnonzero(keys.is_valid().to_numpy(zero_copy_only=False))
            key = keys.drop_null().to_numpy()
            alone = np.ones(len(key), bool)  # of repeated keys, the index has the first
            alone[1:] = key[1:] != key[:-1]
            place[known[alone]] = index.find(key[alone])
            begins, ends = bounds[place], bounds[place + 1]
            wide = memoryview(ids.astype("<u4").tobytes())
            checks = [zlib.crc32(wide[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_pydict({
                "part": pa.repeat(shard["part"], len(keys)),
                "number": pa.repeat(shard["number"], len(keys)), "doc_id": keys, "begin": begins,
                "n_tokens": ends - begins, "ids_crc32": pa.array(checks, pa.int64())})

    store = spark.read.schema(SHARD).parquet(path)
    sizes = store.select("part", "number", "n_ids")
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(  # one row per task that wrote
        "part", F.coalesce(F.sum("n").over(before().orderBy("part")), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select(
        "part", "number", (F.col("part_start") + F.coalesce(
            F.sum("n_ids").over(before("part").orderBy("number")), F.lit(0))).alias("shard_start"))
    return (store.mapInArrow(read, "part int, number int, doc_id long, begin long, n_tokens long, ids_crc32 long")
            .join(starts, ["part", "number"])
            .select("doc_id", (F.col("shard_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"))


def stored_digest(documents: DataFrame, definition: str) -> DataFrame:
    """Write all documents to a new store in the shared folder and read them back."""
    path = new_folder(documents.sparkSession, "token-store")
    write_store(documents, definition, path)
    return store_digest(documents.sparkSession, path)
