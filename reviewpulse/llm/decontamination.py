"""Benchmark decontamination: find test passages verbatim in the training texts.

Each task turns slices of documents into suffix arrays over words and looks up
every window of every benchmark item in them by binary search.  A suffix array
is sparse: it holds the suffixes whose first two words begin some window, since
no other suffix can match.  Neighbouring windows of one item then join into
the longest verbatim match with its place in the document.

The documents are never shuffled.  The benchmark goes to the tasks in blocks
of bounded size; with more than one block the documents are searched once per
block and carry what was found so far.

Defined results: a null or empty text has no words and is clean; an item
without words has no windows; items that share an id count once; an item
without an id still marks words but is not listed; repeated document rows are
searched row by row; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from reviewpulse.llm import textarrays as ta
from reviewpulse.llm.staging import staged

WINDOW = 10
"""Words of an item that must occur together; shorter items match as a whole."""
BLOCK_BYTES = 32 << 20
"""Most benchmark text that goes to the tasks at once."""
_FILTER_BITS = 20
_SEARCH_SLICE = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

FOUND = "array<struct<item_id:string,place:int,words:int>>"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and each text's bounds among them."""
    data, offsets = ta.text_bytes(texts)
    data = _LOWER[data]
    starts, ends = ta.spans(_WORD[data], offsets)
    return ta.hash_spans(data, starts, ends) | np.uint64(1), ta.per_text(starts, offsets)


def _filter_bit(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (ta.mix(first * np.uint64(3) + second) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


class WindowIndex:
    """The distinct windows of a block of benchmark items and who has them where."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        self.item_ids, self.window = item_ids, window
        words, bounds = word_hashes(pa.array(texts, pa.string()))
        counts = np.diff(bounds)
        windows = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        self.item = np.repeat(np.arange(len(texts)), windows)
        self.place = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = bounds[:-1][self.item] + self.place
        length = np.minimum(counts[self.item], window)
        padded = np.concatenate([words, np.zeros(window, np.uint64)])
        rows = np.stack([np.where(length > k, padded[at + k], np.uint64(0)) for k in range(window)], axis=1)
        self.rows, which = np.unique(rows, axis=0, return_inverse=True)
        which = which.reshape(-1)
        self.lengths = (self.rows != 0).sum(axis=1)
        order = np.argsort(which, kind="stable")
        self.item, self.place = self.item[order], self.place[order]
        self.owners = np.searchsorted(which[order], np.arange(len(self.rows) + 1))
        pairs = self.lengths >= 2
        self.pair_starts = np.zeros(1 << _FILTER_BITS, bool)
        if pairs.any():
            self.pair_starts[_filter_bit(self.rows[pairs, 0], self.rows[pairs, 1])] = True
        self.single_starts = np.unique(self.rows[~pairs, 0]) if len(self.rows) else np.zeros(0, np.uint64)

    def suffix_array(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all suffixes that may match, in order of their words, and those words."""
        following = np.append(words[1:], np.uint64(0))
        may = self.pair_starts[_filter_bit(words, following)]
        if len(self.single_starts):
            may |= np.isin(words, self.single_starts)
        places = np.flatnonzero(may)
        ends = bounds[np.searchsorted(bounds, places, side="right")]
        padded = np.concatenate([words, np.zeros(self.window, np.uint64)])
        columns = np.stack([np.where(places + k < ends, padded[places + k], np.uint64(0))
                            for k in range(self.window)])
        order = np.lexsort(columns[::-1])
        return places[order], columns[:, order]

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: (window, place) pairs."""
        empty = np.zeros(0, np.int64)
        if not len(words) or not len(self.rows):
            return empty, empty
        places, columns = self.suffix_array(words, bounds)
        query = np.arange(len(self.rows))
        low, high = np.zeros(len(query), np.int64), np.full(len(query), len(places))
        for depth in range(self.window):
            going = np.flatnonzero((self.lengths[query] > depth) & (low < high))
            wanted = self.rows[query[going], depth]
            begin = _bisect(columns[depth], wanted, low[going], high[going], left=True)
            high[going] = _bisect(columns[depth], wanted, begin, high[going], left=False)
            low[going] = begin
            keep = low < high
            query, low, high = query[keep], low[keep], high[keep]
        counts = high - low
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(query, counts), places[np.repeat(low, counts) + inner]

    def matches(self, window: np.ndarray, place: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest verbatim matches (text, item, place, words) from the occurrences of windows."""
        counts = self.owners[window + 1] - self.owners[window]
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        owner = np.repeat(self.owners[window], counts) + inner
        item, at, text = self.item[owner], np.repeat(place, counts), np.repeat(text_of, counts)
        shift, length = at - self.place[owner], np.repeat(self.lengths[window], counts)
        order = np.lexsort((at, shift, item, text))
        item, at, text, shift, length = (x[order] for x in (item, at, text, shift, length))
        new = np.ones(len(item), bool)
        new[1:] = ((item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (shift[1:] != shift[:-1])
                   | (at[1:] != at[:-1] + 1))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(item))[:len(first)] - 1
        return text[first], item[first], at[first], at[last] - at[first] + length[last]


def _bisect(column: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, left: bool) -> np.ndarray:
    """Binary search of each wanted value within its own range of a column."""
    low, high = low.copy(), high.copy()
    while True:
        going = np.flatnonzero(low < high)
        if not len(going):
            return low
        middle = (low[going] + high[going]) // 2
        value = column[middle]
        right = value < wanted[going] if left else value <= wanted[going]
        low[going[right]] = middle[right] + 1
        high[going[~right]] = middle[~right]


def find_matches(texts: pa.Array, index: WindowIndex) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Words of each text, and its matches as (text, item, place within the text, words)."""
    words, bounds = word_hashes(texts)
    window, place = index.search(words, bounds)
    text_of = np.searchsorted(bounds, place, side="right") - 1
    text, item, at, length = index.matches(window, place, text_of)
    return np.diff(bounds), (text, item, at - bounds[text], length)


def _found_column(rows: int, index: WindowIndex, found: tuple[np.ndarray, ...]) -> pa.Array:
    text, item, place, length = found
    ids = pa.array(index.item_ids, pa.string()).take(pa.array(item))
    values = pa.StructArray.from_arrays([ids, pa.array(place, pa.int32()), pa.array(length, pa.int32())],
                                        ["item_id", "place", "words"])
    ends = np.searchsorted(text, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list]:
    """The benchmark's rows in blocks of about ``block_bytes`` of text each."""
    rows = benchmark.select(benchmark["item_id"].cast("string").alias("item_id"),
                            benchmark["text"].cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(size // block_bytes) + 1
    for k in range(count):
        yield rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words`` and all its longest matches with their places."""
    spark = documents.sparkSession
    rest = documents.select(documents["doc_id"].cast("long"), documents["text"].cast("string"))
    blocks = benchmark_blocks(benchmark, block_bytes)
    block, before = next(blocks), []
    while True:
        following = next(blocks, None)
        index = spark.sparkContext.broadcast(
            WindowIndex([r["item_id"] for r in block], [r["text"] for r in block], window))

        def search(batches: Iterator[pa.RecordBatch], index=index, last=following is None,
                   before=tuple(before)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in ta.slices(batch, limit=_SEARCH_SLICE):
                    n_words, found = find_matches(part.column("text"), index.value)
                    columns = {"doc_id": part.column("doc_id")}
                    columns |= {"n_words": pa.array(n_words)} if last else {"text": part.column("text")}
                    columns |= {name: part.column(name) for name in before}
                    columns[f"found_{len(before)}"] = _found_column(part.num_rows, index.value, found)
                    yield pa.RecordBatch.from_pydict(columns)

        carried = "".join(f", {name} {FOUND}" for name in [*before, f"found_{len(before)}"])
        rest = rest.mapInArrow(search, ("doc_id long, n_words long" if following is None
                                        else "doc_id long, text string") + carried)
        before.append(f"found_{len(before)}")
        if following is None:
            return rest.select("doc_id", "n_words", F.concat(*before).alias("matches"))
        rest, block = staged(rest, "benchmark-search"), following


def words_hit(matches: str | Column = "matches") -> Column:
    """Number of words that lie inside at least one match."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["place"], (m["place"] + m["words"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("end"))

    def add(sofar, m):
        fresh = F.greatest(m["end"] - F.greatest(m["place"], sofar["end"]), F.lit(0))
        return F.struct((sofar["hit"] + fresh).alias("hit"), F.greatest(sofar["end"], m["end"]).alias("end"))

    return F.aggregate(ordered, start, add, lambda sofar: sofar["hit"])


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words inside benchmark windows and a digest of the items they come from."""
    found = benchmark_matches(documents, benchmark)
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches")["item_id"], lambda i: i.isNotNull())))
    return (found.withColumn("items", items).withColumn("n_hit", words_hit())
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"),
                    F.coalesce(F.array_max(F.col("matches")["words"]), F.lit(0)).alias("longest_match")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, max_share: float = 0.0,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents of whose words at most ``max_share`` lie inside benchmark matches, all columns kept.

    Each block of the benchmark has a pass of its own, so a task holds one block's index;
    the share is judged on the matches of all blocks together.
    """
    spark, rows, found, words = documents.sparkSession, documents, [], "_benchmark_words"
    for block in benchmark_blocks(benchmark, block_bytes):
        index = spark.sparkContext.broadcast(WindowIndex([r["item_id"] for r in block], [r["text"] for r in block]))
        if found:
            rows = staged(rows.drop(words), "benchmark-search")
        found.append(f"_benchmark_{len(found)}")

        def mark(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in ta.slices(batch, limit=_SEARCH_SLICE):
                    n_words, matches = find_matches(part.column("text"), index.value)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, _found_column(part.num_rows, index.value, matches), pa.array(n_words, pa.int64())],
                        [*part.schema.names, found[-1], words])

        schema = spark.createDataFrame([], f"{found[-1]} {FOUND}, {words} long").schema
        rows = rows.mapInArrow(mark, StructType([*rows.schema, *schema]))
    kept = words_hit(F.concat(*found)) <= max_share * F.col(words)
    return rows.filter(kept).select(*(F.col(f"`{c}`") for c in documents.columns))
