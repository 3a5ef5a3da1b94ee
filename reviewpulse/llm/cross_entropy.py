"""Cross-entropy difference: does a text read like the target documents or like the corpus at large?

Two word-pair models, one counted on the target documents and one on all, share a
vocabulary.  Each word's loss under the target model minus its loss under the
background model, averaged over a text, is its score; below zero it reads like
the target.  A text's own pairs are taken out of the counts that score it, so a
document doesn't speak for itself, while a passage that others repeat counts.

The models grow with the corpus: they hold every pair of words that occurs.
Pairs of the ``COMMON`` most frequent words are one small table that every task
gets.  All others are dealt to buckets by pair, packed with the documents they
occur in; any single one of them makes up less than a ``COMMON``-th of all
words, so no bucket can fill up with one.  Texts are read twice, for the
vocabulary and to turn them into word numbers, and are never shuffled.

Defined results: words are runs of letters and digits, and of all characters
beyond ASCII; capitals count as small letters; words too rare for the vocabulary
count as one; a null text and one without a word has no score; without target documents
every score is 0; repeated rows count and are scored one by one; repeated labels
count once; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from reviewpulse.llm import textarrays as ta
from reviewpulse.llm.staging import staged

VOCABULARY = 1 << 20
"""Words that the models tell apart at most."""
COMMON = 512
BUCKET_PAIRS = 3_000_000
"""Words of text per bucket, which bounds the pairs that a task holds."""
SMOOTHING = 4.0
"""Occurrences of a first word that the second one's overall frequency is worth."""
RARE, START = 0, 1
"""Numbers of all words outside the vocabulary and of a text's beginning; the most frequent word has number 2."""
_WORD_BITS, _DOC_BITS = 20, 13
_SLICE = 4 << 20

_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and each text's bounds among them."""
    data, offsets = ta.text_bytes(texts)
    starts, ends = ta.spans(_INSIDE[data], offsets)
    return ta.hash_spans(_LOWER[data], starts, ends).view(np.int64), ta.per_text(starts, offsets)


def vocabulary(texts: DataFrame, size: int) -> np.ndarray:
    """Hashes of the most frequent words in order: all that occur so often that they are ``size`` at most."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, limit=_SLICE):
                word, n = np.unique(words(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": word, "n": n})

    found = staged(texts.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                   "words")
    # How many words occur once, twice, ...; a row per power of two is enough from 1024 on.
    level = F.when(F.col("n") < 1024, F.col("n")).otherwise(F.pow(F.lit(2.0), F.floor(F.log2("n")))).cast("long")
    total, least = 0, 1
    for r in found.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += r["count"]
        if total > size:
            break
        least = r["level"]
    table = found.filter(F.col("n") >= least).toArrow() if total else found.toArrow()
    word, n = table.column("word").to_numpy(), table.column("n").to_numpy()
    return word[np.lexsort([word, -n])][:size]


def coded(documents: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id`` and the text as word numbers, written once."""
    order = np.argsort(known)
    shared = documents.sparkSession.sparkContext.broadcast((known[order], (order + 2).astype(np.uint32)))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, numbers = shared.value
        for batch in batches:
            for part in ta.slices(batch, limit=_SLICE):
                found, bounds = words(part.column("text"))
                out = np.full(len(found), RARE, "<u4")
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                    out = np.where(hashes[at] == found, numbers[at], RARE).astype("<u4")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _binary(out, bounds)], ["doc_id", "words"])

    return staged(documents.select("doc_id", "text").mapInArrow(code, "doc_id long, words binary"), "coded-documents")


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of numbers between bounds as binary values."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


@dataclass
class Pairs:
    """Each document's distinct pairs of neighbouring words, with their counts there."""

    first: int
    """Row number of the first document."""
    pair: np.ndarray
    doc: np.ndarray
    n: np.ndarray
    target: np.ndarray
    common: np.ndarray


def word_pairs(batch: pa.RecordBatch, common: int) -> Iterator[Pairs]:
    """Pairs of all coded documents, in groups of documents with successive row numbers."""
    rows = batch.column("row").to_numpy()
    breaks = np.flatnonzero(np.diff(rows) != 1) + 1
    for begin, end in zip([0, *breaks], [*breaks, len(rows)]):
        whole = batch.slice(begin, end - begin)
        for low in range(0, whole.num_rows, 1 << _DOC_BITS):
            for part in ta.slices(whole.slice(low, 1 << _DOC_BITS), "words", _SLICE):
                data, offsets = ta.text_bytes(part.column("words"))
                second = data[:offsets[-1]].view("<u4").astype(np.int64)
                offsets //= 4
                before = np.concatenate([[START], second[:-1]])[:len(second)]
                before[offsets[:-1][np.diff(offsets) > 0]] = START
                doc = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                keys, n = np.unique((((before << _WORD_BITS) | second) << _DOC_BITS) | doc, return_counts=True)
                pair, doc = keys >> _DOC_BITS, keys & (1 << _DOC_BITS) - 1
                yield Pairs(part.column("row")[0].as_py(), pair, doc, n,
                            part.column("target").to_numpy(zero_copy_only=False)[doc],
                            (pair >> _WORD_BITS < common) & (pair & (1 << _WORD_BITS) - 1 < common))


@dataclass
class Frequencies:
    """Counts of single words and of common pairs: in all documents, and in the target ones."""

    words: np.ndarray
    pairs: np.ndarray

    def __post_init__(self) -> None:
        self.totals = self.words.sum(axis=1)
        self.single = (self.words[0] + 0.5) / (self.totals[0] + 0.5 * self.words.shape[1])

    def losses(self, pair: np.ndarray, n: np.ndarray, target: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per pair, its occurrences' losses summed: target minus background, and background.

        ``counts`` are those of the pair in both models, the document's own included.
        """
        before, second = pair >> _WORD_BITS, pair & (1 << _WORD_BITS) - 1
        own = np.stack([n, n * target])
        single = self.single[second]
        chance = np.empty((2, len(pair)))
        for k in range(2):
            # The target's single words lean on the background's.
            alone = single if k == 0 else (self.words[1][second] + SMOOTHING * single) / (self.totals[1] + SMOOTHING)
            seen = counts[k] - own[k]
            after = np.maximum(self.words[k][before] - own[k], seen)
            chance[k] = (seen + SMOOTHING * alone) / (after + SMOOTHING)
        background = -np.log(chance[0]) * n
        return (-np.log(chance[1]) * n - background) if self.totals[1] else np.zeros(len(n)), background


def frequencies(documents: DataFrame, size: int, common: int) -> Frequencies:
    """Counts of single words (``size`` at most) and of the ``common ** 2`` common pairs over all coded documents."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, pairs = np.zeros((2, size), np.int64), np.zeros((2, common * common), np.int64)
        for batch in batches:
            for p in word_pairs(batch, common):
                place = (p.pair >> _WORD_BITS) * common + (p.pair & (1 << _WORD_BITS) - 1)
                for k, some in enumerate((slice(None), p.target)):
                    both, n = p.common[some], p.n[some]
                    single[k] += np.bincount(p.pair[some] & (1 << _WORD_BITS) - 1, n, size).astype(np.int64)
                    pairs[k] += np.bincount(place[some][both], n[both], common * common).astype(np.int64)
                    single[k, START] += len(np.unique(p.doc[some]))
        every = np.concatenate([single, pairs], axis=1)
        at = np.flatnonzero(every[0])
        yield pa.RecordBatch.from_pydict({"place": at, "n": every[0, at], "n_target": every[1, at]})

    table = (documents.select("row", "target", "words").mapInArrow(counted, "place long, n long, n_target long")
             .groupBy("place").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow())
    every = np.zeros((2, size + common * common))
    for k, name in enumerate(("n", "n_target")):
        every[k, table.column("place").to_numpy()] = table.column(name).to_numpy()
    return Frequencies(every[:, :size], every[:, size:])


def _sums(first: np.ndarray, group: np.ndarray, doc: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """Sums per document, packed into a row per group: which documents have some, and their sums."""
    keys, which = np.unique((group << _DOC_BITS) | doc, return_inverse=True)
    bounds = np.searchsorted(keys >> _DOC_BITS, np.arange(len(first) + 1))
    docs = (keys & (1 << _DOC_BITS) - 1).astype("<u2")
    return pa.RecordBatch.from_arrays(
        [pa.array(first), _binary(docs, bounds), *(_binary(np.bincount(which, v, len(keys)), bounds) for v in values)],
        ["first", "docs", "difference", "background"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document from packed sums that come ordered by group."""
    current, total, seen = None, None, None

    def documents() -> pa.RecordBatch:
        at = np.flatnonzero(seen)
        return pa.RecordBatch.from_pydict({"row": current + at, "difference": total[0, at], "background": total[1, at]})

    for batch in batches:
        for first, docs, *sums in zip(*(column.to_pylist() for column in batch.columns)):
            if first != current:
                if current is not None:
                    yield documents()
                current, total, seen = first, np.zeros((2, 1 << _DOC_BITS)), np.zeros(1 << _DOC_BITS, bool)
            docs = np.frombuffer(docs, "<u2")
            seen[docs] = True
            for k, values in enumerate(sums):
                total[k, docs] += np.frombuffer(values)
    if current is not None:
        yield documents()


def loss_differences(documents: DataFrame, targets: DataFrame, vocabulary_size: int = VOCABULARY - 2,
                     bucket_pairs: int = BUCKET_PAIRS, common_words: int = COMMON) -> DataFrame:
    """One row per document: its words, how much less (below 0) the target model is surprised by each,
    and the background model's loss.

    ``targets`` holds the ``doc_id`` of the documents to model.
    """
    spark = documents.sparkSession
    texts = documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].cast("string").alias("text"))
    known = vocabulary(texts, vocabulary_size)
    compact = coded(texts, known)
    wanted = staged(targets.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("target")).distinct(), "targets")
    # Numbered after the join, so that neighbours in the files have successive numbers.
    # Always dealt by key: the plan, and what it moves, stay the same however many targets there are.
    marked = staged(compact.join(wanted.hint("merge"), "doc_id", "left").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "words", F.coalesce("target", F.lit(False)).alias("target")),
        "target-documents")
    shared = spark.sparkContext.broadcast(frequencies(marked, len(known) + 2, common_words))
    total = marked.agg(F.coalesce(F.sum(F.octet_length("words")), F.lit(0))).first()[0] // 4
    buckets = int(total // bucket_pairs) + 1

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in word_pairs(batch, common_words):
                at = np.flatnonzero(p.common)
                place = (p.pair[at] >> _WORD_BITS) * common_words + (p.pair[at] & (1 << _WORD_BITS) - 1)
                sums = shared.value.losses(p.pair[at], p.n[at], p.target[at], shared.value.pairs[:, place])
                yield _sums(np.array([p.first]), np.zeros(len(at), np.int64), p.doc[at], *sums)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in word_pairs(batch, common_words):
                at = np.flatnonzero(~p.common)
                bucket = (ta.mix(p.pair[at].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                at, bucket = at[order], bucket[order]
                keys = (((p.pair[at] << _DOC_BITS) | p.doc[at]) << 1) | p.target[at]
                bounds = np.concatenate([np.flatnonzero(np.diff(bucket, prepend=-1)), [len(at)]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[bounds[:-1]]), pa.array(np.full(len(bounds) - 1, p.first)), _binary(keys, bounds),
                     _binary(p.n[at].astype("<u4"), bounds)], ["bucket", "first", "pairs", "counts"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "first", "pairs", "counts"))):
                if row[0] != current and held:
                    yield score(held)
                    held = []
                current = row[0]
                held.append(row[1:])
        if held:
            yield score(held)

    def score(held: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        keys = np.frombuffer(b"".join(h[1] for h in held), np.int64)
        n = np.frombuffer(b"".join(h[2] for h in held), "<u4").astype(np.int64)
        group = np.repeat(np.arange(len(held)), [len(h[1]) // 8 for h in held])
        target, doc, pair = (keys & 1).astype(bool), (keys >> 1) & (1 << _DOC_BITS) - 1, keys >> (_DOC_BITS + 1)
        _, which = np.unique(pair, return_inverse=True)
        counts = np.stack([np.bincount(which, n)[which], np.bincount(which, n * target)[which]])
        sums = shared.value.losses(pair, n, target, counts)
        return _sums(np.array([h[0] for h in held]), group, doc, *sums)

    parts = "first long, docs binary, difference binary, background binary"
    coded_rows = marked.select("row", "target", "words")
    others = (coded_rows.mapInArrow(dealt, "bucket long, first long, pairs binary, counts binary")
              .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(scored, parts))
    losses = (coded_rows.mapInArrow(common, parts).union(others).repartition("first").sortWithinPartitions("first")
              .mapInArrow(_added, "row long, difference double, background double"))
    n_words = F.octet_length("words") / 4
    return marked.select("row", "doc_id", n_words.cast("long").alias("n_words")).join(losses, "row", "left").select(
        "doc_id", "n_words", (F.col("difference") / F.col("n_words")).alias("loss_difference"),
        (F.col("background") / F.col("n_words")).alias("loss_background"))
