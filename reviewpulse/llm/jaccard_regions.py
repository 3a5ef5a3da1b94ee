"""Exact Jaccard join of documents by regions, pivots and triangle-inequality windows.

Jaccard distance is a metric, but documents without a common word run are all
equally far apart, so document pivots alone can't part them.  The space is
first cut into regions around single shingles, taken in one global order with
the corpus's frequent shingles last: a document's home is its first shingle,
and how far down the order a partner's home may lie follows from the distance
limit, so each document is replicated over that window and no other.  A region
elects pivots first, and documents close to one are settled by it.  What is
still apart joins pair by pair in small regions.  Crowded ones, which hold near
copies of one text, are parted into Voronoi cells around further pivots, where
documents near a border are replicated to the cells beyond it, and cells are
parted again until each fits one task.

Equal sets are joined first and count as one document.  Of the pairs that
remain, those already in one component need no comparison, so the work follows
the documents and not the square of a group's size.

Sets are compared by 32-bit hashes.  Among tens of thousands of shingles a few
match by chance, so large sets whose overlap comes close to the limit are read
again from their texts and counted on 64 bits.

Defined results: a document without words has an empty set and links with
nothing; a null text is one without words; repeated rows and repeated keys are
documents of their own; a null key never names a component that has another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.llm import textarrays as ta
from reviewpulse.llm.components import components
from reviewpulse.llm.staging import staged

FREQUENT = 32
"""Documents that share a shingle before it counts as frequent."""
FREQUENT_ENTRIES = 1 << 18
"""Most entries of the table of frequent shingles."""
CROWDED = 256
"""Documents of a region from which on it elects pivots."""
FIRST_PIVOTS = 4
"""Pivots of every region in the first round."""
PIVOTS = 16
"""Pivots that part a cell which is too large for one task."""
CELL = 2048
"""Documents of a cell that one task joins."""
SHARED = 3
"""Shingles that near documents must share inside their windows, which are longer by as many."""

LARGE = 2048
"""Shingles of a set from which on chance matches are allowed for."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_SEED = np.uint64(0x5851F42D4C957F2D)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word runs of all texts, ordered within each, and each text's bounds among them."""
    data, offsets = ta.text_bytes(texts)
    data = _LOWER[data]
    starts, ends = ta.spans(ta.SPACE_TABLE[data], offsets)
    words = ta.mix(ta.hash_spans(data, starts, ends))
    bounds = ta.per_text(starts, offsets)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    runs = np.flatnonzero(text_of[:max(len(words) - size + 1, 0)] == text_of[size - 1:])
    hashes, owner = ta.mix(ta.rolling_hashes(words, size)[runs]), text_of[runs]
    counts = np.diff(bounds)
    for length in range(1, size):  # a shorter text is one run
        short = np.flatnonzero(counts == length)
        if len(short):
            at = bounds[short][:, None] + np.arange(length)
            whole = np.array([ta.rolling_hashes(row, length)[0] for row in words[at]], np.uint64)
            hashes, owner = np.concatenate([hashes, ta.mix(whole)]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(offsets)))


def frequent_shingles(documents: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of shingles that many documents share, from all documents.

    A shingle found once in a slice of 4 MB doesn't count there, so that passages spread thinly may be missing.
    The table only decides the order in which shingles serve as regions; any table gives the same links.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, limit=4 << 20):
                hashes, count = np.unique(shingle_sets(part.column("text"), size)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"shingle": hashes[count > 1].view(np.int64), "n": count[count > 1]})

    counts = staged(documents.select("text").mapInArrow(repeated, "shingle long, n long")
                    .groupBy("shingle").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT), "frequent-shingles")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # At most FREQUENT_ENTRIES shingles can have this share of the total.
    found = counts.filter(F.col("n") > total // FREQUENT_ENTRIES).select("shingle").toArrow().column("shingle")
    return np.sort(found.to_numpy().view(np.uint64))


def _sketches(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document row: its set, the set's size and fingerprint, and the window of regions that it is replicated to."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, size))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                hashes, bounds = shingle_sets(part.column("text"), size)
                n = np.diff(bounds)
                owner = np.repeat(np.arange(len(n)), n)
                scrambled = ta.mix(hashes ^ _SEED)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled)])
                print_a = (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ta.mix(scrambled))])
                print_b = (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)
                table = frequent.value
                late = np.zeros(len(hashes), bool)
                if len(table):
                    late = table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes
                sites = hashes[np.lexsort((hashes, late, owner))]
                window = np.minimum(n + (-percent * n) // 100 + SHARED, n)
                sites = sites[np.arange(len(sites)) - bounds[owner] < window[owner]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "text_key": part.column("text_key"), "n": pa.array(n),
                    "print_a": pa.array(print_a), "print_b": pa.array(print_b),
                    "sites": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(window)]), pa.int32()),
                                                      pa.array(sites.view(np.int64))),
                    "shingles": pa.ListArray.from_arrays(
                        pa.array(bounds, pa.int32()), pa.array((scrambled >> np.uint64(32)).astype(np.uint32).view(np.int32)))})

    sketched = documents.mapInArrow(sketch, "doc_id long, text_key long, n long, print_a long, print_b long, "
                                            "sites array<long>, shingles array<int>")
    return staged(sketched.withColumn("row", F.monotonically_increasing_id()), "shingle-sets")


def _in_reach(percent: int):
    """The triangle inequality with the empty set as pivot: linked documents have similar sizes."""
    return 100 * F.least("n", "m") >= percent * F.greatest("n", "m")


def _surplus(common, n, m, percent: int):
    """Hundredths of shingles by which two sets' overlap exceeds the limit; linked sets have 0 or more."""
    return (100 + percent) * common - percent * (n + m)


def _doubt(n, m, percent: int):
    """By how much chance matches may change the surplus of two large sets; more are expected about never."""
    return (100 + percent) * (8 + n * m / 2 ** 30)


def _whole_sets(documents: DataFrame, size: int) -> DataFrame:
    """Each document's whole set as 64-bit hashes, for documents ``x`` with ``text``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                hashes, bounds = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_pydict({"x": part.column("x"), "whole": pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))})

    return documents.select("x", "text").mapInArrow(read, "x long, whole array<long>")


class _Links:
    """Links found so far, as a component label per document."""

    def __init__(self, documents: DataFrame, sets: DataFrame, size: int, percent: int):
        self.documents, self.sets, self.size, self.percent, self.labels = documents, sets, size, percent, None

    def label(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        if self.labels is None:
            return rows.withColumn(name, F.col(column))
        labels = self.labels.select(F.col("node").alias(column), F.col("label").alias(name))
        return rows.join(labels, column, "left").withColumn(name, F.coalesce(name, column))

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Pairs ``x``, ``y`` whose documents aren't in one component."""
        return self.label(self.label(pairs, "x", "of_x"), "y", "of_y").filter("of_x <> of_y")

    def compare(self, pairs: DataFrame) -> None:
        """Compute the distances of all pairs ``x``, ``y`` and join the components of those within the limit."""
        one = self.sets.select(F.col("row").alias("x"), F.col("n"), F.col("shingles").alias("one"))
        other = self.sets.select(F.col("row").alias("y"), F.col("n").alias("m"), F.col("shingles").alias("other"))
        common = F.size(F.array_intersect("one", "other"))
        doubt = F.when(F.greatest("n", "m") >= LARGE, _doubt(F.col("n"), F.col("m"), self.percent)).otherwise(0)
        self.decide(pairs.join(one, "x").join(other, "y")
                    .select("x", "y", _surplus(common, F.col("n"), F.col("m"), self.percent).alias("surplus"),
                            doubt.alias("doubt"))
                    .filter("surplus >= doubt or surplus > -doubt")
                    .select("x", "y", F.expr("surplus >= doubt").alias("sure")))

    def decide(self, pairs: DataFrame) -> None:
        """Join the components of pairs that are surely linked, then of the others that prove to be."""
        pairs = staged(pairs, "compared")
        self.join(pairs.filter("sure").select(F.col("x").alias("a"), F.col("y").alias("b")))
        if not pairs.filter("not sure").isEmpty():
            self.join(self.linked(staged(self.apart(pairs.filter("not sure")).select("x", "y"), "close-pairs")))

    def linked(self, pairs: DataFrame) -> DataFrame:
        """Links ``a`` - ``b`` among large sets near the limit, from the 64-bit hashes of their texts."""
        keys = self.sets.select(F.col("row").alias("x"), F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        keys = staged(keys.join(pairs.select("x").union(pairs.select("y")).distinct(), "x"), "close-documents")
        texts = self.documents.filter(F.length("text") >= LARGE * self.percent // 100).join(
            keys, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
        one = staged(_whole_sets(texts, self.size).dropDuplicates(["x"]), "whole-sets")
        other = one.select(F.col("x").alias("y"), F.col("whole").alias("other"))
        common = F.size(F.array_intersect("whole", "other"))
        return (pairs.join(one, "x").join(other, "y")
                .filter(_surplus(common, F.size("whole"), F.size("other"), self.percent) >= 0)
                .select(F.col("x").alias("a"), F.col("y").alias("b")))

    def join(self, links: DataFrame) -> None:
        """Join the components of linked documents ``a``, ``b``."""
        if self.labels is not None:
            links = links.union(self.labels.select(F.col("node").alias("a"), F.col("label").alias("b")))
        self.labels = components(links)

    def settle(self, pairs: DataFrame) -> None:
        """Decide all pairs: first each document with its nearest and its first partner, then what is still apart."""
        first = pairs.groupBy("x").agg(F.min("y").alias("first"), F.max_by("y", "common").alias("nearest"))
        self.compare(first.select("x", F.explode(F.array_distinct(F.array("first", "nearest"))).alias("y")))
        self.compare(self.apart(pairs).select("x", "y"))


def _region_pairs(regions: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different components that meet in enough small regions."""
    other = regions.select("site", F.col("x").alias("y"), F.col("n").alias("m"), F.col("label").alias("of_y"))
    least = F.least(F.lit(SHARED), F.ceil(F.lit(percent) * F.greatest("n", "m") / 100))
    return (regions.join(other, "site").filter((F.col("x") > F.col("y")) & (F.col("label") != F.col("of_y"))
                                               & _in_reach(percent))
            .groupBy("x", "y", "n", "m").agg(F.count("*").alias("common")).filter(F.col("common") >= least)
            .select("x", "y", "common"))


def _elect(candidates: DataFrame, pivots: int, *region: str) -> DataFrame:
    """Up to ``pivots`` documents of each region, spread by hash, the same ones in neighbouring regions."""
    return (candidates.groupBy(*region, F.pmod(F.xxhash64("x"), F.lit(pivots)).alias("part"))
            .agg(F.min(F.struct("x", "n")).alias("pivot"))
            .select(*region, F.col("pivot.x").alias("y"), F.col("pivot.n").alias("m")))


def _pivot_pairs(regions: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Every document of a region with the pivots there."""
    return (regions.join(pivots, "site").filter((F.col("x") != F.col("y")) & _in_reach(percent))
            .groupBy(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).agg(F.count("*").alias("common")))


def _voronoi_cells(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Split each ``cell`` among pivots: a document goes to its nearest pivot and to those within its window.

    If documents x and y with pivots p and q are linked, then d(x, q) <= d(x, p) + 2 * limit, so that
    every linked pair still meets in a cell.
    """
    pivots = _elect(cells, PIVOTS, "cell").join(
        sets.select(F.col("row").alias("y"), F.col("shingles").alias("other")), "y")
    common = F.size(F.array_intersect("shingles", "other"))
    reached = cells.join(sets.select(F.col("row").alias("x"), "shingles"), "x").join(pivots, "cell").select(
        "cell", "x", "n", "y", (1 - common / (F.col("n") + F.col("m") - common)).alias("distance"))
    nearest = reached.groupBy("cell", "x").agg(F.min("distance").alias("nearest"))
    # A thousandth more than the limit keeps rounding from parting a pair.
    return (reached.join(nearest, ["cell", "x"])
            .filter(F.col("distance") - F.col("nearest") <= 2 * (1 - percent / 100) + 0.001)
            .select(F.xxhash64("cell", "y").alias("cell"), "x", "n"))


def _blocks(cells: DataFrame) -> DataFrame:
    """Cut cells that pivots can't part into blocks, and pair every two blocks in a cell of their own."""
    count = F.ceil(2 * F.col("crowd") / CELL).cast("int")
    own = F.pmod(F.xxhash64(F.lit("block"), "x"), count).cast("int")
    with_all = F.transform(F.sequence(F.lit(0), count - 1),
                           lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other)))
    return cells.select(F.explode(with_all).alias("cell"), "x", "n")


def _sized(cells: DataFrame) -> DataFrame:
    cells = staged(cells, "cells")
    return cells.join(cells.groupBy("cell").agg(F.count("*").alias("crowd")), "cell")


def _bounded_cells(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Crowded regions, split again and again until a cell has about ``CELL`` documents at most."""
    cells = _sized(crowded.select(F.col("site").alias("cell"), "x", "n"))
    done = cells.filter(F.col("crowd") <= CELL).select("cell", "x", "n")
    rows = None
    while not (large := cells.filter(F.col("crowd") > CELL)).isEmpty():
        before, rows = rows, large.count()
        if before is not None and rows > before // 2:
            return done.union(_blocks(large))
        cells = _sized(_voronoi_cells(large.select("cell", "x", "n"), sets, percent))
        done = done.union(cells.filter(F.col("crowd") <= CELL).select("cell", "x", "n"))
    return done


def cell_links(n: np.ndarray, shingles: list[np.ndarray], percent: int, large: int) -> tuple[np.ndarray, np.ndarray]:
    """For each document of a cell the first one that sure links lead to, and pairs still apart that may be linked."""
    count = len(n)
    owner = np.repeat(np.arange(count), [len(s) for s in shingles])
    _, column, times = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    kept = times[column] > 1
    owner, column = owner[kept], (np.cumsum(times > 1) - 1)[column[kept]]
    common = np.zeros((count, count), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 2048):
        now = (column >= low) & (column < low + 2048)
        held = np.zeros((count, 2048), np.float32)
        held[owner[now], column[now] - low] = 1
        common += held @ held.T
    surplus = _surplus(common.astype(np.int64), n[:, None], n[None, :], percent)
    doubt = np.where(np.maximum(n[:, None], n[None, :]) >= large, _doubt(n[:, None], n[None, :], percent), 0)
    linked = surplus >= doubt
    np.fill_diagonal(linked, True)
    label = np.arange(count)
    while True:
        least = np.array([label[row].min() for row in linked])
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label, np.argwhere(np.tril((surplus > -doubt) & ~linked & (label[:, None] != label[None, :])))
        label = least


def _joined_cells(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x``, ``y`` that connect whatever is connected within a cell; not ``sure`` if chance may have a part."""
    large = LARGE

    def join(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        x = cell.column("x").to_numpy()
        first, close = cell_links(cell.column("n").to_numpy(), [s.values.to_numpy() for s in cell.column("shingles")],
                                  percent, large)
        own = np.flatnonzero(first != np.arange(len(x)))
        return pa.table({"x": np.concatenate([x[own], x[close[:, 0]]]), "y": np.concatenate([x[first[own]], x[close[:, 1]]]),
                         "sure": np.arange(len(own) + len(close)) < len(own)})

    return (cells.distinct().join(sets.select(F.col("row").alias("x"), "shingles"), "x")
            .groupBy("cell").applyInArrow(join, "x long, y long, sure boolean"))


def jaccard_components(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document row: ``doc_id``, ``text_key``, set size ``n``, ``label`` and ``component_id``, its least document.

    Two documents link when their sets of ``size``-word shingles overlap by ``percent`` of the union.
    """
    rows = documents.select(documents["doc_id"].cast("long").alias("doc_id"),
                            documents["text"].cast("string").alias("text"),
                            F.xxhash64(documents["text"].cast("string")).alias("text_key"))
    sketches = _sketches(rows, size, percent)
    worded = sketches.filter("n > 0")
    equal = staged(worded.groupBy("print_a", "print_b").agg(F.min("row").alias("set")), "equal-sets")
    sets = sketches.join(equal.select(F.col("set").alias("row")), "row", "left_semi")

    # Most regions hold one document and end here, so all of them are moved once and only the others written.
    crowd = F.count("*").over(Window.partitionBy("site"))
    placed = staged(sets.select(F.explode("sites").alias("site"), F.col("row").alias("x"), "n")
                    .withColumn("crowd", crowd).filter("crowd > 1"), "shared-regions")
    links = _Links(rows, sets, size, percent)
    # Most near copies are near to the same few pivots; what these settle needs no other comparison.
    links.compare(_pivot_pairs(placed, _elect(placed, FIRST_PIVOTS, "site"), percent)
                  .filter(F.col("common") >= SHARED).select("x", "y"))
    labelled = staged(links.label(placed, "x", "label"), "labelled-regions")
    parted = labelled.groupBy("site").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    labelled = labelled.join(parted.filter("least < most").select("site"), "site")
    links.settle(staged(_region_pairs(labelled.filter(F.col("crowd") <= CROWDED), percent), "near-pairs"))
    cells = _bounded_cells(labelled.filter(F.col("crowd") > CROWDED), sets, percent)
    links.decide(_joined_cells(cells, sets, percent))

    labelled = links.label(equal.withColumnRenamed("set", "x"), "x", "label")
    members = (sketches.select("row", "doc_id", "text_key", "n", "print_a", "print_b")
               .join(labelled.select("print_a", "print_b", F.col("label")), ["print_a", "print_b"], "left")
               .withColumn("label", F.when(F.col("n") > 0, F.col("label")).otherwise(-1 - F.col("row"))))
    names = members.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return members.join(names, "label").select("doc_id", "text_key", "n", "label", "component_id")


def near_duplicate_report(documents: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: its number of shingles and the least document that links lead to."""
    return jaccard_components(documents, size, percent).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the least key, with all its columns."""
    found = staged(jaccard_components(documents, size, percent), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    leaders = found.groupBy("label").agg(first).select(
        F.col("first.doc_id").alias("_first_id"), F.col("first.text_key").alias("_first_text"))
    repeated = (found.filter("n > 0").groupBy("doc_id", "text_key").agg(F.count("*").alias("rows")).filter("rows > 1")
                .select(F.col("doc_id").alias("_first_id"), F.col("text_key").alias("_first_text")))

    def same(keys: DataFrame):
        return (documents["doc_id"].cast("long").eqNullSafe(keys["_first_id"])
                & (F.xxhash64(documents["text"].cast("string")) == keys["_first_text"]))

    chosen = documents.join(leaders, same(leaders), "left_semi")
    once = chosen.join(repeated, same(repeated), "left_anti")
    return once.union(chosen.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
