"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring of hashes; a key belongs to the next
point clockwise.  A shard takes no more rows than its even share, and keys that
find it full go on clockwise to the next shard with room.  Row counts therefore
differ by one at most, while all keys but the overflow stay where plain
consistent hashing puts them.

The rows between two points share the same way around the ring, so the overflow
is settled on counts per arc, a table whose size depends on the number of
points alone.  Rows are ranked by writing them once in ring order and counting
the rows of the files before, so neither a window nor a task ever holds an arc.

Defined results: null keys hash like any value; repeated rows are placed one by
one; a null text has size 8 and the checksum of no bytes; an empty table gives
no rows; other columns are ignored.
"""

from __future__ import annotations

from collections import deque

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.llm.staging import staged

SHARDS = 24
POINTS_PER_SHARD = 64
ROW_OVERHEAD_BYTES = 8
PLACED = "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int"
_RING = 1 << 32


def ring_points(spark, shards: int, points: int) -> list[tuple[int, int]]:
    """Sorted (position, shard) of all virtual nodes."""
    nodes = spark.range(shards * points).select(
        F.pmod(F.xxhash64(F.lit("node"), (F.col("id") / points).cast("int"), F.col("id") % points),
               F.lit(_RING)).alias("position"), (F.col("id") / points).cast("int").alias("shard"))
    return sorted((r["position"], r["shard"]) for r in nodes.collect())


def settle(arcs: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of all arcs: (arc, first rank, past the last rank, shard, first slot).

    ``arcs`` counts the rows of each arc clockwise, ``owners`` names the shard at its end.
    Each shard first takes rows of its own arcs; the rest moves clockwise until a shard has room.
    """
    total = sum(arcs)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    placed = []

    def take(arc: int, start: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - used[shard])
        if taken:
            placed.append((arc, start, start + taken, shard, used[shard]))
            used[shard] += taken
        return taken

    waiting = deque()
    overflow = {}
    for arc, count in enumerate(arcs):
        taken = take(arc, 0, count, owners[arc])
        if taken < count:
            overflow[arc] = (taken, count - taken)
    for step in range(2 * len(arcs)):
        point = step % len(arcs)
        while waiting and used[owners[point]] < room[owners[point]]:
            arc, start, count = waiting.popleft()
            taken = take(arc, start, count, owners[point])
            if taken < count:
                waiting.appendleft((arc, start + taken, count - taken))
        if step < len(arcs) and point in overflow:
            waiting.append((point, *overflow[point]))
    return placed


def _in_order(ranked: DataFrame) -> DataFrame:
    """Number the rows of a table that was written in order: ``rank`` counts from 0 over all its files."""
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = F.sum("rows").over(Window.orderBy(part, "file").rowsBetween(Window.unboundedPreceding, -1))
    files = staged(ranked.groupBy("file").agg(F.count("*").alias("rows"))
                   .select("file", F.coalesce(before, F.lit(0)).alias("before")), "ring-files")
    return ranked.join(files, "file").withColumn("rank", F.col("row") + F.col("before"))


def bounded_ring_shards(documents: DataFrame, shards: int = SHARDS, points: int = POINTS_PER_SHARD) -> DataFrame:
    """One row per document row: its size and checksum, its shard and its slot there."""
    spark = documents.sparkSession
    ring = ring_points(spark, shards, points)
    text = F.coalesce(documents["text"].cast("string").cast("binary"), F.lit("").cast("binary"))
    rows = documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.lit("key"), documents["doc_id"].cast("long")), F.lit(_RING)).alias("position"),
        F.monotonically_increasing_id().alias("tie"))
    find_arc = Bucketizer(splits=[float("-inf"), *sorted({float(p) for p, _ in ring}), float("inf")],
                          inputCol="position", outputCol="arc")
    order = ["position", "doc_id", "text_crc32", "tie"]
    # Written once before it is sampled and sorted, so that the texts are read once and ties stay the same.
    once = staged(rows, "ring-rows")
    ranked = staged(once.repartitionByRange(*order).sortWithinPartitions(*order), "ring-order").select(
        "doc_id", "size", "text_crc32", "position",
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))

    owners = {float(p): shard for p, shard in reversed(ring)}
    owners = [owners[p] for p in sorted(owners)]
    owners.append(owners[0])  # past the last point the ring begins anew
    counts = {int(r["arc"]): r["count"] for r in find_arc.transform(once).groupBy("arc").count().collect()}
    arcs = [counts.get(a, 0) for a in range(len(owners))]
    begins = [0]
    for count in arcs:
        begins.append(begins[-1] + count)
    if not begins[-1]:
        return spark.createDataFrame([], PLACED)
    runs = sorted((begins[arc] + start, shard, slot) for arc, start, _, shard, slot in settle(arcs, owners, shards))
    find_run = Bucketizer(splits=[-1.0, *[float(start) for start, _, _ in runs], float("inf")],
                          inputCol="rank", outputCol="run")
    # As many rows as the ring has arcs, and at most one more for each shard that fills up within one.
    runs = spark.createDataFrame([(float(k), *run) for k, run in enumerate(runs, 1)],
                                 "run double, first long, shard int, first_slot long")
    return (find_run.transform(_in_order(ranked)).join(F.broadcast(runs), "run")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
