"""Prefix trie of conversations by fixed-length block hashing.

Conversations that begin with the same turns share the work on them: a prompt
cache, or a training set that counts a common beginning once.  The trie has a
node for every distinct beginning, and says how many conversations go through
it and how much text they share below it.

A node is named by a 128-bit hash of its turns.  Turns hash together with their
place, and a beginning's hash combines those of its turns, so the hash of a whole
block of turns carries any beginning ``BLOCK`` turns further at once.
Conversations are grouped by these block digests first, and one conversation then
stands for all that share a block.  Only where different blocks follow the same
beginning are the turns inside them compared one by one.

Each conversation owns the nodes of which it is the least member: the last part
of its own path.  Sums over subtrees are therefore sums along the paths of
conversations, added up per node, and need no walk over the trie's levels.

No step holds a conversation, or the members of a node, in one group: turns are
numbered by their place in a sorted table, running values go from block to block,
and members are joined to text in sorted runs before they are hashed.

Defined results: turns are ordered by ``turn``, null first, then by the hash of
role and text; a null role or text is an empty one; a row that repeats is a turn
of its own; a conversation of ``conversation_ids`` without turns belongs to the
root; rows without a conversation are ignored; without any conversation there is
no node; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from reviewpulse.llm.staging import staged

BLOCK = 4
"""Turns per block."""
CHUNK_IDS = 1 << 16
"""Members whose ids are joined to one text before they are hashed."""
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def _digest(*values: Column) -> Column:
    """128 bits as two numbers."""
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b"))


def _xor(one: Column, other: Column) -> Column:
    return F.struct(one["a"].bitwiseXOR(other["a"]).alias("a"), one["b"].bitwiseXOR(other["b"]).alias("b"))


def _xor_all(digest: str, window=None) -> Column:
    a, b = F.bit_xor(f"{digest}.a"), F.bit_xor(f"{digest}.b")
    return F.struct((a.over(window) if window else a).alias("a"), (b.over(window) if window else b).alias("b"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` from 1, ``turn`` (digest of role and text) and ``chars`` of every turn.

    The place in a conversation is the place in the sorted table minus that of the
    conversation's first turn, so a conversation of any length spreads over tasks.
    """
    text = F.coalesce(turns["text"].cast("string"), F.lit(""))
    role = F.coalesce(turns["role"].cast("string"), F.lit(""))
    rows = staged(turns.filter(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("place"),
        _digest(role, text).alias("turn"), F.char_length(text).cast("long").alias("chars")), "turns")
    order = ["conv_id", "place", "turn.a", "turn.b"]
    ordered = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order), "turns-in-order").select(
        "conv_id", "turn", "chars", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("part"),
        F.col("_metadata.row_index").alias("row"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ordered.groupBy("part").agg(F.count("*").alias("rows")).select(  # one row per file
        "part", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = ordered.join(parts, "part").select("conv_id", "turn", "chars", (F.col("row") + F.col("before")).alias("rank"))
    first = ranked.groupBy("conv_id").agg(F.min("rank").alias("first"))
    return ranked.join(first, "conv_id").select("conv_id", (F.col("rank") - F.col("first") + 1).alias("depth"),
                                                "turn", "chars")


def conversation_paths(turns: DataFrame, conversation_ids: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The nodes on every conversation's way from the root, and the same block by block.

    The first table has ``conv_id``, ``depth``, ``block``, ``node``, ``parent`` and ``chars``;
    the second ``conv_id``, ``block``, ``start`` and ``end`` (the nodes before and at the end of
    the block) and ``last`` (whether the conversation ends there).
    """
    ids = conversation_ids.select(conversation_ids["conv_id"].cast("long").alias("conv_id"))
    roots = ids.filter("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), _digest(F.lit("root")).alias("turn"),
        F.lit(0).cast("long").alias("chars"))
    placed = staged(numbered_turns(turns).union(roots).select(
        "conv_id", "depth", F.floor(F.col("depth") / block).alias("block"),
        _digest(F.col("depth"), F.col("turn")).alias("turn"), "chars"), "turns-placed")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    start = _xor_all("digest", earlier)
    blocks = staged(placed.groupBy("conv_id", "block").agg(_xor_all("turn").alias("digest")).select(
        "conv_id", "block", "digest", F.when(start["a"].isNull(), nothing).otherwise(start).alias("start"),
        F.lead("block").over(Window.partitionBy("conv_id").orderBy("block")).isNull().alias("last")).select(
        "conv_id", "block", "start", _xor(F.col("start"), F.col("digest")).alias("end"), "last"), "blocks")
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    paths = placed.join(blocks.select("conv_id", "block", "start"), ["conv_id", "block"]).select(
        "conv_id", "depth", "block", _xor(F.col("start"), _xor_all("turn", inside)).alias("node"), "turn", "chars")
    return staged(paths.select("conv_id", "depth", "block", "node", _xor(F.col("node"), F.col("turn")).alias("parent"),
                               "chars"), "paths"), blocks


def trie_nodes(paths: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per node: ``node``, ``parent``, ``depth``, ``chars``, ``n_convs`` and ``conv_id``, its least member."""
    shared = staged(blocks.groupBy("block", "start", "end").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id")), "shared-blocks")
    siblings = shared.groupBy("start").agg(F.count("*").alias("siblings"))
    standing = paths.join(shared.join(siblings, "start").select("conv_id", "block", "n", "siblings"), ["conv_id", "block"])
    columns = ["node", "parent", "depth", "chars"]
    alone = standing.filter("siblings = 1").select(*columns, F.col("n").alias("n_convs"), "conv_id")
    compared = standing.filter("siblings > 1").groupBy(*columns).agg(
        F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return staged(alone.union(compared), "nodes")


def subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node, ``n_leaves`` and ``saved_tokens`` of its subtree.

    What a conversation owns at or below a place of its path counts for the node there.
    """
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    owned = nodes.join(children, "node", "left").select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).alias("leaf"))
    values = staged(paths.select("conv_id", "depth", "block", "node").join(owned, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "block", "node", F.coalesce("saved", F.lit(0)).alias("saved"),
        F.coalesce("leaf", F.lit(0)).alias("leaf")), "owned")
    later = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    after = values.groupBy("conv_id", "block").agg(F.sum("saved").alias("s"), F.sum("leaf").alias("l")).select(
        "conv_id", "block", F.coalesce(F.sum("s").over(later), F.lit(0)).alias("saved_after"),
        F.coalesce(F.sum("l").over(later), F.lit(0)).alias("leaves_after"))
    rest = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(0, Window.unboundedFollowing)
    below = values.join(after, ["conv_id", "block"]).select(
        "node", (F.sum("saved").over(rest) + F.col("saved_after")).alias("saved"),
        (F.sum("leaf").over(rest) + F.col("leaves_after")).alias("leaves"))
    return below.filter("saved > 0 or leaves > 0").groupBy("node").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 per ``node`` of its members' ``conv_id`` in ascending order, as comma-joined numbers.

    A digest is made in one go by nature; sorted tasks first join the ids to long
    texts, so what reads a node with very many members reads few rows, as a stream.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, first = None, [], None
        out: list[tuple] = []
        for batch in batches:
            for a, b, conv in zip(*(batch.column(k).to_pylist() for k in ("a", "b", "conv_id"))):
                if (a, b) != key or len(ids) >= CHUNK_IDS:
                    if ids:
                        out.append((*key, first, ",".join(ids)))
                    key, ids, first = (a, b), [], conv
                    if len(out) >= 4096:
                        yield _columns(out, "a", "b", "first", "ids")
                        out = []
                ids.append(str(conv))
        if ids:
            out.append((*key, first, ",".join(ids)))
        if out:
            yield _columns(out, "a", "b", "first", "ids")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*(batch.column(k).to_pylist() for k in ("a", "b", "ids"))):
                if (a, b) == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    out.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(ids.encode())
            if out:
                yield _columns(out, "a", "b", "ends_sha256")
        if key:
            yield _columns([(*key, digest.hexdigest())], "a", "b", "ends_sha256")

    rows = staged(members.select("node.a", "node.b", "conv_id"), "members")
    runs = staged(rows.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
                  .mapInArrow(joined, "a long, b long, first long, ids string"), "member-runs")
    return (runs.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(hashed, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def _columns(rows: list[tuple], *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))))


def prefix_trie(turns: DataFrame, conversation_ids: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per node of the trie of all conversations, keyed by ``conv_id`` (least member) and ``depth``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversation_ids`` also names
    conversations without turns.
    """
    paths, blocks = conversation_paths(turns, turns if conversation_ids is None else conversation_ids, block)
    nodes = trie_nodes(paths, blocks)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = member_digests(blocks.filter("last").select(F.col("end").alias("node"), "conv_id"))
    return (nodes.join(parents, "parent", "left").join(children, "node", "left")
            .join(subtree_sums(paths, nodes), "node", "left").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")))
