"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Letters are dealt into a few groups, and every word becomes the vector of how
many of its letters fall into each group.  A single edit adds at most one
letter to one group and takes at most one from another.  The vectors are kept
in a trie, one level per group; the search for a word's neighbours walks down
with a budget of one surplus and one deficit letter and drops a branch as soon
as it would need more.  The words at the leaves it reaches are compared letter
by letter.

The trie is spread over the cluster by its first levels: so many that a branch
holds ``BRANCH_WORDS`` words, and a branch that is still larger is dealt to
several tasks.  A word is sent to every branch within its budget and comes back
as one row per branch, with the number of words near it and the most frequent
one, so no list of pairs is ever made.

A word's form is its most frequent near word (of equal ones the first in
code-point order) if that is at least ``MORE_FREQUENT`` times as frequent.
Forms of forms lead to a root; since each step is to a more frequent word, there
are no circles.

Defined results: null and short words (``MIN_LENGTH``) and rare ones
(``MIN_COUNT``) are left out; rows of the same word add up; letter case counts;
an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from reviewpulse.llm.staging import staged

MIN_LENGTH = 5
MIN_COUNT = 3
MORE_FREQUENT = 2
GROUPS = 12
"""Letter groups, which are the levels of the trie."""
BRANCH_WORDS = 1 << 16
_DIGIT = 7
"""Largest count that a branch's name tells apart; larger ones share a branch."""
_BITS = 3
_WALK_WORDS = 2048
_PAIRS = 1 << 21
_SURE = 2
"""Letters at one end of two near words that must agree, as each has ``2 * _SURE`` letters at least."""


def letter_groups(vocabulary: DataFrame, groups: int = GROUPS) -> dict[int, int]:
    """Group of every character: the frequent ones are dealt out first, so that groups tell words apart.

    There are no more rows to fetch than Unicode has characters.
    """
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("c")).filter("c <> ''").groupBy("c").count()
    ranked = sorted(((r["count"], r["c"]) for r in letters.collect()), reverse=True)
    turn = [*range(groups), *reversed(range(groups))]
    return {ord(c): turn[k % len(turn)] for k, (_, c) in enumerate(ranked)}


class Words:
    """Words as one array of code points, with the letter-group counts of each."""

    def __init__(self, words: list[str], groups: dict[int, int], levels: int):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.data = np.frombuffer("".join(words).encode("utf-32-le") + bytes(4), np.uint32)
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        self.starts, self.lengths = self.bounds[:-1], lengths
        letters, which = np.unique(self.data[:-1], return_inverse=True)
        group = np.array([groups.get(int(c), 0) for c in letters], np.int64)[which]
        own = np.repeat(np.arange(len(words)), lengths)
        self.counts = np.bincount(own * levels + group, minlength=len(words) * levels).reshape(-1, levels)
        # A single edit leaves both letters at the start or both at the end alone.
        first, last = self.starts, self.bounds[1:] - 1
        pair = lambda at, step: (self.data[at].astype(np.uint64) << np.uint64(32)) | self.data[at + step]
        self.head, self.tail = (pair(first, 1), pair(last, -1)) if len(words) else (np.zeros(0, np.uint64),) * 2


def near(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """True where word ``i`` of ``a`` and word ``j`` of ``b`` are exactly one edit apart."""
    shorter, longer = np.minimum(a.lengths[i], b.lengths[j]), np.maximum(a.lengths[i], b.lengths[j])
    agree = np.zeros(len(i), np.int64)
    for end in (False, True):
        going, step = np.arange(len(i)), 0
        while len(going):
            one, other = i[going], j[going]
            at = (a.bounds[one + 1] - 1 - step, b.bounds[other + 1] - 1 - step) if end else (
                a.starts[one] + step, b.starts[other] + step)
            going = going[a.data[at[0]] == b.data[at[1]]]
            agree[going] += 1
            step += 1
            going = going[shorter[going] > step]
    # Equal words agree from both ends all the way.
    return (longer - shorter <= 1) & (agree >= longer - 1) & ((longer > shorter) | (agree < 2 * shorter))


class VectorTrie:
    """Trie over the letter-group counts of words; a leaf holds the words with one vector."""

    def __init__(self, words: Words):
        counts = words.counts
        self.order = np.lexsort(counts.T[::-1])
        vectors = counts[self.order]
        fresh = np.ones(len(vectors), bool)
        self.levels, node = [], np.zeros(len(vectors), np.int64)
        for level in range(counts.shape[1]):
            changed = np.any(vectors[1:, :level + 1] != vectors[:-1, :level + 1], axis=1)
            fresh = np.concatenate([[True], changed])
            # Children are named by their parent and their count, which sorts them.
            self.levels.append((node[fresh] << 32) | vectors[fresh, level])
            node = np.cumsum(fresh) - 1
        self.leaf_bounds = np.append(np.flatnonzero(fresh), len(vectors))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``vectors`` and a leaf within one surplus and one deficit letter of it."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        more = less = np.zeros(len(vectors), bool)
        for level, children in enumerate(self.levels):
            found = []
            for change in (-1, 0, 1):
                can = np.flatnonzero(~more) if change > 0 else np.flatnonzero(~less) if change < 0 else np.arange(len(row))
                count = vectors[row[can], level] + change
                can, count = can[count >= 0], count[count >= 0]
                name = (node[can] << 32) | count
                at = np.minimum(np.searchsorted(children, name), len(children) - 1)
                there = children[at] == name
                can, at = can[there], at[there]
                found.append((row[can], at, more[can] | (change > 0), less[can] | (change < 0)))
            row, node, more, less = map(np.concatenate, zip(*found))
        return row, node


def best_neighbours(index: Words, ranks: np.ndarray, trie: VectorTrie, asked: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each asked word, how many words of the index are near it and the least rank among them."""
    size = len(asked.lengths)
    n_near, best = np.zeros(size, np.int64), np.full(size, len(ranks), np.int64)
    for begin in range(0, size, _WALK_WORDS):
        row, leaf = trie.search(asked.counts[begin:begin + _WALK_WORDS])
        first, width = trie.leaf_bounds[leaf], trie.leaf_bounds[leaf + 1] - trie.leaf_bounds[leaf]
        ends = np.cumsum(width)
        total = int(ends[-1]) if len(ends) else 0
        for low in range(0, total, _PAIRS):
            pair = np.arange(low, min(low + _PAIRS, total))
            at = np.searchsorted(ends, pair, side="right")
            i = row[at] + begin
            j = trie.order[first[at] + pair - (ends[at] - width[at])]
            sure = (asked.head[i] == index.head[j]) | (asked.tail[i] == index.tail[j])
            i, j = i[sure], j[sure]
            close = near(asked, i, index, j)
            i, j = i[close], j[close]
            n_near += np.bincount(i, minlength=size)
            np.minimum.at(best, i, ranks[j])
    return n_near, best


def _branch(counts: np.ndarray, levels: int) -> np.ndarray:
    """Name of the branch that begins with the first ``levels`` counts."""
    digits = np.minimum(counts[:, :levels], _DIGIT)
    return (digits << (_BITS * np.arange(levels))).sum(axis=1)


def _routes(counts: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word and a branch that may hold words near it."""
    digits, own = np.minimum(counts[:, :levels], _DIGIT), _branch(counts, levels)
    words, branches = [np.arange(len(own))], [own]
    one = [1 << (_BITS * k) for k in range(levels)]
    can_add, can_take = digits < _DIGIT, digits > 0
    for k in range(levels):
        for allowed, change in ((can_add[:, k], one[k]), (can_take[:, k], -one[k]), *(
                (can_add[:, k] & can_take[:, m], one[k] - one[m]) for m in range(levels) if m != k)):
            at = np.flatnonzero(allowed)
            words.append(at)
            branches.append(own[at] + change)
    return np.concatenate(words), np.concatenate(branches)


def _branch_levels(vocabulary: DataFrame, groups: dict[int, int], levels: int, branch_words: int) -> int:
    """The fewest first levels that leave no branch larger than ``branch_words``, if any do."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Words(batch.column("word").to_pylist(), groups, levels).counts
            for depth in range(1, levels + 1):
                branch, n = np.unique(_branch(counts, depth), return_counts=True)
                yield pa.RecordBatch.from_pydict({"depth": np.full(len(n), depth), "branch": branch, "n": n})

    sizes = (vocabulary.select("word").mapInArrow(counted, "depth long, branch long, n long")
             .groupBy("depth", "branch").agg(F.sum("n").alias("n")).groupBy("depth").agg(F.max("n").alias("n")))
    return min((r["depth"] for r in sizes.collect() if r["n"] <= branch_words), default=levels)  # a row per level


def near_words(vocabulary: DataFrame, levels: int = GROUPS, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """``word``, ``n_near``, and the most frequent near word ``near`` with its count ``near_n``.

    ``vocabulary`` has each ``word`` once, with its count ``n``; words without a near one have no row.
    """
    groups = letter_groups(vocabulary, levels)
    depth = _branch_levels(vocabulary, groups, levels, branch_words)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Words(batch.column("word").to_pylist(), groups, levels).counts
            own = _branch(counts, depth)
            rows, branches = _routes(counts, depth)
            for asked, at, branch in ((False, np.arange(len(own)), own), (True, rows, branches)):
                chosen = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(branch), pa.array(np.full(len(at), asked)), *chosen.columns],
                                                 ["branch", "asked", "word", "n"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, branch, index = [], None, None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64)
                             for k in ("branch", "part", "asked")])
            cuts = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
            for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if begin == end:
                    continue
                rows, (key, part, asked) = batch.slice(begin, end - begin), keys[:, begin]
                if (key, part) != branch:
                    held, branch, index = [], (key, part), None
                if not asked:
                    held += zip((-rows.column("n").to_numpy()).tolist(), rows.column("word").to_pylist())
                    continue
                if not held:
                    continue
                if index is None:
                    held.sort()  # the most frequent first, then in code-point order
                    index = Words([w for _, w in held], groups, levels)
                    trie = VectorTrie(index)
                words = rows.column("word")
                n_near, best = best_neighbours(index, np.arange(len(held)), trie, Words(words.to_pylist(), groups, levels))
                some = np.flatnonzero(n_near)
                if len(some):
                    yield pa.RecordBatch.from_arrays([
                        words.take(pa.array(some)), pa.array(n_near[some]), pa.array([held[k][0] for k in best[some]]),
                        pa.array([held[k][1] for k in best[some]])], ["word", "n_near", "minus_n", "near"])

    routes = staged(vocabulary.select("word", "n").mapInArrow(routed, "branch long, asked boolean, word string, n long"),
                    "word-routes")
    parts = staged(routes.filter("not asked").groupBy("branch").agg(
        F.ceil(F.count("*") / branch_words).cast("int").alias("parts")), "trie-branches")
    part = F.when(F.col("asked"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("word"), "parts").cast("int")))
    found = (routes.join(parts, "branch").withColumn("part", F.explode(part)).drop("parts")
             .repartition("branch", "part").sortWithinPartitions("branch", "part", "asked")
             .select("branch", "part", "asked", "word", "n")
             .mapInArrow(searched, "word string, n_near long, minus_n long, near string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for rows of ``word`` and ``form``: forms followed to the last one."""
    links = staged(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("going")), "forms")
    while links.filter("going").limit(1).count():  # every round doubles the steps taken
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("going")), "forms")
    return links.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      more_frequent: int = MORE_FREQUENT, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """One row per word of ``words`` (``word``, and its count ``n``): its form, its root and its near words.

    ``min_length`` must be 4 or more.
    """
    vocabulary = staged(words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
                        .filter(F.col("n") >= min_count), "vocabulary")
    found = vocabulary.join(near_words(vocabulary, branch_words=branch_words), "word", "left")
    has_form = F.col("near_n") >= more_frequent * F.col("n")
    judged = staged(found.select("word", F.when(has_form, F.col("near")).alias("form"), "n",
                                 F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(has_form, F.col("near_n")).alias("form_n")), "near-words")
    return judged.join(_roots(judged.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
