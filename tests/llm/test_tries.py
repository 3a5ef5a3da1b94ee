"""Conversation prefixes and spelling variants against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewpulse.llm import conversation_trie, spelling_variants as sv

TURNS = "conv_id long, turn int, role string, text string, node string, depth int, n long"


def chats() -> list[tuple]:
    """Made-up chat turns: shared beginnings, copies, one very long conversation, nulls, ties and repeated rows."""
    rng, table = random.Random(3), []
    for c in range(60):
        parts = [rng.choice("ab") for _ in range(rng.randint(1, 9))]
        table += [(c, t, "user" if t % 2 else None, w * 3) for t, w in enumerate(parts)]
    table += [(c, t, "user", "same") for c in range(100, 130) for t in range(6)]
    table += [(200, t, "user", str(t // 50)) for t in range(300)]
    table += [(201, None, None, None), (201, None, "user", None), (201, 1, "user", ""), (201, 1, "user", ""), (None, 1, "a", "b")]
    return [(*row, "x", 7, 1) for row in table]


def plain_trie(table: list[tuple], ids: set[int], order: dict) -> list[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text, *_ in table:
        if conv is not None:
            own[conv].append((-1 if turn is None else turn, order[role or "", text or ""], role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own[c])) for c in ids | set(own)}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    sha = lambda convs: hashlib.sha256(",".join(map(str, sorted(convs))).encode()).hexdigest()
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node],
                   saved[node], sha(c for c in convs if len(paths[c]) == len(node))) for node, convs in members.items())


@pytest.mark.parametrize("block, chunk", [(4, 1 << 16), (1, 3), (64, 3)])
def test_prefix_trie(spark, block, chunk, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CHUNK_IDS", chunk)
    table = chats()
    turns = spark.createDataFrame(table, TURNS).repartition(3)
    # Turns of the same number follow the hash of role and text.
    hashes = {(r["role"], r["text"]): (r["a"], r["b"]) for r in turns.fillna("", ["role", "text"]).selectExpr(
        "role", "text", "xxhash64(1, role, text) a", "xxhash64(2, role, text) b").distinct().collect()}
    found = conversation_trie.prefix_trie(turns, spark.range(195, 203).withColumnRenamed("id", "conv_id").union(
        turns.select("conv_id")), block)
    found = sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())
    assert found == plain_trie(table, set(range(195, 203)), hashes)


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def plain_variants(counts: dict[str, int]) -> list[tuple]:
    def close(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    near = {w: [x for x in counts if close(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}
    out = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(out)


def words() -> dict[str, int]:
    rng = random.Random(11)
    found = {"".join(rng.choice("abcé😀") for _ in range(rng.randint(5, 8))): rng.choice([3, 3, 4, 6, 12, 50]) for _ in range(700)}
    return found | {"chain": 200, "chains": 100, "chainse": 50, "chainsen": 25, "q" * 3000: 9, "q" * 3001: 4, "Chain": 3,
                    "q" * 2000 + "x" + "q" * 1000: 3}


@pytest.mark.parametrize("branch_words", [1 << 16, 40])
def test_spelling_variants(spark, branch_words):
    counts = words()
    table = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, None) for w in counts] + [
        ("rarer", 2, "x"), ("abca", 90, "x"), ("", 9, None), (None, 5, None)]
    table = spark.createDataFrame(table, "word string, n long, near string").repartition(3)
    found = sv.spelling_variants(table, branch_words=branch_words).collect()
    assert sorted(map(tuple, found)) == plain_variants(counts)
    assert sv.spelling_variants(table.limit(0)).count() == 0


def test_search_reaches_every_vector_within_the_budget():
    rng = random.Random(2)
    own = sv.Words(["".join(rng.choice("abcd") for _ in range(rng.randint(5, 7))) for _ in range(200)],
                   {ord(c): k for k, c in enumerate("abcd")}, 4)
    trie = sv.VectorTrie(own)
    leaves = own.counts[trie.order[trie.leaf_bounds[:-1]]]
    change = leaves[None] - own.counts[:, None]
    want = (np.maximum(change, 0).sum(-1) <= 1) & (np.maximum(-change, 0).sum(-1) <= 1)
    row, leaf = trie.search(own.counts)
    assert sorted(zip(row.tolist(), leaf.tolist())) == list(zip(*map(np.ndarray.tolist, np.nonzero(want))))
