"""Token sequences: every id in one place, little padding, and the placement rule itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewpulse.llm import packing
from tests.llm.conftest import prose, rows


@pytest.fixture(scope="module")
def word_definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_ids_equal_the_library(word_definition):
    library = Tokenizer.from_str(word_definition)
    texts = [r[1] for r in rows()] + ["It's,we'LL (\"SO\") ... a.b 1,23", "J̌x H̱ Áb, İ İ", "a<|endoftext|>B <|ENDOFTEXT|> C",
                                      "don't'sx ,'s.'t ''ve", " a B\u0085c ẞ ΣΣ", "x\x00y \x1cZ"]
    for group in ([t] for t in texts), [texts]:  # one by one and all at once
        for part in group:
            ids, bounds = packing.word_token_ids(pa.array(part if isinstance(part, list) else [part], pa.string()), word_definition)
            want = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in (part if isinstance(part, list) else [part])]
            assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == want


@pytest.mark.parametrize("length", [64, 4096])
def test_pieces_cover_every_id_once(documents, no_documents, word_definition, length):
    library = Tokenizer.from_str(word_definition)
    want = Counter()
    for r in rows():
        want[r[0]] += len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1
    pieces = packing.packed_pieces(packing.pack_documents(documents, word_definition, length)).collect()
    found, sequences = Counter(), defaultdict(list)
    for p in pieces:
        found[p["doc_id"]] += p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert found == want
    text = {r[0]: np.array(library.encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4") for r in rows()}
    assert all(p["ids_crc32"] == zlib.crc32(text[p["doc_id"]][p["start"]:p["start"] + p["length"]].tobytes())
               and p["doc_tokens"] == len(text[p["doc_id"]]) for p in pieces)
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        size = sum(n for _, n in own)
        assert size == length or size < length and size & (size - 1) == 0
    assert packing.pack_documents(no_documents, word_definition).count() == 0


def test_each_piece_goes_where_the_sum_of_squares_is_least():
    packer, rng = packing.LevelPacker(20, max_open=10_000), random.Random(1)
    for _ in range(300):
        size = rng.choice([3, 7, 8, 11, 19])
        before = packer.counts.copy()

        def cost(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 20
            return int((after ** 2).sum())

        levels = [h for h in range(20 - size + 1) if h == 0 or before[h]]
        packer.add(0, np.zeros(size, np.int64))
        assert int((packer.counts ** 2).sum()) == min(map(cost, levels))


def test_open_sequences_are_bounded():
    packer = packing.LevelPacker(100, max_open=8)
    done = []
    for k in range(500):
        done += packer.add(k, np.full(51 + k % 9, k))
        assert packer.n_open <= 8
    done += packer.finish()
    total = Counter()
    for sequence in done:
        for key, start, ids, _ in sequence.parts():
            assert (ids == key).all()
            total[key] += len(ids)
    assert total == {k: 51 + k % 9 for k in range(500)}
