"""Small tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, label string, n long, x long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéf") for _ in range(rng.randint(2, 7))) for _ in range(words))


def rows() -> list[tuple]:
    """Clean, repeated, near-equal, very long, empty and null texts, with columns whose names clash with the operators'."""
    base = prose(1, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    texts = [base, base, near, " ".join([*words[:100], *prose(2, 40).split()]), prose(3, 20_000), "q" * 60_000,
             None, "", " \n\t ", "one", "One", "two words", "same line here\n" * 80, "# * < > | &\n\n" * 40,
             "x " * 200, prose(4, 80).upper(), "日本語 の テキスト 😀 " * 30, "<|endoftext|> it's  a   'test'\r\n12 345",
             prose(5, 49), prose(6, 50)]
    table = [(i, text, "en", f"src{i % 3}.example", None, "a", 1, 2) for i, text in enumerate(texts)]
    return [*table, table[0], (100, prose(7, 60), None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(rows(), COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
