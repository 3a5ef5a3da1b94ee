"""Quality rules from repetition: how much of a text sits in repeated n-grams and lines.

Rolling hashes of several n-gram lengths mark every word that lies inside an
n-gram found twice or more in the same text; the share of characters in such
words, and in lines that repeat an earlier line, decides.  All of it is local
to one document, so the job is one scan without a shuffle.

Defined results: a null or empty text has no words and fails; repeated rows
and repeated keys are judged row by row; other columns are ignored or, in
``keep_well_formed``, passed through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewpulse.llm import textarrays as ta

MAX_NGRAM_SHARE = {5: 0.30, 7: 0.28, 10: 0.25}
"""Largest share of characters inside repeated n-grams, first occurrence included, by length in words."""
MAX_LINE_SHARE = 0.20
"""Largest share of characters in lines that repeat an earlier line."""
MIN_WORDS = 50

MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, dup_line_share double, dup_ngram_share array<double>")

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _covered(words: np.ndarray, text_of: np.ndarray, length: int) -> np.ndarray:
    """Words inside an n-gram that its own text holds at least twice."""
    out = np.zeros(len(words), bool)
    if len(words) < length:
        return out
    whole = np.flatnonzero(text_of[:len(words) - length + 1] == text_of[length - 1:])
    keys = ta.rolling_hashes(words, length)[whole] ^ ta.mix(text_of[whole].astype(np.uint64))
    at = whole[ta.repeated(keys)]
    if len(at):
        change = np.zeros(len(words) + 1, np.int32)
        change[at] += 1
        change[at + length] -= 1
        out = np.cumsum(change[:-1]) > 0
    return out


def measure(texts: pa.Array, ngram_shares: dict[int, float] | None = None,
            max_line_share: float = MAX_LINE_SHARE) -> dict[str, np.ndarray]:
    """Repetition measures and verdict of each text of an Arrow column."""
    limits = ngram_shares or MAX_NGRAM_SHARE
    data, offsets = ta.text_bytes(texts)
    size, count = int(offsets[-1]), len(offsets) - 1
    body = data[:size]
    letters = np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80, dtype=np.int64)])

    starts, ends = ta.spans(ta.SPACE_TABLE[body], offsets)
    bounds = ta.per_text(starts, offsets)
    n_words = np.diff(bounds)
    text_of = np.repeat(np.arange(count), n_words)
    words = ta.mix(ta.hash_spans(data, starts, ends))
    chars = letters[ends] - letters[starts]
    word_chars = ta.sums(chars, bounds)
    n_repeat = ta.sums(_covered(words, text_of, 3), bounds)
    shares = [ta.sums(chars * _covered(words, text_of, n), bounds) / np.maximum(word_chars, 1) for n in limits]

    line_starts, line_ends = ta.spans(body != 0x0A, offsets)
    first_word = np.searchsorted(starts, line_starts)
    worded = (first_word < len(starts)) & (np.append(starts, size)[first_word] < line_ends)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_bounds = ta.per_text(line_starts, offsets)
    line_text = np.repeat(np.arange(count), np.diff(line_bounds))
    keys = ta.hash_spans(data, line_starts, line_ends) ^ ta.mix(line_text.astype(np.uint64))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    line_chars = letters[line_ends] - letters[line_starts]
    line_share = ta.sums(line_chars * again, line_bounds) / np.maximum(ta.sums(line_chars, line_bounds), 1)

    failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    repetitive = line_share > max_line_share
    for share, limit in zip(shares, limits.values()):
        repetitive |= share > limit
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": ta.sums(_SYMBOLS[body], offsets),
            "n_dup_lines": ta.sums(again, line_bounds), "n_repeat_words": n_repeat, "base_failed": failed,
            "kept": ~failed & ~repetitive, "dup_line_share": line_share,
            "dup_ngram_share": np.stack(shares, axis=1)}


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch):
            found = measure(part.column("text"))
            shares = found.pop("dup_ngram_share")
            arrays = {"doc_id": part.column("doc_id")} | {k: pa.array(v) for k, v in found.items()}
            arrays["dup_ngram_share"] = pa.ListArray.from_arrays(
                pa.array(np.arange(len(shares) + 1, dtype=np.int32) * shares.shape[1]), pa.array(shares.ravel()))
            yield pa.RecordBatch.from_pydict(arrays)


def repetition_measures(documents: DataFrame) -> DataFrame:
    """One row per document: its word and repetition counts, and whether it is kept."""
    return documents.select(documents["doc_id"].cast("long"), documents["text"].cast("string")).mapInArrow(
        _measured, MEASURES)


def keep_well_formed(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                yield part.filter(pa.array(measure(part.column("text"))["kept"]))

    return documents.mapInArrow(passing, documents.schema)
