"""Token counts from a compiled finite-state tokenizer.

The merge list becomes a deterministic transducer over bytes whose transitions
carry the change in the number of tokens, so counting needs no token list.  A
state holds what the rest of a pre-token can still depend on: the open starts
(suffixes that some token continues), the last token before each and its
count.  States are compiled when a text first reaches them.

All distinct pre-tokens of a slice run through the transducer side by side.  A
pre-token's map sends every state to the start state and adds its count, so
the maps of a whole text compose by one prefix sum.

Defined results: a null or empty text has 0 tokens; rows with repeated keys are
counted one by one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewpulse.llm import textarrays as ta
from reviewpulse.llm.pretokens import PretokenTable, Vocabulary, pretoken_rows

OVER_LIMIT = 512
MAX_STATES = 120_000
"""Compiled states, of about 2 KB each, after which compiling starts anew; results don't depend on it."""
COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class CountingTransducer:
    """Deterministic byte transducer whose transitions carry token counts."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.special = vocabulary.ids, vocabulary.special
        self.rank = {pair: k for k, pair in enumerate(vocabulary.merges)}
        self.continued = {t[:k] for t in self.ids for k in range(1, len(t))}
        self.fits = lru_cache(maxsize=1 << 19)(self._fits)
        self._clear()

    def _clear(self) -> None:
        start = ((b"", None, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.following = np.full((1024, 256), -1, np.int32)
        self.added = np.zeros((1024, 256), np.int32)

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay apart when they stand side by side."""
        parts = [bytes([b]) for b in left + right]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            k = ranks.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts == [left, right]

    def _compile(self, state: int, byte: int) -> None:
        """Add the transition of a state for one more byte."""
        open_starts, found = [], None
        for text, before, count in self.states[state]:
            text += bytes([byte])
            if found is None and text in self.ids and (before is None or self.fits(before, text)):
                found = (text, count + 1)
            if text in self.continued:
                open_starts.append((text, before, count))
        last, added = found
        key = (*((text, before, count - added) for text, before, count in open_starts), (b"", last, 0))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
            if number == len(self.following):
                self.following = np.concatenate([self.following, np.full_like(self.following, -1)])
                self.added = np.concatenate([self.added, np.zeros_like(self.added)])
        self.following[state, byte], self.added[state, byte] = number, added

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each pre-token; all run side by side."""
        if len(self.states) > MAX_STATES:
            self._clear()
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-lengths, kind="stable")
        text = np.frombuffer(b"".join(pieces), np.uint8)
        at = (np.cumsum(lengths) - lengths)[order]
        going = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        state, total = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        for step, n in enumerate(going.tolist()):
            byte, now = text[at[:n] + step], state[:n]
            new = np.flatnonzero(self.following[now, byte] < 0)
            for code in np.unique(now[new] * 256 + byte[new]).tolist():
                self._compile(code >> 8, code & 255)
            total[:n] += self.added[now, byte]
            state[:n] = self.following[now, byte]
        out = np.empty(len(pieces), np.int64)
        out[order] = total
        for k, piece in enumerate(pieces):
            if piece in self.special:
                out[k] = 1
        return out


@lru_cache(maxsize=1)
def _counter(definition: str) -> tuple[PretokenTable, tuple[bytes, ...]]:
    transducer = CountingTransducer(Vocabulary(definition))
    table = PretokenTable(lambda pieces: (transducer.count(pieces), np.ones(len(pieces), np.int64)))
    return table, tuple(transducer.special)


def count_tokens(texts: pa.Array, definition: str) -> np.ndarray:
    """Number of tokens of each text of an Arrow column."""
    table, special = _counter(definition)
    rows, bounds = pretoken_rows(texts, table, special)
    return ta.sums(table.ids[rows], bounds)


def token_counts(documents: DataFrame, definition: str, limit: int = OVER_LIMIT) -> DataFrame:
    """One row per document with its bytes and tokens; ``definition`` is the tokenizer file's content."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch):
                tokens = count_tokens(part.column("text"), shared.value)
                _, offsets = ta.text_bytes(part.column("text"), copy=False)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)),
                    "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit)})

    return documents.select(documents["doc_id"].cast("long"), documents["text"].cast("string")).mapInArrow(
        counted, COUNTS)
