"""Byte-level BPE pre-tokens of whole text columns, and a table of the distinct ones.

The split into contractions, letters, digits, other signs and white space is a
finite-state transducer over eleven character classes.  It forgets where it
came from after a few characters (``MEMORY``, computed from the table), so a
text is cut into chunks, the state at each chunk's start follows from the last
characters before it, and all chunks run at once.

BPE never merges across pre-tokens, so an encoder has to treat each distinct
one once.  ``PretokenTable`` keeps what it found for them, up to a bounded
number of entries, after which it starts anew; results don't depend on it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from reviewpulse.llm import textarrays as ta

BLANK, SPACE, DIGIT, QUOTE, SIGN, STMD, R, V, L, E, LETTER = range(11)
"""Classes: blank, other white space, digit, apostrophe, other sign, and letters by their part in contractions."""
CLASSES = 11
START, WORD, NUMBER, SIGNS, AFTER_BLANK, AFTER_SPACE, QUOTED, QUOTED_RV, QUOTED_L, CONTRACTED = range(10)
STATES = 10
CUT_HERE, CUT_BEFORE = 1, 2
"""Outputs of a transition: a pre-token begins at this character, or at the one before."""
TABLE_ENTRIES = 600_000
_CHUNK = 128


def _step(state: int, kind: int) -> tuple[int, int]:
    white, letter = kind in (BLANK, SPACE), kind >= STMD
    plain = {BLANK: AFTER_BLANK, SPACE: AFTER_SPACE, DIGIT: NUMBER, QUOTE: QUOTED, SIGN: SIGNS}.get(kind, WORD)
    if state in (QUOTED_RV, QUOTED_L):
        if kind == (E if state == QUOTED_RV else L):
            return CONTRACTED, 0
        following, cut = _step(WORD, kind)  # no contraction: the letter after the apostrophe began a word
        return following, cut | CUT_BEFORE
    if state == QUOTED:
        if letter and kind not in (E, LETTER):
            return {STMD: CONTRACTED, L: QUOTED_L}.get(kind, QUOTED_RV), 0
        return (SIGNS, 0) if kind in (QUOTE, SIGN) else (plain, CUT_HERE)
    if state in (AFTER_BLANK, AFTER_SPACE):
        if white:
            return plain, 0
        if state == AFTER_BLANK:  # the last blank belongs to what follows
            return SIGNS if kind == QUOTE else plain, CUT_BEFORE
        return plain, CUT_BEFORE | CUT_HERE
    if state == SIGNS and kind in (QUOTE, SIGN):
        return SIGNS, 0
    if (state, True) in ((WORD, letter), (NUMBER, kind == DIGIT)):
        return state, 0
    return plain, CUT_HERE


def _transducer() -> tuple[np.ndarray, np.ndarray, int]:
    """Next state and output by state and class (plus ``CLASSES`` for a text's first character), and the memory."""
    following, output = np.zeros((STATES, 2 * CLASSES), np.uint8), np.zeros((STATES, 2 * CLASSES), np.uint8)
    for state in range(STATES):
        for kind in range(CLASSES):
            following[state, kind], output[state, kind] = _step(state, kind)
            first, _ = _step(START, kind)
            following[state, kind + CLASSES] = first
            output[state, kind + CLASSES] = CUT_HERE | CUT_BEFORE * (state in (QUOTED_RV, QUOTED_L))
    memory, reached = 0, {frozenset(range(STATES))}
    while any(len(states) > 1 for states in reached):
        reached = {frozenset(int(following[s, k]) for s in states) for states in reached for k in range(CLASSES)}
        memory += 1
    return following.ravel(), output.ravel(), memory


NEXT, OUTPUT, MEMORY = _transducer()


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every Unicode code point."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", SPACE)):
        for found in regex.finditer(pattern, every):
            low, high = ord(found[0][0]), ord(found[0][-1])
            kinds[low:high + 1] = kind
    for text, kind in ((" ", BLANK), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in text]] = kind
    return kinds


def cut_texts(data: np.ndarray, offsets: np.ndarray, special: tuple[bytes, ...] = ()) -> np.ndarray:
    """Byte positions at which pre-tokens begin; ``special`` strings are pre-tokens of their own."""
    size = int(offsets[-1])
    if not size:
        return np.zeros(0, np.int64)
    body = data[:size]
    raw = body.tobytes()
    first = offsets[:-1][np.diff(offsets) > 0]
    marks = []
    for mark in special:
        at = raw.find(mark)
        while at >= 0:
            # A match may not run over the end of its text.
            if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + len(mark), side="left"):
                marks.append((at, at + len(mark)))
                at += len(mark) - 1
            at = raw.find(mark, at + 1)
    if marks:
        first = np.unique(np.concatenate([first, [p for m in marks for p in m if p < size]]))
    if raw.isascii():
        places, kinds = None, character_classes()[body]
    else:
        places = np.flatnonzero((body & 0xC0) != 0x80)
        kinds = character_classes()[np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)]
        first = np.searchsorted(places, first)
    kinds[first] += CLASSES
    cuts = _run(kinds)
    starts = np.flatnonzero(cuts)
    if places is not None:
        starts = places[starts]
    for begin, end in marks:
        starts = starts[(starts <= begin) | (starts >= end)]
    return starts


def _run(kinds: np.ndarray) -> np.ndarray:
    """True where a pre-token begins; all chunks of the text run side by side."""
    count = len(kinds)
    chunks = count // _CHUNK + 1
    rows = np.full(chunks * _CHUNK, CLASSES, np.intp)  # a new text's first character ends the last one
    rows[:count] = kinds
    rows = np.ascontiguousarray(rows.reshape(chunks, _CHUNK).T)
    state = np.zeros(chunks, np.intp)
    for k in range(_CHUNK - MEMORY, _CHUNK):
        state[1:] = NEXT[state[1:] * (2 * CLASSES) + rows[k, :-1]]
    state[0] = START
    output = np.zeros((_CHUNK, chunks), np.uint8)
    for k in range(_CHUNK):
        at = state * (2 * CLASSES) + rows[k]
        output[k] = OUTPUT[at]
        state = NEXT[at].astype(np.intp)
    output = output.T.ravel()
    cuts = (output & CUT_HERE) > 0
    cuts[:-1] |= (output[1:] & CUT_BEFORE) > 0
    return cuts[:count]


class PretokenTable:
    """What an encoder gives for each distinct pre-token: a row of ids, or one number.

    ``encode`` takes a list of byte strings and returns their ids back to back with
    the number of ids of each.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], entries: int = TABLE_ENTRIES):
        self.encode, self.entries = encode, entries
        self._clear()

    def _clear(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table's row for each pre-token, encoding those not seen so far."""
        distinct, example, which = np.unique(ta.hash_spans(data, starts, ends), return_index=True,
                                             return_inverse=True)
        if len(self.keys) > self.entries:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == distinct
        if not known.all():
            new = np.flatnonzero(~known)
            raw = data.tobytes()
            ids, counts = self.encode([raw[starts[i]:ends[i]] for i in example[new]])
            rows = len(self.bounds) - 1 + np.arange(len(new))
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts)])
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.rows = np.insert(self.rows, at[new], rows)
            at = np.searchsorted(self.keys, distinct)
        return self.rows[at][which]

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given rows back to back, and where each row's ids begin."""
        counts = self.bounds[rows + 1] - self.bounds[rows]
        begins = np.concatenate([[0], np.cumsum(counts)])
        inner = np.arange(begins[-1]) + np.repeat(self.bounds[rows] - begins[:-1], counts)
        return self.ids[inner], begins


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        names = _byte_names()
        read = lambda token: bytes(names[c] for c in token)
        self.special = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        tokens = {read(t): i for t, i in model["model"]["vocab"].items() if t.encode() not in self.special}
        self.ids = tokens
        self.tokens = {i: t for t, i in [*tokens.items(), *self.special.items()]}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.merges = [(read(a), read(b)) for a, b in pairs]


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in the file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def pretoken_rows(texts: pa.Array, table: PretokenTable, special: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all pre-tokens of a column, and each text's bounds among them."""
    data, offsets = ta.text_bytes(texts)
    starts = cut_texts(data, offsets, special)
    ends = np.append(starts[1:], offsets[-1])[:len(starts)]
    return table.find(data, starts, ends), ta.per_text(starts, offsets)
