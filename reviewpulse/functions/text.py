"""Text predicates and parsers used on review text and raw import fields."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# A "word character" is a Unicode letter or decimal digit.
_NOT_WORD = r"[^\p{L}\p{Nd}]"


def whole_word_pattern(word: str) -> str:
    """Case-insensitive regex matching ``word`` as a whole word anywhere in a text."""
    return rf"(?iu)(^|{_NOT_WORD}){re.escape(word)}({_NOT_WORD}|$)"


def words_mentioned(text, words) -> Column:
    """The distinct ``words`` a text holds as whole words, lower-cased, in one scan.

    Lookarounds mark the word boundaries without consuming them, so
    neighbouring keywords ("ads update") are both found.  NULL text gives an
    empty array.
    """
    col = F.col(text) if isinstance(text, str) else text
    alternation = "|".join(re.escape(w) for w in words)
    pattern = rf"(?iu)(?<![\p{{L}}\p{{Nd}}])({alternation})(?![\p{{L}}\p{{Nd}}])"
    found = F.regexp_extract_all(col, F.lit(pattern), 1)
    return F.coalesce(F.array_distinct(F.transform(found, lambda w: F.lower(w))), F.array().cast("array<string>"))


def mentions(text, word: str) -> Column:
    """True when ``text`` holds ``word`` as a whole word; NULL text mentions nothing."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.rlike(whole_word_pattern(word)), F.lit(False))


# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A calendar date written as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_decimal(text) -> Column:
    """The trimmed text read as a decimal number; NULL for empty, NaN or junk."""
    col = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def parse_iso_date(text) -> Column:
    """A valid yyyy-MM-dd calendar date, else NULL (no day 30 of February)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def null_if_missing(text) -> Column:
    """NULL for empty text or the text 'nan' in any case; other text unchanged."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when((col != "") & (F.lower(col) != "nan"), col)


def is_blank(text) -> Column:
    """True for NULL or text that is empty after trimming spaces."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNull() | (F.trim(col) == "")
