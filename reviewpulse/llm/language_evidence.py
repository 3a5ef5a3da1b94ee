"""Language identification by Bayesian fusion of what a text says and where it comes from.

Four kinds of evidence meet in one posterior over the languages: how likely
each language makes the text's byte trigrams, the language that its markup
declares, the suffix of its address, and its host.  Priors are smoothed down a
hierarchy, all documents -> suffix -> host, so a host with few documents leans
on its suffix.  The trigram model is fitted on the documents themselves, with
their declared languages as labels, and all counts come from grouped
aggregation over whole tables.  The languages are those that the documents
declare for at least ``MIN_SHARE`` of their labelled text, so that stray codes
are no languages and the model stays small.  One more hypothesis stands for all
others: a text whose trigrams are about as unusual in its best language as
foreign texts are is in none of them.

Defined results: a null or empty text, and one without a letter, is rejected
whatever its source says, and so is one in a language that no document
declares; without any declaration no language can be learnt and every text is
rejected; a missing declaration, or one that names no language, is evidence of
its own kind; a null host counts as one host without a name; repeated rows are
judged one by one; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from reviewpulse.llm import textarrays as ta
from reviewpulse.llm.staging import staged

NO_LANGUAGE = ("mis", "mul", "und", "zxx")
"""Codes that stand for several languages, an unknown one or none."""
BUCKETS = 1 << 14
"""Trigrams are counted by hash in so many buckets, which bounds the model."""
TEXT_WEIGHT = 0.2
"""Share of the trigrams' log-likelihood that counts, since neighbouring trigrams repeat each other."""
SMOOTHING = 20.0
"""Documents that a level's parent in the prior hierarchy is worth."""
MIN_CONFIDENCE = 0.6
MIN_SHARE = 0.005
"""Least share of all labelled trigrams that makes a declared code a language; there are ``1 / MIN_SHARE`` at most."""
_CODES_HELD = 64
"""Declared codes whose counts a task holds before it hands them on."""
OWN_SPREAD = 1.0
"""Mean log-probability by which texts of one language differ among themselves; so far off, none counts as foreign."""

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[a-z/!?][^>]*>", re.I | re.S)

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[0x41:0x5B] += 32
_PLAIN = np.full(256, 32, np.uint32)
_LETTERS = [*range(0x61, 0x7B), *range(0x80, 0x100)]
_PLAIN[_LETTERS] = _LETTERS


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter trigrams of all texts, and each text's bounds among them."""
    data, offsets = ta.text_bytes(texts)
    size = int(offsets[-1])
    letters = _PLAIN[_LOWER[data[:size + 2]]]
    grams = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    inside = np.ones(size, bool)
    for back in (1, 2):
        ends = offsets[1:] - back
        inside[ends[(ends >= 0) & (np.diff(offsets) >= back)]] = False
    inside &= ((letters[:-2] != 32) & (letters[1:-1] != 32))[:size]
    kept = np.flatnonzero(inside)
    buckets = (grams[kept] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return buckets.astype(np.int64), ta.per_text(kept, offsets)


def declared_language(declared: Column) -> Column:
    """Language code that a declaration such as ``en-US`` begins with; ``other`` if it names none, ``none`` for null."""
    code = F.regexp_extract(F.lower(declared), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1)
    return F.when(declared.isNull(), "none").when((code == "") | code.isin(*NO_LANGUAGE), "other").otherwise(code)


@dataclass(frozen=True)
class TrigramModel:
    languages: list[str]
    logs: np.ndarray
    """Log-probability of each trigram bucket in each language."""
    strange: np.ndarray
    """Mean log-probability per language below which a text is rather in none of them."""


def fit_trigrams(labelled: DataFrame) -> TrigramModel:
    """The trigrams of each declared language, from all rows of (text, declared)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def totals() -> Iterator[pa.RecordBatch]:
            for code, found in counts.items():
                seen = np.flatnonzero(found)
                yield pa.RecordBatch.from_pydict({"language": pa.array([code] * len(seen), pa.string()), "bucket": seen,
                                                  "n": found[seen]})
            counts.clear()

        for batch in batches:
            for part in ta.slices(batch):
                buckets, bounds = trigrams(part.column("text"))
                codes, label = np.unique(part.column("declared").to_numpy(zero_copy_only=False).astype(str),
                                         return_inverse=True)
                own = np.repeat(label, np.diff(bounds))
                for k, code in enumerate(codes.tolist()):
                    found = np.bincount(buckets[own == k], minlength=BUCKETS)
                    counts[code] = counts[code] + found if code in counts else found
                    if len(counts) > _CODES_HELD:
                        yield from totals()
        yield from totals()

    grams = staged(labelled.select("text", "declared").filter(~F.col("declared").isin("other", "none"))
                   .mapInArrow(counted, "language string, bucket long, n long")
                   .groupBy("language", "bucket").agg(F.sum("n").alias("n")), "language-trigrams")
    least = grams.agg(F.coalesce(F.sum("n"), F.lit(0)) * MIN_SHARE).first()[0]
    spoken = grams.groupBy("language").agg(F.sum("n").alias("total")).filter(F.col("total") >= least)
    table = grams.join(spoken, "language").select("language", "bucket", "n").toArrow()  # BUCKETS / MIN_SHARE rows at most
    languages, label = np.unique(np.array(table.column("language").to_pylist(), str), return_inverse=True)
    counts = np.zeros((len(languages), BUCKETS))
    counts[label, table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    logs = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))
    # Mean score in each language (columns) of the texts of each language and of evenly dealt trigrams (rows).
    shares = np.vstack([counts / counts.sum(axis=1, keepdims=True), np.full(BUCKETS, 1 / BUCKETS)])
    means = shares @ logs.T
    strange = [means[k, k] - max((means[k, k] - np.median(np.delete(means[:, k], k))) / 2, OWN_SPREAD)
               for k in range(len(languages))]
    return TrigramModel(languages.tolist(), logs.astype(np.float32), np.array(strange))


def text_evidence(model: TrigramModel):
    """A column function: weighted log-likelihood of a text in each language and in none of them; null without letters."""
    size = len(model.languages) + 1

    @F.arrow_udf("array<float>")
    def score(texts: pa.Array) -> pa.Array:
        out, empty = [], []
        for part in ta.slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            buckets, bounds = trigrams(part.column("text"))
            scores = np.empty((len(bounds) - 1, size))
            for k, logs in enumerate(model.logs):
                total = np.concatenate([[0.0], np.cumsum(logs[buckets], dtype=np.float64)])
                scores[:, k] = total[bounds[1:]] - total[bounds[:-1]]
            scores[:, -1] = np.diff(bounds) * model.strange[scores[:, :-1].argmax(axis=1)]
            out.append(TEXT_WEIGHT * scores)
            empty.append(np.diff(bounds) == 0)
        scores = np.concatenate(out) if out else np.zeros((0, size))
        none = np.concatenate(empty) if empty else np.zeros(0, bool)
        ends = np.arange(len(scores) + 1) * size
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(scores.ravel(), pa.float32()),
                                        mask=pa.array(none))

    # So that a filter on the result doesn't make Spark score every text a second time, in workers of its own.
    return score.asNondeterministic()


def address_suffix(host: Column) -> Column:
    """What follows the last dot of a host name; empty without one."""
    return F.coalesce(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit(""))


def host_of(url: Column) -> Column:
    """Host name of an address; null for one that can't be read."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def declared_in_markup(html: Column) -> Column:
    """Language code that the ``html`` element declares; null without one."""
    code = F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]{2,3})(?![a-z0-9])""", 1))
    return F.when(code != "", code)


@F.arrow_udf(StringType())
def visible_text(html: pa.Array) -> pa.Array:
    """Text of a page without scripts, styles, comments and tags; character references become characters."""
    return pa.array([None if page is None else unescape(_MARKUP.sub(" ", page)) for page in html.to_pylist()], pa.string())


def _shares(counts: str, parent: Column) -> Column:
    """Smoothed share of each language among the counts, leaning on the parent's shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, parent, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))


def with_language(rows: DataFrame, text: Column, declared: Column, host: Column,
                  prefix: str = "_seen_") -> DataFrame:
    """``rows`` with two more columns: ``<prefix>language`` (null if rejected) and ``<prefix>confidence``."""
    name = lambda x: f"{prefix}{x}"
    evidence = {
        "declared": declared_language(declared),
        "host": F.coalesce(host, F.lit("")), "suffix": address_suffix(host)}
    model = fit_trigrams(rows.select(text.alias("text"), evidence["declared"].alias("declared")))
    if not model.languages:
        return rows.withColumns({name("confidence"): F.lit(0.0), name("language"): F.lit(None).cast("string")})
    evidence["declared"] = F.when(evidence["declared"].isin(*model.languages, "none"), evidence["declared"]).otherwise("other")
    score = text_evidence(model)
    classes = range(len(model.languages) + 1)  # the last one: none of the languages

    # First pass: the language that the text alone suggests, counted per host and per declaration.
    alone = staged(rows.select(score(text).alias("scores"), *(v.alias(k) for k, v in evidence.items()))
                   .filter("scores is not null").groupBy(
                       "declared", "suffix", "host",
                       (F.array_position("scores", F.array_max("scores")) - 1).cast("int").alias("language"))
                   .count(), "language-counts")
    tally = F.array(*(F.sum(F.when(F.col("language") == k, F.col("count")).otherwise(0)).cast("double")
                      for k in classes))
    even = F.array(*(F.lit(1.0 / len(classes)) for _ in classes))
    overall = alone.agg(tally.alias("n")).select(_shares("n", even).alias("overall"))
    suffixes = alone.groupBy("suffix").agg(tally.alias("n")).join(F.broadcast(overall)).select(
        "suffix", _shares("n", F.col("overall")).alias("parent"))
    # Written first: with its real size known, the table goes to the texts and not the texts to the table.
    hosts = staged(alone.groupBy("suffix", "host").agg(tally.alias("n")).join(suffixes, "suffix").select(
        F.col("host").alias(name("host")), _shares("n", F.col("parent")).alias(name("prior"))), "host-priors")
    # How often a text of each language carries each declaration: a row per declared language and two more.
    seen = {r["declared"]: r["n"] for r in alone.groupBy("declared").agg(tally.alias("n")).collect()}
    kinds = [*model.languages, "other", "none"]
    by_language = np.array([seen.get(kind, [0.0] * len(classes)) for kind in kinds]) + 1.0
    by_language /= by_language.sum(axis=0)
    told = rows.sparkSession.createDataFrame(list(zip(kinds, by_language.tolist())),
                                             f"`{name('declared')}` string, `{name('told')}` array<double>")

    judged = (rows.withColumns({name("scores"): score(text), name("host"): evidence["host"],
                                name("declared"): evidence["declared"]})
              .join(F.broadcast(told), name("declared"), "left").join(hosts, name("host"), "left"))
    logs = F.zip_with(
        F.zip_with(name("scores"), F.coalesce(name("prior"), even), lambda s, p: s.cast("double") + F.log(p)),
        name("told"), lambda s, t: s + F.log(t))
    judged = judged.withColumn(name("logs"), logs)
    top = F.array_max(name("logs"))
    total = F.aggregate(name("logs"), F.lit(0.0), lambda a, x: a + F.exp(x - top))
    confidence = F.coalesce(1 / total, F.lit(0.0))
    best = F.element_at(F.array(*map(F.lit, [*model.languages, None])), F.array_position(name("logs"), top).cast("int"))
    return judged.withColumn(name("confidence"), confidence).withColumn(
        name("language"), F.when(F.col(name("confidence")) >= MIN_CONFIDENCE, best)).drop(
        *(name(x) for x in ("scores", "host", "declared", "told", "prior", "logs")))


def language_report(documents: DataFrame) -> DataFrame:
    """One row per document: its language, the posterior's confidence, and whether it is kept."""
    rows = documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].cast("string").alias("text"),
                            documents["lang"].cast("string").alias("lang"), documents["source"].cast("string").alias("source"))
    return with_language(rows, F.col("text"), F.col("lang"), F.col("source")).select(
        "doc_id", F.col("_seen_language").alias("language"), F.col("_seen_confidence").alias("confidence"),
        F.col("_seen_language").isNotNull().alias("kept"))


def page_language_report(pages: DataFrame) -> DataFrame:
    """One row per web page: like ``language_report``, from its visible text, its markup's declaration and its host."""
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), visible_text(pages["html"]).alias("text"),
                        declared_in_markup(pages["html"]).alias("lang"), host_of(pages["url"]).alias("host"))
    return with_language(rows, F.col("text"), F.col("lang"), F.col("host")).select(
        "page_id", F.col("_seen_language").alias("language"), F.col("_seen_confidence").alias("confidence"),
        F.col("_seen_language").isNotNull().alias("kept"))


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """The documents whose language is known, all their columns kept."""
    return with_language(documents, documents["text"].cast("string"), documents["lang"].cast("string"),
                         documents["source"].cast("string")).filter("_seen_language is not null").select(
        *(F.col(f"`{c}`") for c in documents.columns))
