"""Per-document operators against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewpulse.llm import decontamination, license_rules, quality_rules, streaming_bpe, token_counts
from reviewpulse.llm.pretokens import Vocabulary
from tests.llm.conftest import prose, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit),
            len(words) < 50 or 100 * len(hit) > 50 * len(words))


def test_repetition_measures(documents, no_documents):
    found = quality_rules.repetition_measures(documents).collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted((r[0], *plain_measures(r[1])) for r in rows())
    assert not any(r["kept"] for r in found if r["base_failed"])
    kept = quality_rules.keep_well_formed(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in found if r["kept"]} >= {0, 2, 3, 4, 15, 19}
    assert quality_rules.repetition_measures(no_documents).count() == 0


def test_repeated_passage_fails_by_characters():
    passage = prose(9, 30)
    texts = pa.array([f"{prose(8, 40)} {passage} {prose(10, 5)} {passage}", prose(8, 100)])
    assert quality_rules.measure(texts)["kept"].tolist() == [False, True]


def test_token_counts_and_round_trips(documents, no_documents, definition):
    library = Tokenizer.from_str(definition)
    ids = [(r[0], library.encode(r[1] or "", add_special_tokens=False).ids, r[1] or "") for r in rows()]
    assert sorted(map(tuple, token_counts.token_counts(documents, definition).collect())) == sorted(
        (i, len(text.encode()), len(own), len(own) > 512) for i, own, text in ids)
    assert sorted(map(tuple, streaming_bpe.round_trip_report(documents, definition).collect())) == sorted(
        (i, len(own), sha(",".join(map(str, own))), sha(library.decode(own, skip_special_tokens=False)))
        for i, own, _ in ids)
    encoded = streaming_bpe.encode_documents(documents, definition)
    assert sorted((r["doc_id"], r["ids"]) for r in encoded.collect()) == sorted((i, own) for i, own, _ in ids)
    assert encoded.filter("decodes_to_text").count() == len(ids)
    decoded = streaming_bpe.decode_documents(encoded, definition)
    assert sorted(map(tuple, decoded.collect())) == sorted((i, text) for i, _, text in ids)
    for report in (token_counts.token_counts, streaming_bpe.round_trip_report, streaming_bpe.encode_documents):
        assert report(no_documents, definition).count() == 0


def test_lookahead_makes_emitted_tokens_final(definition):
    encoder = streaming_bpe.StreamingEncoder(Vocabulary(definition))
    rng = random.Random(5)
    for alphabet in ("ab", "etaoinsh", "-=", "the"):
        text = "".join(rng.choice(alphabet) for _ in range(4000)).encode()
        whole, _ = encoder.merge([text])
        assert [i for part in encoder.stream(text) for i in part.tolist()] == whole.tolist()


def test_long_texts_are_encoded_block_by_block(definition, monkeypatch):
    texts = pa.array([r[1] for r in rows()], pa.string())
    whole = streaming_bpe.round_trips(texts, definition)
    monkeypatch.setattr(streaming_bpe, "BLOCK_BYTES", 700)
    assert streaming_bpe.round_trips(texts, definition) == whole


def plain_overlap(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = BENCHMARK_WORD.findall(lower(text or "")), set(), set()
    for item, passage in items:
        own = BENCHMARK_WORD.findall(lower(passage or ""))
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if windows else 0):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    ids = sorted(i for i in found if i is not None)
    return len(words), len(hit), len(ids), sha(",".join(ids)), bool(hit)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_benchmark_overlap(spark, documents, no_documents, block_bytes, monkeypatch):
    base = rows()[0][1].split()
    items = [("1", " ".join(base[20:45])), ("2", " ".join(base[30:41])), ("3", "Two Words!"), ("4", None), ("5", ""),
             ("6", prose(77, 30)), (None, " ".join(base[100:112])), ("10", " ".join(base[3:12]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    blocks = decontamination.benchmark_blocks
    monkeypatch.setattr(decontamination, "benchmark_blocks", lambda table, size=0: blocks(table, block_bytes))
    found = decontamination.contamination_report(documents, benchmark)
    want = sorted((r[0], *plain_overlap(r[1], items)) for r in rows())
    assert sorted(tuple(r)[:6] for r in found.collect()) == want
    clean = decontamination.remove_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted(r[0] for r in want if not r[5])
    assert decontamination.contamination_report(no_documents, benchmark).count() == 0
    assert not decontamination.contamination_report(documents, benchmark.limit(0)).filter("contaminated").count()


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 200])
def test_share_is_judged_over_the_whole_benchmark(spark, block_bytes):
    words = prose(31, 100).split()
    benchmark = spark.createDataFrame([(str(k), " ".join(words[k:k + 15])) for k in (0, 20, 40, 60)], "item_id string, text string")
    documents = spark.createDataFrame([(1, " ".join(words), 5)], "doc_id long, text string, n_words long")
    for share, kept in ((0.59, 0), (0.6, 1)):
        clean = decontamination.remove_contaminated(documents, benchmark, share, block_bytes)
        assert clean.columns == documents.columns and clean.count() == kept


def test_licenses(spark, no_documents):
    text = license_rules.SENTENCES
    wrapped = text["mit-grant"].replace(" associated", "\n * associated") + "\n\n" + text["mit-notice"]
    bsd = [text[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")]
    cases = {None: [], "": [], "No licence here. Permission is hereby granted.": [], wrapped: ["MIT"],
             "Some text. " + text["apache-2-short"] + " More.": ["Apache-2.0"], "\n".join(bsd[:3]): ["BSD-2-Clause"],
             "\n".join(bsd): ["BSD-3-Clause"], "\n".join(reversed(bsd)): [],
             f"{text['mit-short']}\n{text['gpl-3-short'].upper()}\n{text['mit-short']}": ["MIT", "GPL-3.0-only"]}
    line = "-" * 3000
    cases |= {f"{line}\n{text['apache-2-short']}": ["Apache-2.0"], f"{line} {text['apache-2-short']}": ["Apache-2.0"],
              "Licensed under the\nApache License,\n  Version 2.0.": ["Apache-2.0"],
              "MIT License\nCopyright 2020 Nobody. All rights reserved.\n" + "\n".join(bsd): ["BSD-3-Clause"],
              "All rights reserved.": ["all rights reserved"], "All rights are reserved.": [],
              "The Mozilla Public License, v. 2.0.": [], text["mpl-2-terms"].replace("Mozilla ", "Mozilla\n"): ["MPL-2.0"],
              text["isc-grant"]: ["ISC"], text["isc-grant"].replace("without", "no"): [],
              text["lgpl-2.1-free"].replace("GNU ", "GNU\n# "): ["LGPL-2.1-or-later"], text["lgpl-3-free"]: ["LGPL-3.0-or-later"],
              text["agpl-3-free"]: ["AGPL-3.0-or-later"], text["agpl-3-free"].replace("Affero", "Other"): [],
              text["cc0-1-short"] + " " + text["mit-short"]: ["MIT", "CC0-1.0"]}
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in license_rules.license_scan(table).collect()}
    assert found == dict(enumerate(cases.values()))
    assert license_rules.license_scan(no_documents).count() == 0
