"""Operators that look at the whole table: near duplicates, shards, languages, token stores and likeness."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reviewpulse.llm import cross_entropy, jaccard_regions, jobs, language_evidence, ring_shards, token_store
from tests.llm.conftest import COLUMNS, prose, rows
from tests.llm.test_texts import WORD, lower


def plain_groups(table: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = []
    for _, text, *_ in table:
        words = WORD.findall(lower(text or ""))
        sets.append({tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set())
    group = list(range(len(table)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= percent * len(one | other) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(table[k][0] for k in range(len(table)) if group[k] == g) for g in set(group)}
    return sorted((table[k][0], len(sets[k]), least[g]) for k, g in enumerate(group))


def copies() -> list[tuple]:
    """A chain of texts, each a little further from the first, and many near copies of another."""
    chain, base = prose(20, 150).split(), prose(21, 60).split()
    table = [(200 + k, " ".join([*prose(50 + k, 6 * k).split(), *chain[6 * k:]]), *[None] * 6) for k in range(12)]
    for k in range(40):
        words = list(base)
        words[k % 50], words[(7 * k) % 50] = f"new{k}", f"also{k}"
        table.append((300 + k, " ".join(words), *[None] * 6))
    return table


@pytest.mark.parametrize("size, percent, crowded, cell", [(4, 85, 256, 2048), (5, 80, 8, 2048), (4, 70, 4, 10)])
def test_near_duplicates(spark, size, percent, crowded, cell, monkeypatch):
    monkeypatch.setattr(jaccard_regions, "CROWDED", crowded)
    monkeypatch.setattr(jaccard_regions, "CELL", cell)
    table = rows() + copies()
    documents = spark.createDataFrame(table, COLUMNS)
    want = plain_groups(table, size, percent)
    assert sorted(map(tuple, jaccard_regions.near_duplicate_report(documents, size, percent).collect())) == want


def test_long_texts_at_the_limit(spark):
    """Pairs of 50,000 shingles whose overlap lies one shingle above, at and below 85 percent of the union."""
    table, want = [], []
    for k in range(6):
        shared = 85 * 540 + k % 3 - 1  # of 54,000 in the union
        text = " ".join(f"w{k}x{j}" for j in range(shared + 3))
        ends = [" ".join(f"{side}{k}x{j}" for j in range(own)) for side, own in (("a", 4000), ("b", 54_000 - shared - 4000))]
        table += [(10 * k + side, f"{text} {end}") for side, end in enumerate(ends)]
        want += [(10 * k, 10 * k), (10 * k + 1, 10 * k + (k % 3 == 0))]
    found = jaccard_regions.near_duplicate_report(spark.createDataFrame(table, "doc_id long, text string"), 4, 85)
    assert sorted((r["doc_id"], r["component_id"]) for r in found.collect()) == want


def test_large_sets_near_the_limit_are_read_again(spark, monkeypatch):
    monkeypatch.setattr(jaccard_regions, "LARGE", 1)
    monkeypatch.setattr(jaccard_regions, "CROWDED", 4)
    table = rows() + copies()
    found = jaccard_regions.near_duplicate_report(spark.createDataFrame(table, COLUMNS), 4, 85)
    assert sorted(map(tuple, found.collect())) == plain_groups(table, 4, 85)


def test_one_document_of_each_group_stays(spark, documents, no_documents):
    kept = jaccard_regions.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    want = {leader for _, _, leader in plain_groups(rows(), 5, 80)}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(want)
    assert jaccard_regions.near_duplicate_report(no_documents).count() == 0


def test_regions_of_one_document_are_not_written(spark, monkeypatch):
    written, stage = [], jaccard_regions.staged

    def watched(table, label):
        table = stage(table, label)
        written.extend([table.count()] if "site" in table.columns else [])
        return table

    monkeypatch.setattr(jaccard_regions, "staged", watched)
    apart = spark.createDataFrame([(k, " ".join(f"w{k}x{i}" for i in range(60))) for k in range(8)], "doc_id long, text string")
    found = jaccard_regions.near_duplicate_report(apart, 4, 85).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(k, k) for k in range(8)]
    assert written and not any(written)


def test_ring_shards(documents, no_documents):
    placed = ring_shards.bounded_ring_shards(documents, shards=5).collect()
    assert Counter(tuple(r)[:3] for r in placed) == Counter(
        (r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows())
    sizes = Counter(r["shard"] for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in placed if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert ring_shards.bounded_ring_shards(no_documents).count() == 0


def test_one_document_has_a_shard(spark):
    placed = ring_shards.bounded_ring_shards(spark.createDataFrame([(7, "a")], "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["slot"]) for r in placed] == [(7, 0)]


def test_more_shards_move_few_keys(spark):
    table = spark.range(4000).selectExpr("id as doc_id", "cast(id as string) as text")
    before, after = ({r["doc_id"]: r["shard"] for r in ring_shards.bounded_ring_shards(table, n).collect()} for n in (10, 11))
    assert sum(before[k] != after[k] for k in before) < 0.45 * len(before)  # dealing anew would move nine tenths


def test_token_store(spark, documents, no_documents, definition, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_IDS", 500)
    library = Tokenizer.from_str(definition)
    ids = {}
    for r in rows():
        ids.setdefault(r[0], []).append([*library.encode(r[1] or "", add_special_tokens=False).ids, 0])
    found = sorted(token_store.stored_digest(documents, definition).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted(r[0] for r in rows())
    start = 0
    for r in found:
        own = ids[r["doc_id"]][0]
        assert tuple(r)[1:] == (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)
    token_store.write_store(documents, definition, f"{scratch}/tokens")
    wanted = token_store.look_up(spark, f"{scratch}/tokens", [0, 4, 7, 55, 100, -3])
    assert {r["doc_id"]: r["ids"] for r in wanted.collect()} == {k: ids[k][0] for k in (0, 4, 7, 100)}
    assert token_store.stored_digest(no_documents, definition).count() == 0


def test_very_many_keys_in_one_look_up(spark, definition, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_IDS", 500)
    texts = spark.range(0, 3000, 3).selectExpr("id as doc_id", "cast(id as string) as text")
    token_store.write_store(texts, definition, f"{scratch}/many")
    found = token_store.look_up(spark, f"{scratch}/many", list(range(-50_000, 50_000))).collect()
    library = Tokenizer.from_str(definition)
    assert {r["doc_id"]: r["ids"] for r in found} == {
        k: [*library.encode(str(k), add_special_tokens=False).ids, 0] for k in range(0, 3000, 3)}
    assert token_store.look_up(spark, f"{scratch}/many", []).count() == 0


def test_key_index_is_minimal_and_knows_its_keys():
    keys = np.random.default_rng(3).choice(10 ** 12, 20_000, replace=False) - 10 ** 11
    index = token_store.KeyIndex.build(keys, np.arange(len(keys)))
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert (index.find(keys + 10 ** 13) == -1).mean() > 0.999


LANGUAGES = {
    "en": "the house stands near the river and they were with the other people when this thing happened there ",
    "de": "das haus steht nicht weit von der straße und die leute haben auch keine zeit für schöne gespräche ",
    "fr": "la maison est près de la rivière où les gens étaient déjà avec leurs enfants quand il pleuvait beaucoup ",
    "es": "la casa está cerca del río y los niños también estaban con ellos cuando llegó aquella señora mañana ",
}


def test_languages(spark, no_documents):
    table = [(10 * k + i, text * (2 + i), code, f"site{k}.{code}") for k, (code, text) in enumerate(LANGUAGES.items())
             for i in range(8)]
    odd = [(900, LANGUAGES["de"] * 3, "en", "site1.de"), (901, LANGUAGES["fr"] * 3, None, None),
           (902, None, "en", "site0.en"), (903, "", "en", None), (904, "12 + 3 = 15", "en", "site0.en")]
    documents = spark.createDataFrame(table + odd, "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r["language"] for r in language_evidence.language_report(documents).collect()}
    assert found == {r[0]: r[2] for r in table} | {900: "de", 901: "fr", 902: None, 903: None, 904: None}
    assert language_evidence.keep_known_languages(documents).count() == len(table) + 2
    assert language_evidence.language_report(no_documents).count() == 0


# Made up for the test: texts in languages that no document declares, and letters without a language.
FOREIGN = [
    "quando il sole tramonta dietro le colline la gente del paese esce in piazza per parlare della giornata ",
    "kiedy słońce zachodzi za wzgórzami mieszkańcy wychodzą na rynek żeby porozmawiać o minionym dniu ",
    "когда солнце садится за холмы люди выходят на площадь поговорить о прошедшем дне ",
    "xqvz kwjp fmbq qtrh gzxv bnkw pqlm zjdr txfk kqvb hwzj pcxn qgmd fvzq ",
]


def test_texts_in_other_languages_are_rejected(spark):
    table = [(10 * k + i, text * (2 + i), f"{code}-XX" if i % 2 else code, f"site{k}.{code}")
             for k, (code, text) in enumerate(LANGUAGES.items()) for i in range(8)]
    foreign = [(900 + k, text * 2, declared, "site0.en") for k, text in enumerate(FOREIGN) for declared in (None, "en")]
    schema = "doc_id long, text string, lang string, source string"
    found = language_evidence.language_report(spark.createDataFrame(table + foreign[::2], schema)).collect()
    assert {r["doc_id"]: r["language"] for r in found} == {r[0]: r[2][:2] for r in table} | {r[0]: None for r in foreign}
    # A language counts as soon as documents declare it.
    italian = [(950 + i, FOREIGN[0] * (2 + i), "it", "site9.it") for i in range(8)]
    found = language_evidence.language_report(spark.createDataFrame(table + italian, schema)).collect()
    assert {r["language"] for r in found if r["doc_id"] >= 950} == {"it"}


def test_stray_codes_are_no_languages(spark):
    table = [(10 * k + i, text * 20, code, f"site{k}.{code}") for k, (code, text) in enumerate(LANGUAGES.items()) for i in range(8)]
    codes = [f"{a}{b}x" for a in "qwxyz" for b in "abcdefghijklmnopqrst"]
    stray = [(1000 + k, LANGUAGES["en"], code, "site0.en") for k, code in enumerate(codes)]
    schema = "doc_id long, text string, lang string, source string"
    found = language_evidence.language_report(spark.createDataFrame(table + stray, schema)).collect()
    assert {r["doc_id"]: r["language"] for r in found} == {r[0]: r[2] for r in table} | {r[0]: "en" for r in stray}


def test_no_language_is_known_without_declarations(spark):
    table = [(k, text * 3, (None, "und")[k % 2], "a") for k, text in enumerate(LANGUAGES.values())]
    found = language_evidence.language_report(
        spark.createDataFrame(table, "doc_id long, text string, lang string, source string")).collect()
    assert [(r["language"], r["kept"]) for r in found] == [(None, False)] * len(table)


def test_markup_and_address(spark):
    page = spark.createDataFrame([('<!DOCTYPE html><HTML class="a" lang="de-AT">', "https://Blog.Example.at/x?y"),
                                  ("<html><p lang=fr>", None), ('<html lang="fil">', "http://[broken")],
                                 "html string, url string")
    seen = page.select(language_evidence.declared_in_markup(page.html), language_evidence.host_of(page.url),
                       language_evidence.address_suffix(language_evidence.host_of(page.url))).collect()
    assert [tuple(r) for r in seen] == [("de", "blog.example.at", "at"), (None, None, ""), ("fil", None, "")]


def test_page_languages(spark, scratch):
    """Made-up pages: markup and address decide where a page's own words say little."""
    page = lambda text, code: (f'<!DOCTYPE html><html{code and f' lang="{code}-XX"'}><script>var the = "<p>";</script>'
                               f"<!-- the house --><body><p class=x>{text.replace('é', '&eacute;')}</p></body></html>")
    rows = [(10 * k + i, f"https://www.site{i % 3}.{code}/a?b=1", page(text * (2 + i), code if i % 2 else ""))
            for k, (code, text) in enumerate(LANGUAGES.items()) for i in range(12)]
    rows += [(900, "http://site0.es/", page("est", "es")), (901, "http://site0.fr/", page("est", "fr")),
             (902, "http://site0.de/", page(" 12 ", "de")), (903, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/web/pages.parquet")
    found = {r["page_id"]: r["language"] for r in jobs.page_languages(spark, f"{scratch}/web").collect()}
    assert found == {10 * k + i: code for k, code in enumerate(LANGUAGES) for i in range(12)} | {
        900: "es", 901: "fr", 902: None, 903: None}


def test_likeness_separates_held_out_documents(spark, documents, no_documents):
    table = [(k, LANGUAGES["en" if k % 2 else "de"] * 3 + prose(k, 10), None) for k in range(60)]
    corpus = spark.createDataFrame(table, "doc_id long, text string, n long")
    good = corpus.filter("doc_id % 2 = 1 and doc_id < 40").select("doc_id")
    score = {r["doc_id"]: r["loss_difference"] for r in cross_entropy.loss_differences(corpus, good.union(good)).collect()}
    assert max(score[k] for k in range(41, 60, 2)) < min(score[k] for k in range(40, 60, 2)) - 0.3
    found = cross_entropy.loss_differences(documents, good.limit(0)).collect()
    assert len(found) == len(rows())
    assert all(r["loss_difference"] == (0 if r["n_words"] else None) for r in found)
    assert cross_entropy.loss_differences(no_documents, good).count() == 0


def plain_losses(texts: list[str], targets: set[int], known: set[str] | None) -> list[tuple]:
    """Word-pair losses of each text under both models, its own pairs taken out."""
    tokens = [[w if known is None or w in known else "<rare>" for w in re.findall("[a-z0-9\x80-\U0010ffff]+", lower(t))] for t in texts]
    pairs = [Counter(zip(["<start>", *own], own)) for own in tokens]
    models = []
    for some in (range(len(texts)), targets):
        pair, word = Counter(), Counter()
        for k in some:
            pair += pairs[k]
            word += Counter(tokens[k]) + Counter({"<start>": bool(tokens[k])})
        models.append((pair, word, sum(word.values())))
    size = len(models[0][1].keys() | {"<start>", "<rare>"})
    out = []
    for k, own in enumerate(pairs):
        loss = [0.0, 0.0]
        for (v, w), n in own.items():
            single = (models[0][1][w] + 0.5) / (models[0][2] + 0.5 * size)
            for m, (pair, word, total) in enumerate(models):
                mine = n if m == 0 or k in targets else 0
                alone = single if m == 0 else (word[w] + 4 * single) / (total + 4)
                seen = pair[v, w] - mine
                loss[m] -= n * np.log((seen + 4 * alone) / (max(word[v] - mine, seen) + 4))
        count = len(tokens[k])
        out.append((k, count, (loss[1] - loss[0]) / count, loss[0] / count))
    return out


@pytest.mark.parametrize("common, bucket_pairs, rare", [(512, 3_000_000, False), (3, 100, False), (8, 50, True)])
def test_losses_equal_a_plain_version(spark, common, bucket_pairs, rare):
    rng = np.random.default_rng(6)
    names = [f"w{k}" for k in range(40)] + ["Élan", "x"]
    texts = [" ".join(names[k] for k in np.minimum(rng.zipf(1.5, rng.integers(1, 60)) - 1, 41)) + "." for _ in range(50)]
    texts[7] = texts[8] = " ".join(f"only{k}" for k in range(20))
    targets = set(range(0, 50, 3))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    count = Counter(w for t in texts for w in re.findall("[a-z0-9\x80-\U0010ffff]+", lower(t)))
    size = 10 if rare else 1000
    least = min(n for n in count.values() if sum(m >= n for m in count.values()) <= size)
    known = {w for w, n in count.items() if n >= least}
    found = cross_entropy.loss_differences(documents, spark.createDataFrame([(t,) for t in targets], "doc_id long"), size, bucket_pairs,
                                           common)
    want = plain_losses(texts, targets, known)
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [(a, b, pytest.approx(c), pytest.approx(d)) for a, b, c, d in want]
    # A text that occurs twice is expected by the corpus, words of its own or not.
    assert rare or want[7][3] < np.median([w[3] for w in want]) + 1


def test_pipeline_keeps_clean_documents(spark, scratch):
    texts = [LANGUAGES[code] + prose(k, 150) for k, code in enumerate(["en", "de", "fr", "es"] * 4)]
    passage = prose(99, 40)
    texts += [texts[0] + " end", None, "too short", texts[1] + passage, "again and again " * 60]
    documents = spark.createDataFrame([(k, t, ["en", "de", "fr", "es"][k % 4], "a", 0) for k, t in enumerate(texts)],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/corpus/documents.parquet")
    spark.createDataFrame([("1", passage)], "item_id string, text string").write.parquet(f"{scratch}/corpus/benchmark.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/corpus").collect()
    assert sorted(r["doc_id"] for r in found) == list(range(16))
    assert all(r["decodes_to_text"] and r["n_tokens"] == len(r["ids"]) for r in found)
