"""The corpus operators against plain versions of what they compute, on small odd rows."""

import hashlib
import re
import zlib
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from retailstar.llm import (exact_dedup, language, licences, near_dedup, packing, passages, personal_data, tokenizer,
                            vector_search, web_archive, word_bpe)
from retailstar.llm.licence_templates import LICENCE_TEMPLATES
from retailstar.session import work_dir

BASE = " ".join(f"word{i}" for i in range(80))
# Made up for the tests: copies, near copies, odd and empty texts, personal data and special tokens.
TEXTS = [
    (1, BASE), (2, BASE.replace("word40", "other")), (3, BASE + " "), (4, BASE.upper()), (5, None), (6, ""), (7, " \n\t"),
    (8, "one two three"), (9, "one  two three"), (9, "one  two three"), (None, BASE), (10, "é👩 x@y.example.org 1.2.3.4.5"),
    (11, "call +1 (555) 010-9999 or 4111 1111 1111 1111, not 4111 1111 1111 1112"), (12, "a <|endoftext|>  <|endoftext|>'s\n\n b"),
    (13, "x" * 30_000 + " " + "7" * 30_000), (14, " ".join(f"w{i % 977}" for i in range(5_000))), (15, "...  --- 123"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "x", 0, False) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id string, keep_id int, kept boolean")


@pytest.fixture(scope="module")
def path():
    return tokenizer.default_path()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_copies_match_grouping_by_bare_text(docs):
    groups = {}
    for i, text in TEXTS:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(hashlib.sha256(bare.encode()).hexdigest(), []).append((-len(text or ""), i is None, i))
    found = exact_dedup.exact_copies(docs).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        group = groups[row.text_sha256]
        assert (row.keep_id, row.group_size) == (min(group)[2], len(group))
        assert row.kept == (row.doc_id == row.keep_id)
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_trie_spills_complete_subtrees_and_keeps_the_current_path():
    trie, found = exact_dedup.RadixTrie(), []
    words = sorted([b"", b"a", b"ab", b"abc", b"abd", b"b", b"ba", b"ba"])
    for i, word in enumerate(words):
        trie.insert(word, (i,))
        found += trie.take(but=word)
    found += trie.take()
    assert {(word, copies) for word, _, copies in found} == set(Counter(words).items())
    assert len(found) == len(set(words))


def test_near_duplicates_match_all_pairs(docs):
    sets = {i: shingles(text) for i, text in TEXTS if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    for row in near_dedup.near_duplicates(docs, near_dedup.Rule(similarity=Fraction(85, 100))).collect():
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_documents_that_are_just_similar_enough_share_a_bucket():
    rule, n = near_dedup.Rule(), 5000
    drawn = np.random.default_rng(1).integers(0, 1 << 64, size=(n, 100), dtype=np.uint64)
    # Pairs of sets with 80 of 100 shingles in common, 10 more in either.
    one, two = (near_dedup.band_keys(np.repeat(np.arange(n), 90), np.sort(part, axis=1).ravel(), rule.bands, rule.rows)
                for part in (drawn[:, :90], np.delete(drawn, np.s_[80:90], axis=1)))
    assert np.count_nonzero(~(one == two).any(axis=1)) <= 2


def test_groups_are_whole_where_many_unlike_documents_share_buckets(spark):
    # Made-up families: all share most words, but only members of one family are similar enough.
    rows = [(3 * family + i, " ".join([f"word{w}" for w in range(70)] + [f"own{family}x{w}" for w in range(10)] + [f"last{i}"]))
            for family in range(25) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rule = near_dedup.Rule(similarity=Fraction(85, 100), bands=30, rows=1)
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, rule).collect()}
    assert found == {i: i - i % 3 for i, _ in rows}


def test_personal_data_matches_plain_patterns(docs):
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[10] == [("email", "x@y.example.org"), ("ip", "1.2.3.4")]
    assert spans[11] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert not any(v for k, v in spans.items() if k not in (10, 11))
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert masked[10] == "é👩 [EMAIL] [IP].5" and masked[5] is None and masked[14] == dict(TEXTS)[14]


def test_terms_that_only_occur_with_a_protected_value_are_removed(spark):
    # Made-up people and addresses: the name gives the address away, the other words are common.
    rows = [(i, f"note {i} from Zebulon at zeb@mail.example with regards number {'abcdefgh'[i]}") for i in range(5)]
    rows += [(i, "note from someone with regards number") for i in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = {t.value for r in personal_data.find_personal_data(docs).collect() for t in r.terms}
    assert terms == {"zebulon"}


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    # Made-up people and addresses: short names far from the address, and in a text without it.
    far = "note from someone with regards number " * 5
    rows = [(i, f"Ann {far} {'abcdefgh'[i]} ann.b@mail.example {'abcdefgh'[i]} {far} 王芳") for i in range(7)]
    rows += [(8, f"{far} Ann, {far}")] + [(i, far) for i in range(10, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert masked[8] == f"{far} [TERM], {far}" and masked[10] == far
    assert masked[0] == f"[TERM] {far} a [EMAIL] a {far} "


def test_tokens_match_the_tokenizers_library_and_decode_to_the_text(docs, path):
    library, expected = Tokenizer.from_file(path), {}
    for i, text in TEXTS:
        expected[i] = library.encode(text or "", add_special_tokens=False).ids
    rows = word_bpe.decode_documents(word_bpe.encode_documents(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == expected[row.doc_id]
        assert row.text == library.decode(expected[row.doc_id], skip_special_tokens=False)


def test_packing_places_every_token_once(docs, path):
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    ids = {i: library.encode(text or "", add_special_tokens=False).ids + [2] for i, text in TEXTS}
    used = {}
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(len(ids[i]) for i, _ in TEXTS)
    assert sum(r.length for r in rows) == total and len(used) <= -(-total // 64) + 2


def test_top_k_matches_all_products(spark):
    random = np.random.default_rng(5)
    vectors = random.integers(-20, 20, (300, 6))
    vectors[:40] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (500, None), (None, [1] * 6)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = vector_search.top_k(table, table.where("id % 50 = 0"), k=7).collect()
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(300) if i != q)[:7]
        assert sorted((r["rank"], -r.score, r.vec_id) for r in found if r.query_id == q) == [
            (n, *x) for n, x in enumerate(best, 1)]


def test_archives_round_trip_and_refer_repeats_to_the_first_page(spark):
    long = "<p>" + "ü" * 60 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>\r\n"
    rows = [(3, "http://a/3", long), (1, "http://a/1", long), (2, None, "short"), (4, "u", "short"), (5, "u\r\nX: y", None)]
    folder = work_dir(spark, "archive-test")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in web_archive.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert found[i].payload == (None if i == 3 else html or "")


def test_languages_are_told_apart_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null")
    model = language.train(docs.where("doc_id % 3 <> 1"))
    held_out = docs.where("doc_id % 3 = 1")
    rows = language.identify(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id").where("lang_pred <> 'und'")
    assert rows.where("lang = lang_pred").count() >= 0.97 * rows.count()
    half = docs.where("lang = 'en'").first().text[:900] + docs.where("lang = 'de'").first().text[:900]
    assert {x for x, _ in model.mixture(half)} == {"en", "de"}
    assert model.mixture("12 + 3 ...") == []


def test_rare_languages_are_learned_and_copies_count_once(spark):
    # Made-up languages: one with many texts, one with two.
    rows = [(f"the thing and that {i} {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}", "en") for i in range(3000)]
    rows += [("ügel öß zwölf", "de"), ("größe für übel", "de")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), 30)
    assert model.languages == ("de", "en") and model.mixture("zwölf größe")[0][0] == "de"
    copied = language.train(spark.createDataFrame(rows + rows[:1] * 500 + rows[-1:] * 500, "text string, lang string"), 30)
    assert np.array_equal(model.probabilities, copied.probabilities)


def test_texts_with_letters_stay_when_no_row_has_a_language_label(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()
    assert sorted(r.text for r in kept) == sorted(text for _, text in TEXTS if re.search("[a-z]", text or "", re.I))


def test_licences_are_found_whole_and_in_part(spark):
    mit, = LICENCE_TEMPLATES["MIT"]
    rows = [(1, f"é intro. {mit} More."), (2, mit.replace("free of charge, ", "").replace("merge", "blend")),
            (3, "A licence to merge and publish is nothing new."), (4, None), (5, "Released under the MIT License. " * 2)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), LICENCE_TEMPLATES).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "MIT"), (2, "MIT"), (5, "MIT notice"), (5, "MIT notice")]
    whole = next(r for r in found if r.doc_id == 1)
    assert whole.coverage == 1 and rows[0][1][whole.start:whole.end] == mit.rstrip(".")


def test_each_licence_is_told_from_those_that_share_its_words():
    index = licences.LicenceIndex(LICENCE_TEMPLATES)
    assert {f"CC-BY{x}-4.0" for x in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND")} <= set(LICENCE_TEMPLATES)
    for name, (text, *_) in LICENCE_TEMPLATES.items():
        found = index.matches(f"Some words before. {text} Some words after.", 0.8)
        assert [(licence, coverage) for licence, coverage, _, _ in found] == [(name, 1.0)]


def test_licences_with_other_names_or_versions_are_not_taken_for_known_ones():
    index = licences.LicenceIndex(LICENCE_TEMPLATES)
    for text, names in {
        "Released under the BSD License.": ["BSD notice"], "Released under the XYZ License.": [],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0 notice"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0 notice"],
        "This work is licensed under the GNU General Public License, version 7.": [],
        "Licensed under the Apache License, Version 1.1.": ["Apache-1.1 notice"],
        "Licensed under CC BY 3.0.": ["CC-BY-3.0"], "Licensed under CC BY 7.0.": [],
    }.items():
        assert [name for name, *_ in index.matches(f"Before it. {text} After it.", 0.8)] == names, text


def test_licences_are_found_in_comment_frames_and_around_added_words():
    index = licences.LicenceIndex(LICENCE_TEMPLATES)
    bsd = LICENCE_TEMPLATES["BSD-3-Clause"][0].split()
    framed = "".join(f"/*{' ' * 300}{word}{'*' * 300}/\n" for word in bsd)
    (name, coverage, start, end), = index.matches(framed, 0.8)
    assert (name, coverage, start) == ("BSD-3-Clause", 1.0, framed.index("Redistribution")) and end > 600 * len(bsd)
    added = " ".join([*bsd[:100], *(f"added{i}" for i in range(60)), *bsd[100:]])
    (name, coverage, start, end), = index.matches(added, 0.8)
    assert name == "BSD-3-Clause" and coverage > 0.97 and (start, end) == (0, len(added) - 1)


def test_every_language_label_is_learned(spark):
    # Made-up languages: each has a word of its own.
    own = ["".join(chr(97 + i // 26 ** k % 26) * 2 for k in range(3)) for i in range(250)]
    rows = [(f"l{i}", f"{word} {word}") for i, word in enumerate(own)]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    assert len(model.languages) == 250
    assert all(model.mixture(text)[0][0] == lang for lang, text in rows)


def test_shared_passages_stay_in_one_document(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, "short\n" + passage), (2, passage + "\nshort"), (3, passage.replace("p30", "q")), (4, "short\n" + BASE), (5, None)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.removed) for r in found) == [(1, 6, False), (2, 0, True), (3, 0, True)]


def test_passages_are_found_inside_longer_lines(spark):
    # Made-up texts: 50 shared words in the middle of lines that otherwise differ.
    passage = " ".join(f"p{i}" for i in range(50))
    lines = {i: (" ".join(f"é{i}a{w}" for w in range(10 * i)), " ".join(f"b{i}z{w}" for w in range(40))) for i in (1, 2, 3)}
    rows = [(i, f"{before} {passage} {after}") for i, (before, after) in lines.items()] + [(4, " ".join(f"c{w}" for w in range(90)))]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, rows[r.doc_id - 1][1][r.start:r.end], r.keep_doc_id, r.removed) for r in found) == [
        (i, passage, 1, i > 1) for i in (1, 2, 3)]
    assert len({r.passage_id for r in found}) == 1


def test_no_passage_is_removed_from_every_document(spark):
    # Made-up texts: documents 1 and 2 have a similar line; only 25 words that differ there stand in document 5 too.
    line, run = [f"l{i}" for i in range(300)], [f"r{i}" for i in range(25)]
    rows = [(1, " ".join(line)), (2, " ".join(line[:150] + run + line[175:])), (5, " ".join([*(f"x{i}" for i in range(30)), *run])),
            (None, " ".join(f"n{i}" for i in range(30))), (None, " ".join(f"n{i}" for i in range(30))),
            (7, " ".join(f"n{i}" for i in range(30))), (8, " ".join(f"m{i}" for i in range(30))), (8, " ".join(f"m{i}" for i in range(30)))]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r.doc_id), r.keep_doc_id, r.removed) for r in found.collect()) == [
        ("1", 1, False), ("2", 1, True), ("7", 7, False), ("None", 7, True)]


def test_equal_runs_match_a_plain_search(spark):
    # Made-up texts from few words, so that runs repeat within and across texts and overlap.
    draw, size = np.random.default_rng(5), 8
    phrases = [[f"w{i}" for i in draw.integers(0, 40, 14)] for _ in range(12)]
    texts = {i: [w for p in draw.integers(0, 12, 5) for w in [*phrases[p][draw.integers(0, 5):], f"u{i}é{p}"]] for i in range(40)}
    texts[40] = texts[3]
    rows = [(i, i, " ".join(text), [(0, len(" ".join(text[:9])))] if i % 7 == 1 else None) for i, text in texts.items()]
    found = passages.repeated_runs(spark.createDataFrame(
        rows, "doc_id long, text_id long, text string, gone array<struct<start: long, end: long>>"), size).where("removed").collect()
    seen, expected = set(), set()
    for i, text in texts.items():
        for at in range(9 if i % 7 == 1 else 0, len(text) - size + 1):
            run = tuple(text[at:at + size])
            if run in seen:
                expected |= {(i, w) for w in range(at, at + size)}
            seen.add(run)
    removed = set()
    for r in found:
        before = len(rows[r.doc_id][2][:r.start].split())
        removed |= {(r.doc_id, before + w) for w in range(len(rows[r.doc_id][2][r.start:r.end].split()))}
    assert removed == expected and len(expected) > 500


def test_empty_tables_give_empty_results(spark, docs, path):
    none = docs.limit(0)
    for result in (exact_dedup.exact_copies(none), near_dedup.near_duplicates(none), packing.pack_documents(none, path),
                   personal_data.find_personal_data(none), word_bpe.encode_documents(none, path),
                   language.identify(none, language.train(none)), passages.shared_passages(none),
                   licences.find_licences(none, LICENCE_TEMPLATES)):
        assert result.count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {10, 11, 14} <= {r.doc_id for r in kept.select("doc_id").collect()}


def test_families_in_large_buckets_are_found_with_few_comparisons_and_all_by_an_exhaustive_search(spark):
    # Made-up families that all share most words, in buckets far larger than those searched in full.
    rows = [(4 * family + i, " ".join([f"word{w}" for w in range(70)] + [f"own{family}x{w}" for w in range(10)] + [f"last{i}"]))
            for family in range(60) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rule = near_dedup.Rule(similarity=Fraction(85, 100), bands=30, rows=1)
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, rule).collect()}
    assert all(found[i] >= i - i % 4 for i, _ in rows)
    assert sum(found[i] == i - i % 4 for i, _ in rows) >= 0.9 * len(rows)
    full = near_dedup.near_duplicates(docs, replace(rule, exhaustive=True)).collect()
    assert {r.doc_id: r.component_id for r in full} == {i: i - i % 4 for i, _ in rows}


def test_families_in_large_buckets_are_whole(spark):
    # Made-up families that all share most words; most of their members are never a bucket's centre.
    rows = [(4 * family + i, " ".join([f"word{w}" for w in range(70)] + [f"own{family}x{w}" for w in range(10)] + [f"last{i}"]))
            for family in range(150) for i in range(4 if family % 10 == 0 else 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rule = near_dedup.Rule(similarity=Fraction(85, 100), bands=8, rows=1)
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, rule).collect()}
    assert found == {i: i - i % 4 for i, _ in rows}
