"""Operators on document texts against their brute-force versions."""

from __future__ import annotations

from jobpulse.llm.decontamination import find_benchmark_passages
from jobpulse.llm.host_quality import judge_documents, text_facts
from jobpulse.llm.jaccard_join import keep_one_of_each, least_matches, similar_documents
from jobpulse.llm.jobs import LICENCE_PHRASES
from jobpulse.llm.license_scan import find_licences, licence_labels
from jobpulse.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.conftest import prose


def test_repeated_passages_go_and_first_ones_stay(odd_docs, odd_rows, no_docs):
    expected = plain.keep_first_passages(odd_rows, 20)
    texts = dict(odd_rows)
    for row in remove_repeated_passages(odd_docs).collect():
        n_words, kept = expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (n_words, n_words - len(kept))
        assert plain.WORD.findall(row.text or "") == kept
        assert (row.text is None) == (texts[row.doc_id] is None)
        words = plain.WORD.findall(texts[row.doc_id] or "")
        for start, length, source_id, source_start in row.factors:
            source = plain.WORD.findall(texts[source_id])
            assert words[start : start + length] == source[source_start : source_start + length]
    assert remove_repeated_passages(no_docs).count() == 0


def test_repeated_and_unnamed_rows_are_no_repeats_of_each_other(spark):
    docs = spark.createDataFrame([(1, prose(1, 50)), (1, prose(1, 50)), (None, prose(1, 50))], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0, 0]


def test_facts_and_verdicts(odd_docs, odd_rows, no_docs):
    texts = dict(odd_rows)
    for row in judge_documents(text_facts(odd_docs)).collect():
        facts = plain.text_facts(texts[row.doc_id])
        assert {name: row[name] for name in facts} == facts
        failed = facts["n_words"] < 50 or 100 * facts["n_repeat_words"] > 50 * facts["n_words"]
        assert row.base_failed == failed and not (failed and row.kept)
    assert judge_documents(text_facts(no_docs)).count() == 0


def test_a_host_that_nearly_always_fails_loses_its_good_documents(spark):
    rows = [(i, "bad" if i < 400 else f"good{i % 4}", prose(i, 10 if 0 < i < 400 else 60)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    verdicts = {r.doc_id: r.kept for r in judge_documents(text_facts(docs)).collect()}
    assert not verdicts[0]
    assert all(verdicts[i] for i in range(400, 800))


def test_benchmark_passages(spark, odd_docs, odd_rows, no_docs):
    items = [(1, prose(1, 25)), (2, "one"), (3, None), (4, ""), (5, prose(99, 40)), (10, "The MIT license"), (None, prose(3, 12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = dict(odd_rows)
    for row in find_benchmark_passages(odd_docs, benchmark).collect():
        n_words, n_hit, found = plain.benchmark_hits(texts[row.doc_id], items, 10)
        assert (row.n_words, row.n_hit, row["items"]) == (n_words, n_hit, [f for f in found if f != "None"])
    assert find_benchmark_passages(no_docs, benchmark).count() == 0
    assert all(r.n_hit == 0 for r in find_benchmark_passages(odd_docs, benchmark.limit(0)).collect())


def test_benchmarks_in_several_parts_give_the_same_hits(spark, odd_docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, prose(i, 25)) for i in range(1, 9)], "item_id long, text string")
    whole = {r.doc_id: (r.n_hit, r["items"]) for r in find_benchmark_passages(odd_docs, benchmark).collect()}
    monkeypatch.setattr("jobpulse.llm.decontamination.PART_BYTES", 400)
    assert {r.doc_id: (r.n_hit, r["items"]) for r in find_benchmark_passages(odd_docs, benchmark).collect()} == whole


def test_licence_phrases(odd_docs, odd_rows, no_docs):
    phrases = {t.text: t.label for t in LICENCE_PHRASES}
    texts = dict(odd_rows)
    for row in find_licences(odd_docs, LICENCE_PHRASES).collect():
        found = sorted((f.first_word, f.label) for f in row.licences)
        assert (row.n_words, found) == plain.phrase_places(texts[row.doc_id], phrases)
    assert find_licences(no_docs).count() == 0


def test_a_template_is_found_with_some_words_changed(spark):
    text = "Permission is hereby granted, free of charge, to every person obtaining one copy of this software and documentation."
    docs = spark.createDataFrame([(1, prose(1, 30) + text), (2, "permission granted to any person")], "doc_id long, text string")
    found = {r.doc_id: [f.label for f in r.licences] for r in find_licences(docs).collect()}
    assert found == {1: ["mit"], 2: []}


def test_standard_notices_and_titles(spark):
    notice = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, {}version {} of the License"
    texts = {
        notice.format("", "either ", 3) + ", or (at your option) any later version.": "gpl-3",
        notice.format("", "either ", 2) + ", or (at your option) any later version.": "gpl-2",
        notice.format("", "", 2) + ".": "gpl-2",
        notice.format("Lesser ", "either ", 3) + ", or (at your option) any later version.": "lgpl-3",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "gpl-3",
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "gpl-2",
        "Apache License\nVersion 2.0, January 2004": "apache-2",
        "Mozilla Public License Version 2.0": "mpl-2",
        "BSD 3-Clause License": "bsd",
        "MIT License\n\nCopyright (c) 2020": "mit",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License": "cc-by-nc",
        "The GNU General Public License is published by the Free Software Foundation.": "",
    }
    docs = spark.createDataFrame([(prose(1, 30) + text + " " + prose(2, 30), label) for text, label in texts.items()], "text string, label string")
    found = find_licences(docs).select("label", licence_labels().alias("found")).collect()
    assert [r.found for r in found] == [r.label for r in found]


def test_similar_documents(spark, odd_rows, no_docs):
    rows = odd_rows + [(100 + i, prose(7, 200) + prose(100 + i, 8)) for i in range(40)] + [(200 + i, prose(8, 90)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs).collect()}
    assert found == plain.similar(rows, 0.8, 5)
    kept = {r.doc_id for r in keep_one_of_each(docs, similar_documents(docs)).collect()}
    assert kept == {c for c, _ in found.values()}
    assert similar_documents(no_docs).count() == 0


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    rows = [(i, prose(7, 200) + prose(100 + i, 8)) for i in range(60)]
    monkeypatch.setattr("jobpulse.llm.jaccard_join.TASK_SHINGLES", 3000)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs).collect()} == plain.similar(rows, 0.8, 5)


def test_few_matches_rule_a_pair_out():
    assert least_matches(30, 0.8, 1e-6) < least_matches(30, 0.8, 1e-2) < 24
