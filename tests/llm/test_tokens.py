"""Token files, packed windows and the language model."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobpulse.llm import katz_backoff
from jobpulse.llm.jobs import tokenizer_file
from jobpulse.llm.katz_backoff import fit, ngram_keys, score_ngrams, score_texts
from jobpulse.llm.retrieval_packing import pack_with_neighbours
from jobpulse.llm.subject_groups import group_by_subject
from jobpulse.llm.tokens import HashRows, WordEncoder
from jobpulse.llm.wavelet_shards import WaveletMatrix, open_shard, read_token_shards, write_token_shards
from jobpulse.llm.words import split_words
from tests.llm import plain


@pytest.fixture(scope="module")
def ids(odd_rows) -> dict[int, list[int]]:
    tokenizer = WordEncoder(tokenizer_file()).tokenizer
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in odd_rows}


def test_words_are_encoded_as_in_whole_texts(odd_rows, ids):
    encoder = WordEncoder(tokenizer_file(), most_words=10)
    for _ in range(2):
        found = encoder.encode(pa.array([text for _, text in odd_rows]))
        assert [found.ids[a:b].tolist() for a, b in zip(found.offsets, found.offsets[1:])] == list(ids.values())


def test_every_token_lies_in_one_piece(odd_docs, ids, no_docs):
    pieces = pack_with_neighbours(odd_docs, tokenizer_file(), window=64).collect()
    found: dict[int, dict[int, bytes]] = {}
    windows: dict[int, dict[int, int]] = {}
    for p in pieces:
        found.setdefault(p.doc_id, {})[p.start] = bytes(p.token_ids)
        windows.setdefault(p.sequence_id, {})[p.offset] = len(p.token_ids) // 4
        assert p.doc_tokens == len(ids[p.doc_id]) + 1
    for doc_id, own in ids.items():
        assert np.frombuffer(b"".join(t for _, t in sorted(found[doc_id].items())), "<u4").tolist() == [*own, 1]
    for window in windows.values():
        ends = np.cumsum([n for _, n in sorted(window.items())])
        assert sorted(window) == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert pack_with_neighbours(no_docs, tokenizer_file()).count() == 0


def test_neighbours_share_a_window(spark):
    subjects = ["stars planets orbit telescope", "flour butter oven dough", "striker goal referee penalty"]
    rows = [(i, " ".join([subjects[i % 3]] * 3)) for i in range(30)]
    pieces = pack_with_neighbours(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), tokenizer_file(), window=128)
    order = [p.doc_id % 3 for p in pieces.orderBy("sequence_id", "offset").collect() if p.start == 0]
    assert sum(a != b for a, b in zip(order, order[1:])) < 8


def test_neighbours_from_all_partitions_share_a_window(spark):
    subjects = ["stars planets orbit telescope", "flour butter oven dough", "striker goal referee penalty"]
    docs = spark.range(0, 30, 1, 10).select(F.col("id").alias("doc_id"), F.element_at(F.array(*[F.lit(" ".join([s] * 3)) for s in subjects]), (F.col("id") % 3 + 1).cast("int")).alias("text"))
    pieces = pack_with_neighbours(docs, tokenizer_file(), window=128)
    order = [p.doc_id % 3 for p in pieces.orderBy("sequence_id", "offset").collect() if p.start == 0]
    assert len(order) == 30 and sum(a != b for a, b in zip(order, order[1:])) < 8


def test_token_shards_give_back_all_documents(spark, odd_docs, ids, scratch_dir, no_docs):
    path = os.path.join(scratch_dir, "shards")
    write_token_shards(odd_docs, path, tokenizer_file())
    start = 0
    for row in read_token_shards(spark, path).orderBy("doc_id").collect():
        own = [*ids[row.doc_id], 2]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, own)
        start += len(own)
    shard = open_shard(spark.read.parquet(path).orderBy("shard_id").first())
    assert shard.count(2) == len(shard.occurrences(2)) > 0
    write_token_shards(no_docs, f"{path}-empty", tokenizer_file())
    assert read_token_shards(spark, f"{path}-empty").count() == 0


def test_wavelet_matrix_answers_like_the_plain_sequence():
    values = np.random.default_rng(1).integers(0, 50, 3000) ** 2
    matrix = WaveletMatrix.build(values)
    assert matrix.values().tolist() == values.tolist()
    assert [matrix[i] for i in range(0, 3000, 37)] == values[::37].tolist()
    for value in (0, 4, 49**2, 7, 10**6):
        assert matrix.occurrences(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, 100, 2048) == (values[100:2048] == value).sum()
    assert WaveletMatrix.build(values[:0]).values().tolist() == []


def test_unigram_scores(odd_docs, odd_rows, no_docs):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    expected = plain.unigram_scores(odd_rows)
    for row in score_texts(odd_docs, odd_docs.where(~held_out)).collect():
        _, n_tokens, n_known, total, score = expected[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (n_tokens, n_known, total)
        assert row.base_score == pytest.approx(score)
        assert row.score < 0
    assert score_texts(no_docs, odd_docs).count() == 0
    assert all(np.isfinite(r.score) for r in score_texts(odd_docs, no_docs).collect())


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_add_up_to_one_after_every_context(spark, odd_docs, odd_rows, order):
    model = fit(odd_docs.where("doc_id < 12"), order)
    unknown = np.uint64(12345)
    every = np.append(model.words.toArrow()["word"].to_numpy().view(np.uint64), unknown)
    seen = split_words(pa.array([odd_rows[5][1]]), lower=True).hashes
    contexts = [seen[i : i + n] for i in range(0, 280, 40) for n in range(order)] + [np.array([unknown] * 2)]
    rows = []
    for number, context in enumerate(contexts):
        texts = np.concatenate([np.append(context, word) for word in every])
        length = len(context) + 1
        keys = ngram_keys(texts, np.arange(0, len(texts) + 1, length), order)
        last = [k[length - 1 :: length].view(np.int64).tolist() for k in keys.values()]
        rows += [(number * len(every) + i, *found) for i, found in enumerate(zip(*last, strict=True))]
    queries = spark.createDataFrame(rows, "row long, " + ", ".join(f"{k} long" for k in keys))
    sums = np.zeros(len(contexts))
    for row in score_ngrams(queries, model).collect():
        sums[row.row // len(every)] += 10**row.score
    assert sums == pytest.approx(np.ones(len(contexts)))


@pytest.mark.parametrize("order", [2, 3])
def test_scores_do_not_depend_on_what_is_broadcast(odd_docs, monkeypatch, order):
    def scores() -> dict[int, float]:
        return {r.doc_id: r.score for r in score_texts(odd_docs, odd_docs.where("doc_id % 4 > 0"), order).collect()}

    expected = scores()
    monkeypatch.setattr(katz_backoff, "LEAST_SHARE", 0.01)
    monkeypatch.setattr(katz_backoff, "LEAST_KEY_SHARE", 0.002)
    assert scores() == pytest.approx(expected)


def test_ngrams_take_little_room(odd_docs):
    level = fit(odd_docs).levels[0]
    size = level.ngrams.agg(F.sum(F.octet_length("context") + F.octet_length("lower") + F.octet_length("seen"))).first()[0]
    assert size < 8 * level.rows().count()


def test_context_helps_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    scores = score_texts(docs.where("doc_id % 10 = 0"), docs.where("doc_id % 10 != 0"))
    assert scores.where("score > base_score").count() > 0.9 * scores.count()


def test_hashes_keep_their_numbers():
    random = np.random.default_rng(2)
    rows, expected = HashRows(16), {}
    for _ in range(6):
        # Few last bits, so that many hashes want the same slot.
        new = [int(h) for h in np.unique(random.integers(0, 2**60, 300, np.uint64) & ~np.uint64(0xF0)) if int(h) not in expected]
        expected |= {h: len(expected) + i for i, h in enumerate(new)}
        rows.add(np.array(new, np.uint64))
        asked = np.array([*expected, 0xF0, 0xF1], np.uint64)
        assert rows.find(asked).tolist() == [*expected.values(), -1, -1]


def test_large_subjects_are_split_by_their_next_words(spark):
    """Documents that share one word, in groups that share another."""
    rows = [(i, b"x" * 100, [1, 10 + i % 8, 1000 + i], 100) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, token_ids binary, words array<long>, size long")
    dealt = group_by_subject(docs, "words", "size", 12_000).withColumn("task", F.spark_partition_id()).collect()
    tasks = {(r.doc_id % 8, r.task) for r in dealt}
    assert len(dealt) == 800 and len(tasks) == 8
