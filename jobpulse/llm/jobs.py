"""The corpus operators applied to stored tables: functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.decontamination import find_benchmark_passages
from jobpulse.llm.host_quality import judge_documents, text_facts
from jobpulse.llm.html_rendering import render_pages
from jobpulse.llm.jaccard_join import similar_documents
from jobpulse.llm.katz_backoff import score_texts
from jobpulse.llm.license_scan import TEMPLATES, Template, find_licences, licence_labels
from jobpulse.llm.projection_forest import nearest_neighbours
from jobpulse.llm.retrieval_packing import pack_with_neighbours
from jobpulse.llm.storage import shared_folder, store
from jobpulse.llm.substring_dedup import remove_repeated_passages
from jobpulse.llm.url_reputation import Rule, judge_urls
from jobpulse.llm.wavelet_shards import read_token_shards, write_token_shards
from jobpulse.sources.tables import read_table

#: Hosts and paths whose verdict doesn't depend on reputation.
URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]

#: Suffixes of two labels under which sites register.
SITE_SUFFIXES = ("example.com", "example.net", "example.org")

#: Wordings that count as a licence statement wherever they stand.
LICENCE_PHRASES = (
    Template("mit", "under the mit license", ("under the mit license",)),
    Template("apache-2", "apache license version 2", ("apache license version 2",)),
    Template("cc-by-nc", "cc by nc", ("cc by nc",)),
)


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_reputation(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to crawl or keep, by URL rules and the labelled pages of each host."""
    pages = read_table(spark, tables, "pages").drop("html")
    labels = read_table(spark, tables, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    judged = judge_urls(pages, outcomes, URL_RULES, SITE_SUFFIXES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_rate")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document occurred before, and a digest of what is left."""
    cleaned = remove_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"), "factors")


def _id_digest(ids: str) -> Column:
    return F.crc32(ids).alias("ids_crc32")


def packed_windows(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of every document in training windows of 2,048 tokens."""
    pieces = pack_with_neighbours(read_table(spark, tables, "documents"), tokenizer_file())
    length = F.octet_length("token_ids").cast("long") / 4
    return pieces.select("doc_id", "start", length.cast("long").alias("length"), _id_digest("token_ids"), "doc_tokens", "sequence_id", "offset")


def token_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token ids in succinct shards; digests of what the files give back."""
    folder = f"{shared_folder(spark)}/token-shards-{spark.sql('select uuid()').first()[0]}"
    write_token_shards(read_table(spark, tables, "documents"), folder, tokenizer_file())
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return read_token_shards(spark, folder).select("doc_id", "start", n_tokens, _id_digest("token_ids"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every web page."""
    return render_pages(read_table(spark, tables, "pages")).select("page_id", "url", "text")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the quality rules, by themselves and by their source."""
    facts = store(text_facts(read_table(spark, tables, "documents").select("doc_id", "source", "text")).drop("text"), "facts")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_documents(facts).select("doc_id", *counts, "base_failed", "kept", "source", "host_failed_rate")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which benchmark items each document holds passages of."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )


def licence_statements(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states."""
    found = find_licences(read_table(spark, tables, "documents").select("doc_id", "text"), LICENCE_PHRASES + TEMPLATES)
    phrases = [t.text for t in LICENCE_PHRASES]
    stated = F.filter("licences", lambda f: f["wording"].isin(phrases))
    found = found.drop("text").withColumn("stated", stated)
    starts = F.transform("stated", lambda f: f["first_word"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("stated").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        licence_labels("stated").alias("base_labels"),
        licence_labels("licences").alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda f: f["score"])), F.lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's class of similar documents and its number of links."""
    return similar_documents(read_table(spark, tables, "documents"))


def language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is, under a model of nine in ten of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    rows = read_table(spark, tables, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), "vec_id", "embedding")
