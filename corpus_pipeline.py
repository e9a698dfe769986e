"""From raw documents to packed training windows, in stages that each keep a table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.decontamination import find_benchmark_passages
from jobpulse.llm.host_quality import judge_documents, text_facts
from jobpulse.llm.jaccard_join import keep_one_of_each, similar_documents
from jobpulse.llm.jobs import tokenizer_file
from jobpulse.llm.retrieval_packing import pack_with_neighbours
from jobpulse.llm.storage import store
from jobpulse.llm.substring_dedup import remove_repeated_passages
from jobpulse.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose source nearly always does."""
    return judge_documents(store(text_facts(docs), "facts")).where("kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_of_each(docs, similar_documents(docs))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that occurred before, and drop documents of which nothing is left."""
    cleaned = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training windows with the documents and their nearest neighbours."""
    return pack_with_neighbours(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
