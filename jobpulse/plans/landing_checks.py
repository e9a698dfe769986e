"""Checks of the landing folder: do the CSV and JSON copies of each chunk agree?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.schemas import FILE_ROW_COLUMNS
from jobpulse.sources.chunk_files import (
    CSV_PATTERN,
    JSON_PATTERN,
    list_landed_files,
    read_json_chunk_files,
    read_posting_files,
)

_CHUNK_NAME = r"^(.*)/jobs_([0-9]+)\.(csv|json)$"


def _chunk_of(path) -> tuple:
    return (
        F.regexp_extract(path, _CHUNK_NAME, 1).alias("folder"),
        F.regexp_extract(path, _CHUNK_NAME, 2).alias("chunk"),
    )


def chunk_copy_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per chunk with both copies: row counts, mismatched rows and whether they agree.

    Row ``i`` of the CSV pairs with element ``i - 1`` of the JSON; a pair
    mismatches when any column differs as text, null equal to null.  Names such
    as ``jobs_001 (1).csv`` are not part of a pair.
    """
    named = F.col("file_path").rlike(_CHUNK_NAME)
    csv_files = list_landed_files(spark, root, CSV_PATTERN).where(named).select(*_chunk_of(F.col("file_path")))
    json_files = list_landed_files(spark, root, JSON_PATTERN).where(named).select(*_chunk_of(F.col("file_path")))
    pairs = csv_files.join(json_files, ["folder", "chunk"], "inner")

    csv_rows = (
        read_posting_files(spark, root)
        .where(named)
        .select(*_chunk_of(F.col("file_path")), F.col("row_number").alias("pos"), *FILE_ROW_COLUMNS)
    )
    json_rows = (
        read_json_chunk_files(spark, root)
        .where(named)
        .select(
            *_chunk_of(F.col("file_path")),
            (F.col("element_index") + 1).alias("pos"),
            *[F.col(c).alias(f"j_{c}") for c in FILE_ROW_COLUMNS],
        )
    )
    csv_count = csv_rows.groupBy("folder", "chunk").agg(F.count(F.lit(1)).alias("csv_rows"))
    json_count = json_rows.groupBy("folder", "chunk").agg(F.count(F.lit(1)).alias("json_rows"))
    differs = None
    for c in FILE_ROW_COLUMNS:
        cond = ~F.col(c).eqNullSafe(F.col(f"j_{c}"))
        differs = cond if differs is None else differs | cond
    mismatched = (
        csv_rows.join(json_rows, ["folder", "chunk", "pos"], "inner")
        .where(differs)
        .groupBy("folder", "chunk")
        .agg(F.count(F.lit(1)).alias("mismatched"))
    )
    out = (
        pairs.join(csv_count, ["folder", "chunk"], "left")
        .join(json_count, ["folder", "chunk"], "left")
        .join(mismatched, ["folder", "chunk"], "left")
        .select(
            "folder",
            "chunk",
            F.coalesce("csv_rows", F.lit(0)).cast("bigint").alias("csv_rows"),
            F.coalesce("json_rows", F.lit(0)).cast("bigint").alias("json_rows"),
            F.coalesce("mismatched", F.lit(0)).cast("bigint").alias("mismatched"),
        )
    )
    return out.withColumn("agree", (F.col("csv_rows") == F.col("json_rows")) & (F.col("mismatched") == 0))
