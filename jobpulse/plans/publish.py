"""Publish job: landed CSV chunk files -> keyed messages on the raw topic.

Rows are read by their own headers, missing-value tokens become null, salary
text becomes a number when it is a plain decimal, and the ISO posting time
becomes epoch milliseconds.  Each row is published with its ``list_id`` text as
key and all its columns as JSON with explicit nulls.  A bad file gives no rows
and is flagged in the per-file report; it never stops the other files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.text import decimal_text_to_double, normalize_missing_text
from jobpulse.functions.time import iso_to_epoch_ms
from jobpulse.settings import LOCAL_ZONE
from jobpulse.sources.chunk_files import (
    CSV_PATTERN,
    file_ingest_report,
    list_landed_files,
    read_whole_rows,
)
from jobpulse.sources.topics import Topic, publish_messages

# Fields that a message carries as numbers; all others are text.
SALARY_FIELDS = ("min_salary", "max_salary")
TIME_FIELD = "timestamp_iso"


@dataclass
class PublishResult:
    rows: DataFrame
    report: DataFrame


def prepare_rows(rows: DataFrame, now_ms: int, zone: str = LOCAL_ZONE) -> DataFrame:
    """Whole file rows ready to publish: the message key, typed posting columns and all ``cells``."""
    clean = rows.withColumn("cells", F.transform_values("cells", lambda _, cell: normalize_missing_text(cell)))
    cell = F.col("cells")
    return clean.select(
        "file_path",
        "row_number",
        cell["list_id"].alias("msg_key"),
        *[cell[c].alias(c) for c in ("ad_id", "list_id", "subject", "company_name", "region", "category")],
        *[decimal_text_to_double(cell[c]).alias(c) for c in SALARY_FIELDS],
        iso_to_epoch_ms(cell[TIME_FIELD], now_ms, zone).alias(TIME_FIELD),
        "cells",
    )


def _members(value: Column) -> Column:
    """What stands between the braces of a JSON object; null if nothing does."""
    text = F.to_json(value, {"ignoreNullFields": "false"})
    return F.nullif(F.substr(text, F.lit(2), F.length(text) - 2), F.lit(""))


def whole_row_value(*more: str) -> Column:
    """The JSON object of a prepared row: every column of its file, nulls included, and the columns ``more``."""
    text_cells = F.map_filter("cells", lambda name, _: ~name.isin(*SALARY_FIELDS, TIME_FIELD, *more))
    salaries = [F.when(F.map_contains_key("cells", c), _members(F.struct(c))) for c in SALARY_FIELDS]
    members = F.concat_ws(",", _members(text_cells), *salaries, _members(F.struct(TIME_FIELD, *more)))
    return F.concat(F.lit("{"), members, F.lit("}")).cast("binary")


def message_fields(prepared: DataFrame) -> DataFrame:
    """One row per field of each message: its text, or its number for salaries and the posting time."""
    others = F.map_filter("cells", lambda name, _: name != TIME_FIELD)
    fields = F.map_concat(others, F.create_map(F.lit(TIME_FIELD), F.lit(None).cast("string")))
    numbers = (*SALARY_FIELDS, TIME_FIELD)
    each = prepared.select("file_path", "row_number", *numbers, F.explode(fields).alias("field", "text"))
    number = F.coalesce(*[F.when(F.col("field") == c, F.col(c).cast("double")) for c in numbers])
    text = F.when(~F.col("field").isin(*numbers), F.col("text"))
    return each.select("file_path", "row_number", "field", text.alias("text"), number.alias("number"))


def ingest_chunk_files_to_topic(
    spark: SparkSession,
    landing_root: str,
    raw: Topic,
    now_ms: int,
    zone: str = LOCAL_ZONE,
    pattern: str = CSV_PATTERN,
    with_crawl_id: bool = False,
) -> PublishResult:
    """Publish every row of the matching CSV files and wait for the write.

    Each message holds all columns of its file.  Returns the published rows (with
    their file and row number, and all cells in ``cells``) and the per-file
    report.  No matching file publishes nothing.  With ``with_crawl_id`` each
    message also names the crawl folder it came from.
    """
    rows = prepare_rows(read_whole_rows(spark, landing_root, pattern), now_ms, zone)
    report = file_ingest_report(spark, landing_root, pattern)
    if list_landed_files(spark, landing_root, pattern).take(1):
        more = ("crawl_id",) if with_crawl_id else ()
        named = rows.withColumn("crawl_id", crawl_of(F.col("file_path")))
        key = F.col("msg_key").cast("binary").alias("msg_key")
        publish_messages(named.select(key, whole_row_value(*more).alias("msg_value")), raw)
    return PublishResult(rows=rows, report=report)


def crawl_of(file_path):
    """The crawl folder of a chunk file path (``.../<crawl_id>/jobs_NNN.csv``)."""
    return F.regexp_extract(file_path, r"([^/]+)/[^/]+$", 1)
