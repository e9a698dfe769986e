"""Whole chain in batch: listing pages -> chunk files -> raw topic -> cleansed topic -> serving table.

Each stage writes its real output (files, two topics, the partitioned table),
so a backfill leaves the same artefacts as the collector, the publisher, the
stream and the serving load would.  The returned frame is read back from the
raw topic the run wrote (its messages name their crawl), so its lineage starts
at that written topic rather than repeating every stage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.json_fields import with_json_fields
from jobpulse.operators.cleanse import cleanse_postings
from jobpulse.plans.collect import crawl_pages_to_chunk_files
from jobpulse.plans.publish import ingest_chunk_files_to_topic
from jobpulse.plans.stream_jobs import reprocess_raw_topic
from jobpulse.schemas import SERVING_COLUMNS
from jobpulse.settings import CHUNK_SIZE, CRAWL_TOTAL, LOCAL_ZONE, PAGE_LIMIT, use_utc
from jobpulse.sources.topics import Topic, read_topic
from jobpulse.streaming import serving_load


@dataclass(frozen=True)
class BackfillTargets:
    """Where each stage writes: landing folder, both topics, the table and its checkpoints."""

    landing_root: str
    raw: Topic
    cleansed: Topic
    table: str
    checkpoint_root: str
    database_location: str | None = None


def backfill_pages_to_serving(
    spark: SparkSession,
    pages: DataFrame,
    targets: BackfillTargets,
    now_ms: int,
    total: int = CRAWL_TOTAL,
    limit: int = PAGE_LIMIT,
    size: int = CHUNK_SIZE,
    zone: str = LOCAL_ZONE,
    load_date: dt.date | None = None,
) -> DataFrame:
    """Run every stage; return one serving row per written ad, with its crawl_id."""
    use_utc(spark)
    crawl_pages_to_chunk_files(pages, targets.landing_root, now_ms, total, limit, size, zone)
    ingest_chunk_files_to_topic(spark, targets.landing_root, targets.raw, now_ms, zone, with_crawl_id=True)
    reprocess_raw_topic(spark, targets.raw, targets.cleansed)
    serving_load.create_serving_table(spark, targets.table, targets.database_location)
    query = serving_load.start_serving_load(
        spark, targets.cleansed, targets.table, targets.checkpoint_root, available_now=True, load_date=load_date
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

    # Read back the raw topic this run wrote: each message names its crawl, and
    # the cleansed encoding round-trips every serving value unchanged.
    raw = read_topic(spark, targets.raw)
    crawl = with_json_fields(raw, F.col("msg_value").cast("string"), [("crawl_id", "string")])
    cleansed = cleanse_postings(crawl, keep=("crawl_id",))
    return cleansed.select("crawl_id", *SERVING_COLUMNS)
