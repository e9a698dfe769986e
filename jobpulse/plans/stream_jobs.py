"""Streaming jobs over message topics, and their batch counterparts.

In production the queries run continuously; ``available_now=True`` processes
what the topic holds and stops, which is how backfills and tests run them.
Either way every query keeps its own checkpoint, so a restart resumes where
the previous run committed and adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.json_fields import with_json_fields
from jobpulse.operators.cleanse import cleanse_postings, encode_cleansed_messages
from jobpulse.schemas import CLEANSED_COLUMNS, PARSED_FIELDS
from jobpulse.settings import COUNTER_WINDOW, use_utc
from jobpulse.sources.topics import Topic, publish_messages, read_topic, read_topic_stream, with_log_columns
from jobpulse.streaming import serving_load
from jobpulse.streaming.counters import hourly_region_counts, posting_time_window_counters
from jobpulse.streaming.posting_stream import (
    counters_to_table,
    final_counters,
    run_until_drained,
    start_posting_stream,
)

CLEANSED_FIELDS = PARSED_FIELDS + (
    ("average_salary", "double"),
    ("salary_tier", "string"),
    ("success", "int"),
    ("failure", "int"),
)


def decode_cleansed(messages: DataFrame) -> DataFrame:
    """Cleansed-topic messages back to the thirteen cleansed columns."""
    text = F.col("msg_value").cast("string")
    return with_json_fields(messages.select("msg_value"), text, CLEANSED_FIELDS).select(*CLEANSED_COLUMNS)


def process_posting_stream(
    spark: SparkSession,
    raw: Topic,
    cleansed: Topic,
    checkpoint: str,
    counters_path: str | None = None,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the posting stream over what the raw topic holds; return the cleansed topic."""
    stream = start_posting_stream(
        spark,
        raw,
        cleansed,
        checkpoint,
        counters_path=counters_path,
        starting=starting,
        available_now=True,
        max_files_per_trigger=max_files_per_trigger,
    )
    run_until_drained(stream)
    return decode_cleansed(read_topic(spark, cleansed))


def reprocess_raw_topic(spark: SparkSession, raw: Topic, cleansed: Topic) -> DataFrame:
    """Batch backfill: cleanse the whole raw topic into a new cleansed topic.

    Gives the same multiset of rows as the stream over the same input.  A folder
    topic must not exist yet; the job never deletes an existing one.
    """
    use_utc(spark)
    rows = cleanse_postings(read_topic(spark, raw), keep=())
    messages = encode_cleansed_messages(rows)
    if cleansed.is_kafka:
        publish_messages(messages, cleansed)
    else:
        with_log_columns(messages).write.mode("errorifexists").parquet(cleansed.path)
    return decode_cleansed(read_topic(spark, cleansed))


def _run_counter_stream(frame: DataFrame, out_path: str, checkpoint: str, mode: str) -> None:
    query = (
        frame.writeStream.outputMode(mode)
        .foreachBatch(counters_to_table(out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def posting_time_counters(
    spark: SparkSession,
    raw: Topic,
    out_path: str,
    checkpoint: str,
    duration: str = COUNTER_WINDOW,
    watermark: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream counters keyed by posting time; returns each window's final totals.

    Without a watermark windows are updated forever (update mode); with one,
    windows are emitted once, when the watermark passes their end (append
    mode), and rows arriving later for them are ignored.
    """
    use_utc(spark)
    rows = cleanse_postings(read_topic_stream(spark, raw, "earliest", max_files_per_trigger), keep=())
    counters = posting_time_window_counters(rows, duration, watermark)
    _run_counter_stream(counters, out_path, checkpoint, "append" if watermark else "update")
    return final_counters(spark, out_path)


def hourly_region_stream(
    spark: SparkSession,
    raw: Topic,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Dashboard feed: postings and mean salary per posting hour and region, kept current.

    Each micro-batch writes the groups it changed; the result is the latest
    value of every group.
    """
    use_utc(spark)
    rows = cleanse_postings(read_topic_stream(spark, raw, "earliest", max_files_per_trigger), keep=())
    query = (
        hourly_region_counts(rows)
        .writeStream.outputMode("update")
        .foreachBatch(_group_log_writer(out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_groups(spark, out_path)


def _group_log_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            os.path.join(path, f"batch_id={batch_id}")
        )

    return write


def latest_groups(spark: SparkSession, path: str) -> DataFrame:
    """Latest (hour_start, region) values from an update-mode log."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct("postings", "avg_average_salary"), "batch_id")
    return log.groupBy("hour_start", "region").agg(latest.alias("v")).select("hour_start", "region", "v.*")


def stream_raw_to_serving(
    spark: SparkSession,
    raw: Topic,
    cleansed: Topic,
    table: str,
    checkpoint_root: str,
    database_location: str | None = None,
    load_date: dt.date | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw topic -> cleansed topic -> serving table, each stage with its own checkpoint."""
    stream = start_posting_stream(
        spark,
        raw,
        cleansed,
        os.path.join(checkpoint_root, "process"),
        counters_path=os.path.join(checkpoint_root, "counters-out"),
        starting="earliest",
        available_now=True,
        max_files_per_trigger=max_files_per_trigger,
    )
    run_until_drained(stream)
    serving_load.create_serving_table(spark, table, database_location)
    query = serving_load.start_serving_load(
        spark, cleansed, table, os.path.join(checkpoint_root, "load"), available_now=True, load_date=load_date
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return serving_load.serving_rows(spark, table)
