"""The posting stream: raw topic -> cleansed topic, plus throughput counters.

``start_posting_stream`` starts two independent streaming queries over the same
parsed input: one appends cleansed postings to the cleansed topic, the other
keeps window counters.  Each has its own checkpoint, so both resume after a
restart without losing or repeating input, and ``await_posting_stream`` ends
the job as soon as either query stops or fails.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobpulse.operators.cleanse import cleanse_postings, encode_cleansed_messages
from jobpulse.settings import COUNTER_WINDOW, use_utc
from jobpulse.sources.topics import Topic, read_topic_stream, topic_stream_writer
from jobpulse.streaming.counters import flatten_window, window_counters


@dataclass
class PostingStream:
    """The two running queries of the posting stream."""

    cleansed: StreamingQuery
    counters: StreamingQuery
    spark: SparkSession

    @property
    def queries(self) -> tuple[StreamingQuery, StreamingQuery]:
        return (self.cleansed, self.counters)


def counters_to_table(path: str):
    """A ``foreachBatch`` sink appending each batch's changed windows to Parquet.

    Rows carry the batch id; the final totals of a window are those of its last
    batch.  Rewriting a replayed batch id replaces its rows, so a retried batch
    adds nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            flatten_window(batch)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .parquet(os.path.join(path, f"batch_id={batch_id}"))
        )

    return write


def write_counters(
    counters: DataFrame,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a query emitting the changed windows of ``counters`` after each micro-batch.

    ``sink="console"`` prints them untruncated; ``sink="parquet"`` appends them,
    with their batch id, under ``path`` (see ``counters_to_table``).
    """
    writer = counters.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if sink == "console":
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.foreachBatch(counters_to_table(path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_posting_stream(
    spark: SparkSession,
    raw: Topic,
    cleansed: Topic,
    checkpoint: str,
    counters_path: str | None = None,
    window: str = COUNTER_WINDOW,
    starting: str = "latest",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> PostingStream:
    """Start the cleansed-topic query and the counter query.

    ``checkpoint`` is a folder holding one checkpoint per query.  Counters go to
    the console (changed windows, untruncated) unless ``counters_path`` names a
    Parquet folder.  ``available_now`` processes what is in the topic and stops.
    """
    use_utc(spark)
    messages = read_topic_stream(spark, raw, starting, max_files_per_trigger)
    rows = cleanse_postings(messages, keep=())

    cleansed_writer = topic_stream_writer(
        encode_cleansed_messages(rows), cleansed, os.path.join(checkpoint, "cleansed")
    )
    if available_now:
        cleansed_writer = cleansed_writer.trigger(availableNow=True)
    cleansed_query = cleansed_writer.start()
    counters_query = write_counters(
        window_counters(rows, window),
        os.path.join(checkpoint, "counters"),
        sink="parquet" if counters_path else "console",
        path=counters_path,
        available_now=available_now,
    )
    return PostingStream(cleansed=cleansed_query, counters=counters_query, spark=spark)


def await_posting_stream(stream: PostingStream, timeout_s: float | None = None) -> None:
    """Wait until either query ends; then stop the other and raise its error, if any.

    Other queries of the session ending do not end the wait.  With ``timeout_s``
    the wait gives up after that many seconds and leaves both queries running.
    """
    spark = stream.spark
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    while all(q.isActive for q in stream.queries):
        left = None if deadline is None else deadline - time.monotonic()
        if left is not None and left <= 0:
            return
        try:
            if left is None:
                spark.streams.awaitAnyTermination()
            else:
                spark.streams.awaitAnyTermination(left)
        except Exception:
            pass  # the failed query's own exception is raised below
        finally:
            spark.streams.resetTerminated()
    error = next((q.exception() for q in stream.queries if q.exception() is not None), None)
    for query in stream.queries:
        if query.isActive:
            query.stop()
    if error is not None:
        raise error


def run_until_drained(stream: PostingStream) -> None:
    """Wait for both queries of an ``available_now`` run to finish, failing fast."""
    while any(q.isActive for q in stream.queries) and not any(q.exception() for q in stream.queries):
        time.sleep(0.2)
    error = next((q.exception() for q in stream.queries if q.exception() is not None), None)
    if error is not None:
        for query in stream.queries:
            query.stop()
        raise error


def final_counters(spark: SparkSession, counters_path: str) -> DataFrame:
    """The last emitted totals of each window from a ``counters_to_table`` folder."""
    rows = spark.read.parquet(counters_path)
    latest = F.max_by(F.struct("processed_records", "success_records", "failure_records"), "batch_id")
    return (
        rows.groupBy("window_start", "window_end")
        .agg(latest.alias("t"))
        .select("window_start", "window_end", "t.*")
    )
