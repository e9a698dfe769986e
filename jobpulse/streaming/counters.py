"""Windowed counters of cleansed postings, shared by stream and batch.

Processing-time counters stamp each row with the micro-batch time; posting-time
counters use the posting's own time, so their totals are reproducible.  Both
are hash aggregations with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.time import ms_hour_start, MAX_TIMESTAMP_MS
from jobpulse.settings import COUNTER_WINDOW


def _counts(df: DataFrame, window_col) -> DataFrame:
    return df.groupBy(window_col.alias("window")).agg(
        F.count(F.lit(1)).alias("processed_records"),
        F.sum("success").alias("success_records"),
        F.sum("failure").alias("failure_records"),
    )


# Watermark on the processing-time column: it only moves forward, so no row is
# ever late; the watermark just lets finished windows leave the state store.
PROCESSING_WATERMARK = "10 seconds"
_UNSET = object()


def window_counters(
    cleansed: DataFrame,
    duration: str = COUNTER_WINDOW,
    watermark=_UNSET,
    time_col: str | None = None,
) -> DataFrame:
    """Rows processed, succeeded and failed per tumbling window.

    By default rows are stamped with the processing time; that column only
    moves forward, so a watermark on it lets the state store drop finished
    windows without ever discarding a row.  With ``time_col`` (epoch
    milliseconds) the windows follow that time instead, as
    ``posting_time_window_counters`` does for the posting time; there a
    watermark applies only when one is given, since it drops late rows.
    """
    if time_col is not None:
        timed = cleansed.withColumnRenamed(time_col, "timestamp_iso") if time_col != "timestamp_iso" else cleansed
        chosen = None if watermark is _UNSET else watermark
        return posting_time_window_counters(timed, duration, chosen if cleansed.isStreaming else None)
    if watermark is _UNSET:
        watermark = PROCESSING_WATERMARK
    stamped = cleansed.withColumn("processed_at", F.current_timestamp())
    if watermark and cleansed.isStreaming:
        stamped = stamped.withWatermark("processed_at", watermark)
    return _counts(stamped, F.window("processed_at", duration))


def posting_time_window_counters(
    cleansed: DataFrame,
    duration: str = COUNTER_WINDOW,
    watermark: str | None = None,
) -> DataFrame:
    """The same counters keyed by posting time; rows without a time, or with one that no timestamp can hold, are not counted.

    With a ``watermark`` the state of windows older than the watermark is dropped
    and later rows for them are ignored.
    """
    timed = cleansed.where(F.col("timestamp_iso").between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)).withColumn(
        "posted_at", F.timestamp_millis(F.col("timestamp_iso"))
    )
    if watermark:
        timed = timed.withWatermark("posted_at", watermark)
    return _counts(timed, F.window("posted_at", duration))


def flatten_window(counters: DataFrame) -> DataFrame:
    """Counter rows with the window as two timestamp columns."""
    return counters.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "processed_records",
        "success_records",
        "failure_records",
    )


def hourly_region_counts(cleansed: DataFrame) -> DataFrame:
    """Postings and mean average salary per posting hour (epoch ms) and region."""
    timed = cleansed.where(F.col("timestamp_iso").isNotNull())
    return timed.groupBy(ms_hour_start(F.col("timestamp_iso")).alias("hour_start"), "region").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("average_salary").alias("avg_average_salary"),
    )
