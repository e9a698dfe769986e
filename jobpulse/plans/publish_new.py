"""Publish job for regular runs: sends only the landed files that no earlier run has handled.

The job keeps a log folder with three tables, each with a part for every run:
``planned`` (the files that the run takes), ``messages`` (their rows, parsed once
and ready to send) and ``handled`` (the same files with their messages counted).
They are written in this order, and a file counts as handled only when the last is
there.  A run that was cut off is finished by the next one, with the files that it
had planned, so files that have landed since can't slip in between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.plans.publish import prepare_rows, whole_row_value
from jobpulse.settings import LOCAL_ZONE
from jobpulse.sources.chunk_files import CSV_PATTERN, list_landed_files, read_whole_rows
from jobpulse.sources.topics import Topic, append_batch, path_exists

_PLANNED_DDL = "file_path string, run_date date"
_MESSAGES_DDL = "file_path string, msg_key binary, msg_value binary"
_HANDLED_DDL = f"{_PLANNED_DDL}, messages bigint, run int"


def handled_files(spark: SparkSession, log: str) -> DataFrame:
    """Every file handled so far: ``file_path``, ``run_date``, its ``messages`` and the number of its ``run``."""
    if not path_exists(spark, f"{log}/handled"):
        return spark.createDataFrame([], _HANDLED_DDL)
    return spark.read.schema(_HANDLED_DDL).parquet(f"{log}/handled")


def publish_new_files(
    spark: SparkSession,
    landing_root: str,
    raw: Topic,
    log: str,
    run_date: dt.date,
    now_ms: int,
    zone: str = LOCAL_ZONE,
    pattern: str = CSV_PATTERN,
) -> DataFrame:
    """Publish each row of the matching files that aren't in ``log`` yet; return all handled files.

    A file that can't be read is handled with no messages.  A folder topic takes each
    run once, however often it is repeated; a Kafka topic may get the messages of a run
    again that was cut off while sending.  One job at a time may use a log, and a folder
    topic belongs to one log.
    """
    while True:
        done = handled_files(spark, log)
        run = done.agg(F.coalesce(F.max("run") + 1, F.lit(0))).first()[0]
        planned = f"{log}/planned/run={run}"
        cut_off = path_exists(spark, f"{planned}/_SUCCESS")
        if not cut_off:
            new = list_landed_files(spark, landing_root, pattern).join(done, "file_path", "left_anti")
            new = new.withColumn("run_date", F.lit(run_date))
            if not new.take(1):
                return done
            new.coalesce(1).write.mode("overwrite").parquet(planned)
        _publish_run(spark, landing_root, raw, log, run, now_ms, zone)
        if not cut_off:
            return handled_files(spark, log)


def _publish_run(spark: SparkSession, landing_root: str, raw: Topic, log: str, run: int, now_ms: int, zone: str) -> None:
    files = spark.read.schema(_PLANNED_DDL).parquet(f"{log}/planned/run={run}")
    stored = f"{log}/messages/run={run}"
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        paths = [row.file_path for row in files.collect()]
        rows = prepare_rows(read_whole_rows(spark, landing_root, only=paths), now_ms, zone)
        key = F.col("msg_key").cast("binary").alias("msg_key")
        rows.select("file_path", key, whole_row_value().alias("msg_value")).write.mode("overwrite").parquet(stored)
    messages = spark.read.schema(_MESSAGES_DDL).parquet(stored)
    append_batch(messages, raw, run)
    counts = messages.groupBy("file_path").agg(F.count("*").alias("messages"))
    handled = files.join(counts, "file_path", "left").fillna(0, ["messages"])
    handled.select("file_path", "run_date", "messages").coalesce(1).write.mode("overwrite").parquet(f"{log}/handled/run={run}")
