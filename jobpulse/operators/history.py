"""Dated versions of each listing, from the messages that published it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.operators.cleanse import decode_serving_rows

CONTENT = ("subject", "company_name", "region", "category", "min_salary", "max_salary")
POSITION = ("msg_timestamp", "topic_partition", "msg_offset")
MICROS_PER_HOUR = 3_600_000_000


def listing_versions(cleansed: DataFrame) -> DataFrame:
    """One row per version of a listing: its content, its messages and when it held.

    A message opens a version if its content differs from the listing's message
    before it, so repeated messages add none and a return to earlier content does.
    Messages without a listing id are left out; ``valid_to`` is null for the latest
    version.

    A listing that is posted all the time may hold a large share of all messages.
    Messages are therefore compared within hours first; after that, only the first
    and last message of each hour meet in one task.
    """
    messages = (
        decode_serving_rows(cleansed, keep=POSITION)
        .where(F.col("list_id").isNotNull())
        .select(
            "list_id",
            *POSITION,
            F.floor(F.unix_micros("msg_timestamp") / MICROS_PER_HOUR).alias("hour"),
            F.struct(*CONTENT).alias("content"),
        )
    )
    in_hour = Window.partitionBy("list_id", "hour").orderBy(*POSITION)
    previous = F.lag("content").over(in_hour)
    changed = (previous.isNotNull() & ~F.col("content").eqNullSafe(previous)).cast("int")
    runs = (
        messages.withColumn("changed", changed)
        .withColumn("run", F.sum("changed").over(in_hour))
        .groupBy("list_id", "hour", "run")
        .agg(
            F.first("content").alias("content"),
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("valid_from"),
        )
    )

    over_hours = Window.partitionBy("list_id").orderBy("hour")
    opens = ~F.col("first_content").eqNullSafe(F.lag("last_content").over(over_hours))
    hours = (
        runs.groupBy("list_id", "hour")
        .agg(
            F.min_by("content", "run").alias("first_content"),
            F.max_by("content", "run").alias("last_content"),
            F.max("run").alias("changes"),
        )
        .withColumn("opens", opens.cast("int"))
        .select(
            "list_id",
            "hour",
            # The version that the hour's first message belongs to.
            (F.sum(F.col("opens") + F.col("changes")).over(over_hours) - F.col("changes")).alias("first_version"),
        )
    )

    # Each run also tells the version before it when that one ended.
    version = (F.col("first_version") + F.col("run")).cast("int")
    pieces = runs.join(hours, ["list_id", "hour"]).select(
        "list_id",
        F.explode(
            F.array(
                F.struct(version.alias("version"), "content", "messages", "valid_from", _no_time("valid_to")),
                F.struct(
                    (version - 1).alias("version"),
                    F.when(F.lit(False), F.col("content")).alias("content"),
                    F.lit(0).cast("bigint").alias("messages"),
                    _no_time("valid_from"),
                    F.col("valid_from").alias("valid_to"),
                ),
            )
        ).alias("piece"),
    )
    return (
        pieces.select("list_id", "piece.*")
        .where("version > 0")
        .groupBy("list_id", "version")
        .agg(
            F.first("content", ignorenulls=True).alias("content"),
            F.sum("messages").alias("messages"),
            F.min("valid_from").alias("valid_from"),
            F.min("valid_to").alias("valid_to"),
        )
        .select("list_id", "version", "content.*", "messages", "valid_from", "valid_to")
    )


def _no_time(name: str) -> Column:
    return F.lit(None).cast("timestamp").alias(name)


def write_listing_versions(cleansed: DataFrame, path: str) -> DataFrame:
    """Store the versions of all listings in the new folder ``path`` and return them."""
    listing_versions(cleansed).write.mode("errorifexists").parquet(path)
    return cleansed.sparkSession.read.parquet(path)
