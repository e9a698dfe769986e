"""Reports over message topics: replay, malformed and late messages, key skew, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.json_fields import utf8_text
from jobpulse.functions.salary import average_salary, fill_salary, salary_tier
from jobpulse.functions.time import ms_utc_date
from jobpulse.operators.cleanse import with_decoded
from jobpulse.schemas import SERVING_FIELDS
from jobpulse.settings import MS_PER_DAY


def topic_key_skew(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent keys with their share of all messages.

    Keys are counted with a partial aggregation (a hot key is combined inside
    each task), the top ``k`` is taken with a per-partition top-k, and the total
    is a scalar subquery summing the same key counts, whose shuffle Spark
    reuses, so the topic is scanned once and no step gathers all keys.
    """
    key = utf8_text(F.col("msg_key")).alias("key")
    counts = messages.groupBy(key).agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    order = [F.col("messages").desc(), F.col("key").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "key",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def late_message_report(messages: DataFrame, late_after_ms: int = MS_PER_DAY) -> DataFrame:
    """Per UTC publish date: messages, those with a posting time, late ones and the worst lag."""
    decoded = with_decoded(messages.select("msg_timestamp", "msg_value"), [("timestamp_iso", "bigint")])
    posted = F.col("timestamp_iso")
    published = F.unix_millis(F.col("msg_timestamp"))
    rows = decoded.select(
        ms_utc_date(published).alias("publish_date"),
        F.try_subtract(published, posted).alias("lag_ms"),
    )
    return rows.groupBy("publish_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lag_ms").alias("with_time"),
        F.count(F.when(F.col("lag_ms") > late_after_ms, 1)).alias("late"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


def cleansed_message_audit(messages: DataFrame) -> DataFrame:
    """Per stored tier: messages whose average or tier disagree with their bounds.

    Also counts messages without a posting time and without both ids.
    """
    rows = with_decoded(messages.select("msg_value"), SERVING_FIELDS)
    expected = average_salary(fill_salary(F.col("min_salary")), fill_salary(F.col("max_salary")))
    tier = F.col("salary_tier")
    avg = F.col("average_salary")
    return rows.groupBy("salary_tier").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(avg.isNull() | (avg != expected), 1)).alias("average_mismatch"),
        F.count(F.when(~tier.eqNullSafe(salary_tier(expected)), 1)).alias("tier_mismatch"),
        F.count(F.when(F.col("timestamp_iso").isNull(), 1)).alias("no_time"),
        F.count(F.when(F.col("ad_id").isNull() & F.col("list_id").isNull(), 1)).alias("no_ids"),
    )


def duplicate_publication_report(messages: DataFrame) -> DataFrame:
    """Per UTC publish date: messages, how many repeat an earlier identical value, and keys hit.

    A message is a repeat when an identical value (same bytes) was published
    before it in the topic (earlier publish time, then earlier position).
    Values are grouped by their bytes with a partial aggregation, so a value
    published many times is combined inside each task before the shuffle.
    """
    firsts = messages.groupBy("msg_value").agg(
        F.min(F.struct("msg_timestamp", "topic_partition", "msg_offset")).alias("first")
    )
    tagged = messages.join(firsts, messages["msg_value"].eqNullSafe(firsts["msg_value"]), "left").select(
        ms_utc_date(F.unix_millis(messages["msg_timestamp"])).alias("publish_date"),
        utf8_text(messages["msg_key"]).alias("key"),
        (
            F.struct(messages["msg_timestamp"], messages["topic_partition"], messages["msg_offset"])
            != F.col("first")
        ).alias("repeat"),
    )
    return tagged.groupBy("publish_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("repeat"), 1)).alias("repeats"),
        F.count_distinct(F.when(F.col("repeat"), F.col("key"))).alias("repeated_keys"),
    )


def pipeline_reconciliation(raw: DataFrame, cleansed: DataFrame, served: DataFrame) -> DataFrame:
    """Rows per UTC posting date at each stage: raw topic, cleansed topic, serving table.

    Gaps between the columns show postings still in flight, lost, or loaded
    twice.  Each stage is aggregated to one row per date before the dates are
    joined, so the join only sees a few thousand rows.
    """

    def per_date(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy(ms_utc_date(F.col("timestamp_iso")).alias("posting_date")).agg(
            F.count(F.lit(1)).alias(name)
        )

    raw_rows = per_date(with_decoded(raw.select("msg_value"), [("timestamp_iso", "bigint")]), "raw_messages")
    cleansed_rows = per_date(
        with_decoded(cleansed.select("msg_value"), [("timestamp_iso", "bigint")]), "cleansed_messages"
    )
    served_rows = per_date(served.select("timestamp_iso"), "served_rows")
    joined = raw_rows.join(cleansed_rows, raw_rows["posting_date"].eqNullSafe(cleansed_rows["posting_date"]), "full")
    joined = joined.select(
        F.coalesce(raw_rows["posting_date"], cleansed_rows["posting_date"]).alias("posting_date"),
        "raw_messages",
        "cleansed_messages",
    )
    out = joined.join(served_rows, joined["posting_date"].eqNullSafe(served_rows["posting_date"]), "full")
    return out.select(
        F.coalesce(joined["posting_date"], served_rows["posting_date"]).alias("posting_date"),
        F.coalesce("raw_messages", F.lit(0)).alias("raw_messages"),
        F.coalesce("cleansed_messages", F.lit(0)).alias("cleansed_messages"),
        F.coalesce("served_rows", F.lit(0)).alias("served_rows"),
    )
