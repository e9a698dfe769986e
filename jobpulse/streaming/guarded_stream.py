"""A stricter posting stream: valid postings once each, malformed messages to a dead-letter topic.

A message whose value was already published in its topic partition is dropped,
however long ago that was: the digest of every value stays in the stream's state
store, which lives on disk beside the executors and in the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from jobpulse.operators.cleanse import PARSED_COLUMNS, cleanse, cleansed_message_value, no_field_found, parse_postings
from jobpulse.settings import COUNTER_WINDOW, use_utc
from jobpulse.sources.topics import Topic, append_batch, read_topic_stream
from jobpulse.streaming.counters import window_counters
from jobpulse.streaming.posting_stream import PostingStream, write_counters

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ROUTED_DDL = "topic_partition int, msg_offset bigint, target string, msg_key binary, msg_value binary"


class FirstCopies(StatefulProcessor):
    """Says of all messages with one value in one partition which is the first."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "msg_offset bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        def routed(row: Row, target: str) -> Row:
            key, value = (None, None) if target == "repeat" else (row.msg_key, row.msg_value)
            return Row(topic_partition=row.topic_partition, msg_offset=row.msg_offset, target=target, msg_key=key, msg_value=value)

        # Rows of one micro-batch come in any order; those of earlier ones had lower offsets.
        lowest, known = None, self.first.exists()
        for row in rows:
            if row.malformed:
                yield routed(row, "dead_letter")
            elif known:
                yield routed(row, "repeat")
            elif lowest is None:
                lowest = row
            else:
                lowest, later = sorted((lowest, row), key=lambda r: r.msg_offset)
                yield routed(later, "repeat")
        if lowest is not None:
            self.first.update((lowest.msg_offset,))
            yield routed(lowest, "cleansed")


def judged_messages(messages: DataFrame) -> DataFrame:
    """Cleansed postings with the message they come from and whether it is ``malformed``, that is, decodes to no field."""
    original = messages.withColumns({"raw_key": F.col("msg_key"), "raw_value": F.col("msg_value")})
    parsed = parse_postings(original, keep=("topic_partition", "msg_offset", "raw_key", "raw_value"))
    return cleanse(parsed.withColumn("malformed", no_field_found(PARSED_COLUMNS)))


def route_messages(messages: DataFrame) -> DataFrame:
    """One row per message of a stream with its ``target``: ``cleansed``, ``repeat`` or ``dead_letter``.

    Messages for the cleansed topic carry the value to publish there, dead
    letters their own key and value.  Messages must arrive in offset order from
    one micro-batch to the next.
    """
    malformed = F.col("malformed")
    judged = judged_messages(messages).select(
        "topic_partition",
        "msg_offset",
        F.sha2("raw_value", 256).alias("digest"),
        "malformed",
        F.when(malformed, F.col("raw_key")).alias("msg_key"),
        F.when(malformed, F.col("raw_value")).otherwise(cleansed_message_value()).alias("msg_value"),
    )
    return judged.groupBy("topic_partition", "digest").transformWithState(
        statefulProcessor=FirstCopies(), outputStructType=ROUTED_DDL, outputMode="append", timeMode="none"
    )


def guard_counters(messages: DataFrame, window: str = COUNTER_WINDOW) -> DataFrame:
    """Throughput per window of processing time, with dead letters as failures."""
    flags = {"failure": F.col("malformed").cast("int"), "success": (~F.col("malformed")).cast("int")}
    return window_counters(judged_messages(messages).withColumns(flags), window)


def _topics_writer(cleansed: Topic, dead_letters: Topic, log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Stored first: the state must be passed through once, not once for each topic.
        folder = f"{log_path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        routed = batch.sparkSession.read.schema(ROUTED_DDL).parquet(folder)
        for target, topic in (("cleansed", cleansed), ("dead_letter", dead_letters)):
            append_batch(routed.where(F.col("target") == target), topic, batch_id)

    return write


def start_guarded_stream(
    spark: SparkSession,
    raw: Topic,
    cleansed: Topic,
    dead_letters: Topic,
    log_path: str,
    checkpoint: str,
    counters_path: str | None = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> PostingStream:
    """Start the stream from the raw topic's first offset, with its throughput counters.

    ``log_path`` gets one row per message that says where it went
    (:func:`routed_messages`).  Each of the two queries has its own checkpoint
    under ``checkpoint``; a restart goes on from there and adds nothing twice.
    """
    use_utc(spark)
    messages = read_topic_stream(spark, raw, "earliest", max_files_per_trigger)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = (
            route_messages(messages)
            .writeStream.foreachBatch(_topics_writer(cleansed, dead_letters, log_path))
            .option("checkpointLocation", os.path.join(checkpoint, "guarded"))
        )
        guarded = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    counters = write_counters(
        guard_counters(messages),
        os.path.join(checkpoint, "counters"),
        sink="parquet" if counters_path else "console",
        path=counters_path,
        available_now=available_now,
    )
    return PostingStream(cleansed=guarded, counters=counters, spark=spark)


def routed_messages(spark: SparkSession, log_path: str) -> DataFrame:
    """Where each message went: ``topic_partition``, ``msg_offset`` and ``target``."""
    return spark.read.schema(ROUTED_DDL).option("recursiveFileLookup", "true").parquet(log_path).select("topic_partition", "msg_offset", "target")
