"""Serving load with flush thresholds: messages are gathered into segments and stored with them.

Where a segment ends depends on where it began, and so on all segments before
it.  No task has to read a whole topic partition for that: messages are cut into
blocks as long as the longest segment, and each block works out, for every
message in it, where the chain of segments from there on would enter the next
block.  Such tables are put together level by level, and the true entries then
handed down again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.operators.cleanse import decode_serving_rows
from jobpulse.operators.running import in_ranges, running_sums
from jobpulse.settings import MS_PER_HOUR
from jobpulse.streaming.serving_load import batch_loader, create_serving_table

FLUSH_ROWS = 50_000
FLUSH_MS = MS_PER_HOUR

#: Columns of a serving table that is loaded by segments.
SEGMENT_COLUMNS = {"topic_partition": "INT", "segment": "INT"}

_FAN = 64
_ENTRIES_DDL = "topic_partition int, block bigint, entry int"


def segment_messages(messages: DataFrame, rows: int = FLUSH_ROWS, ms: int = FLUSH_MS) -> DataFrame:
    """Each message's position with its ``segment``, counted from 1 in each topic partition.

    A message opens the next segment if the running one holds ``rows`` messages,
    or began at least ``ms`` before it by broker time.  Gives ``topic_partition``,
    ``msg_offset``, ``msg_timestamp`` and ``segment``.
    """
    ranges = in_ranges(messages.select("topic_partition", "msg_offset", "msg_timestamp"), ["topic_partition"], ["msg_offset"]).checkpoint()
    placed = running_sums(ranges, ["topic_partition"], ["msg_offset"], place=F.lit(1)).select(
        "topic_partition", "msg_offset", "msg_timestamp", F.expr("place - 1").alias("place"), F.expr(f"(place - 1) div {rows}").alias("block")
    ).checkpoint()
    hops = _hops(placed, rows, ms * 1000).checkpoint()
    begins = hops.join(_entries(hops), ["topic_partition", "block"]).mapInArrow(_followed(rows), "topic_partition int, place bigint")
    numbered = begins.withColumn("segment", F.row_number().over(Window.partitionBy("topic_partition").orderBy("place")))
    # The segment in which a block begins was opened in that block or the one before it.
    marks = numbered.withColumn("block", F.explode(F.expr(f"array(place div {rows}, place div {rows} + 1)")))
    both = placed.unionByName(marks, allowMissingColumns=True)
    so_far = Window.partitionBy("topic_partition", "block").orderBy("place", F.col("segment").asc_nulls_last())
    found = both.withColumn("segment", F.last("segment", ignorenulls=True).over(so_far))
    return found.where("msg_offset is not null").select("topic_partition", "msg_offset", "msg_timestamp", "segment")


def describe_segments(segmented: DataFrame, rows: int = FLUSH_ROWS) -> DataFrame:
    """One row per segment: its first and last offset, when it opened, its size and what closed it."""
    last = F.max("segment").over(Window.partitionBy("topic_partition")) == F.col("segment")
    closed_by = F.when(last, "open").when(F.col("messages") == rows, "rows").otherwise("time")
    return (
        segmented.groupBy("topic_partition", "segment")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min_by("msg_timestamp", "msg_offset").alias("opened_at"),
            F.count("*").alias("messages"),
        )
        .withColumn("closed_by", closed_by)
    )


def flush_segments(spark: SparkSession, messages: DataFrame, table: str, database_location: str | None = None, rows: int = FLUSH_ROWS, ms: int = FLUSH_MS) -> DataFrame:
    """Store the serving rows of all messages with their segments, the last, open ones too; describe the segments.

    Storing the same messages again replaces them.
    """
    create_serving_table(spark, table, database_location, SEGMENT_COLUMNS)
    segmented = segment_messages(messages, rows, ms).checkpoint()
    values = messages.select("topic_partition", "msg_offset", "msg_value").join(segmented, ["topic_partition", "msg_offset"])
    batch_loader(table, "segments", extra=tuple(SEGMENT_COLUMNS))(decode_serving_rows(values, keep=tuple(SEGMENT_COLUMNS)), 0)
    return describe_segments(segmented, rows)


def _hops(placed: DataFrame, rows: int, micros: int) -> DataFrame:
    """Per block, for each of its messages, how far away the next segment would begin (0 if none does),
    and the place in the next block at which the chain of segments from there on enters it (-1 if it ends before)."""

    def hops(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        partition, block = (part.as_py() for part in key)
        table = table.sort_by("place")
        times = table["time"].to_numpy()
        size = int(np.searchsorted(table["place"].to_numpy(), (block + 1) * rows))
        after = np.minimum(_first_later(times, micros), np.arange(len(times)) + rows)[:size]
        ended = after >= len(times)
        exits = np.where(ended, -1, after)
        while (inside := (exits >= 0) & (exits < size)).any():
            exits = np.where(inside, exits[np.where(inside, exits, 0)], exits)
        columns = {
            "hops": [np.where(ended, 0, after - np.arange(size)).astype(np.int32)],
            "exits": [np.where(exits < 0, -1, exits - size).astype(np.int32)],
        }
        return pa.table({"topic_partition": pa.array([partition], pa.int32()), "block": pa.array([block], pa.int64()), **{k: pa.array(v, pa.list_(pa.int32())) for k, v in columns.items()}})

    seen = placed.select("topic_partition", "place", F.unix_micros("msg_timestamp").alias("time"), F.explode(F.expr("array(block, block - 1)")).alias("block"))
    found = seen.where("block >= 0").groupBy("topic_partition", "block")
    return found.applyInArrow(hops, "topic_partition int, block bigint, hops array<int>, exits array<int>")


def _first_later(times: np.ndarray, apart: int) -> np.ndarray:
    """For each time the place of the first one behind it that is at least ``apart`` later, or the length."""
    maxima = [times]
    while 2 ** len(maxima) <= len(times):
        half = 2 ** (len(maxima) - 1)
        maxima.append(np.maximum(maxima[-1][:-half], maxima[-1][half:]))
    place, wanted = np.arange(1, len(times) + 1), times + apart
    for level in reversed(range(len(maxima))):
        fits = place < len(maxima[level])
        skips = fits & (maxima[level][np.where(fits, place, 0)] < wanted)
        place = place + skips * 2**level
    return place


def _entries(hops: DataFrame) -> DataFrame:
    """The place at which the true chain of segments enters each block; blocks that it doesn't reach are left out."""
    levels = [hops.select("topic_partition", "block", "exits")]
    group = F.expr(f"block div {_FAN}")
    while levels[-1].agg(F.max("block")).first()[0]:
        levels.append(levels[-1].groupBy("topic_partition", group.alias("group")).applyInArrow(_put_together, "topic_partition int, block bigint, exits array<int>").checkpoint())
    entries = levels.pop().select("topic_partition", "block", F.lit(0).alias("entry"))
    while levels:
        entries = entries.withColumnRenamed("block", "group")
        below = levels.pop().withColumn("group", group).join(entries, ["topic_partition", "group"])
        entries = below.groupBy("topic_partition", "group").applyInArrow(_handed_down, _ENTRIES_DDL).checkpoint()
    return entries


def _exits_in_order(table: pa.Table) -> Iterator[np.ndarray]:
    for exits in table.sort_by("block")["exits"]:
        yield exits.values.to_numpy()


def _put_together(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
    """One table of exits for neighbouring blocks."""
    found = None
    for exits in _exits_in_order(table):
        found = exits if found is None else np.where(found < 0, -1, exits[found])
    return pa.table({"topic_partition": [key[0]], "block": [key[1]], "exits": pa.array([found], pa.list_(pa.int32()))})


def _handed_down(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
    """Each block's entry, given that of the first."""
    entry, entries = table["entry"][0].as_py(), []
    for exits in _exits_in_order(table):
        entries.append(entry if entry >= 0 else None)
        entry = int(exits[entry]) if entry >= 0 else -1
    blocks = table.sort_by("block")
    found = pa.table({"topic_partition": blocks["topic_partition"], "block": blocks["block"], "entry": pa.array(entries, pa.int32())})
    return found.filter(pa.compute.is_valid(found["entry"]))


def _followed(rows: int):
    """The places at which segments begin in each block."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition, block, entry, hops in zip(*(batch[c] for c in ("topic_partition", "block", "entry", "hops")), strict=True):
                steps, place, places = hops.values.to_numpy(), entry.as_py(), []
                while place < len(steps):
                    places.append(place)
                    place = place + int(steps[place]) if steps[place] else len(steps)
                found = np.array(places, np.int64) + block.as_py() * rows
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), partition.as_py(), np.int32)), pa.array(found)], ["topic_partition", "place"])

    return follow
