"""Flush segments against a plain loop, on message positions made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from jobpulse.streaming.segments import describe_segments, flush_segments, segment_messages

START = dt.datetime(2026, 12, 1)


def made_up_log(seed: int, length: int, step_ms: int) -> list[tuple]:
    """Offsets with gaps and broker times that now and then go back."""
    rng = random.Random(seed)
    offset, time, rows = rng.randint(0, 5), START, []
    for _ in range(length):
        rows.append((seed, offset, time, f'{{"ad_id":"{offset}","timestamp_iso":{rng.choice([0, 10**12])}}}'.encode()))
        offset += rng.choice([1, 1, 1, 4])
        time += dt.timedelta(milliseconds=rng.choice([1, 1, 1, 1, -2]) * rng.randint(0, step_ms))
    return rows


def plain_segments(log: list[tuple], most: int, ms: int) -> list[tuple]:
    found: list[list[tuple]] = []
    for row in log:
        if not found or len(found[-1]) >= most or row[2] - found[-1][0][2] >= dt.timedelta(milliseconds=ms):
            found.append([])
        found[-1].append(row)
    return [
        (log[0][0], n + 1, part[0][1], part[-1][1], part[0][2], len(part), "open" if n == len(found) - 1 else "rows" if len(part) == most else "time")
        for n, part in enumerate(found)
    ]


LOGS = [made_up_log(0, 1, 10), made_up_log(1, 5000, 30), made_up_log(2, 700, 0), made_up_log(3, 900, 2000), made_up_log(4, 14, 10)]
DDL = "topic_partition int, msg_offset long, msg_timestamp timestamp, msg_value binary"


@pytest.mark.parametrize(("most", "ms"), [(7, 100), (50, 1000)])
def test_segments_equal_a_plain_loop(spark, most, ms):
    messages = spark.createDataFrame([row for log in LOGS for row in log], DDL).repartition(6)
    found = describe_segments(segment_messages(messages, most, ms), most).collect()
    assert sorted(map(tuple, found)) == [row for log in LOGS for row in plain_segments(log, most, ms)]


def test_no_messages_no_segments(spark):
    assert segment_messages(spark.createDataFrame([], DDL)).count() == 0
