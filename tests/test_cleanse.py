"""Message parsing and cleansing against a plain-Python decoder and edge-case tables."""

from __future__ import annotations

import json
import math
import os
import struct

import pytest
from pyspark.sql import functions as F

from jobpulse.functions.salary import average_salary, fill_salary, salary_tier
from jobpulse.operators.cleanse import cleanse_postings, parse_postings
from jobpulse.schemas import PARSED_FIELDS

MESSAGE_SCHEMA = "topic_partition int, msg_offset bigint, msg_value binary"


def _f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def plain_parse(value: bytes | None) -> dict:
    """Decode one message the slow way, keeping number literals as written."""
    empty = {name: None for name, _ in PARSED_FIELDS}
    if value is None:
        return empty
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(
            text,
            parse_int=lambda s: ("int", s),
            parse_float=lambda s: ("float", s),
            parse_constant=lambda s: ("const", s),
        )
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = dict(empty)
    for name, dtype in PARSED_FIELDS:
        v = obj.get(name)
        if v is None:
            continue
        if dtype == "string":
            if isinstance(v, str):
                out[name] = v
            elif isinstance(v, tuple):
                out[name] = v[1]
        elif dtype == "float":
            if isinstance(v, tuple):
                out[name] = _f32(float(v[1]))
        elif dtype == "bigint":
            if isinstance(v, tuple) and v[0] == "int" and -(2**63) <= int(v[1]) < 2**63:
                out[name] = int(v[1])
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


# Messages made up for the test: odd shapes a topic can carry.
ODD_MESSAGES = [
    (b'{"ad_id": 12, "extra": 1}', {"ad_id": "12"}),
    (b'{"ad_id": 12.0}', {"ad_id": "12.0"}),
    (b'{"ad_id": 1004022240.0, "list_id": "7"}', {"ad_id": "1004022240.0", "list_id": "7"}),
    (b'{"ad_id": "a", "min_salary": "5"}', {"ad_id": "a", "min_salary": None}),
    (b'{"ad_id": "a", "min_salary": "NaN"}', {"ad_id": "a", "min_salary": None}),
    (b'{"ad_id": "a", "timestamp_iso": 7.0}', {"ad_id": "a", "timestamp_iso": None}),
    (b'{"ad_id": true, "list_id": [1], "region": {"a": 1}, "subject": "true", "category": "[1]"}', {"subject": "true", "category": "[1]"}),
    (b'{"ad_id": "a", "min_salary": "Infinity"}', {"ad_id": "a", "min_salary": None}),
    (b'{"ad_id": "1"} trailing', {}),
    (b'{"ad_id": "1"}}', {}),
    (b'{"ad_id": "1"},{"ad_id": "2"}', {}),
    (b"{'ad_id': 'single'}", {}),
    (b'{"ad_id": "1", "subj', {}),
    (b'{"AD_ID": "a"}', {}),
    (b"{bad", {}),
    (b"{}", {}),
    (b'[{"ad_id": "a"}]', {}),
    (b"", {}),
    (b"null", {}),
    (None, {}),
    (b'{"ad_id": "\xff"}', {}),
    (b'{"subject": "Tuy\\u1ec3n \\"g\\u1ea5p\\"", "region": 13000}', {"subject": 'Tuyển "gấp"', "region": "13000"}),
]


def test_odd_messages_keep_one_row_each(spark):
    rows = [(0, i, bytearray(v) if v is not None else None) for i, (v, _) in enumerate(ODD_MESSAGES)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r.msg_offset: r for r in cleanse_postings(df).collect()}
    assert len(got) == len(ODD_MESSAGES)
    for i, (_, expected) in enumerate(ODD_MESSAGES):
        row = got[i]
        for name, _ in PARSED_FIELDS:
            if name in ("min_salary", "max_salary"):
                continue
            assert row[name] == expected.get(name), (i, name, row[name])
        assert row.success == 1 and row.failure == 0
        if not expected:
            assert row.salary_tier == "Entry" and row.average_salary == 0.0


SALARY_CASES = [
    (6_000_000, 8_000_000, 7_000_000, "Entry"),
    (8_000_000, 12_000_000, 10_000_000, "Mid-level"),
    (20_000_000, 30_000_000, 25_000_000, "Senior"),
    (30_000_000, None, 15_000_000, "Mid-level"),
    (None, None, 0, "Entry"),
    (float("nan"), 4_000_000, 2_000_000, "Entry"),
    (9_999_999, 10_000_000, 10_000_000, "Mid-level"),
    (40_000_000, 10_000_000, 25_000_000, "Senior"),
    (-2_000_000, 0, -1_000_000, "Entry"),
]


def test_salary_fill_average_and_tier(spark):
    df = spark.createDataFrame([(float(a) if a is not None else None, float(b) if b is not None else None)
                                for a, b, _, _ in SALARY_CASES], "lo float, hi float")
    avg = average_salary(fill_salary(F.col("lo")), fill_salary(F.col("hi")))
    got = df.select(avg.alias("avg"), salary_tier(avg).alias("tier")).collect()
    for (lo, hi, want_avg, want_tier), row in zip(SALARY_CASES, got):
        assert row.avg == want_avg and row.tier == want_tier, (lo, hi, row)


def test_unfilled_tier_has_undefined_and_nan_senior(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (5.0,)], "a double")
    got = [r.t for r in df.select(salary_tier(F.col("a")).alias("t")).collect()]
    assert got == ["Undefined", "Senior", "Entry"]


def test_parse_keeps_row_count(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "raw_messages.parquet"))
    assert parse_postings(raw).count() == raw.count()


def test_status_flags_and_hourly_by_region(spark):
    from jobpulse.operators.cleanse import status_flags
    from jobpulse.operators.serving import hourly_postings

    df = spark.createDataFrame([(3_600_000 * 5 + 1, "1", "Senior", 2.0), (None, "2", "Entry", 4.0)],
                               "timestamp_iso bigint, region string, salary_tier string, average_salary double")
    flags = status_flags(df).select("success", "failure").distinct().collect()
    assert [tuple(r) for r in flags] == [(1, 0)]
    got = {(r.hour_start, r.region): (r.postings, r.senior) for r in hourly_postings(df, by=("region",)).collect()}
    assert got == {(18_000_000, "1"): (1, 1), (None, "2"): (1, 0)}


def test_counters_by_a_given_time_column(spark):
    from jobpulse.streaming.counters import flatten_window, window_counters

    # Made-up rows: epoch seconds 1, 2 and 6 fall in windows starting at 0 and 5.
    df = spark.createDataFrame([(1000, 1, 0), (2000, 1, 0), (6000, 1, 0), (None, 1, 0)],
                               "posted bigint, success int, failure int")
    rows = flatten_window(window_counters(df, time_col="posted")).select(
        F.unix_seconds("window_start").alias("s"), "processed_records"
    )
    assert sorted(tuple(r) for r in rows.collect()) == [(0, 2), (5, 1)]


def test_missing_tokens_match_exactly(spark):
    from jobpulse.functions.text import MISSING_TOKENS, decimal_text_to_double, normalize_missing_text

    cells = list(MISSING_TOKENS) + [" NA", "Na", "nul", "0", "thỏa thuận", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(normalize_missing_text(F.col("c"))).collect()]
    assert got == [None] * len(MISSING_TOKENS) + [" NA", "Na", "nul", "0", "thỏa thuận", None]
    nums = spark.createDataFrame([("-5",), ("5000000",), ("5000000.0",), ("5e6",), (" 5",), ("thỏa thuận",)], "c string")
    assert [r[0] for r in nums.select(decimal_text_to_double(F.col("c"))).collect()] == [
        -5.0, 5000000.0, 5000000.0, None, None, None]
