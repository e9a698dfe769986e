"""ISO time formatting and parsing, independent of the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobpulse.functions.time import epoch_ms_to_iso, iso_to_epoch_ms, ms_utc_weekday, ms_week_start

NOW = 1706659200000  # 2024-01-31T00:00:00Z

FORMAT_CASES = [
    (1705314600999, "UTC", "2024-01-15T10:30:00"),
    (1705314600999, "Asia/Ho_Chi_Minh", "2024-01-15T17:30:00"),
    (0, "UTC", "2024-01-31T00:00:00"),
    (None, "Asia/Ho_Chi_Minh", "2024-01-31T07:00:00"),
    (-1500, "UTC", "1969-12-31T23:59:58"),
]

PARSE_CASES = [
    ("2024-01-15T10:30:00", "UTC", 1705314600000),
    ("2024-01-15T10:30:00Z", "UTC", 1705314600000),
    ("2024-01-15T10:30:00.123456", "UTC", 1705314600123),
    ("2024-01-15T10:30:00.9999", "UTC", 1705314600999),
    ("2024-01-15T10:30:00+07:00", "UTC", 1705289400000),
    ("2024-01-15T10:30:00-05:30", "UTC", 1705334400000),
    ("2024-01-15T10:30:00", "Asia/Ho_Chi_Minh", 1705289400000),
    ("2024-01-15T10:30", "UTC", 1705314600000),
    ("2024-01-15", "UTC", 1705276800000),
    ("20240115T103000", "UTC", 1705314600000),
    ("20240115T103000Z", "Asia/Ho_Chi_Minh", 1705314600000),
    (None, "UTC", NOW),
    ("junk", "UTC", NOW),
    ("10:30:00", "UTC", NOW),
    (" 2024-01-15", "UTC", NOW),
    ("2024-02-30", "UTC", NOW),
    ("2024-01-15T24:00:00", "UTC", NOW),
    ("2024-01-15T10:30:60", "UTC", NOW),
    ("2024-01-15T10:30:00.1234567890", "UTC", NOW),
]


@pytest.fixture()
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_ms_to_iso(spark, other_zone):
    for ms, zone, want in FORMAT_CASES:
        df = spark.createDataFrame([(ms,)], "ms bigint")
        assert df.select(epoch_ms_to_iso(F.col("ms"), NOW, zone)).first()[0] == want, (ms, zone)


def test_iso_to_epoch_ms(spark, other_zone):
    for text, zone, want in PARSE_CASES:
        df = spark.createDataFrame([(text,)], "t string")
        assert df.select(iso_to_epoch_ms(F.col("t"), NOW, zone)).first()[0] == want, (text, zone)


def test_round_trip_floors_to_seconds(spark):
    df = spark.range(0, 2000).select((F.lit(1700000000000) + F.col("id") * 7_777_777).alias("ms"))
    back = df.select("ms", iso_to_epoch_ms(epoch_ms_to_iso(F.col("ms"), NOW, "Asia/Ho_Chi_Minh"), NOW,
                                           "Asia/Ho_Chi_Minh").alias("b"))
    assert back.where(F.col("b") != F.floor(F.col("ms") / 1000) * 1000).count() == 0


def test_weekday_and_week_start(spark):
    row = spark.createDataFrame([(1705314600000,)], "ms bigint").select(
        ms_utc_weekday(F.col("ms")).alias("d"), ms_week_start(F.col("ms")).alias("w")
    ).first()
    assert row.d == 1 and str(row.w) == "2024-01-15"


def test_unusable_times_give_null_instead_of_failing(spark):
    from jobpulse.functions.time import ms_hour_start, ms_utc_date

    df = spark.createDataFrame([(10**18,), (-(10**18),), (9223372036854775807,), (253402300800000,)], "ms bigint")
    rows = df.select(
        epoch_ms_to_iso(F.col("ms"), NOW, "UTC").alias("iso"),
        ms_utc_date(F.col("ms")).alias("d"),
        ms_week_start(F.col("ms")).alias("w"),
        ms_hour_start(F.col("ms")).alias("h"),
    ).collect()
    assert all(r.iso is None and r.d is None and r.w is None and r.h is not None for r in rows)


def test_round_trip_property(spark):
    """Formatting then parsing floors any time to whole seconds, in zones without
    offset changes in the sampled years (1980-2100)."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = []

    @settings(max_examples=300, deadline=None)
    @given(st.integers(min_value=315_532_800_000, max_value=4_102_444_800_000),
           st.sampled_from(["UTC", "Asia/Ho_Chi_Minh", "Asia/Kolkata"]))
    def collect(ms, zone):
        values.append((ms, zone))

    collect()
    df = spark.createDataFrame(values, "ms bigint, zone string")
    bad = []
    for zone in {z for _, z in values}:
        part = df.where(F.col("zone") == zone)
        back = part.select("ms", iso_to_epoch_ms(epoch_ms_to_iso(F.col("ms"), NOW, zone), NOW, zone).alias("b"))
        bad += back.where(F.col("b") != F.floor(F.col("ms") / 1000) * 1000).collect()
    assert not bad, bad[:5]
