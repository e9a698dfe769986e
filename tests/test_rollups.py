"""Stored rollups against the postings they were made from."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import uuid

import pytest

from jobpulse.operators.cleanse import decode_serving_rows
from jobpulse.schemas import SERVING_DDL
from jobpulse.sources.topics import Topic
from jobpulse.streaming.rollups import create_rollup_table, daily_rollups, rollup_loader, start_rollup_load, trailing_figures

DAY = 86_400_000
START = 1_790_000_000_000 // DAY * DAY


@pytest.fixture()
def table(spark):
    name = f"rollups_{uuid.uuid4().hex[:8]}"
    create_rollup_table(spark, name)
    return name


def _date(ms):
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // DAY)


def assert_near(got, postings):
    """Rows of ``trailing_figures`` against (region, company, salary, time) of all postings."""
    by_day = {}
    for region, company, salary, time in postings:
        if time is not None:
            by_day.setdefault((region, _date(time)), []).append(((company or "").strip().lower(), salary))
    assert {(r.region, r.posting_date) for r in got} == set(by_day) and len(got) == len(by_day)
    for r in got:
        rows = [x for back in range(7) for x in by_day.get((r.region, r.posting_date - dt.timedelta(days=back)), [])]
        companies = len({c for c, _ in rows if c})
        assert r.postings == len(rows)
        assert abs(r.companies_estimate - companies) <= math.ceil(0.1 * companies)
        ranks = [k for k, s in enumerate(sorted(s for _, s in rows), 1) if s == r.p50_average_salary]
        assert min(abs(k - len(rows) / 2) for k in ranks) <= 0.02 * len(rows) + 1


def _postings(n, seed=3):
    draw = random.Random(seed)
    return [
        (
            draw.choice(["1", "1", "1", "2", None]),
            draw.choice([None, "", f"Company {draw.randrange(900)}", f" company {draw.randrange(900)} "]),
            float(draw.randrange(40) * 500_000),
            draw.choice([None, *[START + d * DAY + draw.randrange(DAY) for d in (0, 1, 2, 6, 7, 20)]]),
        )
        for _ in range(n)
    ]


def _frame(spark, postings):
    rows = [(None, None, None, company, region, None, None, None, None, salary, time) for region, company, salary, time in postings]
    return spark.createDataFrame(rows, SERVING_DDL)


@pytest.mark.parametrize("loads", [1, 5])
def test_spans_equal_their_postings_however_they_were_loaded(spark, table, loads):
    postings = _postings(6000)
    load = rollup_loader(table)
    for n in range(loads):
        load(_frame(spark, postings[n::loads]), n)
    load(_frame(spark, postings[loads - 1 :: loads]), loads - 1)  # a replay
    assert_near(trailing_figures(spark.table(table)).collect(), postings)


def test_a_later_run_of_the_stream_adds_only_new_messages(spark, table, scratch_dir):
    stored = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "cleansed_messages.parquet"))
    topic = Topic(path=os.path.join(scratch_dir, "topic"))
    for part in ("msg_offset % 2 = 0", "msg_offset % 2 = 1"):
        stored.where(part).write.mode("append").parquet(topic.path)
        start_rollup_load(spark, topic, table, os.path.join(scratch_dir, "checkpoint"), available_now=True).awaitTermination()
    assert spark.table(table).select("load_id").distinct().count() == 2
    dated = decode_serving_rows(stored).where("timestamp_iso is not null").count()
    assert spark.table(table).agg({"postings": "sum"}).first()[0] == dated > 0


def test_nothing_gives_no_rollups_and_nan_no_median(spark):
    assert daily_rollups(_frame(spark, [])).count() == 0
    rollups = daily_rollups(_frame(spark, [("1", None, math.nan, START)]))
    assert [tuple(r) for r in trailing_figures(rollups).collect()] == [("1", _date(START), 1, 0, None)]
