"""Topic reports against plain-Python computations over the same messages."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from jobpulse.operators.topic_reports import cleansed_message_audit
from jobpulse.plans import serving_reports

SCALES = ["sf0.01", "odd"]


def _folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _messages(spark, scale):
    return spark.read.parquet(os.path.join(_folder(scale), "raw_messages.parquet")).collect()


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_reports_stay_within_bounds(spark, scale):
    folder = _folder(scale)
    exact = {r.region: r.companies for r in serving_reports.distinct_companies_by_region(spark, folder).collect()}
    for r in serving_reports.approx_distinct_companies_by_region(spark, folder).collect():
        c = exact[r.region]
        assert abs(r.companies_estimate - c) <= math.ceil(0.1 * c)
    rows = spark.read.parquet(os.path.join(folder, "served_postings.parquet")).select("category", "average_salary").collect()
    by_cat = {}
    for c, v in rows:
        by_cat.setdefault(c, []).append(v)
    for r in serving_reports.approx_salary_percentiles_by_category(spark, folder).collect():
        values = sorted(by_cat[r.category])
        n = len(values)
        assert r.postings == n
        for p, v in ((0.5, r.p50_average_salary), (0.9, r.p90_average_salary)):
            ranks = [k for k in range(1, n + 1) if values[k - 1] == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_exact_percentiles_with_a_hot_group_match_brute_force(spark):
    import random

    from jobpulse.operators.reports import salary_percentiles_by_category

    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 5000) * 1000)) for _ in range(6000)]
    rows += [("cold", float(v)) for v in (5, 1, 1, 3)] + [(None, 2.0), ("one", 9.0)]
    rows += [("dup", 4.0)] * 50
    df = spark.createDataFrame(rows, "category string, average_salary double")
    got = {r.category: (r.postings, r.p50_average_salary, r.p90_average_salary)
           for r in salary_percentiles_by_category(df, buckets=16).collect()}
    by = {}
    for c, v in rows:
        by.setdefault(c, []).append(v)
    for c, values in by.items():
        values.sort()
        n = len(values)
        want = tuple(next(v for k, v in enumerate(values, 1) if k >= p * n) for p in (0.5, 0.9))
        assert got[c] == (n, *want), c


def test_audit_counts_each_kind_of_fault_per_tier(spark):
    values = [
        '{"ad_id":"1","salary_tier":"Entry","min_salary":0.0,"max_salary":0.0,"average_salary":0.0,"timestamp_iso":1}',
        '{"salary_tier":"Entry","min_salary":2.0E6,"max_salary":4.0E6,"average_salary":1.0E6}',
        '{"list_id":"5","salary_tier":"Senior","average_salary":0.0,"timestamp_iso":5}',
        "{bad",
    ]
    messages = spark.createDataFrame([(value.encode(),) for value in values], "msg_value binary")
    got = {row.salary_tier: tuple(row)[1:] for row in cleansed_message_audit(messages).collect()}
    # Messages, wrong averages, wrong tiers, without time, without ids.
    assert got == {"Entry": (2, 1, 0, 1, 1), "Senior": (1, 0, 1, 0, 0), None: (1, 1, 1, 1, 1)}
