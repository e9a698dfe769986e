"""Queries over the serving table: lookups, retention and salary aggregates.

Every aggregate here is a hash aggregation with a map-side partial step, so a
hot key (one region can hold a third of the table) is combined inside each task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.time import ms_hour_start
from jobpulse.settings import MS_PER_DAY, RETENTION_DAYS


def _in(col: Column, values: str | Sequence[str] | None) -> Column | None:
    if values is None:
        return None
    if isinstance(values, str):
        return col == F.lit(values)
    return col.isin(*values)


def filter_postings(
    table: DataFrame,
    region: str | Sequence[str] | None = None,
    category: str | Sequence[str] | None = None,
    salary_tier: str | Sequence[str] | None = None,
) -> DataFrame:
    """Rows matching every given dimension (equality or IN, exact text).

    The predicates are plain comparisons, so Parquet scans receive them as
    pushed filters and skip row groups by their statistics.
    """
    out = table
    for name, values in (("region", region), ("category", category), ("salary_tier", salary_tier)):
        cond = _in(F.col(name), values)
        if cond is not None:
            out = out.where(cond)
    return out


def retention_cutoff_ms(as_of_ms: int, days: int = RETENTION_DAYS) -> int:
    """First posting time kept by the retention rule."""
    return as_of_ms - days * MS_PER_DAY


def apply_retention(table: DataFrame, as_of_ms: int, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows posted at or after ``as_of - days``; rows without a time are dropped.

    On the stored serving table (partitioned by ``event_date``, the UTC date of
    the posting time) the same bound is also stated on the partition column,
    so whole expired partitions are never listed or read.
    """
    cutoff = retention_cutoff_ms(as_of_ms, days)
    kept = table.where(F.col("timestamp_iso") >= F.lit(cutoff))
    if "event_date" in table.columns:
        first_day = dt.datetime.fromtimestamp(cutoff / 1000, dt.timezone.utc).date()
        kept = kept.where(F.col("event_date") >= F.lit(first_day))
    return kept


def summarize_salaries(table: DataFrame, by: Sequence[str] = ("region", "category", "salary_tier")) -> DataFrame:
    """Postings and salary statistics per group; nulls form their own groups."""
    return table.groupBy(*by).agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("average_salary").alias("sum_average_salary"),
        F.avg("average_salary").alias("avg_average_salary"),
        F.min("average_salary").alias("min_average_salary"),
        F.max("average_salary").alias("max_average_salary"),
        F.min("min_salary").alias("min_min_salary"),
        F.max("max_salary").alias("max_max_salary"),
    )


def salary_by_region_tier(table: DataFrame) -> DataFrame:
    """How many postings, at what average salary, per region and salary tier."""
    return table.groupBy("region", "salary_tier").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("average_salary").alias("avg_average_salary"),
    )


def hourly_postings(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Postings, average salary and Senior postings per UTC hour of posting time.

    ``by`` adds dimensions to the hour (for instance ``("region",)``).  Times stay
    in epoch milliseconds; rows without a time form the null hour.
    """
    return table.groupBy(ms_hour_start(F.col("timestamp_iso")).alias("hour_start"), *by).agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("average_salary").alias("avg_average_salary"),
        F.count(F.when(F.col("salary_tier") == "Senior", 1)).alias("senior"),
    )


def retention_salary_snapshot(table: DataFrame, as_of_ms: int, days: int = RETENTION_DAYS) -> DataFrame:
    """The retained week's postings by region, category, tier and posting hour."""
    kept = apply_retention(table, as_of_ms, days)
    return kept.groupBy(
        "region", "category", "salary_tier", ms_hour_start(F.col("timestamp_iso")).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("average_salary").alias("avg_average_salary"),
        F.max("max_salary").alias("max_max_salary"),
    )


# Reference SQL (DuckDB dialect, over a view named ``served_postings``) that
# states what each query returns; the test suite compares the jobs against it.

SALARY_BY_REGION_TIER_SQL = """
SELECT region, salary_tier, count(*) AS postings, avg(average_salary) AS avg_average_salary
FROM served_postings GROUP BY region, salary_tier
"""

SUMMARIZE_SALARIES_SQL = """
SELECT region, category, salary_tier, count(*) AS postings,
       sum(average_salary) AS sum_average_salary, avg(average_salary) AS avg_average_salary,
       min(average_salary) AS min_average_salary, max(average_salary) AS max_average_salary,
       min(min_salary) AS min_min_salary, max(max_salary) AS max_max_salary
FROM served_postings GROUP BY region, category, salary_tier
"""

FILTER_POSTINGS_SQL = """
SELECT * FROM served_postings
WHERE region IN ('13000', '12000') AND category = '13010' AND salary_tier IN ('Mid-level', 'Senior')
"""

APPLY_RETENTION_SQL = """
SELECT * FROM served_postings WHERE timestamp_iso >= 1798761600000 - 7 * 86400000
"""

HOURLY_POSTINGS_SQL = """
SELECT CAST(floor(timestamp_iso / 3600000.0) AS BIGINT) * 3600000 AS hour_start,
       count(*) AS postings, avg(average_salary) AS avg_average_salary,
       count(*) FILTER (WHERE salary_tier = 'Senior') AS senior
FROM served_postings GROUP BY 1
"""

RETENTION_SALARY_SNAPSHOT_SQL = """
SELECT region, category, salary_tier,
       CAST(floor(timestamp_iso / 3600000.0) AS BIGINT) * 3600000 AS hour_start,
       count(*) AS postings, avg(average_salary) AS avg_average_salary, max(max_salary) AS max_max_salary
FROM served_postings WHERE timestamp_iso >= 1798761600000 - 7 * 86400000
GROUP BY 1, 2, 3, 4
"""
