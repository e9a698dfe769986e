"""Salary estimates for postings that state no salary, or only one bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.operators.reports import salary_percentiles_by_category

# Groups whose median stands in for a missing salary, the closest first.
GROUPS = {"region_category": ("region", "category"), "category": ("category",), "all": ()}


def impute_missing_salaries(table: DataFrame) -> DataFrame:
    """One row per posting with ``estimated_salary`` and the ``basis`` it rests on.

    A posting that states both bounds keeps its average salary (``posted``).  Any
    other takes the median of such postings in its region and category, else in its
    category, else of all; without any the estimate is null (``none``).  Null regions
    and categories are groups of their own.  The median is the lower one, so it is
    always a salary that was posted.
    """
    low, high = F.col("min_salary"), F.col("max_salary")
    known = F.coalesce((low > 0) & (high > 0) & ~F.isnan(low) & ~F.isnan(high), F.lit(False))
    posted = table.where(known)
    rows = table.select("ad_id", "list_id", "region", "category", "average_salary", known.alias("_known"))
    estimate, basis = F.when(F.col("_known"), F.col("average_salary")), F.when(F.col("_known"), "posted")
    for name, columns in GROUPS.items():
        # One value per group; adaptive execution broadcasts them if they turn out small.
        group = F.struct(F.lit(name), *columns)
        medians = salary_percentiles_by_category(
            posted.select(group.alias("_of"), "average_salary"), probs=(0.5,), group="_of"
        ).select(F.col("_of").alias(f"_{name}"), F.col("p50_average_salary").alias(f"_median_{name}"))
        rows = rows.join(medians, group.eqNullSafe(F.col(f"_{name}")), "left")
        median = F.col(f"_median_{name}")
        basis = F.coalesce(basis, F.when(median.isNotNull(), name))
        estimate = F.coalesce(estimate, median)
    return rows.select(
        "ad_id",
        "list_id",
        "region",
        "category",
        "average_salary",
        estimate.alias("estimated_salary"),
        F.coalesce(basis, F.lit("none")).alias("basis"),
    )


IMPUTE_MISSING_SALARIES_SQL = """
WITH rows AS (
    SELECT *, coalesce(min_salary > 0 AND max_salary > 0 AND NOT isnan(min_salary) AND NOT isnan(max_salary), false) AS known
    FROM served_postings
),
places AS (
    SELECT region, category, quantile_disc(average_salary, 0.5) AS median FROM rows WHERE known GROUP BY ALL
),
categories AS (SELECT category, quantile_disc(average_salary, 0.5) AS median FROM rows WHERE known GROUP BY ALL),
everything AS (SELECT quantile_disc(average_salary, 0.5) AS median FROM rows WHERE known)
SELECT r.ad_id, r.list_id, r.region, r.category, r.average_salary,
    CASE WHEN known THEN r.average_salary ELSE coalesce(p.median, c.median, e.median) END AS estimated_salary,
    CASE WHEN known THEN 'posted' WHEN p.median IS NOT NULL THEN 'region_category'
         WHEN c.median IS NOT NULL THEN 'category' WHEN e.median IS NOT NULL THEN 'all' ELSE 'none' END AS basis
FROM rows r
LEFT JOIN places p ON r.region IS NOT DISTINCT FROM p.region AND r.category IS NOT DISTINCT FROM p.category
LEFT JOIN categories c ON r.category IS NOT DISTINCT FROM c.category
CROSS JOIN everything e
"""
