"""Analytical reports over the serving table.

Company names are compared loosely (Unicode NFC, trimmed, lower case).  Spark has
no Unicode normalization, so the comparison key is computed by a small pandas
UDF - but only over distinct raw names after a first aggregation, never per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.text import company_key
from jobpulse.functions.time import ms_utc_date, ms_utc_hour, ms_utc_weekday, ms_week_start
from jobpulse.schemas import SERVING_COLUMNS



def _rows():
    """count(*) of the group."""
    return F.count(F.lit(1))


def tier_mix_by_category(table: DataFrame) -> DataFrame:
    """Share of Entry, Mid-level and Senior postings within each category."""
    tier = F.col("salary_tier")
    return (
        table.groupBy("category")
        .agg(
            _rows().alias("postings"),
            F.count(F.when(tier == "Entry", 1)).alias("entry"),
            F.count(F.when(tier == "Mid-level", 1)).alias("mid"),
            F.count(F.when(tier == "Senior", 1)).alias("senior"),
        )
        .select(
            "category",
            "postings",
            (F.col("entry") / F.col("postings")).alias("entry_share"),
            (F.col("mid") / F.col("postings")).alias("mid_share"),
            (F.col("senior") / F.col("postings")).alias("senior_share"),
        )
    )


def daily_postings_by_region(table: DataFrame) -> DataFrame:
    """Postings, distinct listings and average salary per UTC posting date and region."""
    dated = table.where(F.col("timestamp_iso").isNotNull())
    return dated.groupBy(ms_utc_date(F.col("timestamp_iso")).alias("posting_date"), "region").agg(
        _rows().alias("postings"),
        F.count_distinct("list_id").alias("listings"),
        F.avg("average_salary").alias("avg_average_salary"),
    )


def weekday_hour_heatmap(table: DataFrame) -> DataFrame:
    """Postings and average salary by UTC weekday (1 = Monday) and hour of day."""
    ts = F.col("timestamp_iso")
    return (
        table.where(ts.isNotNull())
        .groupBy(ms_utc_weekday(ts).alias("weekday"), ms_utc_hour(ts).alias("hour"))
        .agg(_rows().alias("postings"), F.avg("average_salary").alias("avg_average_salary"))
    )


def weekly_trend_by_region(table: DataFrame) -> DataFrame:
    """Postings per region and ISO week, with the previous week's count and the change.

    The previous week is found by an equi-join on ``week_start - 7 days`` rather
    than ``lag``, so a week without postings yields null instead of an older week.
    """
    ts = F.col("timestamp_iso")
    weekly = (
        table.where(ts.isNotNull())
        .groupBy("region", ms_week_start(ts).alias("week_start"))
        .agg(_rows().alias("postings"))
    )
    prev = weekly.select(
        F.col("region").alias("p_region"),
        F.date_add("week_start", 7).alias("p_week"),
        F.col("postings").alias("prev_postings"),
    )
    joined = weekly.join(
        prev,
        weekly["region"].eqNullSafe(prev["p_region"]) & (weekly["week_start"] == prev["p_week"]),
        "left",
    )
    return joined.select(
        "region",
        "week_start",
        "postings",
        "prev_postings",
        (F.col("postings") - F.col("prev_postings")).alias("change"),
    )


def _region_company_counts(table: DataFrame) -> DataFrame:
    """Postings per region and loose company key; null/empty companies as null key."""
    raw = table.groupBy("region", "company_name").agg(_rows().alias("n"))
    return raw.withColumn("company", company_key(F.col("company_name")))


def distinct_companies_by_region(table: DataFrame) -> DataFrame:
    """Exact number of distinct companies per region, with the region's postings."""
    counts = _region_company_counts(table)
    return counts.groupBy("region").agg(
        F.sum("n").alias("postings"), F.count_distinct("company").alias("companies")
    )


def approx_distinct_companies_by_region(table: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per region; postings exact."""
    counts = _region_company_counts(table)
    return counts.groupBy("region").agg(
        F.sum("n").alias("postings"),
        F.approx_count_distinct("company", rsd).alias("companies_estimate"),
    )


def top_companies_by_region(table: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` companies with most postings per region (ties by name).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so only ``k`` candidates per region and task move.
    """
    counts = (
        _region_company_counts(table)
        .where(F.col("company").isNotNull())
        .groupBy("region", "company")
        .agg(F.sum("n").alias("postings"))
    )
    w = Window.partitionBy("region").orderBy(F.col("postings").desc(), F.col("company").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", F.col("rank").cast("int"), "company", "postings")
    )


def category_salary_ranking(table: DataFrame) -> DataFrame:
    """Categories ranked within each region by mean average salary (ties share a rank)."""
    per = table.groupBy("region", "category").agg(
        _rows().alias("postings"), F.avg("average_salary").alias("avg_average_salary")
    )
    w = Window.partitionBy("region").orderBy(F.col("avg_average_salary").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def salary_percentiles_by_category(
    table: DataFrame,
    probs=(0.5, 0.9),
    buckets: int = 64,
    value: str = "average_salary",
    group: str = "category",
) -> DataFrame:
    """Exact lower percentiles of ``value`` per ``group`` (nulls form a group).

    The result for ``p`` is the smallest value ``v`` with at least ``p * n`` rows
    at or below it.  No task sees a whole group:

    1. rows are counted per (group, value);
    2. a mergeable quantile sketch over the distinct values cuts each group into
       ``buckets`` ranges holding about equally many distinct values;
    3. counts per range give, by a tiny running sum, the one range that holds
       each target rank;
    4. only the values of those ranges are ordered, per (group, p), to find the
       exact value.
    """
    counts = table.groupBy(group, value).agg(_rows().alias("n"))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(F.col(group).alias("_g")).agg(
        F.percentile_approx(value, fractions, 10000).alias("_cuts")
    )
    located = (
        counts.join(cuts, counts[group].eqNullSafe(cuts["_g"]), "left")
        .withColumn("bucket", F.size(F.filter("_cuts", lambda c: c < F.col(value))))
        .drop("_g", "_cuts")
    )
    per_bucket = located.groupBy(group, "bucket").agg(F.sum("n").alias("bn"))
    in_order = Window.partitionBy(group).orderBy("bucket")
    per_bucket = per_bucket.select(
        group,
        "bucket",
        "bn",
        F.coalesce(F.sum("bn").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("bn").over(Window.partitionBy(group)).alias("total"),
    )
    targets = None
    for p in probs:
        need = F.lit(p) * F.col("total")
        hit = per_bucket.where((F.col("before") < need) & (F.col("before") + F.col("bn") >= need)).select(
            F.col(group).alias("_g"), F.col("bucket").alias("_b"), "before", "total", F.lit(p).alias("p")
        )
        targets = hit if targets is None else targets.unionByName(hit)
    candidates = located.join(
        targets, located[group].eqNullSafe(targets["_g"]) & (located["bucket"] == targets["_b"]), "inner"
    )
    ordered = Window.partitionBy(group, "p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = candidates.withColumn("cum", F.col("before") + F.sum("n").over(ordered))
    picked = ranked.where(F.col("cum") >= F.col("p") * F.col("total")).groupBy(group, "p").agg(
        F.min(value).alias("v"), F.first("total").alias("total")
    )
    aggs = [F.first("total").alias("postings")]
    for p in probs:
        aggs.append(F.min(F.when(F.col("p") == p, F.col("v"))).alias(f"p{int(round(p * 100))}_{value}"))
    return picked.groupBy(group).agg(*aggs)


def approx_salary_percentiles_by_category(table: DataFrame, probs=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles from a mergeable quantile sketch per category."""
    pct = F.percentile_approx("average_salary", list(probs), accuracy)
    out = table.groupBy("category").agg(_rows().alias("postings"), pct.alias("p"))
    cols = ["category", "postings"]
    for i, p in enumerate(probs):
        cols.append(F.col("p")[i].alias(f"p{int(round(p * 100))}_average_salary"))
    return out.select(*cols)


def missing_salary_share(table: DataFrame) -> DataFrame:
    """Per category: postings without salary, with one bound, and the mean over full ones."""
    lo_zero = F.col("min_salary") == 0
    hi_zero = F.col("max_salary") == 0
    return (
        table.groupBy("category")
        .agg(
            _rows().alias("postings"),
            F.count(F.when(lo_zero & hi_zero, 1)).alias("no_salary"),
            F.count(F.when(lo_zero != hi_zero, 1)).alias("one_bound"),
            F.avg(F.when(~lo_zero & ~hi_zero, F.col("average_salary"))).alias("avg_with_salary"),
        )
        .select(
            "category",
            "postings",
            "no_salary",
            "one_bound",
            (F.col("no_salary") / F.col("postings")).alias("no_salary_share"),
            "avg_with_salary",
        )
    )


def salary_band_histogram(table: DataFrame, band: int = 5_000_000) -> DataFrame:
    """Postings per salary tier and band of ``band`` VND of average salary."""
    start = (F.floor(F.col("average_salary") / band) * band).try_cast("bigint")
    return table.groupBy("salary_tier", start.alias("band_start")).agg(_rows().alias("postings"))


# Anomaly names reported by salary_anomaly_report.
ANOMALIES = ("inverted", "negative", "extreme", "off_grid")


def salary_anomaly_report(table: DataFrame, extreme_above: float = 200_000_000.0, grid: float = 1000.0) -> DataFrame:
    """Rows with implausible bounds per category; a row counts under every check it meets.

    Counts are aggregated per category first and unpivoted afterwards, so rows
    are never multiplied.
    """
    lo = F.col("min_salary").cast("double")
    hi = F.col("max_salary").cast("double")
    checks = {
        "inverted": (lo > hi) & (hi > 0),
        "negative": (lo < 0) | (hi < 0),
        "extreme": (lo > extreme_above) | (hi > extreme_above),
        "off_grid": (F.pmod(lo, F.lit(grid)) != 0) | (F.pmod(hi, F.lit(grid)) != 0),
    }
    per = table.groupBy("category").agg(*[F.count(F.when(c, 1)).alias(n) for n, c in checks.items()])
    long = per.unpivot("category", list(ANOMALIES), "anomaly", "postings")
    return long.where(F.col("postings") > 0).select("anomaly", "category", "postings")


def repeated_publication_report(table: DataFrame) -> DataFrame:
    """Listings stored more than once, with exact-copy and distinct-ad counts."""
    cols = [c for c in table.columns if c in SERVING_COLUMNS]
    distinct_rows = table.where(F.col("list_id").isNotNull()).groupBy(*cols).agg(_rows().alias("copies"))
    per = distinct_rows.groupBy("list_id").agg(
        F.sum("copies").alias("rows"),
        _rows().alias("distinct_rows"),
        F.count_distinct("ad_id").alias("ad_ids"),
        F.min("timestamp_iso").alias("first_ts"),
        F.max("timestamp_iso").alias("last_ts"),
    )
    return per.where(F.col("rows") > 1).select(
        "list_id",
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("identical_extra"),
        "ad_ids",
        "first_ts",
        "last_ts",
    )


def latest_posting_per_list(table: DataFrame) -> DataFrame:
    """Per listing, its row count and its latest row (ties broken by the largest ad_id).

    ``max`` over a struct orders by its fields in turn with nulls lowest, so this
    is one hash aggregation with a partial step; a re-posted listing that holds a
    large share of the table is reduced inside every task.
    """
    best = F.max(F.struct("timestamp_iso", "ad_id", "salary_tier", "average_salary"))
    per = table.where(F.col("list_id").isNotNull()).groupBy("list_id").agg(_rows().alias("rows"), best.alias("b"))
    return per.select(
        "list_id",
        "rows",
        F.col("b.timestamp_iso").alias("latest_ts"),
        F.col("b.ad_id").alias("ad_id"),
        F.col("b.salary_tier").alias("salary_tier"),
        F.col("b.average_salary").alias("average_salary"),
    )


def company_postings_summary(table: DataFrame) -> DataFrame:
    """Per loose company key: postings, regions, listings, mean salary, first and last time.

    Rows are first reduced to one per (raw name, region, listing) with partial
    sums, so the join to the name map and the distinct counts run on that
    smaller set.  The name map holds the distinct raw names of that set (so the
    table is scanned once and its shuffle reused); adaptive execution
    broadcasts it when it is small at run time and otherwise splits a hot
    company's partition of the join.
    """
    named = table.where(F.col("company_name").isNotNull())
    pre = named.groupBy("company_name", "region", "list_id").agg(
        _rows().alias("n"),
        F.sum("average_salary").alias("salary_sum"),
        F.count("average_salary").alias("salary_n"),
        F.min("timestamp_iso").alias("first_ts"),
        F.max("timestamp_iso").alias("last_ts"),
    )
    keys = (
        pre.select("company_name")
        .distinct()
        .select("company_name", company_key(F.col("company_name")).alias("company"))
        .where(F.col("company").isNotNull())
    )
    rows = pre.join(keys, "company_name", "inner")
    return rows.groupBy("company").agg(
        F.sum("n").alias("postings"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("list_id").alias("listings"),
        (F.sum("salary_sum") / F.sum("salary_n")).alias("avg_average_salary"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def reposted_jobs_report(table: DataFrame) -> DataFrame:
    """Jobs advertised under several listings: same company, subject and region, compared loosely.

    Rows are reduced to one per raw text and listing before names are compared.
    Rows without company, subject or listing are left out.
    """
    known = table.where("company_name is not null and subject is not null and list_id is not null")
    pre = known.groupBy("company_name", "subject", "region", "list_id").agg(
        _rows().alias("n"), F.min("timestamp_iso").alias("first_ts"), F.max("timestamp_iso").alias("last_ts")
    )
    keys = {"company": company_key(F.col("company_name")), "job": company_key(F.col("subject"))}
    jobs = pre.withColumns(keys).where("company is not null and job is not null").groupBy("company", "job", "region")
    return jobs.agg(
        F.count_distinct("list_id").alias("listings"),
        F.sum("n").alias("postings"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ).where("listings > 1")


# Reference SQL (DuckDB dialect, over a view named ``served_postings``) that
# states what each report returns; the test suite compares the reports with it.

_COMPANY_KEY_SQL = "nullif(lower(regexp_replace(nfc_normalize(company_name), '^\\s+|\\s+$', '', 'g')), '')"

TIER_MIX_BY_CATEGORY_SQL = """
SELECT category, count(*) AS postings,
       count(*) FILTER (WHERE salary_tier = 'Entry') / count(*) AS entry_share,
       count(*) FILTER (WHERE salary_tier = 'Mid-level') / count(*) AS mid_share,
       count(*) FILTER (WHERE salary_tier = 'Senior') / count(*) AS senior_share
FROM served_postings GROUP BY category
"""

DAILY_POSTINGS_BY_REGION_SQL = """
SELECT CAST(epoch_ms(timestamp_iso) AS DATE) AS posting_date, region, count(*) AS postings,
       count(DISTINCT list_id) AS listings, avg(average_salary) AS avg_average_salary
FROM served_postings WHERE timestamp_iso IS NOT NULL GROUP BY 1, 2
"""

WEEKDAY_HOUR_HEATMAP_SQL = """
SELECT CAST(isodow(epoch_ms(timestamp_iso)) AS INTEGER) AS weekday,
       CAST(hour(epoch_ms(timestamp_iso)) AS INTEGER) AS hour,
       count(*) AS postings, avg(average_salary) AS avg_average_salary
FROM served_postings WHERE timestamp_iso IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_TREND_BY_REGION_SQL = """
WITH w AS (
  SELECT region, CAST(date_trunc('week', epoch_ms(timestamp_iso)) AS DATE) AS week_start, count(*) AS postings
  FROM served_postings WHERE timestamp_iso IS NOT NULL GROUP BY 1, 2)
SELECT a.region, a.week_start, a.postings, b.postings AS prev_postings, a.postings - b.postings AS change
FROM w a LEFT JOIN w b ON a.region IS NOT DISTINCT FROM b.region AND b.week_start = a.week_start - 7
"""

DISTINCT_COMPANIES_BY_REGION_SQL = f"""
SELECT region, count(*) AS postings, count(DISTINCT {_COMPANY_KEY_SQL}) AS companies
FROM served_postings GROUP BY region
"""

TOP_COMPANIES_BY_REGION_SQL = f"""
WITH c AS (
  SELECT region, {_COMPANY_KEY_SQL} AS company, count(*) AS postings
  FROM served_postings GROUP BY 1, 2),
r AS (
  SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY postings DESC, company) AS INTEGER) AS rank,
         company, postings
  FROM c WHERE company IS NOT NULL)
SELECT * FROM r WHERE rank <= 5
"""

CATEGORY_SALARY_RANKING_SQL = """
WITH c AS (
  SELECT region, category, count(*) AS postings, avg(average_salary) AS avg_average_salary
  FROM served_postings GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY avg_average_salary DESC) AS INTEGER) AS rank FROM c
"""

SALARY_PERCENTILES_BY_CATEGORY_SQL = """
WITH r AS (
  SELECT category, average_salary,
         row_number() OVER (PARTITION BY category ORDER BY average_salary) AS k,
         count(*) OVER (PARTITION BY category) AS n
  FROM served_postings)
SELECT category, max(n) AS postings,
       min(average_salary) FILTER (WHERE k >= 0.5 * n) AS p50_average_salary,
       min(average_salary) FILTER (WHERE k >= 0.9 * n) AS p90_average_salary
FROM r GROUP BY category
"""

MISSING_SALARY_SHARE_SQL = """
SELECT category, count(*) AS postings,
       count(*) FILTER (WHERE min_salary = 0 AND max_salary = 0) AS no_salary,
       count(*) FILTER (WHERE (min_salary = 0) <> (max_salary = 0)) AS one_bound,
       count(*) FILTER (WHERE min_salary = 0 AND max_salary = 0) / count(*) AS no_salary_share,
       avg(average_salary) FILTER (WHERE min_salary <> 0 AND max_salary <> 0) AS avg_with_salary
FROM served_postings GROUP BY category
"""

SALARY_BAND_HISTOGRAM_SQL = """
SELECT salary_tier, CAST(floor(average_salary / 5000000) * 5000000 AS BIGINT) AS band_start, count(*) AS postings
FROM served_postings GROUP BY 1, 2
"""

SALARY_ANOMALY_REPORT_SQL = """
WITH a AS (
  SELECT 'inverted' AS anomaly, category FROM served_postings WHERE min_salary > max_salary AND max_salary > 0
  UNION ALL SELECT 'negative', category FROM served_postings WHERE min_salary < 0 OR max_salary < 0
  UNION ALL SELECT 'extreme', category FROM served_postings WHERE min_salary > 200000000 OR max_salary > 200000000
  UNION ALL SELECT 'off_grid', category FROM served_postings
    WHERE fmod(CAST(min_salary AS DOUBLE), 1000) <> 0 OR fmod(CAST(max_salary AS DOUBLE), 1000) <> 0)
SELECT anomaly, category, count(*) AS postings FROM a GROUP BY 1, 2
"""

REPEATED_PUBLICATION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM served_postings WHERE list_id IS NOT NULL),
n AS (SELECT list_id, count(*) AS rows, count(DISTINCT ad_id) AS ad_ids,
             min(timestamp_iso) AS first_ts, max(timestamp_iso) AS last_ts
      FROM served_postings WHERE list_id IS NOT NULL GROUP BY list_id),
k AS (SELECT list_id, count(*) AS distinct_rows FROM d GROUP BY list_id)
SELECT n.list_id, rows, rows - distinct_rows AS identical_extra, ad_ids, first_ts, last_ts
FROM n JOIN k USING (list_id) WHERE rows > 1
"""

LATEST_POSTING_PER_LIST_SQL = """
WITH r AS (
  SELECT list_id, timestamp_iso, ad_id, count(*) OVER (PARTITION BY list_id) AS rows,
         row_number() OVER (PARTITION BY list_id ORDER BY timestamp_iso DESC NULLS LAST, ad_id DESC NULLS LAST) AS k
  FROM served_postings WHERE list_id IS NOT NULL)
SELECT list_id, rows, timestamp_iso AS latest_ts, ad_id FROM r WHERE k = 1
"""

COMPANY_POSTINGS_SUMMARY_SQL = f"""
SELECT {_COMPANY_KEY_SQL} AS company, count(*) AS postings, count(DISTINCT region) AS regions,
       count(DISTINCT list_id) AS listings, avg(average_salary) AS avg_average_salary,
       min(timestamp_iso) AS first_ts, max(timestamp_iso) AS last_ts
FROM served_postings WHERE {_COMPANY_KEY_SQL} IS NOT NULL GROUP BY 1
"""

_JOB_KEY_SQL = _COMPANY_KEY_SQL.replace("company_name", "subject")

REPOSTED_JOBS_REPORT_SQL = f"""
SELECT {_COMPANY_KEY_SQL} AS company, {_JOB_KEY_SQL} AS job, region, count(DISTINCT list_id) AS listings,
       count(*) AS postings, min(timestamp_iso) AS first_ts, max(timestamp_iso) AS last_ts
FROM served_postings
WHERE {_COMPANY_KEY_SQL} IS NOT NULL AND {_JOB_KEY_SQL} IS NOT NULL AND list_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT list_id) > 1
"""
