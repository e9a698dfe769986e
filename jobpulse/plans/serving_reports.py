"""Report jobs over the serving table ``served_postings`` in a tables folder.

Each job takes ``(spark, tables_dir)`` plus optional parameters and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators import imputation, phrases, reports, serving
from jobpulse.settings import RETENTION_DAYS, iso_utc_to_ms, use_utc
from jobpulse.sources.tables import read_table

SERVING_TABLE = "served_postings"

# Reporting date of the retention jobs when none is given.
REPORT_AS_OF = "2027-01-01T00:00:00Z"

# The lookup the filter job answers when called without arguments: the two big
# city regions, one job category and the upper two salary tiers.
LOOKUP_REGIONS = ("13000", "12000")
LOOKUP_CATEGORY = "13010"
LOOKUP_TIERS = ("Mid-level", "Senior")


def _serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, SERVING_TABLE)


def salary_by_region_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many postings, at what mean average salary, per region and salary tier."""
    return serving.salary_by_region_tier(_serving(spark, tables_dir))


def summarize_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and salary statistics (sum, mean, min, max) per region, category and tier."""
    return serving.summarize_salaries(_serving(spark, tables_dir))


def filter_postings(
    spark: SparkSession,
    tables_dir: str,
    region=LOOKUP_REGIONS,
    category=LOOKUP_CATEGORY,
    salary_tier=LOOKUP_TIERS,
) -> DataFrame:
    """Serving rows matching the region, category and tier lookups (equality or IN lists)."""
    return serving.filter_postings(_serving(spark, tables_dir), region, category, salary_tier)


def apply_retention(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, days: int = RETENTION_DAYS
) -> DataFrame:
    """Serving rows posted within ``days`` before ``as_of``; rows without a time are dropped."""
    return serving.apply_retention(_serving(spark, tables_dir), iso_utc_to_ms(as_of), days)


def hourly_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings, mean average salary and Senior postings per UTC hour of posting time."""
    return serving.hourly_postings(_serving(spark, tables_dir))


def retention_salary_snapshot(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, days: int = RETENTION_DAYS
) -> DataFrame:
    """The retained week by region, category, tier and posting hour."""
    return serving.retention_salary_snapshot(_serving(spark, tables_dir), iso_utc_to_ms(as_of), days)


def tier_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of Entry, Mid-level and Senior postings within each category."""
    return reports.tier_mix_by_category(_serving(spark, tables_dir))


def daily_postings_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily postings, distinct listings and mean salary per region, for trend charts."""
    return reports.daily_postings_by_region(_serving(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When jobs are posted: postings and mean salary by UTC weekday and hour."""
    return reports.weekday_hour_heatmap(_serving(spark, tables_dir))


def weekly_trend_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per region and ISO week with the previous week's count and the change."""
    return reports.weekly_trend_by_region(_serving(spark, tables_dir))


def top_companies_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five companies (compared loosely) with the most postings in each region."""
    return reports.top_companies_by_region(_serving(spark, tables_dir))


def category_salary_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked within each region by mean average salary; ties share a rank."""
    return reports.category_salary_ranking(_serving(spark, tables_dir))


def salary_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of average salary per category."""
    return reports.salary_percentiles_by_category(_serving(spark, tables_dir))


def approx_salary_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per category, from a quantile sketch."""
    return reports.approx_salary_percentiles_by_category(_serving(spark, tables_dir))


def distinct_companies_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct companies (compared loosely) per region."""
    return reports.distinct_companies_by_region(_serving(spark, tables_dir))


def approx_distinct_companies_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct companies per region."""
    return reports.approx_distinct_companies_by_region(_serving(spark, tables_dir))


def missing_salary_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: postings without salary, with one bound, and the mean over complete ones."""
    return reports.missing_salary_share(_serving(spark, tables_dir))


def salary_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per salary tier and five-million band of average salary."""
    return reports.salary_band_histogram(_serving(spark, tables_dir))


def salary_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with inverted, negative, extreme or off-grid salary bounds, per category."""
    return reports.salary_anomaly_report(_serving(spark, tables_dir))


def repeated_publication_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings stored more than once, with exact-copy and distinct-ad counts."""
    return reports.repeated_publication_report(_serving(spark, tables_dir))


def latest_posting_per_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing, its row count and its latest stored posting."""
    return reports.latest_posting_per_list(_serving(spark, tables_dir))


def company_postings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: postings, regions, listings, mean salary and first and last posting time."""
    return reports.company_postings_summary(_serving(spark, tables_dir))


def reposted_jobs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs advertised under several listings at once, which inflate demand figures."""
    return reports.reposted_jobs_report(_serving(spark, tables_dir))


def job_phrase_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand and pay per week and two-word phrase of the subject, such as a job title."""
    return phrases.job_phrase_trend(_serving(spark, tables_dir))


def impute_missing_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting with its salary, estimated from similar postings where it states none."""
    return imputation.impute_missing_salaries(_serving(spark, tables_dir))
