"""Serving-table jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from jobpulse.operators import imputation, phrases, reports, serving
from jobpulse.plans import serving_reports as jobs
from tests.oracle import assert_matches

CASES = [
    (jobs.salary_by_region_tier, serving.SALARY_BY_REGION_TIER_SQL, None),
    (jobs.summarize_salaries, serving.SUMMARIZE_SALARIES_SQL, None),
    (jobs.filter_postings, serving.FILTER_POSTINGS_SQL, None),
    (jobs.apply_retention, serving.APPLY_RETENTION_SQL, None),
    (jobs.hourly_postings, serving.HOURLY_POSTINGS_SQL, None),
    (jobs.retention_salary_snapshot, serving.RETENTION_SALARY_SNAPSHOT_SQL, None),
    (jobs.tier_mix_by_category, reports.TIER_MIX_BY_CATEGORY_SQL, None),
    (jobs.daily_postings_by_region, reports.DAILY_POSTINGS_BY_REGION_SQL, None),
    (jobs.weekday_hour_heatmap, reports.WEEKDAY_HOUR_HEATMAP_SQL, None),
    (jobs.weekly_trend_by_region, reports.WEEKLY_TREND_BY_REGION_SQL, None),
    (jobs.distinct_companies_by_region, reports.DISTINCT_COMPANIES_BY_REGION_SQL, None),
    (jobs.top_companies_by_region, reports.TOP_COMPANIES_BY_REGION_SQL, None),
    (jobs.category_salary_ranking, reports.CATEGORY_SALARY_RANKING_SQL, None),
    (jobs.salary_percentiles_by_category, reports.SALARY_PERCENTILES_BY_CATEGORY_SQL, None),
    (jobs.missing_salary_share, reports.MISSING_SALARY_SHARE_SQL, None),
    (jobs.salary_band_histogram, reports.SALARY_BAND_HISTOGRAM_SQL, None),
    (jobs.salary_anomaly_report, reports.SALARY_ANOMALY_REPORT_SQL, None),
    (jobs.repeated_publication_report, reports.REPEATED_PUBLICATION_REPORT_SQL, None),
    (jobs.latest_posting_per_list, reports.LATEST_POSTING_PER_LIST_SQL, ["list_id", "rows", "latest_ts", "ad_id"]),
    (jobs.company_postings_summary, reports.COMPANY_POSTINGS_SUMMARY_SQL, None),
    (jobs.job_phrase_trend, phrases.JOB_PHRASE_TREND_SQL, None),
    (jobs.impute_missing_salaries, imputation.IMPUTE_MISSING_SALARIES_SQL, None),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, columns, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(job(spark, folder), folder, sql, columns)
