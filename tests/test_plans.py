"""Physical plans: pushed filters, no Python in the cleansing path, bounded Python use."""

from __future__ import annotations


from jobpulse.plans import listing_jobs, serving_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filters_reach_the_scan(spark, sf001):
    plan = plan_text(serving_reports.filter_postings(spark, sf001))
    assert "PushedFilters: [" in plan and "In(region" in plan and "EqualTo(category,13010)" in plan


def test_company_key_runs_after_pre_aggregation(spark, sf001):
    for job in (serving_reports.top_companies_by_region, serving_reports.company_postings_summary):
        lines = plan_text(job(spark, sf001)).splitlines()
        for i, line in enumerate(lines):
            if "ArrowEvalPython" in line:
                assert "Aggregate" in lines[i + 1], job.__name__


def test_page_selection_shuffles_once(spark, sf001):
    plan = plan_text(listing_jobs.select_listing_pages(spark, sf001))
    assert plan.count("Exchange") == 1


def test_ad_table_shuffles_once(spark, sf001):
    plan = plan_text(listing_jobs.tabulate_ads(spark, sf001))
    assert plan.count("Exchange") == 1


def test_top_companies_limit_groups_before_the_shuffle(spark, sf001):
    plan = plan_text(serving_reports.top_companies_by_region(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
