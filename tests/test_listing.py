"""Page selection, ad numbering and crawl reports against a plain-Python crawl loop."""

from __future__ import annotations

import json
import os

import pytest

from jobpulse.plans import listing_jobs
from jobpulse.sources import listing

PAGE_SCHEMA = "crawl_id string, page int, fetched_at timestamp, status int, body string"


def plain_selection(rows, total=5000, limit=50):
    """The collector's loop over landed pages, written out directly."""
    pages = {}
    for crawl, page, _, status, body in rows:
        pages.setdefault(crawl, {})[page] = (status, body)
    out = {}
    for crawl, by_page in pages.items():
        ads_so_far = 0
        for page in sorted(by_page):
            if page > total // limit + 1:
                break
            status, body = by_page[page]
            try:
                doc = json.loads(body) if body is not None else None
            except ValueError:
                doc = None
            if status is None or not 200 <= status <= 299 or not isinstance(doc, dict):
                continue
            ads = doc.get("ads")
            if not isinstance(ads, list) or not ads:
                break
            out[(crawl, page)] = (len(ads), ads_so_far)
            ads_so_far += len(ads)
            if ads_so_far >= total:
                break
    return out


def _ads(n, start=0):
    # Made-up ads for the test.
    return [{"ad_id": start + i, "subject": f"Tuyển {i}", "list_time": 1700000000000 + i} for i in range(n)]


def _page(crawl, page, status, ads=None, body=None, copies=1):
    text = body if body is not None else json.dumps({"ads": ads}, ensure_ascii=False)
    return [(crawl, page, None, status, text)] * copies


def synthetic_pages():
    rows = []
    # Pages 1-5: full, server error, full, empty, full -> pages 1 and 3 kept.
    rows += _page("c1", 1, 200, _ads(50)) + _page("c1", 2, 500, body="<html>502</html>")
    rows += _page("c1", 3, 200, _ads(50, 50), copies=2) + _page("c1", 4, 200, [])
    rows += _page("c1", 5, 200, _ads(50, 100))
    # A cut-off page and one with trailing text between good ones are skipped.
    rows += _page("cut", 1, 200, _ads(50)) + _page("cut", 2, 200, body=json.dumps({"ads": _ads(50, 50)})[:-20])
    rows += _page("cut", 3, 200, body='{"ads": [{"ad_id": 1}]} more') + _page("cut", 4, 200, _ads(50, 100))
    # 103 full pages: the budget of 5000 ends the crawl after page 100.
    for p in range(1, 104):
        rows += _page("c2", p, 200, _ads(50, p * 100))
    # Odd pages: network error, body without ads, an array body, an error object.
    rows += [("c3", 1, None, None, None)]
    rows += _page("c3", 2, 200, body='[{"ads": []}]')
    rows += _page("c3", 3, 200, _ads(3))
    rows += _page("c3", 4, 200, body='{"error": "rate limited"}')
    rows += _page("c3", 5, 200, _ads(2))
    rows += _page("c4", 1, 429, body='{"ads": [1]}')
    return rows


def _collect_selection(df):
    return {(r.crawl_id, r.page): (r.n_ads, r.ads_before) for r in df.collect()}


def test_selection_on_made_up_pages(spark):
    rows = synthetic_pages()
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = _collect_selection(listing.select_listing_pages(pages))
    assert got == plain_selection(rows)
    assert {p for c, p in got if c == "c1"} == {1, 3}
    assert sum(n for (c, _), (n, _) in got.items() if c == "c2") == 5000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_selection_on_landed_pages(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "listing_pages.parquet"))
            .select("crawl_id", "page", "fetched_at", "status", "body").collect()]
    got = _collect_selection(listing_jobs.select_listing_pages(spark, folder))
    assert got == plain_selection(rows)
    small = _collect_selection(listing_jobs.select_listing_pages(spark, folder, total=120))
    assert small == plain_selection(rows, total=120)


def test_chunks_number_ads_in_order(spark):
    rows = synthetic_pages()
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    ads = listing.assign_chunks(listing.explode_listing_pages(pages), size=1000).collect()
    c2 = sorted((r.page, r.pos, r.seq, r.chunk, r.chunk_row) for r in ads if r.crawl_id == "c2")
    assert [s for _, _, s, _, _ in c2] == list(range(1, 5001))
    assert {ch for *_, ch, _ in c2} == {"001", "002", "003", "004", "005"}
    assert all(row == (seq - 1) % 1000 + 1 for _, _, seq, _, row in c2)


def test_crawl_report_reasons(spark):
    rows = synthetic_pages()
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = {r.crawl_id: r for r in listing.crawl_report(pages).collect()}
    assert got["c1"].stop_reason == "empty" and got["c1"].pages_selected == 2 and got["c1"].pages_failed == 1
    assert got["c2"].stop_reason == "budget" and got["c2"].ads_selected == 5000 and got["c2"].last_page == 100
    assert got["c3"].pages_landed == 5 and got["c3"].pages_failed == 2 and got["c3"].stop_reason == "empty"
    assert got["c4"].pages_selected == 0 and got["c4"].last_page is None and got["c4"].stop_reason == "exhausted"


def test_tabulate_keeps_number_text(spark):
    body = '{"ads": [{"ad_id": 13000, "region": "13000", "category": 1.0, "min_salary": "5", "max_salary": 7.5, "list_time": 7.0}]}'
    pages = spark.createDataFrame([("c", 1, None, 200, body)], PAGE_SCHEMA)
    row = listing.tabulate_ads(listing.explode_listing_pages(pages)).first()
    assert (row.ad_id, row.region, row.category) == ("13000", "13000", "1.0")
    assert row.min_salary is None and row.max_salary == 7.5 and row.list_time is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_listing_queries_match_reference_sql(spark, scale):
    from tests.oracle import assert_matches

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(listing_jobs.select_listing_pages(spark, folder), folder, listing.SELECT_LISTING_PAGES_SQL)
    assert_matches(listing_jobs.assign_chunks(spark, folder), folder, listing.ASSIGN_CHUNKS_SQL)


def test_decimal_ids_in_pages_keep_their_literal(spark):
    # Made-up ads with decimal and exponent literals that Spark would re-print.
    body = (
        '{"ads": [{"ad_id": 102000000.0, "list_id": 5, "region": "13000", "subject": "a \\"ad_id\\": 7"},'
        ' {"ad_id": "x", "list_id": 1.50, "category": 1e7},'
        ' {"list_id": 2, "region": 13000.0, "age_range": {"min": 1.0}},'
        ' {"ad_id": 3.0E+2, "company_name": 12.0}]}'
    )
    pages = spark.createDataFrame([("c", 1, None, 200, body), ("c", 2, None, 200, '{"ads": [{"ad_id": 1}]}')],
                                  PAGE_SCHEMA)
    got = {(r.page, r.pos): r for r in listing.tabulate_ads(listing.explode_listing_pages(pages)).collect()}
    assert (got[(1, 0)].ad_id, got[(1, 0)].list_id, got[(1, 0)].region) == ("102000000.0", "5", "13000")
    assert (got[(1, 1)].ad_id, got[(1, 1)].list_id, got[(1, 1)].category) == ("x", "1.50", "1e7")
    assert (got[(1, 2)].list_id, got[(1, 2)].region) == ("2", "13000.0")
    assert (got[(1, 3)].ad_id, got[(1, 3)].company_name) == ("3.0E+2", "12.0")
    assert got[(2, 0)].ad_id == "1"


def test_elements_that_are_not_objects_stay_json(spark):
    # Made-up page whose ads array mixes objects with other JSON values.
    body = '{"ads": [{"b": 1, "a": 2.5}, "x", 5, null, [1, "y"], true]}'
    pages = spark.createDataFrame([("c", 1, None, 200, body)], PAGE_SCHEMA)
    got = [r.ad_json for r in listing.explode_listing_pages(pages).orderBy("pos").collect()]
    assert [json.loads(g) for g in got] == json.loads(body)["ads"]
    assert got[0].index('"b"') < got[0].index('"a"')
