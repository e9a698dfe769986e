"""Texts that look like JSON objects but aren't, and values that must stay as written.

All messages, pages and files here are made up for the tests.
"""

from __future__ import annotations

import pytest

from jobpulse.operators.cleanse import parse_postings
from jobpulse.sources.listing import explode_listing_pages, select_listing_pages

MESSAGES = {
    '{"ad_id":"1"}]': (None, None),
    '{"ad_id":"1"}] trailing': (None, None),
    '{"ad_id":"1"': (None, None),
    '{"ad_id":"1"}{"ad_id":"2"}': (None, None),
    '{"ad_id":"1"},{"_end":true}': (None, None),
    "{'ad_id':'1'}": (None, None),
    '{"subject":"[HCM] Sales","x":1,"x":2}': (None, "[HCM] Sales"),
    '{"subject":["a"],"x":1,"x":2}': (None, None),
    '{"x":{"ad_id":5.00},"ad_id":5.0}': ("5.0", None),
    '{"x":[{"ad_id":5.00,"s":"a}:{ \\" ["}],"ad_id":5.0,"y":{"z":{"ad_id":5.000}}}': ("5.0", None),
    '{"ad_id":-0}': ("-0", None),
    '{"ad_id":1.20e3,"subject":0}': ("1.20e3", "0"),
}


def test_messages(spark):
    rows = [(0, i, text.encode()) for i, text in enumerate(MESSAGES)]
    messages = spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_value binary")
    found = {r.msg_offset: (r.ad_id, r.subject) for r in parse_postings(messages).collect()}
    assert {text: found[i] for i, text in enumerate(MESSAGES)} == MESSAGES


@pytest.fixture()
def pages(spark):
    bodies = ['{"ads":[{"a":1,"a":2},"x"]}', '{"ads":[{"a":1}]}]', '{"ads":["{x",5,null,[1]]}']
    rows = [(f"crawl {i}", 1, 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "crawl_id string, page int, status int, body string").selectExpr("*", "timestamp_seconds(0) as fetched_at")


def test_pages(pages):
    assert {r.crawl_id for r in select_listing_pages(pages).collect()} == {"crawl 0", "crawl 2"}
    found = {(r.crawl_id[-1], r.pos): r.ad_json for r in explode_listing_pages(pages).collect()}
    assert found == {("0", 0): '{"a":1,"a":2}', ("0", 1): '"x"', ("2", 0): '"{x"', ("2", 1): "5", ("2", 2): "null", ("2", 3): "[1]"}
