"""Labels of codes and traces of listings against plain Python over the same messages."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from jobpulse.operators.lookups import label_postings, trace_listings
from tests.test_cleanse import plain_parse

SERVED = "ad_id string, list_id string, region string, category string, salary_tier string, min_salary float, max_salary float, average_salary double, timestamp_iso bigint"
MESSAGE = "topic_partition int, msg_offset bigint, msg_timestamp timestamp, msg_value binary"


def _tables(spark, scale, *names):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    return folder, [spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect() for name in names]


def _plain_names(values, code, name):
    counts = {}
    for value in values:
        key = plain_parse(value)[code]
        if key is not None:
            text = json.loads(bytes(value)).get(name)
            if isinstance(text, str) and text:
                counts.setdefault(key, Counter())[text] += 1
    return {key: min(found, key=lambda text: (-found[text], text)) for key, found in counts.items()}


def test_names_must_be_filled_strings_and_ties_go_to_the_smallest(spark):
    # Messages made up for this test.
    bodies = [
        {"region": "1", "region_name": "b"},
        {"region": 1, "region_name": "a"},
        {"region": "2", "region_name": 12},
        {"region": "2", "region_name": ""},
        {"region": "3", "region_name": "12"},
        {"region": "4", "region_name": ["x"]},
        {"region_name": "nowhere"},
    ]
    messages = spark.createDataFrame([(0, n, None, json.dumps(b).encode()) for n, b in enumerate(bodies)] + [(0, 9, None, b"{"), (0, 10, None, None)], MESSAGE)
    served = spark.createDataFrame([(None, None, region, None, None, None, None, None, None) for region in ("1", "1", "2", "3", "4", None)], SERVED)
    got = Counter((r.region, r.region_name) for r in label_postings(served, messages).collect())
    assert got == Counter([("1", "a"), ("1", "a"), ("2", None), ("3", "12"), ("4", None), (None, None)])
    assert label_postings(served, messages.limit(0)).where("region_name is null").count() == 6


def test_only_an_ending_of_stored_ids_is_ignored(spark):
    served = spark.createDataFrame([(None, list_id, *[None] * 7) for list_id in ("5", "5.0", "5.0.0", "5.00", "15")], SERVED)
    nothing = spark.createDataFrame([], MESSAGE)
    assert [r.list_id for r in trace_listings(nothing, nothing, served, ["5"]).collect()] == ["5", "5"]
    assert [r.list_id for r in trace_listings(nothing, nothing, served, ["5.0"]).collect()] == ["5.0"]
