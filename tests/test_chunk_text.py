"""Chunk-file text survives the collector's CSV writer and the per-file CSV reader."""

from __future__ import annotations

import json
from hypothesis import strategies as st

from jobpulse.plans.collect import render_chunk

TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
    min_size=1,
    max_size=40,
)
AD = st.fixed_dictionaries(
    {"ad_id": st.integers(0, 10**12), "subject": TEXT},
    optional={"company_name": TEXT, "region": st.one_of(st.integers(0, 99999), TEXT), "max_salary": st.floats(0, 1e9)},
)


def test_header_is_the_union_of_keys_in_first_seen_order():
    csv_text, _ = render_chunk([{"b": 1, "a": "x"}, {"c": None, "a": "y"}])
    assert csv_text.startswith("﻿b,a,c\n")


def test_csv_only_without_bom(spark, scratch_dir):
    import os

    from jobpulse.plans.collect import crawl_pages_to_chunk_files

    # Made-up landed page with two ads.
    body = '{"ads": [{"ad_id": 1, "subject": "a"}, {"ad_id": 2, "subject": "b, c"}]}'
    pages = spark.createDataFrame([("crawl-x", 1, None, 200, body)],
                                  "crawl_id string, page int, fetched_at timestamp, status int, body string")
    _, written = crawl_pages_to_chunk_files(pages, scratch_dir, 0, formats=("csv",), bom=False)
    row = written.collect()[0]
    assert row.json_path is None and row.ads == 2
    folder = os.path.join(scratch_dir, "crawl-x")
    assert os.listdir(folder) == ["jobs_001.csv"]
    text = open(os.path.join(folder, "jobs_001.csv"), encoding="utf-8").read()
    assert text.startswith("ad_id,subject,timestamp_iso\n1,a,") and '"b, c"' in text
