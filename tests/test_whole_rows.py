"""Chunk files with columns of their own: reading, publishing and reporting them.

All files, pages and postings here are made up for the tests.
"""

import json
import os

from jobpulse.operators.reports import reposted_jobs_report
from jobpulse.plans.landing_checks import chunk_copy_agreement
from jobpulse.plans.publish import ingest_chunk_files_to_topic, message_fields
from jobpulse.schemas import SERVING_DDL
from jobpulse.sources import listing
from jobpulse.sources.topics import Topic, read_topic

NOW = 1_798_761_600_000


def land(root, files):
    for name, text in files.items():
        path = os.path.join(root, "landing", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)


def test_every_column_is_published(spark, tmp_path):
    land(tmp_path, {
        "a/jobs_001.csv": "list_id,benefits,min_salary\n7,\"['x', 'y']\",5000000.0\n8,NA,no\n",
        "a/jobs_002.csv": "list_id,odd \"name\",timestamp_iso\n9,,2026-12-01T00:00:00Z\n",
    })
    topic = Topic(path=str(tmp_path / "raw"))
    rows = ingest_chunk_files_to_topic(spark, str(tmp_path / "landing"), topic, NOW).rows
    sent = {m.msg_key.decode(): json.loads(m.msg_value.decode()) for m in read_topic(spark, topic).collect()}
    assert sent == {
        "7": {"list_id": "7", "benefits": "['x', 'y']", "min_salary": 5_000_000.0, "timestamp_iso": NOW},
        "8": {"list_id": "8", "benefits": None, "min_salary": None, "timestamp_iso": NOW},
        "9": {"list_id": "9", 'odd "name"': None, "timestamp_iso": 1_796_083_200_000},
    }
    fields = {(r.file_path[-7:-4], r.row_number, r.field): (r.text, r.number) for r in message_fields(rows).collect()}
    assert len(fields) == sum(map(len, sent.values()))
    assert fields["001", 1, "min_salary"] == (None, 5_000_000.0)
    assert fields["001", 2, "benefits"] == (None, None)
    assert fields["002", 1, "timestamp_iso"] == (None, 1_796_083_200_000.0)


def ads_of(spark, body):
    ddl = "crawl_id string, page int, fetched_at timestamp, status int, body string"
    return listing.explode_listing_pages(spark.createDataFrame([("c", 1, None, 200, body)], ddl))


def test_ads_keep_their_own_numbers_and_any_key(spark):
    ads = ads_of(spark, '{"region": 13000, "ads": [{"region": 12000.0}, {"region": 5000.0, "floor": 2.50}, "{x"]}')
    assert [r.region for r in listing.tabulate_ads(ads).orderBy("pos").collect()] == ["12000.0", "5000.0", None]
    other = listing.tabulate_ads(ads, [("floor", "string")]).orderBy("pos")
    assert [r.floor for r in other.collect()] == [None, "2.50", None]
    assert ads.where("pos = 2").first().ad_json == '"{x"'


def test_benefits_by_category(spark):
    ads = ads_of(spark, json.dumps({"ads": [
        {"category": 1, "benefits": ["a", "a", "b", 3, None]}, {"category": "1", "benefits": "a"}, {"benefits": ["a"]}, 5,
    ]}))
    got = {tuple(r) for r in listing.benefits_by_category(ads).collect()}
    assert got == {("1", "a", 1, 2, 0.5), ("1", "b", 1, 2, 0.5), (None, "a", 1, 2, 0.5)}


def test_reposted_jobs(spark):
    def row(list_id, company, subject, region="1", time=None):
        return ("x", list_id, subject, company, region, "1", "Entry", 0.0, 0.0, 0.0, time)

    rows = [row("1", "Café ", "Cook", time=5), row("2", "café", " cook", time=9), row("2", "café", " cook"),
            row("3", "Café", "cook", region=None), row("4", None, "cook"), row(None, "café", "cook"), row("5", " ", "cook")]
    got = reposted_jobs_report(spark.createDataFrame(rows, SERVING_DDL)).collect()
    assert [tuple(r) for r in got] == [("café", "cook", "1", 2, 3, 5, 9)]


def test_copies_of_a_chunk_are_compared_row_by_row(spark, tmp_path):
    land(tmp_path, {
        "a/jobs_001.csv": "list_id,subject\n1,x\n2,\n",
        "a/jobs_001.json": '[{"list_id":"1","subject":"x"},{"list_id":"2","subject":null}]',
        "a/jobs_002.csv": "list_id,subject\n1,x\n2,y\n",
        "a/jobs_002.json": '[{"list_id":"1","subject":"z"},{"list_id":"2","subject":"y"}]',
        "a/jobs_003.csv": "list_id\n1\n",
        "a/jobs_003.json": '[{"list_id":"1"},{"list_id":"2"}]',
        "a/jobs_004.csv": "list_id\n1\n",
        "a/jobs_001 (1).csv": "list_id\n9\n",
    })
    found = chunk_copy_agreement(spark, str(tmp_path / "landing")).collect()
    assert {r.chunk: (r.csv_rows, r.json_rows, r.mismatched, r.agree) for r in found} == {
        "001": (2, 2, 0, True),
        "002": (2, 2, 1, False),
        "003": (1, 2, 0, False),
    }
