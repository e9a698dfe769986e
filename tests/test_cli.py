"""The command line runs the pipeline end to end on a small landed crawl."""

from __future__ import annotations

import os
import uuid

from jobpulse.__main__ import main, parse_topic, report_jobs


def test_topic_spec():
    kafka = parse_topic("kafka://b1:9092,b2:9092/raw_job_postings")
    assert kafka.is_kafka and kafka.kafka_servers == "b1:9092,b2:9092" and kafka.name == "raw_job_postings"
    assert parse_topic("/data/raw").path == "/data/raw"


def test_pipeline_from_the_command_line(spark, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    raw, cleansed = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "cleansed")
    table = f"jp_cli_{uuid.uuid4().hex[:8]}.serving"
    now = "2027-01-01T00:00:00Z"
    main(["collect", "--pages", os.path.join(tables, "listing_pages.parquet"), "--out", landing, "--now", now], spark)
    main(["publish", "--landing", scratch_dir, "--raw", raw, "--now", now], spark)
    main(["stream", "--raw", raw, "--cleansed", cleansed, "--checkpoint", os.path.join(scratch_dir, "ckpt"),
          "--counters", os.path.join(scratch_dir, "counters"), "--starting", "earliest", "--once"], spark)
    main(["load", "--cleansed", cleansed, "--table", table, "--checkpoints", os.path.join(scratch_dir, "load"),
          "--database-location", os.path.join(scratch_dir, "db"), "--once"], spark)
    main(["purge", "--table", table, "--as-of", now], spark)
    ads = spark.read.parquet(os.path.join(tables, "listing_pages.parquet"))
    from jobpulse.sources import listing

    expected = listing.explode_listing_pages(ads).count()
    stored = spark.table(table)
    assert spark.read.option("recursiveFileLookup", "true").parquet(raw).count() == expected
    assert stored.count() <= expected and stored.count() > 0
    out = os.path.join(scratch_dir, "report")
    main(["report", "salary_by_region_tier", tables, out], spark)
    assert spark.read.parquet(out).count() > 0
    assert "salary_by_region_tier" in report_jobs()
