"""Folder topics: what is published reads back byte for byte, with unique positions."""

from __future__ import annotations

import os
from collections import Counter

from jobpulse.sources.topics import Topic, publish_messages, read_topic


def test_publish_then_read_round_trip(spark, scratch_dir):
    # Made-up messages, including a null key, an empty value and invalid UTF-8.
    rows = [(b"104000001", b'{"ad_id": 1}'), (None, b""), (b"\xff", b"\xfe{"), (b"k", None)] * 50
    df = spark.createDataFrame([(bytearray(k) if k is not None else None, bytearray(v) if v is not None else None)
                                for k, v in rows], "msg_key binary, msg_value binary").repartition(3)
    topic = Topic(path=os.path.join(scratch_dir, "topic"))
    publish_messages(df, topic)
    publish_messages(df, topic)
    back = read_topic(spark, topic).collect()
    as_bytes = Counter((None if r.msg_key is None else bytes(r.msg_key), None if r.msg_value is None else bytes(r.msg_value))
                       for r in back)
    assert as_bytes == Counter({(k, v): 100 for k, v in set(rows)})
    positions = [(r.topic_partition, r.msg_offset) for r in back]
    assert len(back) == 400 and all(r.msg_timestamp is not None for r in back)
    # Positions stay unique across the two publishes.
    assert len(set(positions)) == 400


def test_publishing_an_empty_landing_folder_writes_nothing(spark, scratch_dir):
    from jobpulse.plans.publish import ingest_chunk_files_to_topic

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    topic = Topic(path=os.path.join(scratch_dir, "raw"))
    result = ingest_chunk_files_to_topic(spark, landing, topic, now_ms=0)
    assert result.rows.count() == 0 and result.report.count() == 0
    assert not os.path.exists(topic.path)
