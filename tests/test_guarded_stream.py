"""The guarded stream with cuts and restarts, on messages made up for the tests."""

from __future__ import annotations

from jobpulse.sources.topics import Topic, read_topic
from jobpulse.plans.stream_jobs import decode_cleansed
from jobpulse.streaming.guarded_stream import routed_messages, start_guarded_stream
from jobpulse.streaming.posting_stream import final_counters, run_until_drained

VALUES = ['{"ad_id":"1"}', "{bad", '{"ad_id":"2"}', '{"ad_id":"1"}', "{bad", '{"AD_ID":"1"}', '{"ad_id":"1"} ', '{"ad_id":"2"}', None]
TARGETS = ["cleansed", "dead_letter", "cleansed", "repeat", "dead_letter", "dead_letter", "cleansed", "repeat", "dead_letter"]


def test_cuts_and_restarts_change_nothing(spark, tmp_path):
    log = [(p, i, b"key %d" % i, v and v.encode()) for p in (0, 1) for i, v in enumerate(VALUES)]
    messages = spark.createDataFrame(log, "topic_partition int, msg_offset long, msg_key binary, msg_value binary")
    messages = messages.selectExpr("topic_partition", "msg_offset", "timestamp_seconds(0) as msg_timestamp", "msg_key", "msg_value")
    for name, cuts in {"whole": [9], "cut": [3, 4, 9, 9]}.items():
        folder = tmp_path / name
        raw, cleansed, dead = (Topic(path=str(folder / topic)) for topic in ("raw", "cleansed", "dead"))
        done = 0
        for cut in cuts:
            if cut > done:
                messages.where(f"msg_offset >= {done} and msg_offset < {cut}").write.mode("append").parquet(raw.path)
            stream = start_guarded_stream(
                spark, raw, cleansed, dead, str(folder / "log"), str(folder / "ckpt"), counters_path=str(folder / "counters"), available_now=True
            )
            run_until_drained(stream)
            done = cut
        found = {(r.topic_partition, r.msg_offset): r.target for r in routed_messages(spark, str(folder / "log")).collect()}
        assert found == {(p, i): target for p in (0, 1) for i, target in enumerate(TARGETS)}
        assert sorted(r.ad_id for r in decode_cleansed(read_topic(spark, cleansed)).collect()) == ["1"] * 4 + ["2"] * 2
        letters = sorted((bytes(r.msg_key), r.msg_value and r.msg_value.decode()) for r in read_topic(spark, dead).collect())
        assert letters == sorted([(b"key %d" % i, VALUES[i]) for i, t in enumerate(TARGETS) if t == "dead_letter"] * 2)
        counted = final_counters(spark, str(folder / "counters")).agg({"processed_records": "sum", "failure_records": "sum"}).first()
        assert sorted(counted) == [8, 18]
