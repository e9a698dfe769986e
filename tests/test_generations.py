"""Rebuilding the serving table behind a view, on messages made up for the tests."""

from __future__ import annotations

import os
import uuid

import pytest

from jobpulse.sources.topics import Topic, publish_messages, read_topic
from jobpulse.streaming import generations


@pytest.fixture()
def topic(spark, scratch_dir):
    topic = Topic(path=os.path.join(scratch_dir, "cleansed"))
    add(spark, topic, 1)
    return topic


def add(spark, topic, ad_id: int) -> None:
    value = f'{{"ad_id":"{ad_id}","salary_tier":"Entry","average_salary":5.0}}'.encode()
    publish_messages(spark.createDataFrame([(None, value)] * 2, "msg_key binary, msg_value binary"), topic)


def test_readers_see_whole_generations(spark, scratch_dir, topic):
    database, checkpoints = f"gen_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "checkpoints")
    view, old, new = (f"{database}.{name}" for name in ("serving", "serving_1", "serving_2"))

    def shown() -> list[str]:
        return sorted(r.ad_id for r in spark.table(view).collect())

    generations.rebuild_behind_view(spark, topic, view, old, checkpoints, os.path.join(scratch_dir, "db"))
    assert shown() == ["1", "1"]
    with pytest.raises(ValueError, match="no other generation"):
        generations.switch_back(spark, view)
    add(spark, topic, 2)
    generations.build_generation(spark, topic, new, checkpoints)
    assert shown() == ["1", "1"]
    messages = read_topic(spark, topic)
    add(spark, topic, 3)
    with pytest.raises(ValueError, match="4 rows that differ from the 6 rows"):
        generations.switch_generation(spark, view, new, read_topic(spark, topic))
    assert shown() == ["1", "1"]
    generations.switch_generation(spark, view, new, messages)
    assert shown() == ["1", "1", "2", "2"]
    generations.switch_back(spark, view)
    assert shown() == ["1", "1"]
    generations.switch_back(spark, view)
    assert shown() == ["1", "1", "2", "2"]


def test_digests_tell_nulls_and_repeats_apart(spark):
    from jobpulse.schemas import SERVING_DDL

    def digest(*rows):
        cells = [(*row, *[None] * 9) for row in rows]
        return generations.rows_digest(spark.createDataFrame(cells, SERVING_DDL))

    rows = [("1", None), (None, "1"), ("1", None)]
    assert digest(*rows) == digest(*reversed(rows))
    assert digest(*rows) != digest(rows[0], rows[1], rows[1])
    assert digest(("1", None)) != digest((None, "1"))
