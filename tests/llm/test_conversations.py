"""The trie of conversations against a plain version, with turns made up for the tests."""

from __future__ import annotations

import random

from jobpulse.llm.prefix_trie import number_turns, prefix_trie, subtree_totals
from tests.llm import plain

COLUMNS = "conv_id long, turn int, role string, text string, depth int, key string"


def made_up_turns() -> list[tuple]:
    """Chats that share openings, one very long chat, copies of turns, and missing values."""
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 12)):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], rng.choice(["hello there", "yes", "no thanks  a lot"])))
    rows += [(100, turn, "user", "again") for turn in range(150)] + [(101, turn, "user", "again") for turn in range(140)]
    rows += [(102, None, None, None), (102, 0, "user", ""), (102, 0, "user", ""), (102, 0, "system", "same turn"), (None, 0, "user", "lost")]
    return [(*row, -1, "old") for row in rows]


def test_trie_equals_a_plain_one(spark):
    turns = spark.createDataFrame(made_up_turns(), COLUMNS).repartition(4)
    silent = spark.createDataFrame([(500,), (3,), (None,)], "conv_id long")
    expected = plain.trie([row[:4] for row in made_up_turns()], more=[500])
    found = prefix_trie(turns, silent).drop("key", "parent").collect()
    assert {(r.conv_id, r.depth): tuple(r[2:]) for r in found} == expected and len(found) == len(expected)


def test_no_turns_no_nodes(spark):
    turns = spark.createDataFrame([], COLUMNS)
    assert prefix_trie(turns).count() == 0
    assert [r.n_convs for r in prefix_trie(turns, spark.range(3).withColumnRenamed("id", "conv_id")).collect()] == [3]


def test_places_go_on_across_ranges(spark):
    turns = spark.createDataFrame([(conv, turn, "user", str(turn)) for conv in (1, 2) for turn in range(0, 3000, 3)], "conv_id long, turn int, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_turns(turns).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.range for r in numbered if r.conv_id == 1}) > 1
    assert all(r.place == r.turn // 3 + 1 for r in numbered) and len(numbered) == 2000


def test_totals_rise_through_several_bands(spark):
    length = 40
    path = [(1, d, bytes([d]), bytes([d - 1]) if d else None) for d in range(length)]
    steps = spark.createDataFrame(path, "conv_id long, depth long, key binary, parent binary")
    totals = subtree_totals(steps, steps.selectExpr("key", "depth as sum"), band=3)
    assert {r.key[0]: r["sum"] for r in totals.collect()} == {d: sum(range(d, length)) for d in range(length)}
