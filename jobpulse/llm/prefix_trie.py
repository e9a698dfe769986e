"""The trie of conversations that begin alike, with totals of every subtree.

A node is a sequence of turns with which at least one conversation begins.
Totals rise through the trie in bands of a fixed height: within a band each node
adds to its few ancestors there, and what a band's top has gathered counts as
one node of a smaller trie made of tops alone.  So a conversation of any length
takes few rounds, and no node is copied more often than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.llm.storage import store
from jobpulse.operators.running import in_ranges, running_sums

#: Height of a band.
BAND = 8

#: Conversation ids are listed in segments that share all but this many last bits.
_SEGMENT_BITS = 12

_WORD = r"[^ \t-\r]+"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each sequence of turns (``role`` and ``text``) that begins a conversation.

    ``turns`` has whole-numbered ``conv_id``, ``turn``, ``role`` and ``text``.
    Turns follow each other as in :func:`number_turns`; repeated rows are turns
    of their own, and a turn without ``conv_id`` is left out.  ``conversations``
    may name more by ``conv_id``, such as those without turns.  No conversations
    give no rows.

    A node is known by ``key`` and its parent by ``parent``.  ``conv_id`` is the
    smallest conversation that begins with the node's ``depth`` turns, of
    ``n_convs``; ``n_leaves`` and ``saved_tokens`` count the childless nodes of
    its subtree, and the words of last turns that needn't be stored once more
    for every further conversation.  ``ends_sha256`` digests the ids of the
    conversations that end here, in ascending order and joined by commas.
    """
    steps = _steps(turns, conversations)
    nodes = store(steps.groupBy("key", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = store(nodes.join(children, "key", "left").fillna(0, "n_children"), "nodes")
    own = nodes.select("key", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(steps, own)
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nobody = F.lit(hashlib.sha256().hexdigest())
    return (
        nodes.join(totals, "key")
        .join(_ends(steps), "key", "left")
        .join(above, "parent", "left")
        .select(
            "key", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
        )
    )


def number_turns(turns: DataFrame) -> DataFrame:
    """Each turn's ``place`` in its conversation, from 1, by ``turn`` with null first, then ``role`` and ``text``.

    A missing role or text becomes empty.  Conversations may be longer than one
    task could sort: rows are dealt by ranges, and each range goes on counting
    where the one before it ended.
    """
    said = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    return running_sums(store(in_ranges(said, ["conv_id"], order), "turns"), ["conv_id"], order, place=F.lit(1))


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's nodes from the root down: ``conv_id``, ``depth``, ``key``, ``parent`` and ``words``.

    Keys digest two sums over all turns so far of hashes of place, role and text.
    """
    numbered = number_turns(turns)
    hashes = {"one": F.xxhash64("place", "role", "text"), "two": F.xxhash64("text", "role", "place")}
    numbered = numbered.select("conv_id", "range", "place", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"), *(h.cast("decimal(20,0)").alias(n) for n, h in hashes.items()))
    chained = running_sums(store(numbered, "numbered-turns"), ["conv_id"], ["place"], first=F.col("one"), second=F.col("two"))
    steps = chained.select(
        "conv_id",
        F.col("place").alias("depth"),
        _key(F.col("place"), F.col("first"), F.col("second")).alias("key"),
        _key(F.col("place") - 1, F.col("first") - F.col("one"), F.col("second") - F.col("two")).alias("parent"),
        "words",
    )
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero, nothing = F.lit(0).cast("long"), F.lit(0).cast("decimal(20,0)")
    roots = ids.where("conv_id is not null").distinct().select("conv_id", zero.alias("depth"), _key(zero, nothing, nothing).alias("key"), F.lit(None).cast("binary").alias("parent"), zero.alias("words"))
    return store(steps.unionByName(roots), "steps")


def _key(depth: Column, first: Column, second: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *(part.cast("string") for part in (depth, first, second)))))


def subtree_totals(steps: DataFrame, values: DataFrame, band: int = BAND) -> DataFrame:
    """For each node ``key`` the sums of ``values`` over it and all nodes below it.

    ``steps`` has ``conv_id``, ``depth``, ``key`` and ``parent`` of the nodes on
    every path from the root (depth 0); ``values`` has one row for each node.
    """
    names = [name for name in values.columns if name != "key"]
    sums = [F.sum(name).alias(name) for name in names]
    level, tries = steps.select("conv_id", "depth", "key", "parent"), []
    while True:
        # The nodes above this one in its band; the first is the band's top.
        in_band = Window.partitionBy("conv_id", F.expr(f"(depth - 1) div {band}")).orderBy("depth")
        level = store(level.withColumn("above", F.collect_list("parent").over(in_band)), "paths")
        trie = store(level.select("key", "depth", "above").distinct().join(values, "key"), "trie")
        tries.append(trie)
        if (trie.agg(F.max("depth")).first()[0] or 0) <= band:
            break
        top = F.when(F.col("depth") % band == 0, F.col("key")).otherwise(F.get("above", F.lit(0)))
        values = trie.groupBy(top.alias("key")).agg(*sums)
        level = level.where(F.col("depth") % band == 0).select("conv_id", F.expr(f"depth div {band}").alias("depth"), "key", F.get("above", F.lit(0)).alias("parent"))

    def raised(trie: DataFrame, to: Column) -> DataFrame:
        return trie.select(F.explode(to).alias("key"), *names)

    itself, below_top = F.array("key"), F.slice("above", 2, band)
    totals = store(raised(tries.pop(), F.concat(itself, "above")).groupBy("key").agg(*sums), "totals")
    while tries:
        trie = tries.pop()
        inner = raised(trie.where(F.col("depth") % band != 0), F.concat(itself, below_top))
        tops = raised(trie.where((F.col("depth") % band == 0) & (F.col("depth") > 0)).select("key", "above").join(totals, "key"), below_top)
        totals = store(totals.unionByName(inner.unionByName(tops).groupBy("key").agg(*sums)), "totals")
    return totals


def _ends(steps: DataFrame) -> DataFrame:
    """``ends_sha256`` of the nodes at which conversations end.

    Ids are joined in segments of bounded length, which one task then digests in
    order without holding them all.
    """
    ends = steps.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    joined = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    segments = ends.groupBy("key", F.shiftright("conv_id", _SEGMENT_BITS).alias("segment")).agg(joined.alias("ids"))
    return segments.repartition("key").sortWithinPartitions("key", "segment").mapInArrow(_digests, "key binary, ends_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, hashlib.sha256()
    for batch in batches:
        keys, digests = [], []
        for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if key == last:
                digest.update(b",")
            else:
                if last is not None:
                    keys.append(last)
                    digests.append(digest.hexdigest())
                last, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(keys, digests)
    if last is not None:
        yield _digest_rows([last], [digest.hexdigest()])


def _digest_rows(keys: list[bytes], digests: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
