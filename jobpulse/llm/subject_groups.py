"""Bring documents on the same subject together from a whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.words import mixed

#: At most so many words can name a subject; rarer ones, which few documents share, can't.
MOST_SUBJECTS = 1_000_000

#: Words of each kind that a document is known by.
KNOWN_BY = 8


def telling_words(words: np.ndarray, offsets: np.ndarray, hashes: np.ndarray) -> pa.ListArray:
    """For each document of a block, hashes of words that may tell its subject.

    Word numbers of document ``d`` are ``words[offsets[d]:offsets[d + 1]]``.  Of the
    words that several documents of the block hold, the heaviest are taken.  Of
    the others those with the smallest hashes are, so that documents of other
    blocks that share such words choose the same.
    """
    n = len(offsets) - 1
    pairs, counts = np.unique(np.repeat(np.arange(n), np.diff(offsets)) * max(len(hashes), 1) + words, return_counts=True)
    doc, word = pairs // max(len(hashes), 1), pairs % max(len(hashes), 1)
    holding = np.bincount(word, minlength=len(hashes))[word]
    shared = holding > 1
    order = np.where(shared, np.log(holding / (n + 1)) * counts / (counts + 1.2), hashes[word] / 2.0**64)
    sorted_rows = np.lexsort((order, shared, doc))
    kind = 2 * doc[sorted_rows] + shared[sorted_rows]
    taken = sorted_rows[np.arange(len(kind)) - np.searchsorted(kind, kind) < KNOWN_BY]
    ends = np.searchsorted(doc[taken], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[word[taken]].view(np.int64)))


def group_by_subject(docs: DataFrame, words: str, size: str, group_bytes: int) -> DataFrame:
    """The rows of a stored table, with those on one subject side by side.

    ``words`` names the column with each document's :func:`telling_words`, ``size``
    its length in bytes.  A subject is the rarest of these words that other
    documents of the corpus are known by as well; while its documents would
    still fill more than ``group_bytes``, the next rarest word narrows it.  What is
    too large nevertheless is split among tasks.
    """
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    n_docs, total = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    table = counts.where(F.col("n") >= max(2, 2 * KNOWN_BY * n_docs / MOST_SUBJECTS)).toArrow()
    known, n = table["word"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(known)
    broadcast = docs.sparkSession.sparkContext.broadcast((known[order], n[order]))
    most_docs = max(1.0, group_bytes * n_docs / max(total, 1))

    @F.arrow_udf("long")
    def subject(lists: pa.Array) -> pa.Array:
        return pa.array(_subjects(lists, *broadcast.value, n_docs, most_docs))

    named = docs.withColumns({"_subject": subject(words), "_place": F.monotonically_increasing_id()})
    large = named.groupBy("_subject").agg(F.ceil(F.sum(size) / group_bytes).alias("_parts")).where("_parts > 1")
    # Rows are dealt by their place, so that copies of one text are split as well.
    part = F.pmod(F.xxhash64("_place"), F.coalesce("_parts", F.lit(1)))
    dealt = named.join(F.broadcast(large), "_subject", "left").withColumn("_part", part)
    return dealt.repartition("_subject", "_part").sortWithinPartitions("_subject", "_part", "_place").select(*docs.columns)


def _subjects(lists: pa.Array, known: np.ndarray, n: np.ndarray, n_docs: int, most_docs: float) -> np.ndarray:
    """Each document's subject; 0 for those that share no word."""
    subjects = np.zeros(len(lists), np.uint64)
    words = lists.flatten().to_numpy()
    if not len(known) or not len(words):
        return subjects.view(np.int64)
    doc = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    shared = np.flatnonzero(known[at] == words)
    holding = n[at[shared]]
    shared = shared[np.lexsort((words[shared], holding, doc[shared]))]
    doc, words, share = doc[shared], words[shared].view(np.uint64), n[at[shared]] / n_docs
    expected = np.full(len(lists), float(n_docs))
    place = np.arange(len(doc)) - np.searchsorted(doc, doc)
    for turn in range(int(place.max(initial=-1)) + 1):
        row = np.flatnonzero((place == turn) & (expected[doc] > most_docs))
        subjects[doc[row]] = mixed(subjects[doc[row]] + words[row])
        expected[doc[row]] *= share[row]
    return subjects.view(np.int64)
