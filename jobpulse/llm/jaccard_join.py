"""Join documents whose word shingles overlap, pruning candidates by their posterior chance."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.components import connected_components
from jobpulse.llm.storage import store
from jobpulse.llm.words import NOT_ALPHANUMERIC, Words, blocks, mixed, phrase_hashes, split_words

#: MinHash values of a document: 30 bands of 6.  Two documents with a similarity
#: of 0.8 share no band once in 9,000 times; with one of 0.9, once in 10 ** 10.
BANDS, BAND_ROWS = 30, 6

#: Values compared before each decision to go on with a pair.
STEP = 30

#: Shingles of the documents that one task compares with each other.
TASK_SHINGLES = 300_000

_SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"
_LINKS = "doc_id long, root long, n_links long"
_MULTIPLIERS = np.random.default_rng(5).integers(0, 2**31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def similar_documents(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, tolerance: float = 1e-6) -> DataFrame:
    """For each document, its class and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of shingles
    (``shingle`` consecutive words; all words of a shorter text) is at least
    ``similarity``.  ``class_id`` is the smallest ``doc_id`` that links lead to,
    ``n_links`` counts the other documents that a document is linked to.  Words are
    runs of letters, digits and characters beyond ASCII, A-Z in lower case.

    Documents with equal sets are represented by one of them.  Representatives that
    share a band of MinHash values, directly or through others, are compared in
    tasks of limited size: value by value, until the chance that the pair reaches
    ``similarity`` falls below ``tolerance``, and the rest by their whole sets.

    Documents without words, null texts included, are linked to none.  Rows without
    ``doc_id`` are left out.  Rows that repeat one count as copies.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = store(texts.mapInArrow(_sketch(shingle), _SKETCHES), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    sets = store(sets, "sets")
    firsts = sketches.join(sets.select("set_a", "set_b", F.col("first").alias("doc_id")), ["set_a", "set_b", "doc_id"])
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("sketch", i * 4 * BAND_ROWS + 1, F.lit(4 * BAND_ROWS))))
    banded = store(firsts.select("doc_id", F.explode(bands).alias("band")), "bands")
    shared = store(banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared")
    candidates = connected_components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))

    sized = store(candidates.join(sketches.select(F.col("doc_id").alias("id"), "n_shingles").distinct(), "id"), "sized")
    parts = store(sized.groupBy("root").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("parts")), "parts")
    # Each part of a large group meets every other part in one task.
    own = sized.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select(F.col("id").alias("doc_id"), "root", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    copies = sets.select(F.col("first").alias("doc_id"), "copies")
    members = store(met.join(texts, "doc_id").join(copies, "doc_id"), "members")
    links = store(members.groupBy("root", "low", "high").applyInArrow(_compare(similarity, shingle, tolerance), _LINKS), "links")

    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("linked"))
    found = sets.join(counts, F.col("first") == F.col("doc_id"), "left").drop("doc_id").join(classes, F.col("first") == F.col("id"), "left")
    found = store(found.select("set_a", "set_b", F.coalesce("root", "first").alias("class_id"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    result = sketches.select("doc_id", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
    return result.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The document of each class that names it; rows without ``doc_id`` stay, repeated rows go."""
    others = store(classes.where("doc_id != class_id").select("doc_id").distinct(), "others")
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    named = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.unionByName(kept.where("doc_id is null"))


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order, and where each text's begin."""
    text = words.text_of_word
    counts = np.diff(words.first)
    hashes = phrase_hashes(words.hashes, size)
    inside = text[: len(hashes)] == text[size - 1 :][: len(hashes)] if len(hashes) else np.empty(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.array([phrase_hashes(words.hashes[words.first[t] : words.first[t + 1]], counts[t])[0] for t in short], np.uint64)
    texts = np.concatenate([text[: len(hashes)][inside], short])
    order = np.argsort(texts, kind="stable")
    all_hashes, texts = np.concatenate([hashes[inside], whole])[order], texts[order]
    # Each text's hashes are sorted by themselves, which is much faster than sorting by two keys.
    first = np.searchsorted(texts, np.arange(len(counts) + 1))
    for t in np.flatnonzero(np.diff(first) > 1):
        all_hashes[first[t] : first[t + 1]].sort()
    new = np.ones(len(texts), bool)
    new[1:] = (all_hashes[1:] != all_hashes[:-1]) | (texts[1:] != texts[:-1])
    return all_hashes[new], np.searchsorted(texts[new], np.arange(len(counts) + 1))


def _min_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each text; texts without shingles have zeros."""
    out = np.zeros((len(first) - 1, len(_MULTIPLIERS)), np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        for k, multiplier in enumerate(_MULTIPLIERS):
            out[full, k] = np.minimum.reduceat(values * multiplier, first[full])
    return out


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingles, first = _shingles(split_words(block["text"], NOT_ALPHANUMERIC, lower=True), size)
            counts = np.diff(first)
            sums = np.zeros((2, len(counts)), np.uint64)
            full = counts > 0
            if full.any():
                # Sums of independently mixed hashes tell equal sets.
                sums[0, full] = np.add.reduceat(mixed(shingles), first[:-1][full])
                sums[1, full] = np.add.reduceat(mixed(shingles ^ np.uint64(0x5BD1E995)), first[:-1][full])
            values = _min_hashes(shingles, first)
            columns = [block["doc_id"], pa.array(counts, pa.int64())]
            columns += [pa.array(s.view(np.int64), mask=~full) for s in sums]
            columns.append(pa.array([row.tobytes() for row in values], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return sketch


def least_matches(compared: int, similarity: float, tolerance: float) -> int:
    """The fewest equal values among ``compared`` with which a pair may still be similar.

    All similarities are equally likely at first; after ``m`` matches the posterior
    is a beta distribution, whose tail is a sum of binomial terms.
    """
    n, chance = compared + 1, 0.0
    for matches in range(n):
        chance += comb(n, matches) * similarity**matches * (1 - similarity) ** (n - matches)
        if chance >= tolerance:
            return matches
    return n


def _compare(similarity: float, size: int, tolerance: float):
    steps = [(at, min(at + STEP, len(_MULTIPLIERS))) for at in range(0, len(_MULTIPLIERS), STEP)]
    needed = [least_matches(end, similarity, tolerance) for _, end in steps]

    def compare(group: pa.Table) -> pa.Table:
        ids, rows = np.unique(group["doc_id"].to_numpy(), return_index=True)
        group = group.take(rows)
        copies, part = group["copies"].to_numpy(), group["part"].to_numpy()
        crossing = group["low"][0].as_py() != group["high"][0].as_py()
        shingles, first = _shingles(split_words(group["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True), size)
        sketches = _min_hashes(shingles, first)
        _, number = np.unique(shingles, return_inverse=True)
        sizes = np.diff(first)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        mark = np.zeros(len(shingles), bool)
        for a in range(len(ids) - 1):
            rest = np.arange(a + 1, len(ids))
            if crossing:
                rest = rest[part[rest] != part[a]]
            equal = np.zeros(len(rest), np.int64)
            for (begin, end), least in zip(steps, needed, strict=True):
                equal += (sketches[rest, begin:end] == sketches[a, begin:end]).sum(1)
                rest, equal = rest[equal >= least], equal[equal >= least]
            if not len(rest):
                continue
            own = number[first[a] : first[a + 1]]
            mark[own] = True
            places = np.repeat(first[rest] - np.append(0, np.cumsum(sizes[rest])[:-1]), sizes[rest]) + np.arange(int(sizes[rest].sum()))
            common = np.add.reduceat(mark[number[places]].astype(np.int64), np.append(0, np.cumsum(sizes[rest])[:-1]))
            mark[own] = False
            linked = rest[common >= similarity * (sizes[rest] + sizes[a] - common) - 1e-9]
            links[a] += copies[linked].sum()
            links[linked] += copies[a]
            joined = np.unique(np.append(root[linked], root[a]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        return pa.table({"doc_id": ids, "root": ids[root], "n_links": links})

    return compare
