"""Score texts with an n-gram language model that backs off to shorter contexts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from jobpulse.llm.storage import store
from jobpulse.llm.words import blocks, mixed, split_words

#: Words that make up at least this share of all tokens, so a million at most, are
#: broadcast.  The others are joined.
LEAST_SHARE = 1e-6

#: N-grams and contexts that make up at least this share of all tokens, so 100,000 at
#: most, are broadcast, so that none fills a task.
LEAST_KEY_SHARE = 1e-5

#: Tokens of the texts learnt from for each bucket of n-grams.
BUCKET_TOKENS = 1_000_000

#: Counts up to this one are discounted.
MOST_DISCOUNTED = 5

#: Added to each count of the unigram scores.
SMOOTHING = 0.1

#: Stand for the end of a text and for what comes before it, among the hashes of words.
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

_PAIR = np.uint64(0x9FB21C651E98DF25)
_BLOCK = 4_000_000
_MOST_ROWS = 1 << 16

#: N-grams as arrays of numbers, together where their contexts are equal.
_COUNTED = "bucket int, context binary, lower binary, seen binary"


@dataclass
class Level:
    """The n-grams of one order, in buckets of whole contexts; only ``common`` contexts are spread over several.

    ``ngrams`` has a row for each bucket: hashes of contexts and of the n-grams without
    their first word, with counts; hashes in the first array of ``lower_probs`` are kept as
    their places there, which take half the room.  ``contexts`` has ``context``, ``seen`` and
    ``weight``, the factor for what never followed.  ``factors`` are the discounts.
    """

    ngrams: DataFrame
    contexts: DataFrame
    buckets: int
    common: tuple[np.ndarray, np.ndarray]
    factors: np.ndarray
    lower_probs: Broadcast

    def rows(self, least: float = 0) -> DataFrame:
        """A row for each n-gram seen at least so often: ``context``, ``lower``, ``seen`` and ``prob``."""
        return self.ngrams.mapInArrow(_unpacked(self.lower_probs, self.common, self.factors, least), "context long, lower long, seen long, prob double")


@dataclass
class KatzModel:
    """Probabilities of words after up to ``order - 1`` others; they add up to one for every context.

    ``words`` has ``word``, ``seen`` (its count) and ``prob``; ``levels`` has the
    longer n-grams, by order.  All words that weren't seen share ``unknown``.
    """

    total: int
    n_ends: int
    distinct: int
    unknown: float
    words: DataFrame
    levels: list[Level] = field(default_factory=list)


def discounts(times_seen: dict[int, int]) -> np.ndarray:
    """Katz's factors for counts 0 to ``MOST_DISCOUNTED``, given how many n-grams were seen how often.

    Good-Turing estimates need every count to occur; where they give no factor
    between 0 and 1, the count stays as it is.
    """
    k = MOST_DISCOUNTED
    n = [times_seen.get(r, 0) for r in range(k + 2)]
    out = np.ones(k + 1)
    if n[1]:
        common = (k + 1) * n[k + 1] / n[1]
        for r in range(1, k + 1):
            if n[r] and common != 1:
                factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
                out[r] = factor if 0 < factor < 1 else 1
    return out


def _discounted(counts: DataFrame) -> tuple[Column, dict[int, int]]:
    """The column ``seen`` after discounts, and how many rows have each low count."""
    times_seen = dict(counts.where(F.col("seen") <= MOST_DISCOUNTED + 1).groupBy("seen").count().collect())
    out = F.col("seen").cast("double")
    for count, factor in enumerate(discounts(times_seen)):
        out = F.when(F.col("seen") == count, float(count * factor)).otherwise(out)
    return out, times_seen


def _masses(seen: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return seen * np.where(seen <= MOST_DISCOUNTED, factors[np.minimum(seen, MOST_DISCOUNTED)], 1)


def _look_up(rows: DataFrame, table: DataFrame, key: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``table``, which has each key once, with the key's count as ``seen``."""
    often = F.col("seen") >= LEAST_KEY_SHARE * total
    common, rest = table.where(often).drop("seen"), table.where(~often).drop("seen")
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return rows.join(F.broadcast(common), key).unionByName(others.join(rest, key, how))


def _pairs(context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return mixed(context * _PAIR + lower)


def ngram_keys(tokens: np.ndarray, first: np.ndarray, order: int) -> dict[str, np.ndarray]:
    """For each token and order from 2 on, hashes of the words before it and of the n-gram without its first word."""
    keys, lower = {}, tokens
    for size in range(2, order + 1):
        context = np.roll(lower, 1)
        context[first[:-1]] = START + np.uint64(size)
        keys |= {f"context{size}": context, f"lower{size}": lower}
        lower = _pairs(context, lower)
    return keys


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words with its end, and where each text begins."""
    words = split_words(texts, lower=True)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def fit(texts: DataFrame, order: int = 2) -> KatzModel:
    """A model of ``text``.  All counts are kept, in stored tables."""
    words = texts.select("text").mapInArrow(_count_words, "word long, seen long")
    counts = store(words.groupBy("word").agg(F.sum("seen").alias("seen")), "words")
    n_ends = texts.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    total = n_words + n_ends
    discounted, times_seen = _discounted(counts)
    lost = sum(r * times_seen.get(r, 0) * (1 - factor) for r, factor in enumerate(discounts(times_seen)))
    # One more token than seen, so that unknown words never lose all probability.
    end = (n_ends or 0.5) / (total + 1)
    unknown = (1 + lost) / (total + 1) if n_ends else 0.5
    ends = texts.sparkSession.range(1).select(F.lit(int(END.view(np.int64))).alias("word"), F.lit(n_ends).cast("long").alias("seen"), F.lit(end).alias("prob"))
    model = KatzModel(total, n_ends, distinct + (n_ends > 0), unknown, counts.withColumn("prob", discounted / (total + 1)).unionByName(ends))
    lower = model.words.withColumnRenamed("word", "lower")
    for size in range(2, order + 1):
        model.levels.append(_fit_level(texts, size, lower, total, n_ends))
        lower = model.levels[-1].rows().mapInArrow(_as_lower, "lower long, seen long, prob double")
    return model


def _fit_level(texts: DataFrame, size: int, lower: DataFrame, total: int, n_ends: int) -> Level:
    """Count n-grams of ``size``; ``lower`` has the probabilities of those one word shorter."""
    often = lower.where(F.col("seen") >= LEAST_SHARE * total).toArrow()
    keys, seen = (often[c].to_numpy() for c in ("lower", "seen"))
    probs = _in_order(keys.view(np.uint64), often["prob"].to_numpy())
    most = seen >= LEAST_KEY_SHARE * total
    common = _in_order(np.append(keys[most].view(np.uint64), START + np.uint64(size)), np.append(seen[most], n_ends))
    buckets = -(-total // BUCKET_TOKENS) or 1
    broadcast = texts.sparkSession.sparkContext.broadcast(probs)
    found = texts.select("text").mapInArrow(_count_ngrams(size, broadcast, common, buckets), _COUNTED)
    ngrams = store(found.groupBy("bucket").applyInArrow(_add_up(broadcast, common), f"{_COUNTED}, times_seen array<long>"), "ngrams")
    low = ngrams.select(F.posexplode("times_seen").alias("count", "times")).groupBy("count").agg(F.sum("times"))
    factors = discounts(dict(low.collect()))
    sums = ngrams.mapInArrow(_sum_contexts(broadcast, factors), "context long, seen long, mass double, below double, lower long")
    # Frequent words are summed already, so no key left here has many rows; rows that lack nothing go by their contexts.
    sums = sums.withColumns({"lacks": F.col("lower").isNotNull(), "lower": F.coalesce("lower", "context")})
    rare = lower.where(F.col("seen") < LEAST_SHARE * total).select("lower", "prob", F.lit(True).alias("lacks"))
    sums = sums.join(rare, ["lower", "lacks"], "left").withColumn("below", F.col("below") + F.coalesce("prob", F.lit(0.0)))
    sums = sums.groupBy("context").agg(*(F.sum(c).alias(c) for c in ("seen", "mass", "below")))
    weight = (1 - F.col("mass") / (F.col("seen") + 1)) / F.greatest(1 - F.col("below"), F.lit(1e-15))
    return Level(ngrams, store(sums.select("context", "seen", weight.alias("weight")), "contexts"), buckets, common, factors, broadcast)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, most=_BLOCK):
        words, counts = np.unique(split_words(block["text"], lower=True).hashes.view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "seen"])


def _deal(context: np.ndarray, lower: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order of n-grams that keeps buckets and contexts together, and each one's place in it."""
    spread = np.where(_values(common, context)[1], (lower >> np.uint64(56)) + np.uint64(1), np.uint64(0))
    places = mixed(context + spread)
    order = np.lexsort((lower, places))
    return order, places[order]


def _bucket_starts(places: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of ordered places, and where each begins, with the end."""
    found, starts = np.unique((places >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)
    return found.astype(np.int32), np.append(starts, len(places))


def _squeezed(values: np.ndarray) -> bytes:
    """The numbers compressed: first bytes of all together, then second ones and so on, as high bytes are often equal."""
    planes = pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)
    return np.array([len(values), len(planes)], np.uint32).tobytes() + planes


def _numbers(cell: bytes, *kinds: type) -> Iterator[np.ndarray]:
    """The arrays, one of each kind, that ``_squeezed`` has packed and that stand one after the other."""
    at = 0
    for kind in map(np.dtype, kinds):
        n, size = np.frombuffer(cell, np.uint32, 2, at).tolist()
        planes = pa.decompress(memoryview(cell)[at + 8 : at + 8 + size], n * kind.itemsize, "zstd", asbytes=True)
        yield np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(kind.itemsize, n).T).view(kind).ravel()
        at += 8 + size


def _joined(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all cells."""
    return np.concatenate([np.empty(0, kind), *(next(_numbers(cell, kind)) for cell in column.to_pylist())])


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The numbers between each two starts."""
    return pa.array([_squeezed(values[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())


def _coded(hashes: np.ndarray, starts: np.ndarray, known: np.ndarray) -> pa.Array:
    """The hashes between each two starts: how often each one is repeated, places in ``known``, and those that aren't there."""
    cells = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        first = _context_starts(hashes[a:b])
        once = hashes[a:b][first]
        _, there = _values((known, known), once)
        parts = np.diff(np.append(first, b - a)).astype(np.uint32), there, np.searchsorted(known, once[there]).astype(np.uint32), once[~there]
        cells.append(b"".join(map(_squeezed, parts)))
    return pa.array(cells, pa.binary())


def _decoded(column: pa.Array | pa.ChunkedArray, known: np.ndarray) -> np.ndarray:
    """All hashes that ``_coded`` has packed."""
    out = [np.empty(0, np.uint64)]
    for cell in column.to_pylist():
        times, there, places, others = _numbers(cell, np.uint32, bool, np.uint32, np.uint64)
        once = np.empty(len(there), np.uint64)
        once[there], once[~there] = known[places], others
        out.append(np.repeat(once, times))
    return np.concatenate(out)


def _ngrams_of(bucket: pa.RecordBatch | pa.Table, lower_probs: Broadcast) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts, n-grams without their first word, and counts."""
    return *(_decoded(bucket[c], lower_probs.value[0]) for c in ("context", "lower")), _joined(bucket["seen"], np.int64)


def _count_ngrams(size: int, lower_probs: Broadcast, common: tuple[np.ndarray, np.ndarray], buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, most=_BLOCK):
            keys = ngram_keys(*_tokens(block["text"]), size)
            context, lower, seen, places = _distinct(keys[f"context{size}"], keys[f"lower{size}"], None, common)
            found, starts = _bucket_starts(places, buckets)
            hashes = (_coded(v, starts, lower_probs.value[0]) for v in (context, lower))
            yield pa.RecordBatch.from_arrays([pa.array(found), *hashes, _packed(seen, starts)], ["bucket", "context", "lower", "seen"])

    return count


def _distinct(context: np.ndarray, lower: np.ndarray, seen: np.ndarray | None, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Each n-gram once, in order, with its count and place."""
    order, places = _deal(context, lower, common)
    context, lower = context[order], lower[order]
    starts = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | (lower[1:] != lower[:-1])))
    seen = np.diff(np.append(starts, len(order))) if seen is None else np.add.reduceat(seen[order], starts)
    return context[starts], lower[starts], seen, places[starts]


def _add_up(lower_probs: Broadcast, common: tuple[np.ndarray, np.ndarray]):
    def add_up(found: pa.Table) -> pa.Table:
        context, lower, seen, _ = _distinct(*(_decoded(found[c], lower_probs.value[0]) for c in ("context", "lower")), _joined(found["seen"], np.int64), common)
        times_seen = np.bincount(seen[seen <= MOST_DISCOUNTED + 1], minlength=MOST_DISCOUNTED + 2)
        context, lower = (_coded(v, np.array([0, len(v)]), lower_probs.value[0])[0] for v in (context, lower))
        row = {"bucket": found["bucket"][0].as_py(), "context": context.as_py(), "lower": lower.as_py(), "seen": _squeezed(seen), "times_seen": times_seen.tolist()}
        return pa.Table.from_pylist([row], pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("context", "lower", "seen")), ("times_seen", pa.list_(pa.int64()))]))

    return add_up


def _context_starts(context: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, context[1:] != context[:-1]))


def _sum_contexts(lower_probs: Broadcast, factors: np.ndarray):
    """Sums over what followed each context; shorter n-grams whose probability isn't at hand have rows of their own."""

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each_row(batches):
            context, lower, seen = _ngrams_of(row, lower_probs)
            probs, there = _values(lower_probs.value, lower)
            starts = _context_starts(context)
            sums = [np.add.reduceat(x, starts) for x in (seen, _masses(seen, factors), probs)]
            names = ["context", "seen", "mass", "below", "lower"]
            yield pa.RecordBatch.from_arrays([_signed(context[starts]), *map(pa.array, sums), pa.nulls(len(starts), pa.int64())], names)
            none = np.zeros(int((~there).sum()))
            yield pa.RecordBatch.from_arrays([_signed(context[~there]), pa.array(none.astype(np.int64)), pa.array(none), pa.array(none), _signed(lower[~there])], names)

    return sum_contexts


def _each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def _probabilities(context: np.ndarray, seen: np.ndarray, common: tuple[np.ndarray, np.ndarray], factors: np.ndarray) -> np.ndarray:
    """The discounted probability of each n-gram of a bucket."""
    starts = _context_starts(context)
    followed = np.repeat(np.add.reduceat(seen, starts), np.diff(np.append(starts, len(seen))))
    everywhere, spread = _values(common, context)
    return _masses(seen, factors) / (np.where(spread, everywhere, followed) + 1)


def _unpacked(lower_probs: Broadcast, common: tuple[np.ndarray, np.ndarray], factors: np.ndarray, least: float):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each_row(batches):
            context, lower, seen = _ngrams_of(row, lower_probs)
            probs, often = _probabilities(context, seen, common, factors), seen >= least
            yield pa.RecordBatch.from_arrays([_signed(context[often]), _signed(lower[often]), pa.array(seen[often]), pa.array(probs[often])], ["context", "lower", "seen", "prob"])

    return unpack


def _hashed(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Hashes of whole n-grams, given their ``context`` and ``lower``."""
    return _pairs(*(table[c].to_numpy().view(np.uint64) for c in ("context", "lower")))


def _as_lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([_signed(_hashed(batch)), batch["seen"], batch["prob"]], ["lower", "seen", "prob"])


def score_ngrams(queries: DataFrame, model: KatzModel) -> DataFrame:
    """The sum of log10 probabilities (``score``) of each ``row``'s n-grams, given by the columns of ``ngram_keys``."""
    queries = queries.withColumns({"times": F.lit(1).cast("long"), "score": F.lit(0.0)})
    return _back_off(_find(queries, model, len(model.levels) + 1), model, len(model.levels) + 1)


def _find(queries: DataFrame, model: KatzModel, size: int) -> DataFrame:
    """Add the scores of n-grams of ``size`` that the model has; only the others keep their keys."""
    context, lower = f"context{size}", f"lower{size}"
    level = model.levels[size - 2].rows().select(F.col("context").alias(context), F.col("lower").alias(lower), "prob")
    keys = [c for c in queries.columns if c not in ("row", "times", "score")]
    found = queries.join(level, [context, lower], "left")
    found = found.groupBy("row", *[F.when(F.col("prob").isNull(), F.col(c)).alias(c) for c in keys])
    score = F.col("score") + F.col("times") * F.coalesce(F.log10("prob"), F.lit(0.0))
    return store(found.agg(F.sum("times").alias("times"), F.sum(score).alias("score")), "found")


def _back_off(found: DataFrame, model: KatzModel, size: int) -> DataFrame:
    """Scores of each ``row``, after n-grams of ``size`` were looked for."""
    solved = []
    while True:
        context, lower = f"context{size}", f"lower{size}"
        solved.append(found.where(F.col(context).isNull()).select("row", "score"))
        contexts = model.levels[size - 2].contexts.withColumnRenamed("context", context)
        rest = _look_up(found.where(F.col(context).isNotNull()), contexts, context, model.total, "left")
        score = F.col("score") + F.col("times") * F.coalesce(F.log10("weight"), F.lit(0.0))
        queries = rest.withColumn("score", score).drop("weight", context, *([lower] if size > 2 else []))
        size -= 1
        if size == 1:
            break
        found = _find(queries, model, size)
    words = _look_up(queries, model.words.withColumnRenamed("word", "lower2"), "lower2", model.total, "left")
    score = F.col("score") + F.col("times") * F.log10(F.coalesce("prob", F.lit(model.unknown)))
    solved.append(words.select("row", score.alias("score")))
    everything = solved[0]
    for part in solved[1:]:
        everything = everything.unionByName(part)
    return everything.groupBy("row").agg(F.sum("score").alias("score"))


def score_texts(docs: DataFrame, learn_from: DataFrame, order: int = 2) -> DataFrame:
    """Log10 probabilities of whole texts under models learnt from the ``text`` of other rows.

    Tokens are words between ASCII white space, A-Z in lower case, and an end after
    each text.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    the texts learnt from), ``train_tokens`` (how many those have), ``base_score``
    (unigram counts plus 0.1) and ``score`` (the backoff model of ``order`` 2 or more).

    A null or empty text is its end alone.  Without any text to learn from, scores
    are those of unknown words.  Rows that repeat a ``doc_id`` have a row each.
    """
    model = fit(learn_from, order)
    total = model.total
    all_tokens = total + SMOOTHING * (model.distinct + 1)
    frequent = F.col("seen") >= max(1, LEAST_SHARE * total)
    words = model.words.where(frequent).select("word", "seen").toArrow()
    level = model.levels[-1]
    ngrams = level.rows(LEAST_KEY_SHARE * total).toArrow()
    tables = _in_order(words["word"].to_numpy().view(np.uint64), words["seen"].to_numpy()), _in_order(_hashed(ngrams), np.log10(ngrams["prob"].to_numpy()))
    broadcast = docs.sparkSession.sparkContext.broadcast(tables)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keys = [f"{kind}{size}" for size in range(2, order + 1) for kind in ("context", "lower")]
    asked = texts.mapInArrow(_ask(broadcast, level, order), f"bucket int, {_FACTS}, docs binary, " + ", ".join(f"{k} binary" for k in keys))
    answers = asked.groupBy("bucket").cogroup(level.ngrams.groupBy("bucket")).applyInArrow(_answer(level, keys), f"{_FACTS}, docs binary, scores binary, " + ", ".join(f"{k} long" for k in keys))
    answers = store(answers, "answers")
    scored = answers.where("n_tokens is not null")
    # Frequent words are scored already, so no word left here has many rows.
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.words.where(~frequent).select("word", "seen"), "word", "left")
    known = F.count_if(F.col("seen") > 0).alias("rare_known")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("seen", F.lit(0)) + SMOOTHING)).alias("rare_score"), known)
    scores = _back_off(answers.where("docs is null").select("row", F.lit(1).cast("long").alias("times"), "score", *keys), model, order)
    sums = answers.where("docs is not null").select("row", "docs", "scores").groupBy("row").applyInArrow(_add_scores, "row long, score double")
    scores = scores.unionByName(sums).groupBy("row").agg(F.sum("score").alias("score"))
    rare_score, rare_known = F.coalesce("rare_score", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    return scored.select("row", "doc_id", "n_tokens", "n_rare", "frequent_score").join(rare, "row", "left").join(scores, "row").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + rare_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + rare_score - F.col("n_tokens") * float(np.log10(all_tokens))).alias("base_score"),
        "score",
    )


def _in_order(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order]


def _values(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each wanted key's value, or 0, and whether it is there."""
    keys, values = table
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    there = keys[at] == wanted
    return np.where(there, values[at], 0), there


#: What is known of a text, or only a share of its score.
_FACTS = "row long, doc_id long, n_tokens long, n_rare long, frequent_score double, score double, rare array<long>"


def _ask(broadcast, level: Level, order: int):
    """A row for each text, and its n-grams that aren't at hand, packed for the buckets that know them."""
    common, buckets, level_probs = level.common, level.buckets, level.lower_probs

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ngrams = broadcast.value
        row = TaskContext.get().partitionId() << 33
        batches = (batch.slice(i, _MOST_ROWS) for batch in batches for i in range(0, batch.num_rows, _MOST_ROWS))
        for block in blocks(batches, most=_BLOCK):
            tokens, first = _tokens(block["text"])
            keys = ngram_keys(tokens, first, order)
            counts, frequent = _values(words, tokens)
            base = np.where(frequent, np.log10(counts + SMOOTHING), 0)
            log_probs, solved = _values(ngrams, _pairs(keys[f"context{order}"], keys[f"lower{order}"]))
            rare_before = np.append(0, np.cumsum(~frequent))[first]
            sums = [np.add.reduceat(x, first[:-1]) for x in (base, log_probs)]
            rows = np.arange(row, row + block.num_rows)
            facts = [pa.array((rows % buckets).astype(np.int32)), pa.array(rows), block["doc_id"], *(pa.array(np.diff(x), pa.int64()) for x in (first, rare_before)), *map(pa.array, sums)]
            facts.append(pa.ListArray.from_arrays(pa.array(rare_before, pa.int32()), _signed(tokens[~frequent])))
            names = ["bucket", "row", "doc_id", "n_tokens", "n_rare", "frequent_score", "score", "rare", "docs", *keys]
            yield pa.RecordBatch.from_arrays(facts + [pa.nulls(len(rows), pa.binary())] * (len(keys) + 1), names)
            docs = np.repeat(np.arange(len(rows), dtype=np.uint16), np.diff(first))[~solved]
            keys = {name: key[~solved] for name, key in keys.items()}
            in_order, places = _deal(keys[f"context{order}"], keys[f"lower{order}"], common)
            found, starts = _bucket_starts(places, buckets)
            nothing = [pa.nulls(len(found), f.type) for f in facts[2:]]
            packed = [_packed(docs[in_order], starts), *(_coded(key[in_order], starts, level_probs.value[0]) for key in keys.values())]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), row)), *nothing, *packed], names)
            row += block.num_rows

    return ask


def _answer(level: Level, keys: list[str]):
    """Sum the scores of the n-grams that a bucket has; the others keep their keys."""
    common, factors, lower_probs = level.common, level.factors, level.lower_probs

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        facts = asked.filter(pc.is_null(asked["docs"])).drop(["bucket", "docs", *keys])
        asked = asked.filter(pc.is_valid(asked["docs"]))
        docs = [next(_numbers(d, np.uint16)) for d in asked["docs"].to_pylist()]
        wanted = {k: _decoded(asked[k], lower_probs.value[0]) for k in keys}
        table = np.empty(0, np.uint64), np.empty(0)
        if known.num_rows:
            context, lower, seen = _ngrams_of(known, lower_probs)
            table = _in_order(_pairs(context, lower), np.log10(_probabilities(context, seen, common, factors)))
        scores, there = _values(table, _pairs(wanted[keys[-2]], wanted[keys[-1]]))
        ends = np.cumsum([len(d) for d in docs])
        sums = [_sums_by_text(d, scores[end - len(d) : end], there[end - len(d) : end]) for d, end in zip(docs, ends, strict=True)]
        sums = pa.table({"row": asked["row"], "docs": pa.array([d for d, _ in sums], pa.binary()), "scores": pa.array([s for _, s in sums], pa.binary())})
        rows = np.repeat(asked["row"].to_numpy(), [len(d) for d in docs]) + np.concatenate([*docs, np.empty(0, np.int64)]).astype(np.int64)
        others = pa.table({"row": rows[~there], "score": np.zeros(int((~there).sum())), **{k: _signed(w[~there]) for k, w in wanted.items()}})
        schema = pa.schema([*facts.schema, ("docs", pa.binary()), ("scores", pa.binary()), *((k, pa.int64()) for k in keys)])
        return pa.concat_tables([schema.empty_table(), facts, sums, others], promote_options="default")

    return answer


def _sums_by_text(docs: np.ndarray, scores: np.ndarray, there: np.ndarray) -> tuple[bytes, bytes]:
    """Texts of a block with n-grams that are there, and the sum of their scores."""
    found = np.flatnonzero(np.bincount(docs[there]))
    return _squeezed(found.astype(np.uint16)), _squeezed(np.bincount(docs[there], scores[there])[found])


def _add_scores(sums: pa.Table) -> pa.Table:
    """The score of each text of a block, whose rows follow the block's first one."""
    docs, scores = _joined(sums["docs"], np.uint16), _joined(sums["scores"], np.float64)
    found = np.flatnonzero(np.bincount(docs))
    return pa.table({"row": sums["row"][0].as_py() + found, "score": np.bincount(docs, scores)[found].astype(float)})
