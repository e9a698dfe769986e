"""Quality rules for documents, and for the hosts they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.beta_prior import lower_bound, prior_weight, shrunk
from jobpulse.llm.storage import store

#: Rules that a document fails by itself.
DOCUMENT_RULES = {"few_words": "n_words < 50", "repetitive": "100 * n_repeat_words > 50 * n_words"}

#: Further signs of low quality; they count against the host only.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "odd_words": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "duplicate_lines": "3 * n_dup_lines > n_lines",
}


#: Columns that :func:`text_facts` adds.
FACTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def text_facts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over whole texts, all long; a null text has no words.

    The new columns replace any of the same name.

    ``n_words`` and ``word_chars`` count words between ASCII white space and their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` lines with a
    word and ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` the
    words in runs of three words that the text holds twice or more.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(value, F.lit(" \t\n\x0b\f\r"))
    split = docs.drop(*FACTS).select(
        "*",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")).alias("_words"),
        F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"),
        (F.length(value) - F.length(F.regexp_replace(value, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    )
    # A run's hash and place share one number, so that sorting brings equal runs
    # together.  Short texts leave more bits to the hash.
    counted = split.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("shiftleft(1L, length(bin(size(_words))))").alias("_places"),
    )
    run = lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
    hashed = counted.withColumn("_hashes", F.transform("_words", run))
    packed = F.transform("_hashes", lambda h, i: h.bitwiseAND(-F.col("_places")).bitwiseOR(i.cast("long")))
    # Most texts repeat no run, and need no sorting.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    sorted_runs = hashed.withColumn("_runs", F.when(repeats, F.sort_array(packed)).otherwise(F.array().cast("array<bigint>"))).drop("_hashes")
    same = lambda one, other: one.bitwiseXOR(other).bitwiseAND(-F.col("_places")) == 0
    repeated = lambda runs: F.filter(runs, lambda r, i: same(r, F.get(runs, i + 1)) | same(r, F.get(runs, i - 1)))
    place = lambda r: r.bitwiseAND(F.col("_places") - 1)
    # In very long texts some runs only seem equal, so what repeats is compared once more by another hash.
    word = lambda r, i: F.get("_words", place(r).cast("int") + i)
    other_run = lambda r: F.xxhash64(word(r, 2), word(r, 0), word(r, 1)).bitwiseAND(-F.col("_places")).bitwiseOR(place(r))
    sorted_runs = sorted_runs.withColumn("_again", F.sort_array(F.transform(repeated("_runs"), other_run)))
    places = F.sort_array(F.transform(repeated("_again"), place))
    # Each repeated run adds its words up to the next one's first.
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(3))).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    return sorted_runs.withColumn("n_repeat_words", covered).drop("_words", "_lines", "_runs", "_again", "_places")


def _any(rules: dict[str, str]) -> Column:
    return F.expr(" or ".join(f"({rule})" for rule in rules.values()))


def judge_documents(facts: DataFrame, host: str = "source", most_failed: float = 0.8, deviations: float = 1.64) -> DataFrame:
    """Rows of :func:`text_facts` with ``base_failed``, ``host_failed_rate`` and ``kept``.

    A document goes if it fails one of ``DOCUMENT_RULES``, or if its host surely
    fails ``DOCUMENT_RULES`` or ``HOST_RULES`` with more than ``most_failed`` of its
    documents.  Host rates shrink towards the rate over all hosts; the fewer
    documents, the more.  Documents without host are judged by themselves.

    ``facts`` is read twice and should be a stored table.
    """
    new = ("base_failed", "host_failed_rate", "kept")
    facts = facts.drop(*new).withColumn("base_failed", _any(DOCUMENT_RULES))
    hosts = facts.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_host"))
    hosts = hosts.agg(F.count("*").alias("_n"), F.count_if(F.col("base_failed") | _any(HOST_RULES)).alias("_failed"))
    hosts = store(hosts, "hosts")
    mean = hosts.agg(F.try_divide(F.sum("_failed"), F.sum("_n"))).first()[0]
    hosts = hosts.withColumn("_mean", F.lit(mean).cast("double"))
    weight = F.lit(hosts.agg(prior_weight("_failed", "_n", "_mean")).first()[0])
    rate = shrunk(F.col("_failed"), F.col("_n"), F.col("_mean"), weight)
    hosts = hosts.withColumn("host_failed_rate", rate)
    bound = lower_bound(F.col("host_failed_rate"), F.col("_n"), weight, deviations)
    # Stored, so that a host with very many documents is split among tasks by the join.
    verdicts = store(hosts.select("_host", "host_failed_rate", (bound > most_failed).alias("_rejected")), "verdicts")
    judged = facts.join(verdicts, F.col(host) == F.col("_host"), "left")
    kept = ~F.col("base_failed") & ~F.coalesce(F.col("_rejected"), F.lit(False))
    return judged.withColumn("kept", kept).drop("_host", "_rejected")
