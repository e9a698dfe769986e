"""Lookups across stages: names for the codes in serving rows, and the way of single listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.json_fields import is_json_string
from jobpulse.operators.cleanse import with_decoded

#: Codes of the posting, with the fields of raw messages that name them.
NAMED_CODES = {"region": "region_name", "category": "category_name"}

_TRACED_FIELDS = (("list_id", "string"), ("ad_id", "string"), ("min_salary", "float"), ("max_salary", "float"), ("timestamp_iso", "bigint"))
_POSITION = {"topic_partition": "int", "msg_offset": "bigint", "msg_timestamp": "timestamp"}


def code_names(raw_messages: DataFrame) -> dict[str, DataFrame]:
    """For each of ``NAMED_CODES``, a table of codes and the name that most messages give them.

    Ties go to the smallest name.  Names that are empty or no JSON strings don't count.
    """
    fields = [(name, "string") for pair in NAMED_CODES.items() for name in pair]
    raw = F.col("msg_value").cast("string")
    decoded = with_decoded(raw_messages.select("msg_value"), fields)
    decoded = decoded.withColumns({name: F.when((F.col(name) != "") & is_json_string(raw, F.col(name), name), F.col(name)) for name in NAMED_CODES.values()})
    counts = decoded.groupBy(*(name for name, _ in fields)).agg(F.count(F.lit(1)).alias("n"))
    # Taken apart behind the counts, so that both tables share one pass over the messages.
    pairs = F.array(*(F.struct(F.lit(code).alias("field"), F.col(code).alias("code"), F.col(name).alias("name")) for code, name in NAMED_CODES.items()))
    named = counts.select("n", F.inline(pairs)).where("code is not null and name is not null").groupBy("field", "code", "name").agg(F.sum("n").alias("n"))
    best = named.groupBy("field", "code").agg(F.min(F.struct((-F.col("n")).alias("n"), "name")).alias("best"))
    return {code: best.where(F.col("field") == code).select(F.col("code").alias(code), F.col("best.name").alias(name)) for code, name in NAMED_CODES.items()}


def label_postings(served: DataFrame, raw_messages: DataFrame) -> DataFrame:
    """Serving rows with the names of their region and category; null where no message names the code."""
    for code, names in code_names(raw_messages).items():
        served = served.join(names, code, "left")
    return served.select(
        "ad_id", "list_id", "region", "region_name", "category", "category_name", "salary_tier", "average_salary", "timestamp_iso"
    )


def _is_one_of(list_id: Column, wanted: Sequence[str]) -> Column:
    """Whether the id is wanted, apart from an ending ``.0``; as a plain list, so that file scans can use it."""
    return list_id.isin(*(f"{w}.0" for w in wanted), *(w for w in wanted if not w.endswith(".0")))


def trace_listings(raw: DataFrame, cleansed: DataFrame, served: DataFrame, list_ids: Sequence[str]) -> DataFrame:
    """Every raw message, cleansed message and serving row of the listings, as stored.

    Ids that were sent as decimals, such as ``5.0``, are found and returned without
    the ``.0``.  Serving rows have no position in a topic.
    """
    names = [name for name, _ in _TRACED_FIELDS]
    stages = {
        "raw": with_decoded(raw.select(*_POSITION, "msg_value"), _TRACED_FIELDS),
        "cleansed": with_decoded(cleansed.select(*_POSITION, "msg_value"), _TRACED_FIELDS),
        "served": served.select(*names, *(F.lit(None).cast(kind).alias(name) for name, kind in _POSITION.items())),
    }
    found = None
    for stage, rows in stages.items():
        rows = rows.where(_is_one_of(F.col("list_id"), list_ids)).select(
            F.regexp_replace("list_id", r"\.0\z", "").alias("list_id"), F.lit(stage).alias("stage"), *_POSITION, *names[1:]
        )
        found = rows if found is None else found.unionByName(rows)
    return found
