"""All ads in one table with a column for every key that any of them has.

Keys are found in the data, so no schema is given.  A column takes the type that
fits all its values: text, whole numbers, true or false, or else ``VARIANT``,
which keeps any JSON value and is read with ``variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.json_fields import accept_repeated_keys

CASE_SENSITIVE = "spark.sql.caseSensitive"
PLACE = ("crawl_id", "page", "pos")
COLUMNS_DDL = (
    "column_name string, ads bigint, strings bigint, numbers bigint, booleans bigint, nested bigint, "
    "min_text string, max_text string"
)


def ad_values(ads: DataFrame) -> DataFrame:
    """``ads`` with ``ad``, a map from each ad's keys to their values; null for elements that aren't objects."""
    accept_repeated_keys(ads.sparkSession)
    parsed = F.try_parse_json(F.when(F.col("ad_json").startswith("{"), F.col("ad_json")))
    return ads.select(*PLACE, F.variant_get(parsed, "$", "map<string, variant>").alias("ad"))


def ad_keys(values: DataFrame) -> list[Row]:
    """Each key of any ad, with the number of ads that have it and of their values by kind.

    The result is as long as the table will be wide.
    """
    kind = F.schema_of_variant("value")
    text, truth, nested = kind == "STRING", kind == "BOOLEAN", kind.startswith("OBJECT") | kind.startswith("ARRAY")
    empty = F.coalesce(kind == "VOID", F.lit(True))
    counts = {"strings": text, "booleans": truth, "nested": nested, "numbers": ~(text | truth | nested | empty), "whole": kind == "BIGINT"}
    pairs = values.select(F.explode("ad").alias("column_name", "value"))
    found = pairs.groupBy("column_name").agg(F.count("*").alias("ads"), *(F.count_if(is_kind).alias(name) for name, is_kind in counts.items()))
    return found.orderBy("column_name").collect()


def _column_type(key: Row) -> str:
    given = key.strings + key.numbers + key.booleans + key.nested
    whole_type = {key.strings: "string", key.whole: "bigint", key.booleans: "boolean"}
    return whole_type.get(given, "variant") if given else "string"


def write_ad_table(ads: DataFrame, path: str) -> DataFrame:
    """Write the ads as a table at ``path`` and describe its columns.

    ``ads`` has ``crawl_id``, ``page``, ``pos`` and ``ad_json``.  The table has
    one row for each of them: its place and its values, null where a key is
    absent.  Of a key that an ad repeats, the last value counts; elements that
    aren't objects have no values.  Keys named like one of the three place
    columns get a trailing underscore in the table.

    The description has one row for each key, under its own name: how many ads
    have it, how many of its values are of each kind, and its smallest and
    largest text.
    """
    ads = ads.select(*PLACE, "ad_json").checkpoint()
    values = ad_values(ads)
    keys = ad_keys(values)
    columns = [F.variant_get(F.col("ad")[F.lit(key.column_name)], "$", _column_type(key)).alias(_free_name(key.column_name)) for key in keys]
    spark = ads.sparkSession
    before = spark.conf.get(CASE_SENSITIVE)
    spark.conf.set(CASE_SENSITIVE, "true")
    try:
        values.select(*PLACE, *columns).write.parquet(path)
    finally:
        spark.conf.set(CASE_SENSITIVE, before)
    table = read_ad_table(spark, path)
    if not keys:
        return spark.createDataFrame([], COLUMNS_DDL)

    def described(key: Row) -> Column:
        text = F.col(f"`{_free_name(key.column_name).replace('`', '``')}`")
        if _column_type(key) == "variant":
            text = F.when(F.schema_of_variant(text) == "STRING", F.variant_get(text, "$", "string"))
        elif _column_type(key) != "string":
            text = F.lit(None).cast("string")
        counts = (F.lit(key[name]).cast("bigint").alias(name) for name in ("ads", "strings", "numbers", "booleans", "nested"))
        return F.struct(F.lit(key.column_name).alias("column_name"), *counts, F.min(text).alias("min_text"), F.max(text).alias("max_text"))

    return table.agg(F.array(*map(described, keys)).alias("columns")).select(F.inline("columns"))


def _free_name(key: str) -> str:
    return key + "_" if key.rstrip("_") in PLACE else key


def read_ad_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as written by :func:`write_ad_table`, in a session where ``Area`` and ``area`` are two columns."""
    session = spark.newSession()
    session.conf.set(CASE_SENSITIVE, "true")
    return session.read.parquet(path)
