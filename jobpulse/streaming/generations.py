"""Generations of the serving table behind one name, so a rebuild leaves no gap.

Readers use a view.  A new generation is loaded into a table of its own beside the
one that the view shows, compared with the messages that it comes from, and only then
shown.  The view is replaced in one step of the catalog, so each reader finds the
old rows or the new ones, never none and never both.  The generation shown before
stays and can be shown again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators.cleanse import decode_serving_rows
from jobpulse.schemas import SERVING_COLUMNS
from jobpulse.sources.topics import Topic, read_topic
from jobpulse.streaming.serving_load import create_serving_table, serving_rows, start_serving_load

SHOWN_PROPERTY = "jobpulse.shown_table"
PREVIOUS_PROPERTY = "jobpulse.previous_table"


def build_generation(
    spark: SparkSession,
    cleansed: Topic,
    table: str,
    checkpoint_root: str,
    database_location: str | None = None,
    load_date: dt.date | None = None,
) -> None:
    """Load the whole cleansed topic into the new table ``table``, which no view shows yet."""
    create_serving_table(spark, table, database_location)
    query = start_serving_load(spark, cleansed, table, checkpoint_root, available_now=True, load_date=load_date)
    query.awaitTermination()


def rows_digest(rows: DataFrame) -> Row:
    """The number of serving rows and a sum over their hashes; equal for equal rows in any order."""
    # Nulls get a hash of their own, since a hash of many columns passes over them.
    cells = [F.struct(F.col(c).isNull(), F.col(c)) for c in SERVING_COLUMNS]
    total = F.sum(F.xxhash64(*cells).cast("decimal(20,0)"))
    return rows.agg(F.count("*").alias("rows"), total.alias("hashes")).first()


def switch_generation(spark: SparkSession, view: str, table: str, messages: DataFrame) -> None:
    """Let ``view`` show ``table``, if this holds exactly the rows of the cleansed ``messages``.

    Otherwise the view stays as it is and a ``ValueError`` says what differs.
    """
    stored, expected = rows_digest(serving_rows(spark, table)), rows_digest(decode_serving_rows(messages))
    if stored != expected:
        raise ValueError(f"{table} holds {stored.rows} rows that differ from the {expected.rows} rows of its messages")
    _show(spark, view, table, _properties(spark, view).get(SHOWN_PROPERTY))


def switch_back(spark: SparkSession, view: str) -> None:
    """Let ``view`` show the generation before again; a second call undoes the first."""
    properties = _properties(spark, view)
    if PREVIOUS_PROPERTY not in properties:
        raise ValueError(f"{view} has shown no other generation")
    _show(spark, view, properties[PREVIOUS_PROPERTY], properties[SHOWN_PROPERTY])


def rebuild_behind_view(
    spark: SparkSession,
    cleansed: Topic,
    view: str,
    table: str,
    checkpoint_root: str,
    database_location: str | None = None,
) -> None:
    """Build ``table`` from the whole topic and let ``view`` show it."""
    build_generation(spark, cleansed, table, checkpoint_root, database_location)
    switch_generation(spark, view, table, read_topic(spark, cleansed))


def postings_by_tier(rows: DataFrame) -> DataFrame:
    """Postings and their average salary per salary tier."""
    return rows.groupBy("salary_tier").agg(F.count("*").alias("postings"), F.avg("average_salary").alias("avg_average_salary"))


def _properties(spark: SparkSession, view: str) -> dict[str, str]:
    if not spark.catalog.tableExists(view):
        return {}
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}


def _show(spark: SparkSession, view: str, table: str, previous: str | None) -> None:
    names = {SHOWN_PROPERTY: table} | ({PREVIOUS_PROPERTY: previous} if previous else {})
    properties = ", ".join(f"'{key}' = '{value}'" for key, value in names.items())
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ({properties}) AS SELECT {', '.join(SERVING_COLUMNS)} FROM {table}")
