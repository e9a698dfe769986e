"""Message decoding and the cleansing rules of the posting stream.

All functions are ``DataFrame -> DataFrame`` and work the same on batch and
streaming frames; none of them shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.json_fields import utf8_text, with_json_fields
from jobpulse.functions.salary import average_salary, fill_salary, raw_average_salary, salary_tier
from jobpulse.schemas import CLEANSED_COLUMNS, PARSED_FIELDS, SERVING_FIELDS

PARSED_COLUMNS = tuple(name for name, _ in PARSED_FIELDS)


def valid_object(value: Column) -> Column:
    """Message bytes that are valid UTF-8 and look like a JSON object.

    from_json reads a top-level array as a struct, so the shape is tested too.
    """
    text = value.cast("string")
    return F.is_valid_utf8(text) & text.rlike(r"^\s*\{")


def with_decoded(messages: DataFrame, fields) -> DataFrame:
    """``messages`` plus the decoded ``fields`` of each message value."""
    return with_json_fields(messages, F.col("msg_value").cast("string"), fields, valid_object(F.col("msg_value")))


def parse_postings(messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """One parsed posting per message: the nine fields, malformed messages as nulls."""
    kept = [c for c in keep if c in messages.columns]
    return with_decoded(messages.select(*kept, "msg_value"), PARSED_FIELDS).select(*kept, *PARSED_COLUMNS)


def fill_salaries(df: DataFrame, columns: tuple[str, ...] = ("min_salary", "max_salary")) -> DataFrame:
    """Salary bounds as 32-bit floats with null and NaN replaced by 0."""
    return df.withColumns({c: fill_salary(F.col(c)) for c in columns})


def status_flags(df: DataFrame) -> DataFrame:
    """The constant processing flags every cleansed posting carries: success 1, failure 0."""
    return df.withColumns({"success": F.lit(1).cast("int"), "failure": F.lit(0).cast("int")})


def cleanse(parsed: DataFrame) -> DataFrame:
    """Fill salaries, average them, tier them and add the success/failure flags.

    Nulls and NaN in the bounds become 0 before averaging, so a posting with one
    bound gets half of it as its average and a posting with none is Entry.
    """
    filled = fill_salaries(parsed)
    avg = average_salary(F.col("min_salary"), F.col("max_salary"))
    return status_flags(filled.withColumns({"average_salary": avg, "salary_tier": salary_tier(avg)}))


def cleanse_postings(messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """Raw messages to cleansed postings, one row per message."""
    kept = [c for c in keep if c in messages.columns]
    return cleanse(parse_postings(messages, keep)).select(*kept, *CLEANSED_COLUMNS)


def raw_salary_tier(messages: DataFrame) -> DataFrame:
    """Tier of the unfilled average: null bounds give Undefined, NaN gives Senior."""
    parsed = parse_postings(messages)
    avg = raw_average_salary(F.col("min_salary"), F.col("max_salary"))
    return parsed.select("topic_partition", "msg_offset", avg.alias("raw_average"), salary_tier(avg).alias("tier"))


def cleansed_message_value() -> Column:
    """The JSON value of a cleansed posting; null fields are omitted."""
    return F.to_json(F.struct(*CLEANSED_COLUMNS)).cast("binary")


def raw_message_value(columns) -> Column:
    """The JSON value of a file row: every column, nulls written explicitly."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def encode_cleansed_messages(cleansed: DataFrame) -> DataFrame:
    """Cleansed postings as unkeyed JSON messages; null fields are omitted."""
    return cleansed.select(
        F.lit(None).cast("binary").alias("msg_key"),
        cleansed_message_value().alias("msg_value"),
    )


def encode_raw_messages(rows: DataFrame, key: str = "list_id", columns: tuple[str, ...] | None = None) -> DataFrame:
    """File rows as raw messages: ``key`` column's text as key, all columns as JSON.

    Nulls are written explicitly so every message carries the file's columns.
    """
    columns = columns or tuple(rows.columns)
    return rows.select(
        F.col(key).cast("string").cast("binary").alias("msg_key"),
        raw_message_value(columns).alias("msg_value"),
    )


def decode_serving_rows(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleansed messages to the eleven serving columns; other fields are dropped."""
    kept = [c for c in keep if c in messages.columns]
    names = [name for name, _ in SERVING_FIELDS]
    return with_decoded(messages.select(*kept, "msg_value"), SERVING_FIELDS).select(*kept, *names)


def replay_messages(messages: DataFrame) -> DataFrame:
    """Every message with its key and value as text (invalid UTF-8 replaced)."""
    return messages.select(
        "topic_partition",
        "msg_offset",
        utf8_text(F.col("msg_key")).alias("key"),
        utf8_text(F.col("msg_value")).alias("value"),
    )


def no_field_found(columns: tuple[str, ...]) -> Column:
    """Whether all ``columns`` are null."""
    return reduce(lambda found, name: found & F.col(name).isNull(), columns, F.lit(True))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that decode to no posting at all: every parsed field is null."""
    decoded = with_decoded(messages, PARSED_FIELDS)
    return decoded.where(no_field_found(PARSED_COLUMNS)).select(
        "topic_partition",
        "msg_offset",
        "msg_timestamp",
        utf8_text(F.col("msg_key")).alias("key"),
        utf8_text(F.col("msg_value")).alias("value"),
    )
