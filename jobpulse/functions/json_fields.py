"""Field extraction from JSON text, kept on the JVM.

Spark's ``from_json`` parses with Jackson and prunes to the requested fields.  For
a string field holding a JSON number it re-prints the number, so ``102000000.0``
comes back as ``1.02E8``.  Posting ids and codes must keep the literal text as
written, so for text fields whose parsed value looks like a re-printed decimal
we take the literal from the message with an anchored regular expression.  The
extra regex runs only on those rows; integers and strings never reach it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A JSON number in the literal form allowed by RFC 8259.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def utf8_text(col: Column) -> Column:
    """Binary to text as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


# A string, or a bracketed value that holds no further brackets and follows a key, comma or bracket.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_INNERMOST = rf"({_STRING})|([:,\[]\s*)[{{\[](?:{_STRING}|[^\"{{}}\[\]])*+[}}\]]"

# Nested values are looked into no deeper than this for a number's spelling.
_MOST_LEVELS = 30


def _exact_text(raw: Column, parsed: Column, key: str) -> Column:
    """Parsed string field, with a re-printed number replaced by its literal.

    Nested objects may hold the key too.  If they spell an equal number in
    another way, they are taken out first.
    """
    pattern = F.lit('"' + key + r'"\s*:\s*(' + _NUMBER + r")\s*[,}\]]")

    def equal(text: Column) -> Column:
        literals = F.regexp_extract_all(text, pattern, F.lit(1))
        return F.array_distinct(F.filter(literals, lambda x: x.try_cast("double") == parsed.try_cast("double")))

    flat = F.aggregate(F.sequence(F.lit(1), F.lit(_MOST_LEVELS)), raw, lambda text, _: F.regexp_replace(text, _INNERMOST, "$1$2"))
    found = F.when(F.size(equal(raw)) > 1, F.element_at(equal(flat), -1)).otherwise(F.get(equal(raw), F.lit(0)))
    reprinted = parsed.rlike(r"^-?[0-9]+[.eE]|^0\z")
    return F.when(reprinted, F.coalesce(found, parsed)).otherwise(parsed)


def parse_strictly(raw: Column, ddl: str) -> Column:
    """The JSON text and an end mark within an array, as an array of structs.

    ``from_json`` gives a struct for text that is cut off or goes on behind the
    object.  Within an array, either makes the whole array invalid or keeps the
    end mark from being its second element.
    """
    marked = F.concat(F.lit("["), raw, F.lit(',{"_end":true}]'))
    return F.from_json(marked, f"array<struct<{ddl}, _end: boolean>>", {"allowSingleQuotes": "false"})


def is_one_object(raw: Column, parsed: Column) -> Column:
    """Whether the text is one valid JSON object and nothing else, given what ``parse_strictly`` made of it."""
    ended = (F.size(parsed) == 2) & F.get(parsed, F.lit(1))["_end"]
    return F.coalesce(raw.rlike(r"^\s*\{") & ended, F.lit(False))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session read variants of objects that repeat a key; the last value counts, as in ``from_json``."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_string(raw: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(raw), f"$.{key}", "variant")) == "STRING"


def _is_text_or_number(raw: Column, parsed: Column, key: str) -> Column:
    """False where the value is a boolean, an array or an object, which are parsed to their JSON text."""
    return F.when(parsed.rlike(r"^(true\z|false\z|\[|\{)"), _is_string(raw, key)).otherwise(True)


def is_json_string(raw: Column, text: Column, key: str) -> Column:
    """Whether a text field of ``with_json_fields`` was sent as a string, not as a number."""
    return F.when(text.rlike(r"^-?[0-9]"), _is_string(raw, key)).otherwise(text.isNotNull())


def with_json_fields(
    df: DataFrame,
    raw: Column,
    fields: Sequence[tuple[str, str]],
    valid: Column | None = None,
) -> DataFrame:
    """``df`` plus one column per field of the top-level JSON object in ``raw``.

    ``fields`` is a list of ``(name, type)`` with type ``string``, ``float``,
    ``double`` or ``bigint``.  Text fields take a JSON string's content or a
    number's literal text; numeric fields take JSON numbers only (any other value
    is null); ``bigint`` takes integers only.  Keys are case-sensitive and other
    keys are ignored.  Where ``valid`` is false every field is null.

    The text is parsed once into a struct column of its own projection.  The
    optimizer does not inline an expensive expression that is used many times,
    so every field reads that one parsed struct instead of parsing again inside
    each conditional branch.
    """
    accept_repeated_keys(df.sparkSession)
    ddl = ", ".join(f"`{name}`: {dtype}" for name, dtype in fields)
    staged = df.withColumns(
        {
            "_json_raw": raw,
            "_json_parsed": parse_strictly(raw, ddl),
            "_json_ok": valid if valid is not None else F.lit(True),
        }
    )
    text, parsed = F.col("_json_raw"), F.get("_json_parsed", F.lit(0))
    ok = F.col("_json_ok") & is_one_object(text, F.col("_json_parsed"))
    columns = {}
    for name, dtype in fields:
        value = parsed.getField(name)
        if dtype == "string":
            value = F.when(_is_text_or_number(text, value, name), _exact_text(text, value, name))
        elif dtype in ("float", "double"):
            quoted = text.rlike('"' + name + r'"\s*:\s*"')
            special = F.isnan(value) | (F.abs(value) == float("inf"))
            value = F.when(special & quoted, F.lit(None).cast(dtype)).otherwise(value)
        columns[name] = F.when(ok, value)
    return staged.withColumns(columns).drop("_json_raw", "_json_parsed", "_json_ok")
