"""Text cleaning helpers for landed file rows and company names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Cells a pandas CSV read treats as missing: the empty cell and these tokens,
# matched exactly (case-sensitive, no trimming).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain decimal number as salary text: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def normalize_missing_text(col: Column) -> Column:
    """Null when the cell is null or one of the missing-value tokens."""
    return F.when(~col.isin(*MISSING_TOKENS), col)


def decimal_text_to_double(col: Column) -> Column:
    """The number in a plain decimal text (``-5``, ``5000000.0``), else null."""
    return F.when(col.rlike(PLAIN_DECIMAL), col.try_cast("double"))


def _loose_name(value):
    if not isinstance(value, str):
        return None
    key = unicodedata.normalize("NFC", value).strip().lower()
    return key or None


@F.pandas_udf(StringType())
def _loose_names(values: pd.Series) -> pd.Series:
    return values.map(_loose_name)


_loose_names_in_place = _loose_names.asNondeterministic()


def company_key(col: Column) -> Column:
    """Company name compared loosely: Unicode NFC, outer white space removed, lower case.

    Null or empty results are null.  Spark has no Unicode normalization function,
    so this runs in an Arrow-batched pandas UDF; callers apply it to the distinct
    raw names after a first aggregation, so it never sees the full table.
    """
    # Marked non-deterministic only so the optimizer keeps it where it is placed:
    # a filter on its result must not be pushed below the aggregation into the scan.
    return _loose_names_in_place(col)
