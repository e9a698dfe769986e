"""Salary rules of the posting stream.

The bounds are 32-bit floats.  They are added in single precision and the sum is
halved as a double, so 9,999,999 and 10,000,000 average to exactly 10,000,000
and land in Mid-level.  Widening before the addition would change tiers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobpulse.settings import ENTRY_BELOW, SENIOR_FROM

# Salary tier names, from lowest to highest, and the name for a missing average.
ENTRY = "Entry"
MID_LEVEL = "Mid-level"
SENIOR = "Senior"
UNDEFINED = "Undefined"


def fill_salary(col: Column) -> Column:
    """A salary bound as a 32-bit float, with null and NaN replaced by 0."""
    value = col.cast("float")
    return F.when(value.isNull() | F.isnan(value), F.lit(0.0).cast("float")).otherwise(value)


def average_salary(lo: Column, hi: Column) -> Column:
    """Midpoint of two float bounds: single-precision sum, halved as a double."""
    return (lo.cast("float") + hi.cast("float")).cast("double") / F.lit(2.0)


def raw_average_salary(lo: Column, hi: Column) -> Column:
    """Midpoint of unfilled bounds; null when either bound is null."""
    return average_salary(lo, hi)


def salary_tier(
    avg: Column,
    entry_below: float = ENTRY_BELOW,
    senior_from: float = SENIOR_FROM,
) -> Column:
    """Entry, Mid-level or Senior by the bounds; null is Undefined and NaN Senior."""
    return (
        F.when(avg.isNull(), F.lit(UNDEFINED))
        .when(avg < F.lit(entry_below), F.lit(ENTRY))
        .when(avg < F.lit(senior_from), F.lit(MID_LEVEL))
        .otherwise(F.lit(SENIOR))
    )
