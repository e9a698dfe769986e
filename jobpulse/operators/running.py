"""Running sums along groups that may be too long for one task to sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_ranges(rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """``rows`` dealt by ranges of ``group`` and ``order``, with the number of each one's ``range``.

    Store the result before use: another run could draw other ranges.
    """
    return rows.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id())


def running_sums(ranges: DataFrame, group: Sequence[str], order: Sequence[Column | str], **values: Column) -> DataFrame:
    """Add sums of ``values`` over each group up to each row; ``ranges`` comes from :func:`in_ranges`."""
    here = Window.partitionBy("range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*group, "range").agg(F.count("*").alias("_rows"), *(F.sum(value).alias(name) for name, value in values.items()))
    before = totals.select(*group, "range", F.sum("_rows").over(earlier).alias("_rows"), *(F.sum(name).over(earlier).alias(f"_{name}_before") for name in values))
    # Only a group that goes on from one range to the next has a row here: at most one for each range.
    before = F.broadcast(before.where("_rows is not null").drop("_rows"))
    summed = ranges.withColumns({name: F.sum(value).over(here) for name, value in values.items()}).join(before, [*group, "range"], "left")
    return summed.withColumns({name: F.col(name) + F.coalesce(f"_{name}_before", F.lit(0)) for name in values}).drop(*(f"_{name}_before" for name in values))
