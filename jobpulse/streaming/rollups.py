"""Daily rollups of postings, stored once and merged for any span of days.

A rollup has a row per region, posting date and load: the number of postings and
two sketches, one of the companies and one of the average salaries.  Sketches of
several days or loads merge into that of all their postings, so dashboards never
go back to the postings themselves.

The table is partitioned like the serving table, by ``event_date`` and ``load_id``.
A replayed load replaces its own partitions, and ``purge_expired_postings`` drops
the rollups of expired dates too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobpulse.functions.text import company_key
from jobpulse.functions.time import ms_utc_date
from jobpulse.operators.cleanse import decode_serving_rows
from jobpulse.settings import use_utc
from jobpulse.sources.topics import Topic, read_topic_stream

#: Log2 of a company sketch's size; estimates are within 5 % but for rare cases.
COMPANY_SKETCH = 12

#: Values a salary sketch keeps per level; ranks are within 0.5 % but for rare cases.
SALARY_SKETCH = 800


def create_rollup_table(spark: SparkSession, table: str) -> None:
    """Create the table if absent; its database must exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (region STRING, postings BIGINT, companies BINARY, salaries BINARY, "
        "event_date DATE, load_id STRING) USING parquet PARTITIONED BY (event_date, load_id)"
    )


def daily_rollups(postings: DataFrame) -> DataFrame:
    """A row per region and UTC posting date; postings without a time are left out.

    Company names are compared loosely, each distinct spelling once.
    """
    dated = postings.where("timestamp_iso is not null").withColumn("event_date", ms_utc_date(F.col("timestamp_iso")))
    salaries = dated.groupBy("region", "event_date").agg(
        F.count(F.lit(1)).alias("postings"), F.kll_sketch_agg_double("average_salary", SALARY_SKETCH).alias("salaries")
    )
    names = dated.select("region", "event_date", "company_name").distinct().withColumn("company", company_key(F.col("company_name")))
    companies = names.groupBy(F.col("region").alias("of_region"), F.col("event_date").alias("of_date")).agg(
        F.hll_sketch_agg("company", COMPANY_SKETCH).alias("companies")
    )
    same = F.col("region").eqNullSafe(F.col("of_region")) & (F.col("event_date") == F.col("of_date"))
    return salaries.join(companies, same).select("region", "postings", "companies", "salaries", "event_date")


def rollup_loader(table: str, source: str = "postings"):
    """A ``foreachBatch`` function that adds the rollups of a batch of serving rows.

    Loads are named for ``source`` and the batch, so batches of different sources
    stay apart and a replayed one takes its own place again.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        rollups = daily_rollups(batch).withColumn("load_id", F.lit(f"{source}-{batch_id:010d}"))
        rollups.hint("rebalance", "event_date").write.insertInto(table, overwrite=True)

    return load


def start_rollup_load(spark: SparkSession, cleansed: Topic, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Continuously roll up the cleansed topic from its earliest offset."""
    use_utc(spark)
    rows = decode_serving_rows(read_topic_stream(spark, cleansed, "earliest"))
    writer = rows.writeStream.foreachBatch(rollup_loader(table)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _merged(sketches: Column) -> Column:
    """One salary sketch for an array of them."""
    return F.aggregate(F.slice(sketches, 2, F.size(sketches)), F.get(sketches, F.lit(0)), F.kll_sketch_merge_double)


def trailing_figures(rollups: DataFrame, days: int = 7) -> DataFrame:
    """Per region and day with a posting: postings, companies and median salary of the ``days`` up to it.

    Loads of a day are merged first, then each day joins the spans that hold it.
    The number of postings is exact; companies and median are estimates.
    """
    merged = [F.sum("postings").alias("postings"), F.hll_union_agg("companies").alias("companies"), _merged(F.collect_list("salaries")).alias("salaries")]
    daily = rollups.groupBy("region", "event_date").agg(*merged)
    spans = daily.withColumn("posting_date", F.explode(F.sequence("event_date", F.date_add("event_date", days - 1))))
    posted = F.max(F.col("event_date") == F.col("posting_date")).alias("posted")
    # A sketch without any value, as of NaN alone, has no median.
    median = F.when(F.kll_sketch_get_n_double("salaries") > 0, F.kll_sketch_get_quantile_double("salaries", F.lit(0.5)))
    return spans.groupBy("region", "posting_date").agg(*merged, posted).where("posted").select(
        "region",
        "posting_date",
        "postings",
        F.hll_sketch_estimate("companies").alias("companies_estimate"),
        median.alias("p50_average_salary"),
    )
