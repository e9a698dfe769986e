"""Defaults shared by the jobs, and small session helpers.

Every default here can be overridden by an argument of the function that uses it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

# Salary tier bounds in VND: below the first is Entry, below the second Mid-level,
# the rest Senior.
ENTRY_BELOW = 10_000_000.0
SENIOR_FROM = 25_000_000.0

# Crawl defaults: the ad budget per crawl, ads per page and ads per chunk file.
CRAWL_TOTAL = 5000
PAGE_LIMIT = 50
CHUNK_SIZE = 1000

# Zone of the listing site; chunk files carry local wall time in this zone.
LOCAL_ZONE = "Asia/Ho_Chi_Minh"

# Serving-table retention and the throughput counter window.
RETENTION_DAYS = 7
COUNTER_WINDOW = "5 seconds"

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def iso_utc_to_ms(text: str) -> int:
    """Epoch milliseconds of an ISO time such as ``2027-01-01T00:00:00Z``."""
    value = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp() * 1000)


def use_utc(spark: SparkSession) -> None:
    """Make session-dependent time rendering UTC, as all jobs assume."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def qualified_path(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` as Spark's file sources report it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()
