"""Jobs over landed listing pages (table ``listing_pages`` in a tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.settings import CHUNK_SIZE, CRAWL_TOTAL, LOCAL_ZONE, PAGE_LIMIT, iso_utc_to_ms, use_utc
from jobpulse.sources import listing
from jobpulse.sources.tables import read_table

PAGES_TABLE = "listing_pages"

# Crawl time standing for "now" when an ad carries no posting time.
CRAWL_NOW = "2027-01-01T00:00:00Z"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, PAGES_TABLE)


def select_listing_pages(
    spark: SparkSession, tables_dir: str, total: int = CRAWL_TOTAL, limit: int = PAGE_LIMIT
) -> DataFrame:
    """The pages each crawl keeps, with their ad count and the ads on earlier kept pages."""
    return listing.select_listing_pages(_pages(spark, tables_dir), total, limit)


def explode_listing_pages(
    spark: SparkSession, tables_dir: str, total: int = CRAWL_TOTAL, limit: int = PAGE_LIMIT
) -> DataFrame:
    """One row per ad of the kept pages, with the ad's JSON text in arrival order."""
    ads = listing.explode_listing_pages(_pages(spark, tables_dir), total, limit)
    return ads.select("crawl_id", "page", "pos", "ad_json")


def tabulate_ads(spark: SparkSession, tables_dir: str, total: int = CRAWL_TOTAL, limit: int = PAGE_LIMIT) -> DataFrame:
    """Ads with differing keys as one typed table on the ad schema."""
    return listing.tabulate_ads(listing.explode_listing_pages(_pages(spark, tables_dir), total, limit))


def epoch_ms_to_iso(
    spark: SparkSession, tables_dir: str, now: str = CRAWL_NOW, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Each ad's list_time as local ISO wall time (``now`` when missing or zero)."""
    ads = listing.ads_with_iso_time(listing.explode_listing_pages(_pages(spark, tables_dir)), iso_utc_to_ms(now), zone)
    return ads.select("crawl_id", "page", "pos", "list_time", "timestamp_iso")


def assign_chunks(spark: SparkSession, tables_dir: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Ads numbered per crawl in arrival order and cut into chunks of ``size``."""
    ads = listing.assign_chunks(listing.explode_listing_pages(_pages(spark, tables_dir)), size)
    return ads.select("crawl_id", "page", "pos", "seq", "chunk", "chunk_row")


def crawl_report(spark: SparkSession, tables_dir: str, total: int = CRAWL_TOTAL, limit: int = PAGE_LIMIT) -> DataFrame:
    """Per crawl: pages landed, failed and kept, ads kept, last page and why it stopped."""
    return listing.crawl_report(_pages(spark, tables_dir), total, limit)


def benefits_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What employers offer: per job category, the share of ads that name each benefit."""
    return listing.benefits_by_category(listing.explode_listing_pages(_pages(spark, tables_dir)))
