"""Landed listing-API pages: which pages a crawl keeps, and the ads on them.

A landed page is ``(crawl_id, page, fetched_at, status, body)``.  Pages are
grouped by crawl and ordered by page number.  The collector's page loop stops at
page ``total // limit + 1``, so a crawl never holds more than that many pages:
every per-crawl window below is bounded by that cap, however big the table is.
All pages of a crawl are brought together by one shuffle on ``crawl_id``; the
copy removal and the running ad count reuse that partitioning.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.json_fields import accept_repeated_keys, is_one_object, parse_strictly, with_json_fields
from jobpulse.functions.time import epoch_ms_to_iso
from jobpulse.schemas import AD_FIELDS
from jobpulse.settings import CHUNK_SIZE, CRAWL_TOTAL, LOCAL_ZONE, PAGE_LIMIT


def page_cap(total: int = CRAWL_TOTAL, limit: int = PAGE_LIMIT) -> int:
    """The last page number the collector may request."""
    return total // limit + 1


def classify_pages(pages: DataFrame, with_body: bool = False) -> DataFrame:
    """One row per distinct landed page with ``failed`` and ``n_ads``, and its body if asked for.

    A page failed when its status is missing or not 2xx, or its body is not a
    JSON object.  ``n_ads`` is the size of its ``ads`` array; null when the key
    is missing or not an array.  Landed copies of a page count once.  Pages are
    judged where they are read, so bodies are shuffled only if asked for.
    """
    parsed = parse_strictly(F.col("body"), "ads: array<string>")
    ok_status = F.col("status").between(200, 299)
    w_copy = Window.partitionBy("crawl_id", "page").orderBy(F.col("fetched_at"))
    judged = pages.withColumn("_parsed", parsed).select(
        "crawl_id",
        "page",
        "fetched_at",
        *(["body"] if with_body else []),
        (~F.coalesce(ok_status & is_one_object(F.col("body"), F.col("_parsed")), F.lit(False))).alias("failed"),
        F.size(F.get("_parsed", F.lit(0))["ads"]).alias("_size"),
    )
    return (
        judged.repartition("crawl_id")
        .withColumn("_copy", F.row_number().over(w_copy))
        .where(F.col("_copy") == 1)
        .withColumn("n_ads", F.when(F.col("_size") >= 0, F.col("_size")))
        .drop("_size", "_copy", "fetched_at")
    )


def _selection(classified: DataFrame, total: int, limit: int) -> DataFrame:
    """Per page of a crawl: selected or not, with the ads on earlier selected pages."""
    usable = classified.where((F.col("page") <= page_cap(total, limit)) & ~F.col("failed"))
    by_crawl = Window.partitionBy("crawl_id")
    earlier = Window.partitionBy("crawl_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    empty = F.coalesce(F.col("n_ads"), F.lit(0)) == 0
    staged = usable.withColumn(
        "first_empty", F.min(F.when(empty, F.col("page"))).over(by_crawl)
    ).where(F.col("first_empty").isNull() | (F.col("page") < F.col("first_empty")))
    return staged.withColumn(
        "ads_before", F.coalesce(F.sum("n_ads").over(earlier), F.lit(0)).cast("int")
    ).where(F.col("ads_before") < total)


def select_listing_pages(pages: DataFrame, total: int = CRAWL_TOTAL, limit: int = PAGE_LIMIT) -> DataFrame:
    """The pages each crawl keeps, with their ad count and the ads before them.

    Failed pages are skipped; the first successful page without ads ends the
    crawl unselected; the crawl ends after the page that brings its ads to
    ``total`` or more; no page after ``total // limit + 1`` is read.
    """
    chosen = _selection(classify_pages(pages), total, limit)
    return chosen.select("crawl_id", "page", F.col("n_ads").cast("int"), "ads_before")


def selected_pages_with_body(pages: DataFrame, total: int = CRAWL_TOTAL, limit: int = PAGE_LIMIT) -> DataFrame:
    """``select_listing_pages`` plus each page's body."""
    chosen = _selection(classify_pages(pages, with_body=True), total, limit)
    return chosen.select("crawl_id", "page", F.col("n_ads").cast("int"), "ads_before", "body")


# Text fields of an ad whose JSON number literals must be kept as written.
TEXT_KEYS = ("ad_id", "list_id", "subject", "company_name", "region", "category")


class _Decimal(str):
    """A decimal number as written."""


def _decimals(body: str | None) -> list[dict[str, str]] | None:
    if body is None:
        return None
    ads = json.loads(body, parse_float=_Decimal, parse_int=len)["ads"]
    return [{k: str(v) for k, v in ad.items() if isinstance(v, _Decimal)} if isinstance(ad, dict) else {} for ad in ads]


def _decimals_of_pages(bodies: pd.Series) -> pd.Series:
    return bodies.map(_decimals)


def decimals_as_written(bodies: Column) -> Column:
    """Per ad of a page, its decimal numbers by key.

    Spark's JSON parser re-prints decimals (``102000000.0`` becomes ``1.02E8``),
    and ids and codes must stay as written.  Callers give null for other pages.
    """
    return F.pandas_udf(_decimals_of_pages, "array<map<string, string>>")(bodies)


def explode_listing_pages(pages: DataFrame, total: int = CRAWL_TOTAL, limit: int = PAGE_LIMIT) -> DataFrame:
    """One row per ad of the kept pages: position in the page and the ad's JSON text.

    Positions count from 0; the JSON text keeps the ad's keys in their order.
    ``ads_before`` is carried so ads can be numbered within a crawl without
    another sort, and ``literals`` (see ``decimals_as_written``) so text fields
    can keep decimals as written.
    """
    accept_repeated_keys(pages.sparkSession)
    chosen = selected_pages_with_body(pages, total, limit)
    ads = F.from_json(F.col("body"), "ads array<string>").getField("ads")
    # Spark gives a string element's content without quotes; pages holding an
    # element that is not an object are also parsed as variants, which render
    # any element as JSON text (objects keep the string form: it keeps key order).
    # A string element may itself begin with a brace.
    braced = F.col("body").rlike(r'[\[,]\s*"(\{|\\u007[bB])')
    odd = braced | F.exists(F.col("_ads"), lambda x: x.isNull() | ~x.startswith("{"))
    has_decimal = F.col("body").rlike(r'"\s*:\s*-?[0-9]+[.eE]')
    # Page-level values are computed in their own projection below the explode,
    # so they run once per page and the page body is not copied into every ad.
    per_page = chosen.select(
        "crawl_id",
        "page",
        "ads_before",
        F.col("body"),
        ads.alias("_ads"),
    ).select(
        "crawl_id",
        "page",
        "ads_before",
        decimals_as_written(F.when(has_decimal, F.col("body"))).alias("_literals"),
        "_ads",
        F.when(odd, F.from_json(F.col("body"), "ads array<variant>").getField("ads")).alias("_variants"),
    )
    exploded = per_page.select(
        "crawl_id", "page", "ads_before", "_literals", "_variants", F.posexplode("_ads").alias("pos", "_text")
    )
    element = F.element_at(F.col("_variants"), F.col("pos") + 1)
    as_json = F.when(
        F.col("_variants").isNotNull() & ~F.schema_of_variant(element).startswith("OBJECT"), F.to_json(element)
    ).otherwise(F.col("_text"))
    literals = F.get("_literals", F.col("pos")).alias("literals")
    return exploded.select("crawl_id", "page", "ads_before", literals, "pos", as_json.alias("ad_json"))


def with_page_literals(typed: DataFrame, keys: Sequence[str] = TEXT_KEYS) -> DataFrame:
    """Replace re-printed decimals in the text fields ``keys`` by the number as written."""
    return typed.withColumns({k: F.coalesce(F.col("literals")[k], F.col(k)) for k in keys})


def tabulate_ads(ads: DataFrame, fields: Sequence[tuple[str, str]] = AD_FIELDS) -> DataFrame:
    """Ads typed on ``fields``, pairs of key and type; absent keys are null, other keys are ignored.

    Types are ``string``, ``float``, ``double`` and ``bigint``.
    """
    typed = with_json_fields(ads, F.col("ad_json"), fields)
    if "literals" in ads.columns:
        typed = with_page_literals(typed, [name for name, kind in fields if kind == "string"])
    return typed.select("crawl_id", "page", "pos", *[name for name, _ in fields])


def benefits_by_category(ads: DataFrame) -> DataFrame:
    """Per category and benefit: the ads naming it, all ads of the category, and the share.

    Only text elements of an ad's ``benefits`` array count, each once per ad.
    """
    typed = with_page_literals(with_json_fields(ads, F.col("ad_json"), [("category", "string")]), ["category"])
    elements = F.when(F.col("ad_json").startswith("{"), F.from_json("ad_json", "benefits array<variant>")["benefits"])
    texts = F.filter(elements, lambda x: F.schema_of_variant(x) == "STRING")
    named = F.array_distinct(F.transform(texts, lambda x: F.variant_get(x, "$", "string")))
    # A null beside an ad's benefits stands for the ad itself, so one count gives both figures.
    each = F.explode(F.array_append(F.coalesce(named, F.array().cast("array<string>")), F.lit(None))).alias("benefit")
    counts = typed.select("category", each).groupBy("category", "benefit").agg(F.count("*").alias("ads"))
    totals = counts.where("benefit is null").select(F.col("category").alias("of"), F.col("ads").alias("category_ads"))
    joined = counts.where("benefit is not null").join(totals, F.col("category").eqNullSafe(F.col("of")))
    return joined.select("category", "benefit", "ads", "category_ads", (F.col("ads") / F.col("category_ads")).alias("share"))


def assign_chunks(ads: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Number ads within their crawl by (page, pos) and cut them into chunks of ``size``.

    The sequence number is the ads on earlier kept pages plus the position, so
    no global sort or window over the crawl's ads is needed.
    """
    seq = (F.col("ads_before") + F.col("pos") + 1).cast("bigint")
    chunk_no = F.ceil(seq / F.lit(size))
    return ads.withColumns(
        {
            "seq": seq,
            "chunk": F.format_string("%03d", chunk_no),
            "chunk_row": (seq - (chunk_no - 1) * size).cast("int"),
        }
    )


def ads_with_iso_time(ads: DataFrame, now_ms: int, zone: str = LOCAL_ZONE) -> DataFrame:
    """Typed ads with ``timestamp_iso``: local wall time of ``list_time`` in ``zone``."""
    return tabulate_ads(ads).withColumn("timestamp_iso", epoch_ms_to_iso(F.col("list_time"), now_ms, zone))


def crawl_report(pages: DataFrame, total: int = CRAWL_TOTAL, limit: int = PAGE_LIMIT) -> DataFrame:
    """Per crawl: pages landed, failed and kept, ads kept, the last kept page and why it stopped.

    ``stop_reason`` is ``empty`` when a page without ads ended the crawl,
    ``budget`` when the ad total was reached, ``page_cap`` when the page limit
    was reached, else ``exhausted``.
    """
    cap = page_cap(total, limit)
    classified = classify_pages(pages)
    landed = classified.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages_landed"),
        F.count(F.when(F.col("failed"), 1)).alias("pages_failed"),
        F.max(F.when(~F.col("failed") & (F.col("page") <= cap) & (F.coalesce("n_ads", F.lit(0)) == 0),
                     F.lit(True))).alias("_has_empty"),
        F.max("page").alias("_max_page"),
    )
    chosen = _selection(classified, total, limit).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages_selected"),
        F.sum("n_ads").alias("ads_selected"),
        F.max("page").alias("last_page"),
        F.min("first_empty").alias("_empty_at"),
    )
    joined = landed.join(chosen, "crawl_id", "left")
    ads = F.coalesce(F.col("ads_selected"), F.lit(0))
    reason = (
        F.when(ads >= total, "budget")
        .when(F.coalesce(F.col("_has_empty"), F.lit(False)), "empty")
        .when(F.col("_max_page") >= cap, "page_cap")
        .otherwise("exhausted")
    )
    return joined.select(
        "crawl_id",
        "pages_landed",
        "pages_failed",
        F.coalesce(F.col("pages_selected"), F.lit(0)).alias("pages_selected"),
        ads.cast("bigint").alias("ads_selected"),
        F.col("last_page").cast("int"),
        reason.alias("stop_reason"),
    )


# Reference SQL (DuckDB dialect, over a view named ``listing_pages``) for the
# default crawl parameters: a budget of 5000 ads, 50 ads per page (page cap 101).

SELECT_LISTING_PAGES_SQL = """
WITH d AS (SELECT DISTINCT crawl_id, page, status, body FROM listing_pages WHERE page <= 5000 // 50 + 1),
c AS (
  SELECT crawl_id, page,
         CASE WHEN status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body)
              THEN json_type(body) = 'OBJECT' ELSE false END AS ok
  FROM d),
n AS (
  SELECT c.crawl_id, c.page,
         CASE WHEN json_type(d.body, '$.ads') = 'ARRAY' THEN json_array_length(d.body, '$.ads') END AS n_ads
  FROM c JOIN d USING (crawl_id, page) WHERE c.ok),
e AS (SELECT *, min(CASE WHEN coalesce(n_ads, 0) = 0 THEN page END) OVER (PARTITION BY crawl_id) AS first_empty FROM n),
k AS (
  SELECT crawl_id, page, n_ads,
         coalesce(sum(n_ads) OVER (PARTITION BY crawl_id ORDER BY page
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ads_before
  FROM e WHERE first_empty IS NULL OR page < first_empty)
SELECT crawl_id, page, CAST(n_ads AS INTEGER) AS n_ads, CAST(ads_before AS INTEGER) AS ads_before
FROM k WHERE ads_before < 5000
"""

ASSIGN_CHUNKS_SQL = f"""
WITH s AS ({SELECT_LISTING_PAGES_SQL}),
a AS (SELECT crawl_id, page, CAST(unnest(range(n_ads)) AS INTEGER) AS pos, ads_before FROM s),
q AS (SELECT crawl_id, page, pos, CAST(ads_before + pos + 1 AS BIGINT) AS seq FROM a)
SELECT crawl_id, page, pos, seq, lpad(CAST((seq + 999) // 1000 AS VARCHAR), 3, '0') AS chunk,
       CAST(seq - ((seq + 999) // 1000 - 1) * 1000 AS INTEGER) AS chunk_row
FROM q
"""
