"""Collect job: landed listing pages -> numbered CSV and JSON chunk files per crawl.

Ads are taken from the pages each crawl keeps, numbered in (page, position)
order and cut into chunks of at most ``size`` ads.  Each chunk becomes
``<out_root>/<crawl_id>/jobs_NNN.csv`` (UTF-8 with BOM and a header made of the
union of the chunk's keys in first-seen order, nested values as JSON text) and
``jobs_NNN.json`` (one array, non-ASCII unescaped, explicit nulls).

Chunks are grouped by ``(crawl_id, chunk)``; a group never holds more than
``size`` ads, so every task's memory is bounded by the chunk size.  Files are
written from the tasks through Arrow's file-system layer, which reaches local,
HDFS and object-store paths alike; each file is staged under an attempt name
and moved into place, so a retried task rewrites the same bytes atomically.
"""

from __future__ import annotations

import csv
import io
import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.json_fields import with_json_fields
from jobpulse.functions.time import epoch_ms_to_iso
from jobpulse.settings import CHUNK_SIZE, CRAWL_TOTAL, LOCAL_ZONE, PAGE_LIMIT
from jobpulse.sources import listing

WRITTEN_DDL = "crawl_id string, chunk string, ads int, csv_path string, json_path string"
WRITTEN_DDL_COLUMNS = ["crawl_id", "chunk", "ads", "csv_path", "json_path"]


def chunked_ads(
    pages: DataFrame,
    now_ms: int,
    total: int = CRAWL_TOTAL,
    limit: int = PAGE_LIMIT,
    size: int = CHUNK_SIZE,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Kept ads with chunk, row in chunk, ids as text and the local ISO posting time."""
    ads = listing.assign_chunks(listing.explode_listing_pages(pages, total, limit), size)
    fields = [(k, "string") for k in listing.TEXT_KEYS] + [("list_time", "bigint")]
    base = ads.select("crawl_id", "page", "pos", "literals", "chunk", "chunk_row", "ad_json")
    typed = listing.with_page_literals(with_json_fields(base, F.col("ad_json"), fields))
    return typed.select(
        "crawl_id",
        "chunk",
        "chunk_row",
        "ad_json",
        *listing.TEXT_KEYS,
        epoch_ms_to_iso(F.col("list_time"), now_ms, zone).alias("timestamp_iso"),
    )


def _cell(value) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False)


def render_chunk(ads: list[dict], exact: list[dict] | None = None, bom: bool = True) -> tuple[str, str]:
    """CSV and JSON text of one chunk of ads (each already holding timestamp_iso).

    ``exact`` optionally gives, per ad, the literal text of number-valued fields
    as written in the page; CSV cells use it instead of Python's re-printing.
    ``bom`` starts the CSV with a UTF-8 byte order mark, as spreadsheet tools expect.
    """
    columns: dict[str, None] = {}
    for ad in ads:
        for key in ad:
            columns.setdefault(key, None)
    names = list(columns)
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    writer.writerow(names)
    for i, ad in enumerate(ads):
        literal = exact[i] if exact else {}
        row = []
        for name in names:
            value = ad.get(name)
            text = literal.get(name)
            is_number = isinstance(value, (int, float)) and not isinstance(value, bool)
            row.append(text if is_number and text is not None else _cell(value))
        writer.writerow(row)
    records = [{name: ad.get(name) for name in names} for ad in ads]
    return ("﻿" if bom else "") + out.getvalue(), json.dumps(records, ensure_ascii=False)


def _chunk_writer(out_root: str, formats: tuple[str, ...], bom: bool):
    def write(group: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs as pafs

        group = group.sort_values("chunk_row")
        ads, exact = [], []
        for record in group.to_dict("records"):
            ad = json.loads(record["ad_json"])
            if not isinstance(ad, dict):
                ad = {}
            ad["timestamp_iso"] = record["timestamp_iso"]
            ads.append(ad)
            exact.append({k: record[k] for k in listing.TEXT_KEYS if isinstance(record[k], str)})
        crawl, chunk = group["crawl_id"].iloc[0], group["chunk"].iloc[0]
        csv_text, json_text = render_chunk(ads, exact, bom)
        filesystem, base = pafs.FileSystem.from_uri(out_root)
        folder = f"{base.rstrip('/')}/{crawl}"
        filesystem.create_dir(folder, recursive=True)
        paths = {"csv": None, "json": None}
        for suffix, text in (("csv", csv_text), ("json", json_text)):
            if suffix not in formats:
                continue
            path = f"{folder}/jobs_{chunk}.{suffix}"
            # Write under a name of this attempt, then move it into place, so a
            # retried or speculative task never leaves a half-written chunk.
            staging = f"{folder}/.jobs_{chunk}.{suffix}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(staging) as stream:
                stream.write(text.encode("utf-8"))
            filesystem.move(staging, path)
            paths[suffix] = path
        return pd.DataFrame([[crawl, chunk, len(ads), paths["csv"], paths["json"]]], columns=WRITTEN_DDL_COLUMNS)

    return write


def write_chunk_files(
    ads: DataFrame, out_root: str, formats: tuple[str, ...] = ("csv", "json"), bom: bool = True
) -> DataFrame:
    """Write every (crawl, chunk) group as its files; one row per chunk written.

    ``formats`` picks the copies: ``csv`` (header of the chunk's keys, nested
    values as JSON text, optional BOM) and ``json`` (one array, explicit nulls).
    """
    columns = ["crawl_id", "chunk", "chunk_row", "ad_json", "timestamp_iso", *listing.TEXT_KEYS]
    grouped = ads.select(*columns).groupBy("crawl_id", "chunk")
    return grouped.applyInPandas(_chunk_writer(out_root, tuple(formats), bom), WRITTEN_DDL)


def crawl_pages_to_chunk_files(
    pages: DataFrame,
    out_root: str,
    now_ms: int,
    total: int = CRAWL_TOTAL,
    limit: int = PAGE_LIMIT,
    size: int = CHUNK_SIZE,
    zone: str = LOCAL_ZONE,
    formats: tuple[str, ...] = ("csv", "json"),
    bom: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Write the chunk files and return ``(ads written, chunks written)``.

    The chunk files are written before this returns; the ads frame lists one
    row per written ad with its chunk, row in chunk, ids and ISO time.
    """
    ads = chunked_ads(pages, now_ms, total, limit, size, zone)
    written = write_chunk_files(ads, out_root, formats, bom)
    written.write.format("noop").mode("overwrite").save()
    return ads.select("crawl_id", "chunk", "chunk_row", "ad_id", "list_id", "timestamp_iso"), written
