"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("listing_pages", "chunk_files", "raw_messages", "cleansed_messages", "served_postings")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.12g}")
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value.isoformat()
    return value


def as_multiset(cols: list[str], rows, keep: list[str]) -> Counter:
    idx = [cols.index(c) for c in keep]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_matches(df, folder: str, sql: str, columns: list[str] | None = None) -> None:
    """Spark rows of ``df`` equal the DuckDB rows of ``sql`` as multisets."""
    want_cols, want_rows = duckdb_rows(folder, sql)
    keep = columns or want_cols
    got_rows = [tuple(r) for r in df.select(*keep).collect()]
    got = as_multiset(keep, got_rows, keep)
    want = as_multiset(want_cols, want_rows, keep)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
