"""Reports stay whole and exact when one key holds a large share of the rows."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict

from jobpulse.operators import reports
from jobpulse.schemas import SERVING_DDL


def skewed_rows(n=3000, seed=11):
    # Made-up serving rows: region 13000 holds a third, listing 98765432 a tenth,
    # company names vary in case, spacing and Unicode composition.
    rnd = random.Random(seed)
    names = ["Công ty An", "CÔNG TY AN ", unicodedata.normalize("NFD", "Công ty An"), "Bảo Ngân", None, "  ", "Xưởng B"]
    rows = []
    for i in range(n):
        region = "13000" if i % 3 == 0 else rnd.choice(["12000", "2010", None])
        list_id = "98765432" if i % 10 == 0 else str(100000 + rnd.randint(0, 800))
        ts = None if i % 97 == 0 else 1_796_000_000_000 + rnd.randint(0, 10**9)
        avg = float(rnd.randint(0, 60) * 500_000)
        row = (f"{i}", list_id, "s", rnd.choice(names), region, rnd.choice(["13010", "13020"]),
               rnd.choice(["Entry", "Mid-level", "Senior"]), 0.0, float(avg * 2), avg, ts)
        rows.append(row)
        if i % 25 == 0:
            rows.append(row)
    return rows


def key(name):
    if name is None:
        return None
    k = unicodedata.normalize("NFC", name).strip().lower()
    return k or None


def test_company_and_listing_reports_under_skew(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SERVING_DDL)

    per = Counter((r[4], key(r[3])) for r in rows if key(r[3]) is not None)
    by_region = defaultdict(list)
    for (region, company), n in per.items():
        by_region[region].append((-n, company))
    want_top = {(region, i + 1, c, -n) for region, lst in by_region.items() for i, (n, c) in enumerate(sorted(lst)[:5])}
    got_top = {(r.region, r.rank, r.company, r.postings) for r in reports.top_companies_by_region(df).collect()}
    assert got_top == want_top

    want_distinct = {region: len({c for (rg, c) in per if rg == region}) for region in {r[4] for r in rows}}
    got_distinct = {r.region: r.companies for r in reports.distinct_companies_by_region(df).collect()}
    assert got_distinct == want_distinct

    latest = {}
    for r in rows:
        if r[1] is None:
            continue
        rank = (r[10] is not None, r[10] or 0, r[0])
        if r[1] not in latest or rank > latest[r[1]][0]:
            latest[r[1]] = (rank, r)
    counts = Counter(r[1] for r in rows)
    got_latest = {r.list_id: (r.rows, r.latest_ts, r.ad_id) for r in reports.latest_posting_per_list(df).collect()}
    assert got_latest == {k: (counts[k], v[1][10], v[1][0]) for k, v in latest.items()}

    distinct_rows = Counter(rows)
    want_rep = {}
    for lid, n in counts.items():
        if n > 1:
            mine = [r for r in distinct_rows if r[1] == lid]
            times = [r[10] for r in mine if r[10] is not None]
            want_rep[lid] = (n, n - len(mine), len({r[0] for r in mine}), min(times, default=None), max(times, default=None))
    got_rep = {r.list_id: (r.rows, r.identical_extra, r.ad_ids, r.first_ts, r.last_ts)
               for r in reports.repeated_publication_report(df).collect()}
    assert got_rep == want_rep


def test_week_without_postings_gives_no_previous_count(spark):
    # Made-up rows in the weeks of 2024-01-01 and 2024-01-15 (the week between is empty).
    week1, week3 = 1704067200000, 1705276800000
    rows = [(f"{i}", "1", "s", None, "13000", "c", "Entry", 0.0, 0.0, 0.0, ts)
            for i, ts in enumerate([week1, week1 + 1000, week3])]
    df = spark.createDataFrame(rows, SERVING_DDL)
    got = {str(r.week_start): (r.postings, r.prev_postings, r.change) for r in reports.weekly_trend_by_region(df).collect()}
    assert got == {"2024-01-01": (2, None, None), "2024-01-15": (1, None, None)}


def test_salary_checks_on_made_up_bounds(spark):
    # Made-up bounds: inverted with a zero upper bound is not "inverted"; off-grid and extreme values.
    bounds = [(5e6, 0.0), (9e6, 8e6), (-1e6, 2e6), (3e8, 4e8), (1500.5, 2000.0)]
    rows = [(f"{i}", "1", "s", None, "r", "c", "Entry", lo, hi, (lo + hi) / 2, 0) for i, (lo, hi) in enumerate(bounds)]
    df = spark.createDataFrame(rows, SERVING_DDL)
    got = {r.anomaly: r.postings for r in reports.salary_anomaly_report(df).collect()}
    assert got == {"inverted": 1, "negative": 1, "extreme": 1, "off_grid": 1}
    share = reports.missing_salary_share(df.where("min_salary = 5e6")).first()
    assert (share.postings, share.no_salary, share.one_bound, share.avg_with_salary) == (1, 0, 1, None)


def test_rank_ties_share_and_skip(spark):
    # Made-up categories: two tie at the top, the third ranks 3.
    rows = [(f"{i}", "1", "s", None, "r", cat, "Entry", 0.0, 0.0, avg, 0)
            for i, (cat, avg) in enumerate([("a", 10.0), ("b", 10.0), ("c", 5.0), ("a", 10.0)])]
    df = spark.createDataFrame(rows, SERVING_DDL)
    got = {r.category: (r.postings, r.rank) for r in reports.category_salary_ranking(df).collect()}
    assert got == {"a": (2, 1), "b": (1, 1), "c": (1, 3)}


def test_tier_shares_and_negative_bands(spark):
    # Made-up rows: an unknown tier text counts in postings only; a negative average falls in a negative band.
    rows = [(f"{i}", "1", "s", None, "r", "c", tier, 0.0, 0.0, avg, 0)
            for i, (tier, avg) in enumerate([("Entry", -1.0), ("Senior", 30e6), ("Other", 0.0), ("Entry", 4999999.0)])]
    df = spark.createDataFrame(rows, SERVING_DDL)
    mix = reports.tier_mix_by_category(df).first()
    assert (mix.postings, mix.entry_share, mix.mid_share, mix.senior_share) == (4, 0.5, 0.0, 0.25)
    bands = {(r.salary_tier, r.band_start): r.postings for r in reports.salary_band_histogram(df).collect()}
    assert bands == {("Entry", -5000000): 1, ("Senior", 30000000): 1, ("Other", 0): 1, ("Entry", 0): 1}


def test_retention_boundaries(spark):
    from jobpulse.operators.serving import apply_retention

    as_of = 1798761600000
    times = [1798156800000, 1798156799999, None, as_of + 1]
    rows = [(f"{i}", "1", "s", None, "r", "c", "Entry", 0.0, 0.0, 0.0, ts) for i, ts in enumerate(times)]
    df = spark.createDataFrame(rows + rows[:1], SERVING_DDL)
    kept = sorted(r.timestamp_iso for r in apply_retention(df, as_of).collect())
    assert kept == [1798156800000, 1798156800000, as_of + 1]
