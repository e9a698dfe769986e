"""Ads with any keys as one table; all ads are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from jobpulse.operators.ad_table import read_ad_table, write_ad_table

ADS = [
    '{"Area":1,"area":"x","a b`c":[1,{"k":"v"}],"page":"7","n":1.5,"t":true,"z":null}',
    '{"area":"y","area":"é","n":2,"t":false,"mix":"s","only text":"\U0001f600"}',
    '"not an object"',
    '{"mix":{"deep":[null]},"Area":null,"only text":"￮"}',
    "{}",
]
DDL = "crawl_id string, page int, pos int, ad_json string"


def test_every_key_is_a_column(spark, tmp_path):
    ads = spark.createDataFrame([("c", 1, i, ad) for i, ad in enumerate(ADS)], DDL)
    found = {r.column_name: tuple(r[1:]) for r in write_ad_table(ads, str(tmp_path / "ads")).collect()}
    assert found == {
        "Area": (2, 0, 1, 0, 0, None, None),
        "area": (2, 2, 0, 0, 0, "x", "é"),
        "a b`c": (1, 0, 0, 0, 1, None, None),
        "page": (1, 1, 0, 0, 0, "7", "7"),
        "n": (2, 0, 2, 0, 0, None, None),
        "t": (2, 0, 0, 2, 0, None, None),
        "z": (1, 0, 0, 0, 0, None, None),
        "mix": (2, 1, 0, 0, 1, "s", "s"),
        "only text": (2, 2, 0, 0, 0, "￮", "\U0001f600"),
    }
    table = read_ad_table(spark, str(tmp_path / "ads"))
    kept = {r.pos: json.loads(r.ad) for r in table.select("pos", F.to_json(F.struct("*")).alias("ad")).collect()}
    place = {"crawl_id": "c", "page": 1}
    assert kept == {
        0: {**place, "pos": 0, "Area": 1, "area": "x", "a b`c": [1, {"k": "v"}], "page_": "7", "n": 1.5, "t": True},
        1: {**place, "pos": 1, "area": "é", "n": 2, "t": False, "mix": "s", "only text": "\U0001f600"},
        2: {**place, "pos": 2},
        3: {**place, "pos": 3, "mix": {"deep": [None]}, "only text": "￮"},
        4: {**place, "pos": 4},
    }


def test_no_ads(spark, tmp_path):
    assert write_ad_table(spark.createDataFrame([], DDL), str(tmp_path / "ads")).count() == 0
    assert read_ad_table(spark, str(tmp_path / "ads")).columns == ["crawl_id", "page", "pos"]
