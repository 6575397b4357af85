"""Topic landing and loading, the daily job, decoding, paging and extraction."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from postpulse.schemas import RAW_SCHEMAS
from postpulse.sources.tables import read_raw
from postpulse.sources.topics import land_topic_folders, load_topic, load_topics
from tests.compare import assert_same_bag


def test_topic_round_trip_keeps_every_row(spark, odd, tmp_path):
    tables = {e: read_raw(spark, odd, e) for e in ["pin", "geo", "user"]}
    land_topic_folders(spark, tables, str(tmp_path), "t", partitions=3)
    back = load_topics(spark, str(tmp_path), "t", register=False)
    for entity, df in tables.items():
        assert_same_bag(back[entity].collect(), df.collect())


def test_landing_writes_nulls_as_json_null(spark, odd, tmp_path):
    posts = read_raw(spark, odd, "pin").where(F.col("title").isNull()).limit(5)
    land_topic_folders(spark, {"pin": posts}, str(tmp_path), "t")
    lines = spark.read.text(f"{tmp_path}/topics/t.pin").collect()
    assert lines
    for line in lines:
        obj = json.loads(line.value)
        assert set(obj) == set(RAW_SCHEMAS["pin"].fieldNames())
        assert obj["title"] is None


def test_loading_tolerates_bad_lines(spark, tmp_path):
    folder = tmp_path / "topics" / "t.geo" / "partition=7"
    folder.mkdir(parents=True)
    # made-up records for the test: one good, one with a quoted id, one not JSON
    (folder / "part-0.json").write_text(
        '{"ind": 5, "timestamp": "2020-01-01 00:00:00", "latitude": 1.5,'
        ' "longitude": 2.5, "country": "X"}\n'
        '{"ind": "6", "timestamp": null, "latitude": 1.0, "longitude": 2.0, "country": "Y"}\n'
        '{oops\n')
    rows = load_topic(spark, str(tmp_path), "t", "geo").collect()
    got = sorted(rows, key=lambda r: (r.country is None, r.country or ""))
    assert len(got) == 3
    assert got[0].ind == 5 and got[0].latitude == 1.5
    assert got[1].ind is None and got[1].country == "Y"
    assert all(v is None for v in got[2])


def test_one_partition_of_a_topic_can_be_loaded(spark, odd, tmp_path):
    land_topic_folders(spark, {"geo": read_raw(spark, odd, "geo")}, str(tmp_path), "t",
                       partitions=3)
    parts = [load_topic(spark, str(tmp_path), "t", "geo", partition).count()
             for partition in range(3)]
    assert sum(parts) == load_topic(spark, str(tmp_path), "t", "geo").count()
    assert max(parts) < sum(parts)
