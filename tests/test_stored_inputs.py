"""Stored tables in several files, empty results and malformed JSON."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from postpulse.functions.rules import parse_follower_count
from postpulse.schemas import RAW_SCHEMAS
from postpulse.sources.messages import parse_payload
from postpulse.sources.tables import read_stream_capture
from postpulse.sources.topics import load_topic, topic_folder
from postpulse.streaming import incremental, ingest, stateful


def test_streams_read_a_capture_of_several_files(spark, sf0001, tmp_path):
    read_stream_capture(spark, sf0001).repartition(3).write.parquet(
        str(tmp_path / "stream_messages.parquet"))
    for run in (ingest.run_stream_ingest_all, stateful.run_stream_quarantine_malformed):
        one, several = (run(spark, folder).collect() for folder in (sf0001, str(tmp_path)))
        assert one and sorted(one) == sorted(several)


def test_a_missing_capture_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        ingest.open_capture(spark, str(tmp_path))


def test_capture_without_bad_messages_has_an_empty_quarantine(spark, sf0001, tmp_path):
    read_stream_capture(spark, sf0001).where("stream_name like '%-geo'").limit(5) \
        .where(F.get_json_object(F.col("data").cast("string"), "$.ind").isNotNull()) \
        .write.parquet(str(tmp_path / "stream_messages.parquet"))
    assert stateful.run_stream_quarantine_malformed(spark, str(tmp_path)).count() == 0


# Made-up payloads, most of them malformed on purpose.
PAYLOADS = {
    '{"ind": 5, "country": "Peru", "latitude": 1}': (5, "Peru", 1.0),
    '{"ind": "5", "country": 123, "latitude": "NaN"}': (None, None, None),
    '{"ind": 5.5, "country": {"a": 1}, "latitude": 1.25}': (None, None, 1.25),
    '{"ind": 5} trailing': (None, None, None),
    '{"ind": 5}] trailing': (None, None, None),
    '{"ind": 5}} trailing': (None, None, None),
    '{"ind": 5}, {"ind": 6}': (None, None, None),
    '[{"ind": 5}, {"ind": 6}]': (None, None, None),
    "[]": (None, None, None),
    "": (None, None, None),
}


def test_payload_fields_need_their_json_type(spark):
    parsed = spark.createDataFrame([(p,) for p in PAYLOADS], "text string").select(
        "text", parse_payload(F.col("text"), RAW_SCHEMAS["geo"]).alias("r"))
    got = {row.text: (row.r.ind, row.r.country, row.r.latitude) for row in parsed.collect()}
    assert got == PAYLOADS


def test_a_topic_has_one_row_for_each_line(spark, tmp_path):
    folder = topic_folder(str(tmp_path), "t", "geo")
    spark.createDataFrame([(p,) for p in PAYLOADS], "text string").write.text(folder)
    assert load_topic(spark, str(tmp_path), "t", "geo").count() == len(PAYLOADS)


def test_follower_text_with_a_line_break_is_no_count(spark):
    row = spark.createDataFrame([("25k\n", "25k")], "a string, b string").select(
        parse_follower_count("a"), parse_follower_count("b")).first()
    assert tuple(row) == (None, 25000)


def test_new_topic_files_are_parsed_like_a_whole_topic(spark, tmp_path):
    folder = Path(topic_folder(str(tmp_path), "t", "geo"))
    folder.mkdir(parents=True)
    # Made up for this test: a wrong type, an array, an empty line, trailing text.
    (folder / "part.json").write_text(
        '{"ind": 1, "country": 5}\n[{"ind": 2}]\n\n{"ind": 3} x\n{"ind": 4, "country": "Peru"}\n')
    incremental.start_incremental_load(spark, str(tmp_path), "t", str(tmp_path / "out"),
                                       str(tmp_path / "state"), "geo").awaitTermination()
    loaded = spark.read.parquet(str(tmp_path / "out" / "clean_geo")).select("ind", "country")
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(
        [(1, None), (None, None), (None, None), (None, None), (4, "Peru")], key=str)
