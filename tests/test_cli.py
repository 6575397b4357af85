"""The command line runs the landing and the daily job end to end."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from postpulse.__main__ import main
from postpulse.sources.tables import read_stream_capture
from postpulse.streaming.ingest import clean_entity


@pytest.mark.parametrize("partitions", ["2"])
def test_land_then_daily(sf0001, tmp_path, partitions):
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    topics, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land = subprocess.run([sys.executable, "-m", "postpulse", "land", "--source", sf0001,
                           "--topics", topics, "--partitions", partitions],
                          env=env, capture_output=True, text=True, timeout=600)
    assert land.returncode == 0, land.stderr[-2000:]
    assert "pin" in land.stdout and "geo" in land.stdout
    daily = subprocess.run([sys.executable, "-m", "postpulse", "daily", "--topics", topics,
                            "--output", out, "--run-date", "2024-03-10"],
                           env=env, capture_output=True, text=True, timeout=900)
    assert daily.returncode == 0, daily.stderr[-2000:]
    assert "median_followers_by_join_year_age_group" in daily.stdout
    assert sorted(os.listdir(out))[:3] == ["clean_geo", "clean_posts", "clean_users"]


def test_ingest_reads_the_named_source_into_the_named_format(spark, odd, tmp_path):
    capture = read_stream_capture(spark, odd)
    capture.repartition(3).write.parquet(str(tmp_path / "capture"))
    main(["ingest", "--format", "parquet", "--source", str(tmp_path / "capture"),
          "--option", "maxFilesPerTrigger=2", "--root", str(tmp_path / "out"),
          "--table-format", "orc"])
    for entity in ("pin", "geo", "user"):
        stored = spark.read.orc(str(tmp_path / "out" / "tables" / entity))
        assert stored.count() == clean_entity(capture, entity).count() > 0
