"""Data-quality reports against their reference SQL, and the quarantine split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.plans import quality
from postpulse.sources.tables import read_raw
from tests.compare import assert_matches_reference

RUNNERS = {
    "cross_stream_completeness": quality.run_cross_stream_completeness,
    "duplicate_draw_summary": quality.run_duplicate_draw_summary,
    "orphan_events": quality.run_orphan_events,
    "validate_landed_records": quality.run_validate_landed_records,
    "quarantine_unparsed_posts": quality.run_quarantine_unparsed_posts,
    "producer_retry_summary": quality.run_producer_retry_summary,
}


@pytest.mark.parametrize("name", sorted(RUNNERS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, name, folder):
    from tests.conftest import data_dir
    source = data_dir(folder)
    assert_matches_reference(RUNNERS[name](spark, source), source, name)


def test_quarantine_splits_every_row_once(spark, odd, tmp_path):
    raw = read_raw(spark, odd, "pin")
    quarantined = quality.quarantine_unparsed_posts(
        raw, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    accepted = spark.read.parquet(str(tmp_path / "clean"))
    assert accepted.count() + quarantined.count() == raw.count()
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"unique_id", "follower_count"}
    # a row failing both rules is reported for its id
    both = quarantined.where(F.col("unique_id").isNull())
    assert both.where(F.col("reason") != "unique_id").count() == 0
    # sentinel follower text is not a parse failure
    assert quarantined.where(F.col("follower_count") == "User Info Error")\
        .where(F.col("reason") == "follower_count").count() == 0
    assert accepted.where(F.col("unique_id").isNull()).count() == 0
