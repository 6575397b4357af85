"""Stream jobs against their reference SQL, and restart behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.plans.sql import reference_sql
from postpulse.schemas import STREAM_MESSAGES
from postpulse.sources.tables import read_stream_capture
from postpulse.streaming import archive, ingest, stateful
from tests.compare import assert_matches_reference, assert_same_bag, duck

RUNNERS = {
    "stream_ingest_posts": ingest.run_stream_ingest_posts,
    "stream_ingest_geo": ingest.run_stream_ingest_geo,
    "stream_ingest_users": ingest.run_stream_ingest_users,
    "stream_ingest_all": ingest.run_stream_ingest_all,
    "stream_dedupe_messages": stateful.run_stream_dedupe_messages,
    "stream_quarantine_malformed": stateful.run_stream_quarantine_malformed,
    "stream_hourly_message_counts": stateful.run_stream_hourly_message_counts,
    "stream_approx_distinct_posters_hourly": stateful.run_stream_approx_distinct_posters_hourly,
    "stream_latest_post_by_ind": stateful.run_stream_latest_post_by_ind,
    "stream_match_post_geo": stateful.run_stream_match_post_geo,
    "stream_category_counts_by_country": stateful.run_stream_category_counts_by_country,
    "stream_match_events": stateful.run_stream_match_events,
    "stream_archive_replay": archive.run_stream_archive_replay,
}


@pytest.mark.parametrize("name", sorted(RUNNERS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, name, folder):
    from tests.conftest import data_dir
    source = data_dir(folder)
    assert_matches_reference(RUNNERS[name](spark, source), source, name)


def _split_capture(spark, source, folder, parts):
    """Write the capture as ``parts`` files (by sequence number) so a file
    stream sees it as several micro-batches."""
    capture = read_stream_capture(spark, source)
    capture.withColumn("_part", F.pmod(F.col("sequence_number"), F.lit(parts))) \
        .repartition(parts, "_part").drop("_part").write.parquet(folder)


def test_ingestion_is_exactly_once_over_batches_and_restarts(spark, odd, tmp_path):
    _split_capture(spark, odd, str(tmp_path / "capture"), 5)
    table, checkpoint = str(tmp_path / "posts"), str(tmp_path / "checkpoint")

    def stream():
        return ingest.open_stream(spark, str(tmp_path / "capture"),
                                  options={"maxFilesPerTrigger": "2"})

    ingest.ingest_entity(stream(), "pin", table, checkpoint).awaitTermination()
    ingest.ingest_entity(stream(), "pin", table, checkpoint).awaitTermination()
    got = spark.read.parquet(table).collect()
    batch = ingest.clean_entity(spark.read.schema(STREAM_MESSAGES).parquet(
        str(tmp_path / "capture")), "pin").collect()
    assert_same_bag(got, batch)


def test_dedupe_keeps_one_copy_across_batches_and_restarts(spark, odd, tmp_path):
    capture = read_stream_capture(spark, odd)
    folder = tmp_path / "capture"
    capture.write.parquet(str(folder / "a"))

    def stream():
        return ingest.open_stream(spark, str(folder), options={"recursiveFileLookup": "true"})

    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    stateful.dedupe_messages(stream(), target, checkpoint).awaitTermination()
    # the whole capture lands again later as a new file: every message is a copy
    capture.write.parquet(str(folder / "b"))
    stateful.dedupe_messages(stream(), target, checkpoint).awaitTermination()
    got = stateful.read_deduped(spark, target)
    assert got.count() == capture.dropDuplicates(stateful.MESSAGE_KEY).count()
    assert got.groupBy(*stateful.MESSAGE_KEY).count().where("count > 1").count() == 0


def test_stream_totals_accumulate_over_daily_batches(spark, sf001, tmp_path):
    capture = read_stream_capture(spark, sf001)
    days = sorted(r[0] for r in capture.select(
        F.to_date("approximate_arrival_timestamp")).distinct().collect())
    folder = tmp_path / "capture"
    # files land one day after another, as a stream delivers them
    for i, day in enumerate(days):
        capture.where(F.to_date("approximate_arrival_timestamp") == day) \
            .coalesce(1).write.parquet(str(folder / f"day={i:02d}"))

    def stream():
        return ingest.open_stream(spark, str(folder), options={
            "recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})

    root = str(tmp_path / "counts")
    stateful.count_matched_categories(stream(), root, str(tmp_path / "ck")).awaitTermination()
    got = stateful.latest_batch(spark, f"{root}/totals").collect()
    expected = duck(sf001).execute(
        reference_sql("stream_category_counts_by_country")).fetchall()
    assert_same_bag(got, expected)


def _land_days(capture, folder, days, first):
    for i, day in enumerate(days):
        capture.where(F.to_date("approximate_arrival_timestamp") == day) \
            .coalesce(1).write.parquet(str(folder / f"day={first + i:02d}"))


@pytest.mark.parametrize("job", ["latest", "events"])
def test_restart_from_checkpoint_gives_the_same_result(spark, odd, tmp_path, job):
    capture = read_stream_capture(spark, odd)
    days = sorted(r[0] for r in capture.select(
        F.to_date("approximate_arrival_timestamp")).distinct().collect())
    folder = tmp_path / "capture"
    half = len(days) // 2
    _land_days(capture, folder, days[:half], 0)

    def stream():
        return ingest.open_stream(spark, str(folder), options={"recursiveFileLookup": "true"})

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        if job == "latest":
            stateful.upsert_latest_posts(stream(), out, ck, buckets=8).awaitTermination()
        else:
            stateful.append_matches(stream(), stateful.TRIPLE, out, ck).awaitTermination()

    run()
    run()  # a restart with no new input adds nothing
    _land_days(capture, folder, days[half:], half)
    run()
    name = "stream_latest_post_by_ind" if job == "latest" else "stream_match_events"
    expected = duck(odd).execute(reference_sql(name)).fetchall()
    got = stateful.read_latest_posts(spark, out) if job == "latest" else \
        stateful.read_matches(spark, out, stateful.TRIPLE)
    assert_same_bag(got.collect(), expected)


@pytest.mark.parametrize("name, entities", [("stream_match_post_geo", stateful.PAIR),
                                            ("stream_match_events", stateful.TRIPLE)])
def test_messages_match_once_however_late_they_are_delivered(spark, odd, tmp_path, name, entities):
    """Users come first, then locations, then posts from the last day to the
    first, with a restart before each delivery."""
    capture = read_stream_capture(spark, odd)
    day = F.to_date("approximate_arrival_timestamp")
    days = sorted((r[0] for r in capture.select(day).distinct().collect() if r[0]), reverse=True)
    middle = days[len(days) // 2]
    is_post = F.col("stream_name").endswith("-pin")
    deliveries = [F.col("stream_name").endswith("-user"), F.col("stream_name").endswith("-geo"),
                  is_post & (day >= middle), is_post & (day < middle)]
    folder, out = tmp_path / "capture", str(tmp_path / "out")
    for number, delivered in enumerate(deliveries):
        capture.where(delivered).coalesce(1).write.parquet(f"{folder}/{number}")
        stream = ingest.open_stream(spark, str(folder), options={"recursiveFileLookup": "true"})
        stateful.append_matches(stream, entities, out, str(tmp_path / "ck")).awaitTermination()
    expected = duck(odd).execute(reference_sql(name)).fetchall()
    assert expected
    assert_same_bag(stateful.read_matches(spark, out, entities).collect(), expected)


def test_quarantine_keeps_each_bad_message_once_across_restarts(spark, odd, tmp_path):
    capture = read_stream_capture(spark, odd)
    days = sorted(r[0] for r in capture.select(
        F.to_date("approximate_arrival_timestamp")).distinct().collect())
    folder = tmp_path / "capture"
    half = len(days) // 2
    _land_days(capture, folder, days[:half], 0)

    def run():
        stream = ingest.open_stream(spark, str(folder), options={"recursiveFileLookup": "true"})
        stateful.quarantine_malformed(stream, str(tmp_path / "out"),
                                      str(tmp_path / "ck")).awaitTermination()

    run()
    _land_days(capture, folder, days[half:], half)
    run()
    run()
    bad = stateful.read_batches(spark, str(tmp_path / "out" / "quarantine")).drop("batch_id")
    expected = duck(odd).execute(reference_sql("stream_quarantine_malformed")).fetchall()
    assert_same_bag(bad.collect(), expected)
    good_posts = stateful.read_batches(spark, str(tmp_path / "out" / "clean" / "pin"))
    bad_posts = [r for r in expected if r[1].endswith("-pin")]
    assert good_posts.count() + len(bad_posts) == \
        capture.where(F.col("stream_name").endswith("-pin")).count()


def test_upsert_over_many_batches_matches_one_pass(spark, odd, tmp_path):
    capture = read_stream_capture(spark, odd)
    days = sorted(r[0] for r in capture.select(
        F.to_date("approximate_arrival_timestamp")).distinct().collect())
    folder = tmp_path / "capture"
    # the days land in reverse, so later batches bring earlier arrivals
    _land_days(capture, folder, list(reversed(days)), 0)
    stream = ingest.open_stream(spark, str(folder), options={
        "recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
    out = str(tmp_path / "out")
    stateful.upsert_latest_posts(stream, out, str(tmp_path / "ck"), buckets=4).awaitTermination()
    expected = duck(odd).execute(reference_sql("stream_latest_post_by_ind")).fetchall()
    assert_same_bag(stateful.read_latest_posts(spark, out).collect(), expected)


def test_archive_keeps_each_message_once_and_replays_chosen_days(spark, odd, tmp_path):
    capture = read_stream_capture(spark, odd)
    arrival_date = F.to_date("approximate_arrival_timestamp")
    days = sorted(r[0] for r in capture.select(arrival_date).distinct().collect())
    folder, store = tmp_path / "capture", str(tmp_path / "archive")
    # each delivery repeats messages of earlier ones, and the last run finds nothing new
    for number, first in enumerate([days[len(days) // 2], days[0], None]):
        if first:
            capture.where(arrival_date >= first).write.parquet(f"{folder}/{number}")
        stream = ingest.open_stream(spark, str(folder), options={"recursiveFileLookup": "true"})
        archive.archive_messages(stream, store, str(tmp_path / "ck")).awaitTermination()
    once = capture.dropDuplicates(stateful.MESSAGE_KEY)
    names = STREAM_MESSAGES.names
    kept = spark.read.schema(archive.ARCHIVED).parquet(store)
    assert_same_bag(kept.select(*names).collect(), once.select(*names).collect())

    first, last = days[1], days[-2]
    chosen = once.where(arrival_date.between(first, last))
    for _ in range(2):  # a replay that is run again adds nothing
        tables = archive.replay(spark, store, str(tmp_path / "rebuilt"), first, last)
    for entity, path in tables.items():
        rebuilt = spark.read.parquet(path).drop(*archive.ORIGIN)
        assert_same_bag(rebuilt.collect(), ingest.clean_entity(chosen, entity).collect())
