"""Events, persons, places and stream activity, against reference SQL and hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.plans import current_events, people, places, reconcile, stream_checks
from postpulse.schemas import CLEAN_GEO, CLEAN_POSTS, CLEAN_USERS, RAW_USERS
from postpulse.sources.messages import decode_payloads
from postpulse.sources.tables import read_raw, read_stream_capture, read_table
from postpulse.sources.topics import parse_lines
from postpulse.streaming import sessions
from postpulse.streaming.ingest import open_capture
from tests.compare import assert_matches_reference, assert_same_bag
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, run", [
    ("current_events", current_events.run_current_events),
    ("resolve_people", people.run_resolve_people),
    ("impute_missing_country", places.run_impute_missing_country),
    ("stream_poster_sessions", sessions.run_stream_poster_sessions),
    ("stream_late_arrivals", stream_checks.run_stream_late_arrivals),
    ("payload_schema_drift", stream_checks.run_payload_schema_drift),
    ("reconcile_batch_and_stream", reconcile.run_reconcile_batch_and_stream)])
def test_matches_reference(spark, folder, name, run):
    source = data_dir(folder)
    assert_matches_reference(run(spark, source), source, name)


def test_repeats_and_order_do_not_change_current_events(spark, sf0001, tmp_path):
    raw = {entity: read_raw(spark, sf0001, entity) for entity in ("pin", "geo", "user")}
    messages = read_stream_capture(spark, sf0001)
    early, late = (messages.where((F.col("sequence_number") % 2 == half)) for half in (0, 1))
    results = []
    for number, order in enumerate([[messages], [late, early, late]]):
        target = str(tmp_path / str(number))
        for some in order:
            current_events.merge_events(current_events.message_events(some), target)
            current_events.merge_events(current_events.landed_events(raw), target)
        results.append(current_events.read_events(spark, target).collect())
    assert_same_bag(*results)


def test_a_merge_writes_only_the_buckets_it_touches(spark, sf0001, tmp_path):
    events = current_events.message_events(read_stream_capture(spark, sf0001))
    current_events.merge_events(events, str(tmp_path), buckets=16)
    one = events.where(F.col("ind") == events.first().ind)
    current_events.merge_events(one, str(tmp_path), buckets=16)
    stored = spark.read.parquet(str(tmp_path))
    versions = stored.select("bucket", "batch_id").distinct().groupBy("batch_id").count().collect()
    assert {row.batch_id: row["count"] for row in versions} == {0: 16, 1: 1}


def test_a_merge_writes_one_file_for_each_small_bucket(spark, sf0001, tmp_path):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # as with tables large enough for many tasks
    try:
        for _ in range(2):
            current_events.merge_events(current_events.message_events(
                read_stream_capture(spark, sf0001)), str(tmp_path), buckets=16)
    finally:
        spark.conf.set(coalesce, "true")
    assert len(list(tmp_path.rglob("*.parquet"))) == 2 * 16


def test_missing_names_join_people(spark, tmp_path):
    day, other = "2020-01-01 00:00:00", "2021-01-01 00:00:00"
    rows = [  # made-up people
        (1, "Ann", "Lee", "30", day), (2, "Ann", None, "30", day), (3, "Ann", "Ray", "30", day),
        (4, None, "Ray", "30", day), (5, None, None, "30", day), (6, "Bob", "Ray", "x", day),
        (7, "Ann", "Lee", "30", other), (8, "Cy", "Lee", "30", other), (8, "Cy", "", None, None),
        (9, "Di", "Fox", "1", None), (10, "Di", "Fox", "1", None)]
    users = spark.createDataFrame(rows, RAW_USERS)
    found = people.resolve_people(users, str(tmp_path / "people")).collect()
    assert {row.person_id: (row.first_name, row.last_name, row.events, row.records)
            for row in found} == {
        1: ("Ann", "Ray", 5, 5), 5: (None, None, 1, 1), 7: ("Ann", "Lee", 1, 1),
        8: ("Cy", "Lee", 1, 2), 9: ("Di", "Fox", 1, 1), 10: ("Di", "Fox", 1, 1)}
    stored = spark.read.parquet(str(tmp_path / "people")).collect()
    assert {row.ind: row.person_id for row in stored} == {
        1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 1, 7: 7, 8: 8, 9: 9, 10: 10}


def test_nearest_country_across_the_meridian_the_poles_and_any_distance(spark, tmp_path):
    rows = [  # made-up places
        (1, "Fiji", [-17.0, 179.9]), (2, "Peru", [-10.0, -75.0]), (3, "Norway", [89.0, 0.0]),
        (4, "Chad", [15.0, 20.0]), (4, "Chad", [15.0, 20.0]), (5, "Benin", [15.0, 20.0]),
        (10, None, [-17.0, -179.9]), (11, None, [89.5, 180.0]), (12, None, [-89.0, -60.0]),
        (13, None, [15.0, 380.0]), (14, None, [None, 20.0]), (15, None, [91.0, 20.0]),
        (16, None, [-17.0, 180.1]), (16, None, [-17.0, 180.1])]
    geo = spark.createDataFrame([(*row, None) for row in rows], CLEAN_COLUMNS)
    found = places.impute_missing_country(geo, str(tmp_path / "filled")).collect()
    assert {row.ind: row.country for row in found} == {
        10: "Fiji", 11: "Norway", 12: "Fiji", 13: "Benin", 16: "Fiji"} and len(found) == 5
    assert {row.ind: row.distance_m for row in found}[13] == 0
    stored = spark.read.parquet(str(tmp_path / "filled"))
    assert stored.count() == len(rows)
    assert {row.ind for row in stored.where("country is null").collect()} == {14, 15}
    nowhere = places.impute_missing_country(geo.where("ind > 9"), str(tmp_path / "none")).collect()
    assert {(row.country, row.distance_m) for row in nowhere} == {(None, None)}


CLEAN_COLUMNS = "ind long, country string, coordinates array<double>, timestamp timestamp"


def test_sessions_do_not_depend_on_batches(spark, sf0001, tmp_path):
    """Messages arrive in six files, in an order that has nothing to do with time."""
    messages = read_stream_capture(spark, sf0001)
    folder = tmp_path / "stream_messages.parquet"
    messages.union(messages.limit(50)).repartition(6).write.parquet(str(folder))
    for _ in range(2):  # the second run starts from the checkpoint and finds nothing new
        sessions.keep_sessions(open_capture(spark, str(tmp_path), max_files_per_trigger=1),
                               str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    expected = sessions.run_stream_poster_sessions(spark, sf0001).collect()
    assert_same_bag(sessions.read_sessions(spark, str(tmp_path / "out")).collect(), expected)


def test_small_pieces_give_the_same_late_arrivals(spark, sf0001):
    log = read_table(spark, sf0001, "stream_deliveries")
    assert_same_bag(stream_checks.late_arrivals(log, piece=100).collect(),
                    stream_checks.late_arrivals(log).collect())


@pytest.mark.parametrize("payload, fields", [  # made-up payloads
    ('{"a": 1, "b": 1.0, "a": "x", "c": {"a": 1}}',
     [("a", "integer"), ("a", "string"), ("b", "decimal"), ("c", "object"), ("d", "absent")]),
    ('{"d": 1e2, "e": [1], "f": null, "g": true}',
     [("d", "decimal"), ("e", "array"), ("f", "null"), ("g", "boolean")]),
    ('{"d": NaN}', None), ("[1]", None), ("{", None), ("", None), ("[" * 100_000, None)])
def test_fields_of_a_payload(payload, fields):
    assert stream_checks.fields_of(payload.encode(), ["d"]) == fields


def test_a_repeated_key_keeps_the_record(spark):
    text = '{"ind": 5, "ind": 6, "country": "A"}'
    lines = spark.createDataFrame([(text,)], "value string")
    assert [(row.ind, row.country) for row in parse_lines(lines, "geo").collect()] == [(6, "A")]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    row = lines.selectExpr("value", "cast(value as binary) as data")
    assert [(r.ind, r.country) for r in decode_payloads(row, "geo").collect()] == [(6, "A")]


def test_differences_between_two_sides_are_counted_and_stored(spark, tmp_path):
    def side(*users):  # made-up users
        return {"pin": spark.createDataFrame([], CLEAN_POSTS),
                "geo": spark.createDataFrame([], CLEAN_GEO),
                "user": spark.createDataFrame([(*user, None) for user in users], CLEAN_USERS)}

    landed = side((1, "Ann", 30), (1, "Ann", 30), (2, "Bob", None), (3, "Cy", 5), (None, "x", 1))
    streamed = side((1, "Ann", 30), (2, "Bob", 7), (2, "Bob", None), (4, "Di", 9), (5, "Ed", 9))
    for a, b, alone in ((landed, streamed, (1, 2)), (streamed, landed, (2, 1))):
        path = str(tmp_path / str(alone[0]))
        found = {(r.entity, r.field): tuple(r)[2:] for r in reconcile.reconcile(a, b, path).collect()}
        assert len(found) == 16 and found["pin", "title"] == (0, 0, 0, 0)
        assert found["user", "user_name"] == (*alone, 2, 0)
        assert found["user", "age"] == (*alone, 2, 1)
        stored = spark.read.parquet(path).collect()
        assert {(r.ind, r.field, r.value) for r in stored} == {(2, "age", None), (2, "age", "7")}


def test_only_events_whose_records_differ_are_compared_by_field(spark):
    def side(*posts):  # made-up posts
        return {"pin": spark.createDataFrame(posts, "ind long, title string, description string")
                .select(*[F.col(f.name) if f.name in ("ind", "title", "description")
                          else F.lit(None).cast(f.dataType).alias(f.name) for f in CLEAN_POSTS])}

    landed = side((1, "ab", "c"), (2, "a", None), (3, "a", "b"), (3, "a", "b"), (4, "-", None),
                  (5, "x", "y"), (6, "a", "b"), (6, "c", "d"))
    streamed = side((1, "a", "bc"), (2, None, "a"), (3, "a", "b"), (4, None, "-"), (7, "x", "y"),
                    (6, "c", "d"), (6, "a", "b"))
    found = reconcile.compare_records(landed, streamed).where("landed and streamed").collect()
    assert {row.ind: row.unequal for row in found} == {
        1: True, 2: True, 3: False, 4: True, 6: False}
