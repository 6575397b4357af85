"""Stateful stream jobs over the message streams.

Two write patterns make every job exactly-once under restarts:

* Append-only results go through Spark's file sink with a checkpoint.
* Results written from ``foreachBatch`` go into a table partitioned by the
  micro-batch id with dynamic partition overwrite: a batch replayed after a
  failure replaces its own partition instead of appending a second copy.

Messages of two or three entities are matched through tables of what arrived
so far rather than through join state, so a message is matched however late it
is delivered.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from postpulse.plans.reports import all_reports
from postpulse.session import new_work_folder
from postpulse.sources.messages import json_field, json_object
from postpulse.sources.sinks import read_if_present, store_tables
from postpulse.sources.tables import read_stream_capture
from postpulse.streaming.ingest import (
    ENTITY_ORDER,
    await_all,
    clean_entity,
    ingest_all,
    open_capture,
    table_row_counts,
)

MESSAGE_KEY = ["stream_name", "shard_id", "sequence_number"]
MESSAGE_COLUMNS = ["sequence_number", "stream_name", "partition_key", "shard_id",
                   "approximate_arrival_timestamp", "data"]

#: Largest arrival-time difference between messages of one event.
MATCH_WINDOW_MINUTES = 10


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] = ()) -> None:
    """Idempotently store one micro-batch's rows under ``batch_id``."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows stored by :func:`write_batch`, optionally only earlier batches."""
    df = read_if_present(spark, path)
    if df is None:
        return None
    return df.where(F.col("batch_id") < before) if before is not None else df


# Deduplication ---------------------------------------------------------------

def unseen_messages(batch: DataFrame, batch_id: int, path: str, period: str) -> DataFrame:
    """Each message of the batch once, without those that earlier batches stored at ``path``.

    ``period`` is a column that all copies of a message share, and the first one by which
    the stored table is split. Only folders of the batch's periods are listed and read.
    """
    fresh = batch.dropDuplicates(MESSAGE_KEY)
    periods = sorted(str(row[0]) for row in batch.select(period).distinct().collect())
    if not periods:
        return fresh
    seen = read_if_present(batch.sparkSession, f"{path}/{period}={{{','.join(periods)}}}",
                           basePath=path)
    if seen is None:
        return fresh
    return fresh.join(seen.where(F.col("batch_id") < batch_id).select(*MESSAGE_KEY),
                      MESSAGE_KEY, "left_anti")


def dedupe_messages(stream: DataFrame, target: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append each message (stream, shard, sequence number) once to ``target``.

    Copies of a message are identical, including their arrival time, so the
    target is partitioned by arrival hour and each micro-batch is checked
    only against the stored keys of the hours it touches (a few recent hours,
    plus those of any late rows): no state grows without bound and a copy
    arriving any time later is still recognised.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_format("approximate_arrival_timestamp", "yyyy-MM-dd-HH")
        fresh = unseen_messages(batch.withColumn("arrival_hour", hour), batch_id, target,
                                "arrival_hour")
        write_batch(fresh, target, batch_id, ["arrival_hour"])

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_deduped(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*MESSAGE_COLUMNS)


# Quarantine ------------------------------------------------------------------

def classify_messages(stream: DataFrame) -> DataFrame:
    """Add ``reason``: 'not_json' when the payload is not a JSON object,
    'bad_id' when its id (index for pin, ind otherwise) is missing, NULL or
    not a JSON integer, else NULL."""
    record = json_object(F.col("data").cast("string"))
    id_value = F.when(F.col("stream_name").endswith("-pin"),
                      json_field(record, StructField("index", LongType()))) \
        .otherwise(json_field(record, StructField("ind", LongType())))
    reason = F.when(record.isNull(), F.lit("not_json")).when(id_value.isNull(), F.lit("bad_id"))
    return stream.withColumn("reason", reason)


def quarantine_malformed(stream: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Route bad messages to ``<root>/quarantine`` and clean the good ones of
    each entity into ``<root>/clean/<entity>``, in one pass per micro-batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        flagged = classify_messages(batch).persist()
        bad = flagged.where(F.col("reason").isNotNull()).select(
            "sequence_number", "stream_name", "shard_id",
            F.make_valid_utf8(F.col("data").cast("string")).alias("payload"), "reason")
        write_batch(bad, f"{root}/quarantine", batch_id)
        good = flagged.where(F.col("reason").isNull())
        for entity in ENTITY_ORDER:
            write_batch(clean_entity(good, entity), f"{root}/clean/{entity}", batch_id)
        flagged.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# Hourly counts ---------------------------------------------------------------

def hourly_message_counts(stream: DataFrame) -> DataFrame:
    """Messages and payload bytes per stream and whole UTC hour of arrival."""
    return stream.groupBy("stream_name",
                          F.window("approximate_arrival_timestamp", "1 hour").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("messages"),
             F.sum(F.octet_length("data")).cast("bigint").alias("payload_bytes")) \
        .select("stream_name", F.col("hour.start").alias("hour_start"), "messages",
                "payload_bytes")


def approx_distinct_posters_hourly(stream: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct poster names per UTC hour of arrival on the post
    stream (HLL sketch; exact at small counts, about 1% error at lg_k 14)."""
    posts = clean_entity(stream, "pin", ["approximate_arrival_timestamp"])
    return posts.groupBy(F.window("approximate_arrival_timestamp", "1 hour").alias("hour")) \
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("poster_name", lg_k)).alias("posters")) \
        .select(F.col("hour.start").alias("hour_start"), "posters")


def start_complete(aggregated: DataFrame, target: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep ``target`` equal to the aggregate's current result.

    The aggregation state holds one row per group; after each micro-batch the
    complete result is written over ``target``, so a late row updates its own
    group (its hour, its ind) whenever it arrives.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(process) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# Latest post per event --------------------------------------------------------

def latest_posts(posts: DataFrame) -> DataFrame:
    """The latest-arriving row of each ind (ties to the larger sequence number)."""
    values = [c for c in posts.columns if c not in ("ind", "arrival", "sequence_number")]
    latest = F.max(F.struct("arrival", "sequence_number", *values))
    return posts.groupBy("ind").agg(latest.alias("_latest")).select(
        "ind", *[F.col(f"_latest.{c}").alias(c) for c in [*values, "sequence_number", "arrival"]])


def latest_post_by_ind(messages: DataFrame) -> DataFrame:
    """The clean post from the latest-arriving message of each ind."""
    time = "approximate_arrival_timestamp"
    return latest_posts(clean_entity(messages, "pin", ["sequence_number", time])
                        .where(F.col("ind").isNotNull()).withColumnRenamed(time, "arrival"))


#: Hash buckets of the upserted latest-post table.
UPSERT_BUCKETS = 256


def upsert_latest_posts(stream: DataFrame, target: str, checkpoint: str,
                        buckets: int = UPSERT_BUCKETS,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``target`` holding the latest clean post per ind.

    The stored table is the only state. It is split into ``buckets`` by a hash
    of ind and stored in versions named by batch id. A micro-batch is reduced to
    its latest post per ind and rewrites only the buckets it touches, keeping the
    later of the stored and the new post. A replayed batch reads the same
    previous versions and replaces its own, so a restart from the checkpoint
    gives the same table.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        new = latest_post_by_ind(batch).withColumn(
            "bucket", F.pmod(F.xxhash64("ind"), F.lit(buckets)).cast("int")).persist()
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        if touched:
            merged = new
            stored = read_if_present(batch.sparkSession, target)
            if stored is not None:
                current = newest_versions(stored.where(
                    F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id)))
                merged = latest_posts(current.unionByName(new))
            write_batch(merged, target, batch_id, ["bucket"])
        new.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def newest_versions(stored: DataFrame) -> DataFrame:
    """The rows of each bucket's newest version; only the folders of these are read."""
    buckets = defaultdict(list)
    for row in stored.groupBy("bucket").agg(F.max("batch_id").alias("version")).collect():
        buckets[row.version].append(row.bucket)
    newest = [(F.col("batch_id") == version) & F.col("bucket").isin(some)
              for version, some in buckets.items()]
    return stored.where(reduce(Column.__or__, newest, F.lit(False))).drop("batch_id")


def read_latest_posts(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest version of every bucket of an upserted latest-post table."""
    stored = read_if_present(spark, target)
    if stored is None:
        return None
    return newest_versions(stored).drop("bucket")


# Stream joins ------------------------------------------------------------------

#: What a match carries of each entity's clean record, besides the shared id.
MATCH_COLUMNS = {
    "pin": {"category": "string", "follower_count": "int"},
    "geo": {"country": "string", "post_time": "timestamp"},
    "user": {"user_name": "string", "age": "int"},
}

PAIR = ["pin", "geo"]
TRIPLE = ["pin", "geo", "user"]


def match_columns(entities: list[str]) -> dict[str, str]:
    """Names and types of the columns of a match, in order."""
    columns = {"ind": "bigint"} | {f"{entity}_sequence": "bigint" for entity in entities}
    for entity in entities:
        columns |= MATCH_COLUMNS[entity]
    return columns


def _day_of(slot: str, minutes: int) -> Column:
    return F.floor(F.col(slot) * minutes / (24 * 60)).alias("day")


def _arrivals(batch: DataFrame, entity: str, minutes: int) -> DataFrame:
    """Clean records that can match, with the slot of ``minutes`` in which they
    arrived and that slot's day."""
    time = "approximate_arrival_timestamp"
    return clean_entity(batch, entity, ["sequence_number", time]) \
        .where(F.col("ind").isNotNull() & F.col(time).isNotNull()) \
        .withColumnsRenamed({"timestamp": "post_time", "sequence_number": f"{entity}_sequence"}) \
        .select("ind", f"{entity}_sequence", *MATCH_COLUMNS[entity],
                F.col(time).alias(f"{entity}_time"),
                F.floor(F.unix_seconds(time) / (60 * minutes)).alias("slot")) \
        .select("*", _day_of("slot", minutes))


def _neighbours(slot: str = "slot") -> Column:
    return F.explode(F.sequence(F.col(slot) - 1, F.col(slot) + 1))


def _combine(arrived: dict[str, DataFrame], minutes: int) -> DataFrame:
    """One row per combination of messages of one ind that arrived pairwise
    within ``minutes``. The first entity's rows keep their slot and the others
    also take both neighbouring ones, so every combination meets exactly once
    and the rows of a hot ind are spread by time."""
    first, *others = arrived
    matched = arrived[first]
    met = [first]
    for entity in others:
        matched = matched.join(arrived[entity].withColumn("slot", _neighbours()), ["ind", "slot"])
        for earlier in met:
            apart = F.unix_micros(f"{earlier}_time") - F.unix_micros(f"{entity}_time")
            matched = matched.where(F.abs(apart) <= minutes * 60_000_000)
        met.append(entity)
    return matched


def new_matches(batch: DataFrame, batch_id: int, root: str, entities: list[str],
                minutes: int = MATCH_WINDOW_MINUTES) -> DataFrame:
    """Matches that the messages of this micro-batch complete.

    The messages are stored under ``<root>/arrived`` by day of arrival. They
    then meet all messages stored so far that arrived at about the same time,
    so a message matches however late it is delivered, and no state is kept.
    A match belongs to the batch that delivers its last message, which makes
    every match appear once, also when a batch is repeated after a failure.
    """
    spark = batch.sparkSession

    def store(entity: str) -> DataFrame:
        path = f"{root}/arrived/{entity}"
        fresh = _arrivals(batch, entity, minutes)
        write_batch(fresh, path, batch_id, ["day"])
        return spark.read.schema(StructType(
            [*fresh.schema.fields, StructField("batch_id", LongType())])).parquet(path)

    with ThreadPoolExecutor(len(entities)) as pool:
        arrived = dict(zip(entities, pool.map(store, entities)))
    slots = reduce(DataFrame.union, [
        rows.where(F.col("batch_id") == batch_id).select("slot") for rows in arrived.values()])
    touched = slots.distinct().select(_neighbours().alias("slot")).distinct() \
        .select("slot", _day_of("slot", minutes))
    # As plain numbers, the bounds let the scan skip files of other times of the day.
    first, last = slots.agg(F.coalesce(F.min("slot"), F.lit(0)),
                            F.coalesce(F.max("slot"), F.lit(0))).first()
    near = {entity: rows.where(F.col("batch_id") <= batch_id)
            .where(F.col("slot").between(first - 1, last + 1))
            .join(touched, ["day", "slot"], "left_semi").drop("day")
            .withColumnRenamed("batch_id", f"{entity}_batch") for entity, rows in arrived.items()}
    return _combine(near, minutes) \
        .where(F.greatest(*[f"{entity}_batch" for entity in entities]) == batch_id) \
        .select(*match_columns(entities))


def append_matches(stream: DataFrame, entities: list[str], root: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append every match of the entities' messages once to ``<root>/matches``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        write_batch(new_matches(cached, batch_id, root, entities), f"{root}/matches", batch_id)
        cached.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_matches(spark: SparkSession, root: str, entities: list[str]) -> DataFrame:
    """The matches stored by :func:`append_matches`; no rows if there are none yet."""
    stored = read_batches(spark, f"{root}/matches")
    if stored is None:
        return spark.createDataFrame([], ", ".join(
            f"{name} {kind}" for name, kind in match_columns(entities).items()))
    return stored.drop("batch_id")


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest batch stored by :func:`write_batch` (optionally before a batch)."""
    stored = read_batches(spark, path, before)
    if stored is None:
        return None
    newest = stored.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return stored.where(F.col("batch_id") == newest).drop("batch_id")


def count_matched_categories(stream: DataFrame, root: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep matched pairs and non-NULL categories per (country, category)
    current under ``<root>/totals``.

    Each micro-batch adds the counts of its new pairs to the previous totals
    and stores the sum as a new version under its batch id, so a replayed
    batch recomputes the same version from the same inputs.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        partial = new_matches(cached, batch_id, root, PAIR).groupBy("country", "category").agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count("category").alias("category_count"))
        previous = latest_batch(batch.sparkSession, f"{root}/totals", before=batch_id)
        if previous is not None:
            partial = previous.unionByName(partial)
        totals = partial.groupBy("country", "category").agg(
            F.sum("pairs").cast("bigint").alias("pairs"),
            F.sum("category_count").cast("bigint").alias("category_count"))
        write_batch(totals, f"{root}/totals", batch_id)
        cached.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# Runners over a source folder holding a stream capture ----------------------

def run_stream_dedupe_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = new_work_folder(spark, "stream-dedupe")
    dedupe_messages(open_capture(spark, source_dir), f"{folder}/messages",
                    f"{folder}/checkpoint").awaitTermination()
    return read_deduped(spark, f"{folder}/messages")


def run_stream_quarantine_malformed(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = new_work_folder(spark, "stream-quarantine")
    quarantine_malformed(open_capture(spark, source_dir), folder,
                         f"{folder}/checkpoint").awaitTermination()
    stored = read_batches(spark, f"{folder}/quarantine")
    if stored is None:
        return spark.createDataFrame([], "sequence_number bigint, stream_name string, "
                                         "shard_id string, payload string, reason string")
    return stored.drop("batch_id")


def run_stream_hourly_message_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = new_work_folder(spark, "stream-hourly")
    start_complete(hourly_message_counts(open_capture(spark, source_dir)),
                   f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/counts")


def run_stream_approx_distinct_posters_hourly(spark: SparkSession,
                                              source_dir: str) -> DataFrame:
    folder = new_work_folder(spark, "stream-posters")
    start_complete(approx_distinct_posters_hourly(open_capture(spark, source_dir)),
                   f"{folder}/posters", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/posters")


def run_stream_latest_post_by_ind(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = new_work_folder(spark, "stream-latest")
    upsert_latest_posts(open_capture(spark, source_dir), f"{folder}/latest",
                        f"{folder}/checkpoint").awaitTermination()
    latest = read_latest_posts(spark, f"{folder}/latest")
    if latest is None:
        return latest_post_by_ind(read_stream_capture(spark, source_dir)).limit(0)
    return latest


def _run_matches(spark: SparkSession, source_dir: str, entities: list[str]) -> DataFrame:
    folder = new_work_folder(spark, "stream-matches")
    append_matches(open_capture(spark, source_dir), entities, folder,
                   f"{folder}/checkpoint").awaitTermination()
    return read_matches(spark, folder, entities)


def run_stream_match_post_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_matches(spark, source_dir, PAIR)


def run_stream_category_counts_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = new_work_folder(spark, "stream-category-counts")
    count_matched_categories(open_capture(spark, source_dir), folder,
                             f"{folder}/checkpoint").awaitTermination()
    totals = latest_batch(spark, f"{folder}/totals")
    if totals is None:
        return spark.createDataFrame([], "country string, category string, pairs bigint, "
                                         "category_count bigint")
    return totals


def run_stream_match_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_matches(spark, source_dir, TRIPLE)


def run_stream_reports_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the three streams, then recompute and store the nine reports
    over the stream-filled clean tables."""
    folder = new_work_folder(spark, "stream-reports")
    started = ingest_all(lambda: open_capture(spark, source_dir), folder)
    await_all(started)
    posts, geo, users = (spark.read.parquet(started[e][1]) for e in ENTITY_ORDER)
    reports = all_reports(posts, geo, users)
    paths = {name: f"{folder}/reports/{name}" for name in reports}
    store_tables({paths[name]: report for name, report in reports.items()})
    return table_row_counts(spark, paths, label="report")

