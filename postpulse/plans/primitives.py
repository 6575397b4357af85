"""The building blocks of the pipeline, each applied to the landed tables.

Every ``run_<name>(spark, source_dir)`` applies one operator of the library
(or the one Spark call it stands for) to the raw or clean tables of a source
folder, so each step can be run, inspected and tested on its own: scans and
sinks, projections and filters, joins, aggregations, ranking, scalar rules,
message decoding and the stream building blocks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.rules import (
    AGE_GROUPS,
    POST_SENTINELS,
    SAVE_LOCATION_PREFIX,
    age_group,
    join_names,
    null_if_like,
    pair_coordinates,
    pair_coordinates_udf,
    parse_follower_count,
    parse_timestamp,
    parse_whole_number,
    remove_text,
    utc_year,
)
from postpulse.operators.cleaning import clean_geo, clean_posts, clean_users
from postpulse.operators.quantiles import approx_lower_quantile
from postpulse.operators.ranking import (
    best_per_group,
    rank_in_group_spread,
    rows_at_max,
)
from postpulse.operators.spread_join import spread_join
from postpulse.plans.batch import PAGE_ORDER, run_daily_batch_reports, run_sample_aligned_events
from postpulse.plans.reports import load_clean
from postpulse.schemas import RAW_SCHEMAS
from postpulse.session import new_work_folder
from postpulse.sources.files import scan_json
from postpulse.sources.jdbc import embedded_derby_url, read_jdbc_by_range, write_jdbc
from postpulse.sources.messages import decode_payloads, format_timestamps, parse_payload
from postpulse.sources.tables import read_raw, read_stream_capture
from postpulse.sources.topics import land_topic, land_topic_folders, load_topics, topic_folder
from postpulse.streaming.ingest import (
    ingest_all,
    await_all,
    decode_entity,
    open_capture,
    run_stream_ingest_geo,
    run_stream_ingest_posts,
    run_stream_ingest_users,
    start_append,
    table_row_counts,
)

PREFIX = "posts"


# Scans and sinks ---------------------------------------------------------------

def run_scan_json_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the location records as a topic and scan it back with an inferred
    schema (columns sorted by name, the partition folder as a column)."""
    root = new_work_folder(spark, "scan-topic")
    land_topic(read_raw(spark, source_dir, "geo"), root, PREFIX, "geo", partitions=2)
    return scan_json(spark, topic_folder(root, PREFIX, "geo"))


def run_scan_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the three entities and load them back as three named tables;
    returns the row count of each loaded table."""
    root = new_work_folder(spark, "scan-topics")
    land_topic_folders(spark, {e: read_raw(spark, source_dir, e) for e in ("pin", "geo", "user")},
                       root, PREFIX)
    loaded = load_topics(spark, root, PREFIX)
    parts = [df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(e).alias("entity"),
                                                                "records")
             for e, df in loaded.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_sink_json_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the three entities as topic folders; returns lines written."""
    root = new_work_folder(spark, "sink-topic")
    return land_topic_folders(spark, {e: read_raw(spark, source_dir, e)
                                      for e in ("pin", "geo", "user")}, root, PREFIX,
                              partitions=2)


def run_scan_jdbc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the raw posts into an embedded database and read them back in
    four parallel id ranges."""
    url = embedded_derby_url(f"scan_{uuid.uuid4().hex[:12]}")
    write_jdbc(read_raw(spark, source_dir, "pin"), url, "POSTS")
    back = read_jdbc_by_range(spark, url, "POSTS", "index", 4)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["pin"].fields])


def run_sql_over_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posts joined with users as a view that SQL looks up in a table of age ranges."""
    posts, _, users = load_clean(spark, source_dir)
    ranges = spark.createDataFrame(AGE_GROUPS, "age_group string, lowest int, highest int")
    return spark.sql("""
        SELECT ranges.age_group, people.*
        FROM {people} AS people LEFT JOIN {ranges} AS ranges
          ON people.age >= ranges.lowest
         AND people.age <= coalesce(ranges.highest, people.age)
        """, people=spread_join(posts, users), ranges=ranges)


# Projections, filters and predicates ------------------------------------------

def run_project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return posts.select("ind", "category", "poster_name")


def run_derive_column(spark: SparkSession, source_dir: str) -> DataFrame:
    _, geo, _ = load_clean(spark, source_dir)
    return geo.withColumn("post_year", utc_year("timestamp"))


def run_rename_column(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "pin").withColumnRenamed("index", "ind")


def run_drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "geo").drop("latitude", "longitude")


def run_filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return posts.where(F.col("is_image_or_video") == "video")


def run_filter_range(spark: SparkSession, source_dir: str) -> DataFrame:
    _, geo, _ = load_clean(spark, source_dir)
    return geo.where(utc_year("timestamp").between(2018, 2022))


def run_null_if_like(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "pin")
    return raw.withColumn("description",
                          null_if_like("description", POST_SENTINELS["description"]))


def run_null_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "pin")
    return raw.withColumns({c: null_if_like(c, p) for c, p in POST_SENTINELS.items()})


def run_bucket_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, users = load_clean(spark, source_dir)
    return users.withColumn("age_group", age_group("age"))


# Joins -------------------------------------------------------------------------

def run_join_posts_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return spread_join(posts, geo)


def run_join_posts_users(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, users = load_clean(spark, source_dir)
    return spread_join(posts, users)


def run_rows_at_max(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return rows_at_max(posts, "follower_count")


# Aggregations --------------------------------------------------------------------

def run_group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL titles per (category, media kind)."""
    posts, _, _ = load_clean(spark, source_dir)
    return posts.groupBy("category", "is_image_or_video").agg(F.count("title").alias("titles"))


def run_global_max(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return posts.agg(F.max("follower_count").alias("max_follower_count"))


def run_group_median(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return posts.groupBy("category").agg(
        approx_lower_quantile("follower_count", 0.5).alias("median_follower_count"))


def run_distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, users = load_clean(spark, source_dir)
    return users.select("user_name", "age", "date_joined").distinct()


# Ranking, sorting and paging -------------------------------------------------------

def run_rank_in_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every post numbered within its category by follower count (highest
    first, NULL last), ties broken by poster name; groups of any size."""
    posts, _, _ = load_clean(spark, source_dir)
    return rank_in_group_spread(
        posts.select("ind", "category", "poster_name", "follower_count", "unique_id"),
        ["category"], [("follower_count", "desc", "last"), ("poster_name", "asc", "last")])


def run_sort_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, users = load_clean(spark, source_dir)
    return users.select("user_name", "age", "date_joined").distinct() \
        .orderBy(F.col("date_joined").asc_nulls_first(), F.col("user_name").asc_nulls_first())


def run_offset_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten posts starting at position 100 of the fixed post order."""
    posts = read_raw(spark, source_dir, "pin")
    order = [F.col(c).asc_nulls_first() for c, _, _ in PAGE_ORDER]
    return posts.orderBy(*order).offset(100).limit(10)


def run_top_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most followed post of each category."""
    posts, _, _ = load_clean(spark, source_dir)
    return best_per_group(posts, ["category"], [("follower_count", "desc", "last"),
                                                ("poster_name", "asc", "last")],
                          ["poster_name", "follower_count"])


def run_most_frequent_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most common media kind of each category, with its count."""
    posts, _, _ = load_clean(spark, source_dir)
    counts = posts.groupBy("category", "is_image_or_video").agg(
        F.count("is_image_or_video").alias("kind_count"))
    return best_per_group(counts, ["category"], [("kind_count", "desc", "last"),
                                                 ("is_image_or_video", "asc", "last")],
                          ["is_image_or_video", "kind_count"])


# Scalar rules ---------------------------------------------------------------------

def run_expand_count_suffix(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "pin")
    return raw.select("index", "follower_count",
                      parse_follower_count("follower_count").alias("parsed"))


def run_cast_integer(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "user")
    return raw.select("ind", "age", parse_whole_number("age").alias("parsed"))


def run_strip_text(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "pin")
    return raw.select("index", "save_location",
                      remove_text("save_location", SAVE_LOCATION_PREFIX).alias("stripped"))


def run_join_names(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "user")
    return raw.select("ind", "first_name", "last_name",
                      join_names("first_name", "last_name").alias("user_name"))


def run_parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "geo")
    return raw.select("ind", "timestamp", parse_timestamp("timestamp").alias("parsed"))


def run_extract_year(spark: SparkSession, source_dir: str) -> DataFrame:
    _, geo, _ = load_clean(spark, source_dir)
    return geo.select("ind", "timestamp", utc_year("timestamp").alias("year"))


def run_format_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, users = load_clean(spark, source_dir)
    return format_timestamps(users)


def run_pair_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "geo")
    return raw.select("ind", "latitude", "longitude",
                      pair_coordinates("latitude", "longitude").alias("coordinates"))


def run_scalar_udf(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coordinate pairing through an Arrow-batched Python UDF."""
    raw = read_raw(spark, source_dir, "geo")
    return raw.select("ind", "latitude", "longitude",
                      pair_coordinates_udf()("latitude", "longitude").alias("coordinates"))


def run_payload_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    capture = read_stream_capture(spark, source_dir)
    return capture.select("sequence_number", "stream_name", "shard_id",
                          F.col("data").cast("string").alias("payload"))


def run_parse_json_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location payloads parsed into one struct column per message."""
    capture = read_stream_capture(spark, source_dir).where(
        F.col("stream_name").endswith("-geo"))
    return capture.select("sequence_number", "shard_id", parse_payload(
        F.col("data").cast("string"), RAW_SCHEMAS["geo"]).alias("record"))


def run_flatten_struct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location payloads parsed and flattened into columns."""
    capture = read_stream_capture(spark, source_dir).where(
        F.col("stream_name").endswith("-geo"))
    return decode_payloads(capture, "geo", ["sequence_number", "shard_id"])


# Stream building blocks -----------------------------------------------------------

def run_stream_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every captured message read as a stream from the earliest record and
    appended to a table."""
    folder = new_work_folder(spark, "stream-source")
    start_append(open_capture(spark, source_dir), f"{folder}/messages",
                 f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/messages")


def run_stream_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location messages decoded on the stream into raw record columns."""
    folder = new_work_folder(spark, "stream-decode")
    decoded = decode_entity(open_capture(spark, source_dir), "geo")
    start_append(decoded, f"{folder}/geo", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/geo")


def run_stream_clean_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_stream_ingest_posts(spark, source_dir)


def run_stream_clean_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_stream_ingest_geo(spark, source_dir)


def run_stream_clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_stream_ingest_users(spark, source_dir)


def run_stream_append_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded user messages appended to a named table with its own checkpoint."""
    folder = new_work_folder(spark, "stream-append")
    name = f"stream_users_{folder.rsplit('-', 1)[-1]}"
    decoded = decode_entity(open_capture(spark, source_dir), "user")
    start_append(decoded, f"{folder}/users", f"{folder}/checkpoint", table=name) \
        .awaitTermination()
    return spark.table(name)


def run_stream_pipeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three independent ingestion queries run until the capture is drained."""
    folder = new_work_folder(spark, "stream-pipeline")
    started = ingest_all(lambda: open_capture(spark, source_dir), folder)
    await_all(started)
    return table_row_counts(spark, {e: p for e, (_, p) in started.items()})


# Jobs -------------------------------------------------------------------------------

def run_sample_aligned(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_sample_aligned_events(spark, source_dir)


def run_batch_pipeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_daily_batch_reports(spark, source_dir)


def run_clean_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three cleaned tables (each equals its raw table's)."""
    cleaned = {"pin": clean_posts(read_raw(spark, source_dir, "pin")),
               "geo": clean_geo(read_raw(spark, source_dir, "geo")),
               "user": clean_users(read_raw(spark, source_dir, "user"))}
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(e).alias("entity"), "rows")
             for e, df in cleaned.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
