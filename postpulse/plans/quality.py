"""Checks on landed raw records: repeated sends, lost deliveries, what the
cleaning rules null, and a quarantine of unusable posts.

Every check is one aggregation pass over its table (with map-side partial
aggregation) and returns a small report; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from postpulse.functions.rules import (
    POST_SENTINELS,
    parse_follower_count,
    parse_timestamp,
    parse_whole_number,
    sentinel_hit,
)
from postpulse.operators.cleaning import clean_posts
from postpulse.schemas import ID_COLUMNS
from postpulse.session import new_work_folder
from postpulse.sources.messages import json_field, json_object, payload_text
from postpulse.sources.sinks import store_table
from postpulse.sources.tables import read_raw, read_stream_capture

ENTITY_ORDER = ["pin", "geo", "user"]


def duplicate_summary(raw: DataFrame, entity: str) -> DataFrame:
    """One row: rows, distinct rows (NULLs equal), distinct ids, the largest
    number of rows sharing one id, and ids whose rows are not all identical."""
    id_col = ID_COLUMNS[entity]
    variants = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = variants.groupBy(id_col).agg(F.sum("_copies").alias("_rows"),
                                          F.count(F.lit(1)).alias("_variants"))
    has_id = F.col(id_col).isNotNull()
    return per_id.agg(
        F.lit(entity).alias("entity"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.col(id_col)).alias("distinct_ind"),
        F.max(F.when(has_id, F.col("_rows"))).cast("bigint").alias("max_copies"),
        F.count(F.when(has_id & (F.col("_variants") > 1), F.lit(1))).alias("conflicting_ind"))


def duplicate_draw_summary(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    parts = [duplicate_summary(posts, "pin"), duplicate_summary(geo, "geo"),
             duplicate_summary(users, "user")]
    return reduce(DataFrame.unionByName, parts)


def orphan_events(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct post ids lacking a location row, a user row, or both."""
    post_ids = posts.groupBy(F.col("index").alias("ind")).agg(
        F.count(F.lit(1)).alias("post_rows"))
    geo_ids = geo.select("ind").distinct().withColumn("has_geo", F.lit(True))
    user_ids = users.select("ind").distinct().withColumn("has_user", F.lit(True))
    joined = post_ids.join(geo_ids, "ind", "left").join(user_ids, "ind", "left")
    flagged = joined.select(
        "ind", F.coalesce("has_geo", F.lit(False)).alias("has_geo"),
        F.coalesce("has_user", F.lit(False)).alias("has_user"), "post_rows")
    return flagged.where(~F.col("has_geo") | ~F.col("has_user"))


def _rule_counts(raw: DataFrame, entity: str, rules: dict) -> DataFrame:
    counts = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                     *[F.count(F.when(cond, F.lit(1))).alias(name)
                       for name, cond in rules.items()])
    return counts.unpivot(["total_rows"], list(rules), "rule", "bad_rows").select(
        F.lit(entity).alias("entity"), "rule", F.col("bad_rows").cast("bigint"),
        F.col("total_rows").cast("bigint"))


def post_rules() -> dict:
    fc = F.col("follower_count")
    return {
        "title_sentinel": sentinel_hit("title", POST_SENTINELS["title"]),
        "description_sentinel": sentinel_hit("description", POST_SENTINELS["description"]),
        "poster_sentinel": sentinel_hit("poster_name", POST_SENTINELS["poster_name"]),
        "tag_sentinel": sentinel_hit("tag_list", POST_SENTINELS["tag_list"]),
        "image_sentinel": sentinel_hit("image_src", POST_SENTINELS["image_src"]),
        "follower_unparsed": fc.isNotNull() & parse_follower_count(fc).isNull(),
    }


def geo_rules() -> dict:
    lat, lon, ts = F.col("latitude"), F.col("longitude"), F.col("timestamp")
    return {
        "timestamp_unparsed": ts.isNotNull() & parse_timestamp(ts).isNull(),
        "coordinates_missing": lat.isNull() | lon.isNull(),
        "latitude_out_of_range": ~lat.between(-90, 90),
        "longitude_out_of_range": ~lon.between(-180, 180),
        "country_missing": F.col("country").isNull(),
    }


def user_rules() -> dict:
    age, joined = F.col("age"), F.col("date_joined")
    return {
        "age_unparsed": age.isNotNull() & parse_whole_number(age).isNull(),
        "age_under_18": parse_whole_number(age) < 18,
        "date_unparsed": joined.isNotNull() & parse_timestamp(joined).isNull(),
        "name_missing": F.col("first_name").isNull() & F.col("last_name").isNull(),
    }


def validate_landed_records(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Per (entity, rule): raw rows the rule flags, and the entity's row count."""
    parts = [_rule_counts(posts, "pin", post_rules()), _rule_counts(geo, "geo", geo_rules()),
             _rule_counts(users, "user", user_rules())]
    return reduce(DataFrame.unionByName, parts)


def quarantine_reason(raw_posts: DataFrame) -> DataFrame:
    """Raw posts with ``reason``: 'unique_id' when the id is missing, else
    'follower_count' when non-sentinel follower text cannot be parsed, else NULL."""
    fc = F.col("follower_count")
    bad_count = fc.isNotNull() & (fc != F.lit(POST_SENTINELS["follower_count"])) \
        & parse_follower_count(fc).isNull()
    reason = F.when(F.col("unique_id").isNull(), F.lit("unique_id")) \
        .when(bad_count, F.lit("follower_count"))
    return raw_posts.withColumn("reason", reason)


def quarantine_unparsed_posts(raw_posts: DataFrame, clean_path: str,
                              quarantine_path: str) -> DataFrame:
    """Write accepted posts, cleaned, to ``clean_path`` and quarantined raw
    rows, whole, with their reason to ``quarantine_path``; return the ids, follower
    texts and reasons of the quarantine."""
    flagged = quarantine_reason(raw_posts)
    store_table(clean_posts(flagged.where(F.col("reason").isNull()).drop("reason")), clean_path)
    quarantined = store_table(flagged.where(F.col("reason").isNotNull()), quarantine_path)
    return quarantined.select(F.col("index").alias("ind"), "unique_id", "follower_count", "reason")


def producer_retry_summary(messages: DataFrame) -> DataFrame:
    """Producer retries per stream: a payload sent under several sequence
    numbers (exact copies of one message, equal in stream, shard and
    sequence number, count once). Per stream: distinct payloads, payloads
    sent more than once, retries (sends beyond the first), the most sends
    of one payload and the longest time from a payload's first to last send."""
    sends = messages.dropDuplicates(["stream_name", "shard_id", "sequence_number"])
    per_payload = sends.groupBy("stream_name", "data").agg(
        F.count(F.lit(1)).alias("_sends"),
        (F.unix_micros(F.max("approximate_arrival_timestamp"))
         - F.unix_micros(F.min("approximate_arrival_timestamp"))).alias("_span"))
    return per_payload.groupBy("stream_name").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.when(F.col("_sends") > 1, F.lit(1))).alias("retried_payloads"),
        F.sum(F.col("_sends") - 1).cast("bigint").alias("retries"),
        F.max("_sends").alias("max_sends"),
        (F.max("_span") / F.lit(1_000_000.0)).alias("max_retry_seconds"))


def cross_stream_completeness(messages: DataFrame) -> DataFrame:
    """Per UTC hour: events whose post, location and user messages all arrived,
    and those that lack one part or two.

    An event counts in the hour of its earliest message, whenever the others
    arrive. Messages that can't be decoded or lack an id count as not arrived.
    """
    parts = {"post": "pin", "location": "geo", "user": "user"}
    record = json_object(payload_text("data"))
    ids = [F.when(F.col("stream_name").endswith(f"-{entity}"),
                  json_field(record, StructField(ID_COLUMNS[entity], LongType())))
           for entity in parts.values()]
    events = messages.select(F.coalesce(*ids).alias("ind"), "stream_name",
                             "approximate_arrival_timestamp") \
        .where(F.col("ind").isNotNull()).groupBy("ind").agg(
            F.min("approximate_arrival_timestamp").alias("first"),
            *(F.max(F.col("stream_name").endswith(f"-{entity}").cast("int")).alias(part)
              for part, entity in parts.items()))
    arrived = F.col("post") + F.col("location") + F.col("user")
    return events.groupBy(F.window("first", "1 hour").start.alias("hour_start")).agg(
        F.count("*").alias("events"), F.count_if(arrived == 3).alias("complete"),
        *(F.count_if((arrived == 2) & (F.col(part) == 0)).alias(f"missing_{part}")
          for part in parts),
        F.count_if(arrived == 1).alias("missing_two"))


# Runners over a source folder of raw tables ---------------------------------

def _raw(spark: SparkSession, source_dir: str):
    return [read_raw(spark, source_dir, e) for e in ENTITY_ORDER]


def run_duplicate_draw_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_draw_summary(*_raw(spark, source_dir))


def run_orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_events(*_raw(spark, source_dir))


def run_validate_landed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_landed_records(*_raw(spark, source_dir))


def run_quarantine_unparsed_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = new_work_folder(spark, "quarantine")
    return quarantine_unparsed_posts(read_raw(spark, source_dir, "pin"),
                                     f"{folder}/clean_posts", f"{folder}/quarantined_posts")


def run_producer_retry_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return producer_retry_summary(read_stream_capture(spark, source_dir))


def run_cross_stream_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return cross_stream_completeness(read_stream_capture(spark, source_dir))
