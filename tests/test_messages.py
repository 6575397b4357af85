"""Message envelopes round-trip; aligned sampling; ranking for large groups."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from postpulse.operators.ranking import rank_in_group, rank_in_group_spread
from postpulse.operators.sampling import sample_aligned
from postpulse.schemas import ID_COLUMNS
from postpulse.sources.tables import read_raw
from tests.compare import assert_same_bag

ENTITIES = ["pin", "geo", "user"]


def _tables(spark, source):
    return {e: read_raw(spark, source, e) for e in ENTITIES}


def test_sample_is_aligned_repeatable_and_complete(spark, odd):
    tables = _tables(spark, odd)
    got = sample_aligned(spark, tables, ID_COLUMNS, 500, seed=3)
    again = sample_aligned(spark, tables, ID_COLUMNS, 500, seed=3)
    assert_same_bag(got.collect(), again.collect())
    assert got.groupBy("draw").agg(F.count_distinct("ind").alias("n")).where("n > 1").count() == 0
    ids = None
    for e, df in tables.items():
        one = df.select(F.col(ID_COLUMNS[e]).alias("ind"))
        ids = one if ids is None else ids.unionByName(one)
    lo, hi = ids.agg(F.min("ind"), F.max("ind")).first()
    assert got.where((F.col("ind") < lo) | (F.col("ind") > hi)).count() == 0
    # every drawn key brings all rows of that key in each table
    per_draw = got.groupBy("draw", "entity", "ind").count()
    for entity, df in tables.items():
        counts = df.groupBy(F.col(ID_COLUMNS[entity]).alias("ind")).agg(
            F.count(F.lit(1)).alias("expected"))
        joined = per_draw.where(F.col("entity") == entity).join(counts, "ind")
        assert joined.where(F.col("count") != F.col("expected")).count() == 0
        assert per_draw.where(F.col("entity") == entity).count() == joined.count()


def test_spread_ranking_equals_window_ranking(spark, odd):
    posts = read_raw(spark, odd, "pin").select("index", "category", "poster_name",
                                               "follower_count", "unique_id")
    # make one category hold most rows, as a hot group would
    posts = posts.withColumn("category", F.when(F.col("index") % 5 > 0, F.lit("hot"))
                             .otherwise(F.col("category")))
    order = [("follower_count", "desc", "last"), ("poster_name", "asc", "last"),
             ("index", "asc", "first"), ("unique_id", "asc", "first")]
    spread = rank_in_group_spread(posts.repartition(13), ["category"], order)
    window = rank_in_group(posts, ["category"], order)
    assert_same_bag(spread.collect(), window.collect())


def test_keyed_messages_can_spread_keys_by_id(spark, odd):
    from postpulse.sources.messages import encode_keyed_messages
    posts = read_raw(spark, odd, "pin")
    msgs = encode_keyed_messages(posts, "pin", "abc", key_column="index")
    keys = msgs.select(F.get_json_object("message", "$.PartitionKey").alias("k"),
                       F.col("ind").cast("string").alias("ind"))
    assert keys.where(F.col("k") != F.col("ind")).count() == 0
