"""Joins that keep every joined row and split frequent ids over tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from postpulse.operators.spread_join import spread_join
from postpulse.plans import analytics
from postpulse.plans.reports import load_clean
from tests.compare import assert_same_bag


@pytest.mark.parametrize("frequent_side", [0, 1, 2])
def test_frequent_ids_give_every_joined_row(spark, frequent_side):
    def table(name, copies):
        ids = [7] * copies + [1, 2, 2, None]
        return spark.createDataFrame([(i, name) for i in ids], f"ind bigint, {name} string")

    sides = [table(name, 60 if number == frequent_side else 3)
             for number, name in enumerate(["a", "b", "c"])]
    plain = sides[0].join(sides[1], "ind").join(sides[2], "ind")
    for split_above in (1, 10, 1_000):
        got = spread_join(*sides, split_above=split_above, pieces=4)
        assert got.columns == plain.columns
        assert_same_bag(got.collect(), plain.collect())


def test_a_frequent_id_is_joined_by_many_tasks(spark):
    left = spark.range(4_000).select(F.lit(7).cast("bigint").alias("ind"))
    right = spark.createDataFrame([(7, "x"), (8, "y")], "ind bigint, b string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = spread_join(left, right, split_above=100, pieces=50)
        sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 4_000
    assert len(sizes) > 1 and max(sizes) < 3_000


def test_wide_rows_are_shuffled_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = analytics.enriched_events(*load_clean(spark, sf0001)) \
            ._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"Exchange hashpartitioning\(ind#\d+L?, _piece", plan)) == 3
    assert "Exchange RoundRobin" not in plan
