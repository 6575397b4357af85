"""Sketch reports, tag components, the poster dimension and the models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from postpulse.operators.graph import connected_components
from postpulse.plans import dimension, follower_history, sketches
from postpulse.plans.reports import load_clean
from tests.compare import reference_rows


def test_distinct_posters_within_error_at_larger_scale(spark):
    from tests.conftest import data_dir
    source = data_dir("sf0.1")
    got = {r.country: r.posters for r in
           sketches.run_approx_distinct_posters_by_country(spark, source).collect()}
    exact = {r[0]: r[1] for r in reference_rows(source, "approx_distinct_posters_by_country")}
    assert set(got) == set(exact)
    for country, n in exact.items():
        if n <= 100:
            assert got[country] == n
        else:
            assert abs(got[country] - n) <= 0.05 * n


def test_daily_sketches_merge_to_the_same_estimate(spark, sf001):
    posts, geo, _ = load_clean(spark, sf001)
    daily = sketches.daily_poster_sketches(posts, geo)
    by_year = daily.withColumn("year", F.year("day"))
    yearly = by_year.groupBy("country", "year").agg(F.hll_union_agg("sketch").alias("sketch"))
    direct = {r.country: r.posters for r in
              sketches.merge_poster_sketches(daily, ["country"]).collect()}
    via_years = {r.country: r.posters for r in
                 sketches.merge_poster_sketches(yearly, ["country"]).collect()}
    assert direct == via_years


def test_components_of_a_small_graph(spark):
    # made-up graph: a chain 1-2-3-4, a pair 7-5 and a lone vertex 9
    vertices = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 7, 9]], "id int")
    edges = spark.createDataFrame([(4, 3), (2, 3), (1, 2), (7, 5)], "src int, dst int")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 7: 5, 9: 9}


def test_merging_batches_in_any_order_or_twice_gives_one_merge(spark, odd, tmp_path):
    posts, geo, _ = load_clean(spark, odd)
    obs = dimension.poster_observations(posts, geo)
    parts = [obs.where(F.pmod(F.col("ind"), F.lit(3)) == i) for i in range(3)]
    once = str(tmp_path / "once")
    dimension.merge_posters(spark, obs, once)
    split = str(tmp_path / "split")
    for part in [parts[2], parts[0], parts[2], parts[1], parts[0]]:
        dimension.merge_posters(spark, part, split)
    a = sorted(dimension.read_posters(spark, once).collect())
    b = sorted(dimension.read_posters(spark, split).collect())
    assert a == b
    # one more post of one poster rewrites one bucket
    dimension.merge_posters(spark, obs.limit(1), once)
    versions = spark.read.parquet(f"{once}/posters").groupBy("batch_id").agg(
        F.count_distinct("bucket").alias("buckets")).collect()
    assert {row.batch_id: row.buckets for row in versions}[1] == 1
    assert sorted(dimension.read_posters(spark, once).collect()) == a


def test_late_posts_split_and_join_follower_periods(spark, tmp_path):
    def merge(*rows):  # made-up posts of one poster: id, count and time
        observed = spark.createDataFrame([("Ann", *row) for row in rows],
                                         "poster_name string, ind long, follower_count int, at string")
        follower_history.merge_history(observed.select(
            "poster_name", "ind", "follower_count", F.to_timestamp("at").alias("timestamp")),
            str(tmp_path))
        found = follower_history.read_history(spark, str(tmp_path)).orderBy("valid_from").collect()
        return [(str(r.valid_from)[5:13], r.valid_to and str(r.valid_to)[5:13], r.follower_count,
                 r.events) for r in found]

    first = [(1, 10, "2020-01-01 05:00:00"), (2, 10, "2020-01-03 05:00:00"),
             (3, 20, "2020-01-03 09:00:00")]
    two = [("01-01 05", "01-03 09", 10, 2), ("01-03 09", None, 20, 1)]
    assert merge(*first) == two
    assert merge(*first[1:]) == two
    assert merge((4, 30, "2020-01-02 05:00:00")) == [
        ("01-01 05", "01-02 05", 10, 1), ("01-02 05", "01-03 05", 30, 1),
        ("01-03 05", "01-03 09", 10, 1), ("01-03 09", None, 20, 1)]
    # a larger count at the same time takes the place of the smaller one
    assert merge((2, 30, "2020-01-03 05:00:00")) == [
        ("01-01 05", "01-02 05", 10, 1), ("01-02 05", "01-03 09", 30, 2), ("01-03 09", None, 20, 1)]
