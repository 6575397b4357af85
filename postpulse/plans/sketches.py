"""Approximate reports built on mergeable sketches and one-pass counts.

* Distinct posters use Apache DataSketches HLL sketches (``hll_sketch_agg``):
  a sketch per (country, day) is stored as a small binary value, and any set
  of days merges with ``hll_union_agg`` without revisiting the posts. Small
  counts are exact (the sketch keeps every coupon until it grows large) and
  at ``lg_k`` 14 the relative error is about 1%.
* Follower quartiles use Spark's quantile sketch (``percentile_approx``).
* Frequent tags are counted in one aggregation pass with map-side combining,
  which gives exact counts; the frequency cut-off is a scalar subquery over
  the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.quantiles import approx_lower_quantile
from postpulse.plans.analytics import tag_uses
from postpulse.plans.reports import load_clean

#: HLL sketch size: 2^14 buckets, about 0.8% standard error.
DEFAULT_LG_K = 14

#: Share of all tag uses a tag needs to be reported as frequent.
FREQUENT_TAG_SHARE = 0.01


def daily_poster_sketches(posts: DataFrame, geo: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One HLL sketch of poster names per (country, UTC post day); NULL days
    form their own day and NULL names are not counted, so a country whose
    posts have no name still appears, with zero posters. Store these daily
    and merge any range of days."""
    names = posts.select("ind", "poster_name").distinct()
    places = geo.select("ind", "country", F.to_date("timestamp").alias("day")).distinct()
    return names.join(places, "ind").groupBy("country", "day").agg(
        F.hll_sketch_agg("poster_name", lg_k).alias("sketch"))


def merge_poster_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Union stored sketches per ``by`` and estimate distinct posters."""
    return sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("posters"))


def approx_distinct_posters_by_country(posts: DataFrame, geo: DataFrame,
                                       lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct poster names per country (merged daily sketches)."""
    return merge_poster_sketches(daily_poster_sketches(posts, geo, lg_k), ["country"])


def approx_follower_quantiles_by_category(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate lower quartiles of follower counts per category over
    distinct (poster_name, follower_count) pairs; ``n`` is the number of pairs
    with a count. Rank error is at most 1/``accuracy`` of the group size."""
    pairs = posts.select("category", "poster_name", "follower_count").distinct()
    quartiles = approx_lower_quantile("follower_count", [0.25, 0.5, 0.75], accuracy)
    return pairs.groupBy("category").agg(
        F.count("follower_count").alias("n"), quartiles.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"),
        F.col("_q")[2].alias("q3"))


def approx_top_tags(posts: DataFrame, share: float = FREQUENT_TAG_SHARE) -> DataFrame:
    """Tags used at least ``share`` of all tag uses, with their use counts."""
    counts = tag_uses(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("uses_estimate"))
    total = counts.select(F.sum("uses_estimate")).scalar()
    return counts.where(F.col("uses_estimate") >= total * F.lit(share))


# Runners over a source folder of raw tables ---------------------------------

def run_approx_distinct_posters_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return approx_distinct_posters_by_country(posts, geo)


def run_approx_follower_quantiles_by_category(spark: SparkSession,
                                              source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return approx_follower_quantiles_by_category(posts)


def run_approx_top_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return approx_top_tags(posts)
