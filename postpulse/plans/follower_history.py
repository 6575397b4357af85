"""Each poster's follower counts as periods of validity, in a stored table.

``observations`` holds what posts say about their posters; ``periods`` is worked out from it.
Both are split into buckets by a hash of the name. A merge adds its observations and works
out anew the periods of the buckets that it touches. So a late post may split, join or extend
periods, and repeated or reordered batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.plans.dimension import poster_observations
from postpulse.plans.reports import load_clean
from postpulse.session import materialize, new_work_folder
from postpulse.sources.sinks import read_if_present
from postpulse.streaming.stateful import newest_versions, write_batch

BUCKETS = 256
PERIOD = ["poster_name", "valid_from", "valid_to", "follower_count", "events"]


def follower_periods(observations: DataFrame) -> DataFrame:
    """The longest runs of equal counts over each poster's successive times.

    A poster with very many posts is spread over tasks by day: runs are followed within
    each day, and a second step over the few days of a poster carries the last count and
    the current period over from day to day.
    """
    keys = ["poster_name", "day"]
    in_day = Window.partitionBy(*keys).orderBy("timestamp")
    days = Window.partitionBy("poster_name").orderBy("day")
    points = materialize(observations.groupBy("poster_name", "timestamp").agg(
        F.max("follower_count").alias("follower_count"))
        .withColumn("day", F.floor(F.unix_seconds("timestamp") / 86_400)))

    day_before = points.groupBy(*keys).agg(F.max_by("follower_count", "timestamp").alias("last")) \
        .select(*keys, F.lag("last").over(days).alias("carried"))
    before = F.coalesce(F.lag("follower_count").over(in_day), "carried")
    marked = materialize(points.join(day_before, keys).withColumn("before", before).withColumn(
        "begins", F.when(~F.col("before").eqNullSafe(F.col("follower_count")), F.col("timestamp"))))

    around = marked.groupBy(*keys).agg(F.min("begins").alias("first"), F.max("begins").alias("last"))
    around = around.select(
        *keys, F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.min("first").over(days.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    placed = marked.join(around, keys)
    periods = placed.where(F.col("begins").isNotNull()).select(
        "poster_name", F.col("begins").alias("valid_from"),
        F.coalesce(F.lead("begins").over(in_day), "later").alias("valid_to"), "follower_count")
    of_period = placed.select("poster_name", "timestamp", F.coalesce(
        F.max("begins").over(in_day), "earlier").alias("valid_from"))
    events = observations.select("poster_name", "timestamp", "ind") \
        .join(of_period, ["poster_name", "timestamp"]) \
        .select("poster_name", "valid_from", "ind").distinct() \
        .groupBy("poster_name", "valid_from").agg(F.count("*").alias("events"))
    return periods.join(events, ["poster_name", "valid_from"]).select(*PERIOD)


def merge_history(observations: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Merge a batch of poster observations into the history at ``target``."""
    spark = observations.sparkSession
    bucket = F.pmod(F.xxhash64("poster_name"), F.lit(buckets)).cast("int").alias("bucket")
    new = observations.select("*", bucket).persist()
    touched = [row.bucket for row in new.select("bucket").distinct().collect()]
    if touched:
        path = f"{target}/observations"
        stored = read_if_present(spark, path)
        version = 0 if stored is None else stored.agg(F.max("batch_id")).first()[0] + 1
        write_batch(new.hint("rebalance", "bucket"), path, version, ["bucket"])
        known = spark.read.parquet(path).where(F.col("bucket").isin(touched))
        write_batch(follower_periods(known).select("*", bucket).hint("rebalance", "bucket"),
                    f"{target}/periods", version, ["bucket"])
    new.unpersist()


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The periods as of the last merge."""
    stored = read_if_present(spark, f"{target}/periods")
    if stored is None:
        return spark.createDataFrame([], "poster_name string, valid_from timestamp, "
                                         "valid_to timestamp, follower_count int, events bigint")
    return newest_versions(stored).select(*PERIOD)


def run_poster_follower_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The follower history that the posts of a source folder show."""
    posts, geo, _ = load_clean(spark, source_dir)
    target = new_work_folder(spark, "follower-history")
    merge_history(poster_observations(posts, geo), target)
    return read_history(spark, target)
