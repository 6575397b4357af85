"""A poster dimension table kept current by merging batches of posts.

Two tables are stored:

* ``posters``: a row for each poster name with the follower count seen at the latest post
  time (ties to the larger count), that time, and the number of posts;
* ``members``: the distinct (poster name, ind) pairs behind it, each with its latest
  time and count.

Both are split into buckets by a hash of the name. A merge reads and rewrites only the
buckets that its batch touches, as new versions, so a reader never sees a half-written one.
Members combine by maximum and set union, and posters are worked out from them; so merging
batches in any order, or the same batch twice, gives the same table as one merge of
everything, and a merge that stopped half-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.plans.reports import load_clean
from postpulse.session import new_work_folder
from postpulse.sources.sinks import read_if_present
from postpulse.streaming.stateful import newest_versions, write_batch

BUCKETS = 256


def poster_observations(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """(poster_name, ind, follower_count, timestamp) of joined rows with all
    three values present, one row per distinct combination."""
    p = posts.where(F.col("poster_name").isNotNull() & F.col("follower_count").isNotNull()) \
        .select("ind", "poster_name", "follower_count").distinct()
    g = geo.where(F.col("timestamp").isNotNull()).select("ind", "timestamp").distinct()
    return p.join(g, "ind")


def _latest() -> list:
    """The latest time and the largest count at that time."""
    best = F.max(F.struct("last_seen", "follower_count"))
    return [best["follower_count"].alias("follower_count"), best["last_seen"].alias("last_seen")]


def merge_posters(spark: SparkSession, observations: DataFrame, target: str,
                  buckets: int = BUCKETS) -> None:
    """Merge a batch of poster observations into the tables at ``target``."""
    bucket = F.pmod(F.xxhash64("poster_name"), F.lit(buckets)).cast("int").alias("bucket")
    new = observations.withColumnRenamed("timestamp", "last_seen") \
        .groupBy("poster_name", "ind").agg(*_latest()).select("*", bucket).persist()
    touched = [row.bucket for row in new.select("bucket").distinct().collect()]
    if touched:
        version, members = 0, new
        stored = read_if_present(spark, f"{target}/members")
        if stored is not None:
            version = stored.agg(F.max("batch_id")).first()[0] + 1
            old = newest_versions(stored.where(F.col("bucket").isin(touched)))
            members = old.unionByName(new).groupBy("bucket", "poster_name", "ind").agg(*_latest())
        write_batch(members.hint("rebalance", "bucket"), f"{target}/members", version,
                    ["bucket"])
        merged = spark.read.parquet(f"{target}/members").where(F.col("batch_id") == version)
        posters = merged.groupBy("bucket", "poster_name").agg(
            *_latest(), F.count("*").alias("posts"))
        write_batch(posters.hint("rebalance", "bucket"), f"{target}/posters", version, ["bucket"])
    new.unpersist()


def read_posters(spark: SparkSession, target: str) -> DataFrame:
    """The poster table as of the last merge."""
    stored = read_if_present(spark, f"{target}/posters")
    if stored is None:
        return spark.createDataFrame([], "poster_name string, follower_count int, "
                                         "last_seen timestamp, posts bigint")
    return newest_versions(stored).select("poster_name", "follower_count", "last_seen", "posts")


def run_upsert_poster_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    target = f"{new_work_folder(spark, 'posters')}/dimension"
    merge_posters(spark, poster_observations(posts, geo), target)
    return read_posters(spark, target)
