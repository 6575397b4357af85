"""Seeded sampling of posting events across tables, and paging by position.

``draw_keys`` makes the key of draw d a pure function of (seed, d): the
first 60 bits of the MD5 digest of the text ``"<seed>:<d>"``, reduced into
the key range. The same seed and count give the same keys on any cluster and
any partitioning, with no driver-side random generator, and any SQL engine
with ``md5`` can repeat the draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators.ranking import Order, order_columns
from postpulse.operators.weighted import WEIGHT, expand_weights


def draw_keys(spark: SparkSession, n: int, seed: int, low: Column, high: Column) -> DataFrame:
    """Draws 0..n-1 with a key uniform in [low, high]; ``low``/``high`` may be
    literal or scalar-subquery columns."""
    span = high.cast("bigint") - low.cast("bigint") + F.lit(1).cast("bigint")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    hashed = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return spark.range(n).select(F.col("id").alias("draw"),
                                 (low.cast("bigint") + F.pmod(hashed, span)).alias("ind"))


def sample_aligned(spark: SparkSession, tables: dict[str, DataFrame], id_columns: dict[str, str],
                   n: int, seed: int) -> DataFrame:
    """For each draw, every row of every table whose id equals the drawn key.

    Output: draw, entity, ind, one row per matching source row, repeats
    included. Each table is reduced to per-id row counts before joining the
    draws, and the matches are expanded spread over tasks, so a hot id hit
    by many draws is not expanded in one task.
    """
    counts = {}
    for entity, df in tables.items():
        counts[entity] = df.groupBy(F.col(id_columns[entity]).cast("bigint").alias("ind")) \
            .agg(F.count(F.lit(1)).alias(WEIGHT))
    ids = None
    for per_id in counts.values():
        ids = per_id.select("ind") if ids is None else ids.unionByName(per_id.select("ind"))
    bounds = ids.agg(F.struct(F.min("ind").alias("lo"), F.max("ind").alias("hi"))).scalar()
    draws = draw_keys(spark, n, seed, bounds["lo"], bounds["hi"])
    parts = [draws.join(per_id, "ind").withColumn("entity", F.lit(entity))
             for entity, per_id in counts.items()]
    matched = parts[0]
    for p in parts[1:]:
        matched = matched.unionByName(p)
    return expand_weights(matched, spread_key="draw").select("draw", "entity", "ind")


def page_by_position(df: DataFrame, order: list[Order], offset: int, count: int,
                     position: str = "position") -> DataFrame:
    """Rows at positions ``offset`` .. ``offset + count - 1`` (0-based) of
    ``df`` sorted by ``order``, with the position as a column.

    The sort is a range-partitioned distributed sort. Each row's position is
    its partition's starting position (a running sum over the per-partition
    row counts, one small row per partition) plus its place inside the
    partition, so no task or driver ever holds more than one partition and
    any offset costs the same.
    """
    sorted_df = df.repartitionByRange(*order_columns(order)) \
        .sortWithinPartitions(*order_columns(order))
    tagged = sorted_df.withColumn("_part", F.spark_partition_id()) \
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.withColumn(
        "_start", F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).fillna(0, ["_start"]).select("_part", "_start")
    positioned = tagged.join(F.broadcast(starts), "_part") \
        .withColumn(position, F.col("_start") + F.col("_local"))
    page = positioned.where((F.col(position) >= offset) & (F.col(position) < offset + count))
    return page.select(position, *df.columns)
