"""Lower quantiles per group, approximate and exact.

The lower p-quantile of a group is the smallest value v with at least a
fraction p of the group's non-NULL values at most v (for 1, 2, 3, 4 the lower
median is 2).

* ``approx_lower_quantile`` is Spark's mergeable quantile sketch
  (``percentile_approx``): partial sketches are built map-side and merged, so
  its cost does not depend on group size. Its rank error is at most
  ``1 / accuracy`` of the group size.
* ``exact_lower_quantile`` is exact and treats groups of every size alike.
  Values are counted per (group, value) and range-sorted over the tasks, so a
  large group spans many of them. The counts of each task's piece tell in which
  piece a group's target rank lies, and only that piece is searched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import materialize

#: Default sketch accuracy: rank error below 1/100,000 of the group size.
DEFAULT_ACCURACY = 100_000


def approx_lower_quantile(value: Column | str, p: float | Sequence[float],
                          accuracy: int = DEFAULT_ACCURACY) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    if isinstance(p, (list, tuple)):
        return F.percentile_approx(c, F.array(*[F.lit(float(x)) for x in p]), accuracy)
    return F.percentile_approx(c, float(p), accuracy)


def exact_lower_quantile(df: DataFrame, keys: Sequence[str], value: str, p: float = 0.5,
                         out: str = "quantile") -> DataFrame:
    """Exact lower ``p``-quantile of ``value`` per ``keys`` group.

    Returns one row per group that has at least one non-NULL value; groups
    with only NULLs are absent (callers left-join from their group list).
    NULL keys form their own group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value) \
        .agg(F.count(F.lit(1)).alias("_n"))
    # Stored, so that both branches below see the same pieces.
    pieces = materialize(counts.repartitionByRange(*keys, value)
                         .withColumn("_piece", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    target = pieces.groupBy(*keys, "_piece").agg(F.sum("_n").alias("_rows")) \
        .withColumn("_rank", F.ceil(F.sum("_rows").over(group) * F.lit(float(p)))) \
        .withColumn("_before", F.sum("_rows").over(so_far) - F.col("_rows")) \
        .where(F.col("_rank").between(F.col("_before") + 1, F.col("_before") + F.col("_rows"))) \
        .select(*keys, "_piece", (F.col("_rank") - F.col("_before")).alias("_rank"))
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return null_safe_join(pieces, target, [*keys, "_piece"], "inner") \
        .withColumn("_reached", F.sum("_n").over(running)) \
        .where(F.col("_reached") >= F.col("_rank")) \
        .groupBy(*keys).agg(F.min(value).alias(out))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal, keeping one copy of each key."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
