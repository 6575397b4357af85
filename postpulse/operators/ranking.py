"""Top-per-group, rank-in-group and rows-at-maximum.

``best_per_group`` picks one row per group as an aggregate: the minimum of a
struct whose leading fields encode the requested order. It combines partial
results map-side and needs no window, so a hot group is reduced by every map
task before any shuffle and costs no more than any other; it is the choice
for "the top row of each group".
``top_k_per_group`` numbers rows with ``row_number`` for k > 1; Spark inserts a
partial per-group limit before the shuffle, so each map task sends at most k
rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType, IntegralType

#: One ordering term: (column, "asc" | "desc", "first" | "last" for NULLs).
Order = tuple[str, str, str]


def _order_fields(df: DataFrame, order: Sequence[Order]) -> list:
    fields = []
    for i, (name, direction, nulls) in enumerate(order):
        c = F.col(name)
        null_flag = c.isNull() if nulls == "last" else c.isNotNull()
        if direction == "asc":
            value = c
        else:
            dtype = df.schema[name].dataType
            if isinstance(dtype, IntegralType):
                value = -c.cast("decimal(20,0)")
            elif isinstance(dtype, (FractionalType, DecimalType)):
                value = -c
            else:
                raise ValueError(f"descending order needs a numeric column: {name}")
        fields += [null_flag.alias(f"_o{i}n"), value.alias(f"_o{i}v")]
    return fields


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Order],
                   payload: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form a group): the row first in
    ``order``, returning ``keys`` then ``payload`` columns. Rows equal in the
    order are tie-broken by the payload values, so the result is deterministic.
    """
    packed = F.struct(*_order_fields(df, order), *[F.col(p).alias(p) for p in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{p}").alias(p) for p in payload])


def order_columns(order: Sequence[Order]) -> list:
    cols = []
    for name, direction, nulls in order:
        c = F.col(name)
        if direction == "asc":
            c = c.asc_nulls_last() if nulls == "last" else c.asc_nulls_first()
        else:
            c = c.desc_nulls_last() if nulls == "last" else c.desc_nulls_first()
        cols.append(c)
    return cols


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Order],
                  rank_col: str = "rank") -> DataFrame:
    """Number each group's rows 1, 2, 3, ... in ``order`` (no shared numbers)."""
    window = Window.partitionBy(*keys).orderBy(*order_columns(order))
    return df.withColumn(rank_col, F.row_number().over(window))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Order], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered in ``rank_col``."""
    return rank_in_group(df, keys, order, rank_col).where(F.col(rank_col) <= k)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals the column's maximum over the whole input.

    The maximum is a scalar subquery inside the same plan (no round trip
    through the driver); every tied row stays, and an all-NULL column gives
    no rows.
    """
    top = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == top)


def rank_in_group_spread(df: DataFrame, keys: Sequence[str], order: Sequence[Order],
                         rank_col: str = "rank") -> DataFrame:
    """:func:`rank_in_group` for groups of any size.

    A window sorts each group inside one task, so a group holding a third of
    the rows is ranked by one task. Here the rows are range-partitioned and
    sorted by (keys, order, every other column), so a large group spans many
    tasks; each row's number is its place inside its partition plus the
    group's rows in earlier partitions, taken from a small table with one
    row per (partition, group). Rows equal in every column are
    interchangeable; all others get the same numbers as with a window.
    """
    rest = [c for c in df.columns if c not in set(keys) | {o[0] for o in order}]
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + order_columns(order) \
        + [F.col(c).asc_nulls_first() for c in rest]
    tagged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols) \
        .withColumn("_part", F.spark_partition_id()) \
        .withColumn("_local", F.monotonically_increasing_id())
    pieces = tagged.groupBy("_part", *keys).agg(F.min("_local").alias("_first"),
                                                F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    renamed = pieces.select(F.col("_part").alias("_p2"), *[F.col(k).alias(f"_k_{k}") for k in keys],
                            "_first", "_before")
    cond = F.col("_part") == F.col("_p2")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = tagged.join(renamed, cond)
    return joined.withColumn(rank_col, (F.col("_local") - F.col("_first") + F.col("_before")
                                        + F.lit(1)).cast("int")) \
        .select(*df.columns, rank_col)
