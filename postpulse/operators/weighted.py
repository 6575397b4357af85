"""Joins with multiplicity, computed on pre-aggregated inputs.

Posting events repeat: one ``ind`` can appear many times in each raw table,
and an inner join of m posts with n locations of one ``ind`` yields m x n
rows. Materialising those rows grows with the square of the repeat count,
and one hot ``ind`` would land all its pairs in one task.

Instead, each side is first collapsed to its distinct ``(ind, columns)``
rows with a ``weight`` (the number of copies), using a hash aggregate with
map-side combine, and only then joined; the joined weight is the product of
the side weights. Every count over the joined rows is then a sum of weights,
and every max/min/distinct is unaffected by weights. The shuffled data is the
number of distinct variants, not the number of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT = "weight"


def weigh(df: DataFrame, columns: list[str], weight: str = WEIGHT) -> DataFrame:
    """Collapse identical ``columns`` tuples into one row carrying their count."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(weight))


def weighted_join(*sides: DataFrame, on: str = "ind", weight: str = WEIGHT) -> DataFrame:
    """Inner-join weighted tables on ``on``; the result's weight is the product.

    Equivalent, as a bag of rows expanded by weight, to the inner join of the
    unweighted tables. NULL keys never match. Each side is shuffled once to be
    counted and once, already reduced, to be joined.
    """
    renamed = []
    for i, side in enumerate(sides):
        renamed.append(side.withColumnRenamed(weight, f"_w{i}"))
    joined = renamed[0]
    for side in renamed[1:]:
        joined = joined.join(side, on, "inner")
    product = F.col("_w0")
    for i in range(1, len(sides)):
        product = product * F.col(f"_w{i}")
    return joined.withColumn(weight, product).drop(*[f"_w{i}" for i in range(len(sides))])


def expand_weights(df: DataFrame, weight: str = WEIGHT, spread_key: str | None = None,
                   piece_rows: int = 100_000) -> DataFrame:
    """Turn each weighted row into ``weight`` plain rows.

    Heavy rows are first cut into pieces of at most ``piece_rows`` copies and
    the pieces are hash-spread over tasks, so a row standing for billions of
    copies is expanded by many tasks rather than one.
    """
    pieces = F.sequence(F.lit(0).cast("bigint"),
                        F.ceil(F.col(weight) / F.lit(piece_rows)).cast("bigint") - 1)
    cut = df.withColumn("_piece", F.explode(pieces)).withColumn(
        "_piece_rows",
        F.least(F.lit(piece_rows).cast("bigint"),
                F.col(weight) - F.col("_piece") * F.lit(piece_rows)))
    keys = [F.col(spread_key)] if spread_key else []
    cut = cut.repartition(*keys, F.col("_piece"))
    out = cut.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                       F.col("_piece_rows"))))
    return out.drop("_piece", "_piece_rows", "_copy", weight)
