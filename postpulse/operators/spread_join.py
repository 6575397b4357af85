"""Inner joins that return every joined row, also where one id is very frequent.

Each table is shuffled once. All rows of one id would meet in one task, so the
most frequent ids are found first, from the id column alone. Such an id's rows
in the table that has most of them are dealt out over many pieces, and its rows
in the other tables are copied to every piece. The joined rows outnumber these
copies, since each piece holds rows to join them with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many ids are split. Any other id has less than this share of all rows.
MOST_SPLIT_IDS = 1_000


def frequent_ids(sides: list[DataFrame], on: str, split_above: int) -> DataFrame:
    """Ids with more than ``split_above`` rows in one table, at most
    :data:`MOST_SPLIT_IDS`, with the number of the table that has most of them."""
    ids = reduce(DataFrame.unionAll, [
        side.select(on, F.lit(number).alias("_side")) for number, side in enumerate(sides)])
    most = F.greatest(*[F.struct(F.count_if(F.col("_side") == number).alias("rows"),
                                 F.lit(number).alias("side")) for number in range(len(sides))])
    return ids.groupBy(on).agg(most.alias("_most")).where(F.col("_most.rows") > split_above) \
        .orderBy(F.desc("_most.rows"), on).limit(MOST_SPLIT_IDS) \
        .select(on, F.col("_most.side").alias("_split_side"))


def spread_join(*sides: DataFrame, on: str = "ind", split_above: int = 100_000,
                pieces: int = 200) -> DataFrame:
    """Inner join of ``sides`` on ``on``: a x b x c rows for an id with a, b and c
    rows. NULL ids never match. The tables should be read from storage, so that a
    repeated task deals its rows out as before."""
    present = [side.where(F.col(on).isNotNull()) for side in sides]
    frequent = F.broadcast(frequent_ids(present, on, split_above))  # MOST_SPLIT_IDS rows
    everywhere = F.sequence(F.lit(0), F.lit(pieces - 1))
    cut = []
    for number, side in enumerate(present):
        dealt = F.array(F.pmod(F.col("_row"), F.lit(pieces)).cast("int"))
        cut.append(
            side.withColumn("_row", F.monotonically_increasing_id()).join(frequent, on, "left")
            .withColumn("_piece", F.explode(
                F.when(F.col("_split_side").isNull(), F.array(F.lit(0)))
                .when(F.col("_split_side") == number, dealt).otherwise(everywhere)))
            .drop("_row", "_split_side"))
    return reduce(lambda a, b: a.join(b, [on, "_piece"]), cut).drop("_piece")
