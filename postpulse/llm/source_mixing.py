"""Mixing sources to target weights.

Every document gets a hash-random key. Within a source, documents sorted by
that key are taken until the source's budget of words is spent; a budget above
the source's size repeats the whole source first. The sort and the running
sums are distributed: keys are uniform, so equal key ranges ("slices", named by
the key's leading bits) hold equal shares of a source, however large it is. A document's position is the
sum of the slices before its own plus the running sum inside its slice.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.session import materialize
from postpulse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: Sequence[float], weights: Sequence[float], total: float,
                   max_epochs: float) -> list[float]:
    """Split ``total`` by weight, no share above ``max_epochs`` times its size.

    What a full source can't take is shared again by weight among the others,
    until no share is above its limit. If all are full, the rest is left over.
    """
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= max_epochs * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
            left -= targets[i]
        open_ -= full
    return targets


def mix_key(id_column: str, text: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_column), F.col(text))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: int = 2, id_column: str = "doc_id", text: str = "text",
                source: str = "source", slice_bits: int = 12, seed: int = 42) -> DataFrame:
    """How many words the mix takes of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (words wanted of the source),
    ``copies`` (times the document is in the mix), ``taken`` (words taken) and
    ``key`` (the document's random key).
    Sources in code-point order, null last, have ``weights`` in turn; together
    they share ``share`` times all words. Documents are taken whole: the one
    that crosses the budget is taken if more than half of it fits.

    Null texts have size 0. Repeated rows count each; which of several equal
    rows is taken once more makes no difference. An empty table gives an empty
    result. Other columns of ``docs`` play no part. One row per source reaches
    the driver.
    """
    spark = docs.sparkSession
    key = mix_key(id_column, text, seed)
    sized = materialize(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        key.alias("key"), F.shiftrightunsigned(key, 64 - slice_bits).alias("slice")))

    of_slice = materialize(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")))
    totals = sorted(of_slice.groupBy("source").agg(F.sum("words")).collect(),
                    key=lambda row: (row[0] is None, row[0] or ""))
    sizes = [row[1] for row in totals]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                             share * sum(sizes), max_epochs)
    budgets = spark.createDataFrame(pa.table({  # needs no Python workers
        "budget_source": pa.array([row[0] for row in totals], pa.string()),
        "source_size": pa.array(sizes, pa.int64()), "target": pa.array(targets, pa.float64())}))

    earlier = Window.partitionBy("source").orderBy("slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = of_slice.select(
        F.col("source").alias("offset_source"), F.col("slice").alias("offset_slice"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before_slice")) \
        .join(budgets, F.col("offset_source").eqNullSafe(F.col("budget_source"))) \
        .drop("budget_source")

    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))) \
        .join(offsets, F.col("source").eqNullSafe(F.col("offset_source"))
              & (F.col("slice") == F.col("offset_slice")))
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("before_slice") + F.col("before") + F.col("size") / 2
    copies = epochs + F.when(middle < rest, 1).otherwise(0)
    return placed.withColumn("copies", copies.cast("int")).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"), "key")


def draw_mix(docs: DataFrame, id_column: str = "doc_id", text: str = "text", seed: int = 42,
             **plan) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it.

    All columns stay. Equal rows are all taken as often as the first of them.
    """
    mix = mix_sources(docs, id_column=id_column, text=text, seed=seed, **plan)
    times = mix.where("copies > 0").groupBy("key").agg(F.max("copies").alias("copies")) \
        .select(F.col("key").alias("_mix_key"), F.sequence(F.lit(1), "copies").alias("_mix_copies"))
    return docs.withColumn("_mix_key", mix_key(id_column, text, seed)).join(times, "_mix_key") \
        .select(*docs.columns, F.explode("_mix_copies").alias("_mix_copy")).drop("_mix_copy")


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that the default mix takes of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).drop("key")
