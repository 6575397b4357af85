"""Reloading chosen partitions of the landed topics into the clean tables.

A run writes the clean rows of its partitions next to the stored ones, under a name of
its own. Only then does it add one file to the list of commits, which names that run for
each of its partitions. Readers follow the newest commit of each partition, so all three
tables change together; what a stopped run has written is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.cleaning import CLEANERS
from postpulse.schemas import RAW_SCHEMAS
from postpulse.sources.messages import parse_payload
from postpulse.sources.sinks import read_if_present
from postpulse.sources.topics import topic_folder


def read_partitions(spark: SparkSession, root: str, prefix: str, entity: str,
                    partitions: Sequence[int] | None = None) -> DataFrame:
    """Raw records of a topic with their ``partition``; only the given ones are read."""
    lines = spark.read.schema("value string, partition int").text(topic_folder(root, prefix, entity))
    if partitions is not None:
        lines = lines.where(F.col("partition").isin(list(partitions)))
    return lines.select("partition", parse_payload(F.col("value"), RAW_SCHEMAS[entity]).alias("record")) \
        .select("partition", "record.*")


def _commits(spark: SparkSession, target: str) -> DataFrame:
    """The run whose rows count, for each partition."""
    commits = read_if_present(spark, f"{target}/commits")
    if commits is None:
        return spark.createDataFrame([], "partition int, run string, number long")
    return commits.groupBy("partition").agg(F.max_by("run", "number").alias("run"),
                                            F.max("number").alias("number"))


def commit(spark: SparkSession, target: str, partitions: Sequence[int], run: str) -> None:
    """Make the rows of ``run`` count, in one step for all partitions and tables."""
    number = (_commits(spark, target).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(p, run, number) for p in partitions],
                          "partition int, run string, number long") \
        .coalesce(1).write.mode("append").parquet(f"{target}/commits")


def reload_partitions(spark: SparkSession, root: str, prefix: str, target: str,
                      partitions: Sequence[int] | None = None) -> None:
    """Replace the clean rows of ``partitions`` with those landed now.

    Without ``partitions``, all that are landed or stored are reloaded. A partition that is
    no longer landed has no rows afterwards. Running it again gives the same tables.
    """
    if partitions is None:
        landed = [read_partitions(spark, root, prefix, entity).select("partition")
                  for entity in CLEANERS]
        found = reduce(DataFrame.union, [*landed, _commits(spark, target).select("partition")])
        partitions = [row.partition for row in found.distinct().collect()]
    if not partitions:
        return
    run = uuid.uuid4().hex
    for entity, clean in CLEANERS.items():
        raw = read_partitions(spark, root, prefix, entity, partitions)
        clean(raw, ["partition"]).withColumn("run", F.lit(run)).write.mode("append") \
            .partitionBy("partition", "run").parquet(f"{target}/{entity}")
    commit(spark, target, partitions, run)


def read_clean(spark: SparkSession, target: str, entity: str) -> DataFrame | None:
    """A clean table with its ``partition`` column; None if nothing was ever stored."""
    stored = read_if_present(spark, f"{target}/{entity}")
    if stored is None:
        return None
    return stored.join(_commits(spark, target), ["partition", "run"], "left_semi").drop("run")


def partition_rows(spark: SparkSession, target: str) -> DataFrame:
    """``row_count`` of each ``entity`` and ``partition``, 0 for partitions without rows."""
    parts = []
    for entity in CLEANERS:
        known = _commits(spark, target).select(F.lit(entity).alias("entity"), "partition")
        stored = read_clean(spark, target, entity)
        counts = known.select("partition").limit(0).withColumn("n", F.lit(0).cast("long")) \
            if stored is None else stored.groupBy("partition").agg(F.count("*").alias("n"))
        parts.append(known.join(counts, "partition", "left").select(
            "entity", "partition", F.coalesce("n", F.lit(0)).alias("row_count")))
    return reduce(DataFrame.unionByName, parts)
