"""Incremental loading of landed topic files into the clean tables.

Each entity's topic folder is read as a file stream: the stream's checkpoint
durably records which files have been loaded, so a run reads only files
landed since the last run, and a run that stopped midway is simply run again
(a file is committed to the clean table and to the checkpoint together, by
Spark's exactly-once file sink). Every run processes what is present and
stops (``availableNow``), which suits a daily schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.cleaning import CLEANERS
from postpulse.sources.topics import parse_lines, topic_folder
from postpulse.streaming.ingest import ANY_AGE, ENTITY_ORDER, start_append, table_row_counts

CLEAN_TABLES = {"pin": "clean_posts", "geo": "clean_geo", "user": "clean_users"}


def open_topic_stream(spark: SparkSession, topics_root: str, prefix: str, entity: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of one topic folder (all partition folders), as a stream."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return parse_lines(reader.text(topic_folder(topics_root, prefix, entity)), entity)


def start_incremental_load(spark: SparkSession, topics_root: str, prefix: str, output: str,
                           state: str, entity: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading one entity's new topic files into its clean table."""
    stream = open_topic_stream(spark, topics_root, prefix, entity, max_files_per_trigger)
    return start_append(CLEANERS[entity](stream), f"{output}/{CLEAN_TABLES[entity]}",
                        f"{state}/{entity}")


def incremental_topic_load(spark: SparkSession, topics_root: str, prefix: str, output: str,
                           state: str) -> DataFrame:
    """Load every topic file not loaded before into the three clean tables
    under ``output``, with progress kept under ``state``; returns the rows of
    each clean table afterwards as (entity, rows)."""
    for entity in ENTITY_ORDER:
        start_incremental_load(spark, topics_root, prefix, output, state,
                               entity).awaitTermination()
    return clean_table_rows(spark, output)


def clean_table_rows(spark: SparkSession, output: str) -> DataFrame:
    return table_row_counts(
        spark, {e: f"{output}/{CLEAN_TABLES[e]}" for e in ENTITY_ORDER}, count="rows")
