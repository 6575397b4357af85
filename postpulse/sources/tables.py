"""Reading the landed raw tables from a folder of Parquet files.

A source folder holds one ``<table>.parquet`` per table (a file or a folder of
part files). Reads apply the declared raw schema, so Parquet column pruning
and filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.schemas import ENTITIES, STREAM_MESSAGES


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one table of the source folder with its stored schema."""
    return spark.read.parquet(table_path(source_dir, table))


def read_raw(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Read the raw records of ``entity`` (pin, geo or user) with the declared schema."""
    table, schema, _ = ENTITIES[entity]
    return spark.read.schema(schema).parquet(table_path(source_dir, table))


def read_stream_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The captured stream messages as a batch table."""
    return spark.read.schema(STREAM_MESSAGES).parquet(
        table_path(source_dir, "stream_messages"))
