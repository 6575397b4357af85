"""Delimited-text lookups and JSON topic scans with or without a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Delimited text with a header row; every column is read as text."""
    return spark.read.option("header", str(header).lower()).option("sep", sep) \
        .option("inferSchema", "false").csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    df.write.mode("overwrite").option("header", "true").option("sep", sep).csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON-lines files under ``path``; partition folders (``key=value``) are
    discovered as columns. Without ``schema`` the schema is inferred, which
    costs an extra pass over the files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
