"""Storing tables as Parquet folders.

A stored table is the durable hand-off between jobs: later jobs read it back
instead of recomputing its lineage, and a lost executor cannot lose it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.utils import AnalysisException


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    With ``partition_by`` and the session's dynamic partition overwrite, an
    overwrite replaces only the partitions present in ``df``.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_tables(tables: dict[str, DataFrame], parallel: int = 4) -> None:
    """Write independent tables, given by path, as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for written in [pool.submit(store_table, df, path) for path, df in tables.items()]:
            written.result()


def read_if_present(spark, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when no rows were stored there
    yet: no folder, or one without files. Any other read error (a broken schema, say) is raised."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
