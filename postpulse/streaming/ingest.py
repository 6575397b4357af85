"""Stream ingestion: open a message stream, decode payloads, clean them with
the batch cleaners and append them to checkpointed tables.

The source format and options are parameters, so the same pipeline reads a
Kinesis or Kafka connector where one is installed; the default is a file
source of captured messages. Every query writes through Spark's file sink
with its own checkpoint, which makes the table exactly-once: a stopped query
restarted from its checkpoint appends each message exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.cleaning import CLEANERS
from postpulse.schemas import STREAM_MESSAGES
from postpulse.session import new_work_folder
from postpulse.sources.messages import decode_payloads
from postpulse.sources.tables import read_stream_capture

ENTITY_ORDER = ["pin", "geo", "user"]

#: File streams read files of any age; by default Spark may skip those over a week old.
ANY_AGE = "36500d"


def open_stream(spark: SparkSession, path: str | None, fmt: str = "parquet",
                options: dict[str, str] | None = None, schema=STREAM_MESSAGES) -> DataFrame:
    """A streaming DataFrame of messages, read from the earliest record.

    File sources take the declared message schema; connector formats take
    their own options (for example a stream name and ``startingPosition``).
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "json", "orc", "csv", "text"):
        reader = reader.schema(schema)
    return reader.load(path)


def open_capture(spark: SparkSession, source_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``stream_messages`` capture of a source folder, as a stream.

    The table may be one file or a folder of part files; a missing table raises.
    """
    read_stream_capture(spark, source_dir)  # a file stream would wait for a missing path
    options = {"maxFileAge": ANY_AGE}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    # As a pattern, the path matches a file as well as a folder.
    return open_stream(spark, f"{source_dir.rstrip('/')}/{{stream_messages.parquet}}", "parquet",
                       options)


def entity_messages(stream: DataFrame, entity: str) -> DataFrame:
    """Messages of one entity's stream (stream name ending in ``-<entity>``)."""
    return stream.where(F.col("stream_name").endswith(f"-{entity}"))


def decode_entity(stream: DataFrame, entity: str, keep: Sequence[str] = ()) -> DataFrame:
    """Decode the payloads of one entity's messages into raw record columns."""
    return decode_payloads(entity_messages(stream, entity), entity, list(keep))


def clean_entity(stream: DataFrame, entity: str, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded and cleaned records of one entity, exactly as the batch cleaners."""
    return CLEANERS[entity](decode_entity(stream, entity, keep), keep)


def start_append(df: DataFrame, path: str, checkpoint: str, table: str | None = None,
                 available_now: bool = True, processing_time: str | None = None,
                 fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to the table at ``path`` with its own checkpoint.

    With ``table`` the sink is registered under that name in the catalog.
    ``available_now`` processes everything present and stops (a bounded run);
    otherwise the query runs on a ``processing_time`` trigger until stopped.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.toTable(table) if table else writer.start()


def ingest_entity(stream: DataFrame, entity: str, path: str, checkpoint: str,
                  table: str | None = None, available_now: bool = True,
                  fmt: str = "parquet", keep: Sequence[str] = ()) -> StreamingQuery:
    """Start one ingestion query: decode, clean and append one entity's messages.
    The table also gets the ``keep`` columns of the messages."""
    return start_append(clean_entity(stream, entity, keep), path, checkpoint, table, available_now,
                        fmt=fmt)


def ingest_all(stream_factory, root: str, available_now: bool = True,
               table_prefix: str | None = None,
               fmt: str = "parquet",
               keep: Sequence[str] = ()) -> dict[str, tuple[StreamingQuery, str]]:
    """Start three independent ingestion queries, one per entity, each with
    its own source, checkpoint and table (in the format ``fmt``) under ``root``.

    ``stream_factory()`` returns a fresh streaming DataFrame for each query,
    so one query failing or restarting does not affect the others.
    """
    started = {}
    for entity in ENTITY_ORDER:
        path = f"{root}/tables/{entity}"
        table = f"{table_prefix}_{entity}" if table_prefix else None
        query = ingest_entity(stream_factory(), entity, path, f"{root}/checkpoints/{entity}",
                              table, available_now, fmt, keep)
        started[entity] = (query, path)
    return started


def await_all(started: dict[str, tuple[StreamingQuery, str]]) -> None:
    for query, _ in started.values():
        query.awaitTermination()


def table_row_counts(spark: SparkSession, paths: dict[str, str], label: str = "entity",
                     count: str = "row_count") -> DataFrame:
    """One row per stored table: its label and row count (lazy)."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias(count))
             .select(F.lit(name).alias(label), count) for name, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def _table_name(folder: str, entity: str) -> str:
    return f"stream_{folder.rsplit('-', 1)[-1]}_{entity}"


def _run_one(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    folder = new_work_folder(spark, f"stream-ingest-{entity}")
    path = f"{folder}/tables/{entity}"
    query = ingest_entity(open_capture(spark, source_dir), entity, path,
                          f"{folder}/checkpoints/{entity}", _table_name(folder, entity))
    query.awaitTermination()
    return spark.read.parquet(path)


# Runners over a source folder holding a stream capture ----------------------

def run_stream_ingest_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_one(spark, source_dir, "pin")


def run_stream_ingest_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_one(spark, source_dir, "geo")


def run_stream_ingest_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_one(spark, source_dir, "user")


def run_stream_ingest_all(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = new_work_folder(spark, "stream-ingest-all")
    started = ingest_all(lambda: open_capture(spark, source_dir), folder)
    await_all(started)
    return table_row_counts(spark, {e: path for e, (_, path) in started.items()})
