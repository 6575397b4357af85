"""An archive of raw stream messages, and clean tables rebuilt from it.

A stream service keeps messages for some days only. The archive keeps each message once
and as received, in folders by day of arrival and stream. Whenever a cleaning rule changes
or a clean table is lost, the archive takes the place of the stream, and the same ingestion
fills new tables from it.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from postpulse.functions.rules import utc_wall_clock
from postpulse.schemas import STREAM_MESSAGES
from postpulse.session import new_work_folder
from postpulse.sources.sinks import read_if_present
from postpulse.streaming.ingest import ANY_AGE, await_all, ingest_all, open_capture, open_stream
from postpulse.streaming.stateful import unseen_messages, write_batch

ARCHIVED = StructType([*STREAM_MESSAGES, StructField("arrival_date", DateType()),
                       StructField("batch_id", LongType())])
#: What a rebuilt clean row keeps of its message.
ORIGIN = ["stream_name", "arrival_date"]


def archive_messages(stream: DataFrame, archive: str, checkpoint: str, files_per_day: int = 16,
                     available_now: bool = True) -> StreamingQuery:
    """Add each message (stream, shard, sequence number) once to the archive.

    Copies of a message carry the same time of arrival, so a batch is compared only
    with what is stored for its days. A repeated batch replaces its own files. For each
    day and stream, a batch writes at most ``files_per_day`` files, in as many tasks.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        arrival_date = F.to_date(utc_wall_clock("approximate_arrival_timestamp"))
        fresh = unseen_messages(batch.withColumn("arrival_date", arrival_date), batch_id, archive,
                                "arrival_date")
        file = F.pmod(F.xxhash64("shard_id", "sequence_number"), F.lit(files_per_day))
        write_batch(fresh.repartition(*ORIGIN, file), archive, batch_id,
                    ["arrival_date", "stream_name"])

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def open_archive(spark: SparkSession, archive: str, first: date | None = None,
                 last: date | None = None) -> DataFrame:
    """The archive as a stream source, optionally only messages that arrived from ``first``
    to ``last``; files of other days are not read."""
    stream = open_stream(spark, archive, options={"maxFileAge": ANY_AGE}, schema=ARCHIVED)
    if first is not None:
        stream = stream.where(F.col("arrival_date") >= F.lit(first))
    if last is not None:
        stream = stream.where(F.col("arrival_date") <= F.lit(last))
    return stream


def replay(spark: SparkSession, archive: str, root: str, first: date | None = None,
           last: date | None = None) -> dict[str, str]:
    """Fill clean tables under ``root`` from the archive and return their paths by entity.

    Each row also names the stream and day of its message. A replay that stopped goes on
    where it was when it is run again. Replay days that are no longer being archived: a
    batch of the archive that is repeated after a failure replaces its files, and a replay
    would take them for new ones.
    """
    started = ingest_all(lambda: open_archive(spark, archive, first, last), root, keep=ORIGIN)
    await_all(started)
    return {entity: path for entity, (_, path) in started.items()}


def archive_report(spark: SparkSession, archive: str, tables: dict[str, str]) -> DataFrame:
    """What the archive holds for each stream and day, and the rows of ``tables`` made from it."""
    stored = read_if_present(spark, archive)
    messages = spark.createDataFrame([], ARCHIVED) if stored is None \
        else spark.read.schema(ARCHIVED).parquet(archive)
    held = messages.groupBy(*ORIGIN).agg(
        F.count("*").alias("messages"), F.sum(F.octet_length("data")).alias("payload_bytes"),
        F.min("approximate_arrival_timestamp").alias("first_arrival"),
        F.max("approximate_arrival_timestamp").alias("last_arrival"))
    filled = [read_if_present(spark, path) for path in tables.values()]
    rows = reduce(DataFrame.union, [table.select(*ORIGIN) for table in filled if table is not None],
                  messages.select(*ORIGIN).limit(0))
    replayed = rows.groupBy(*ORIGIN).agg(F.count("*").alias("replayed"))
    return held.join(replayed, ORIGIN, "left").fillna(0, ["replayed"])


def run_stream_archive_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the captured messages, then rebuild the three clean tables from the archive."""
    folder = new_work_folder(spark, "stream-archive")
    archive = f"{folder}/archive"
    archive_messages(open_capture(spark, source_dir), archive,
                     f"{folder}/checkpoint").awaitTermination()
    return archive_report(spark, archive, replay(spark, archive, f"{folder}/rebuilt"))
