"""One stored wide table with a single current row for each posting event.

Records of an event are sent again and again, so joining the landed tables counts
an event many times. Here each event has one current post, location and user: the
record of the message that arrived last or, without messages, one fixed record
of the landed ones. Landed tables and messages are merged by the same two
aggregates, which don't depend on order or repeats; so the same input may come
again, in any order and any split, and the table stays the same.

The table is split into buckets by a hash of the event id, and a merge writes new
versions of the buckets that its records belong to; others stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postpulse.operators.cleaning import CLEANERS
from postpulse.schemas import CLEAN_GEO, CLEAN_POSTS, CLEAN_USERS, STREAM_MESSAGES
from postpulse.session import new_work_folder
from postpulse.sources.sinks import read_if_present
from postpulse.sources.tables import read_raw
from postpulse.streaming.ingest import ENTITY_ORDER, clean_entity, open_capture
from postpulse.streaming.stateful import newest_versions, write_batch

#: Columns of each entity's clean record, besides the id.
RECORDS = {entity: StructType([field for field in schema if field.name != "ind"])
           for entity, schema in zip(ENTITY_ORDER, (CLEAN_POSTS, CLEAN_GEO, CLEAN_USERS))}
#: What decides which message arrived last.
ARRIVAL = ["approximate_arrival_timestamp", "sequence_number", "shard_id", "stream_name"]
BUCKETS = 256


def _sortable(record: Column, entity: str) -> Column:
    """The record as a struct that orders by its columns, arrays by element, with NULL last."""
    def pair(value: Column) -> Column:
        return F.struct(value.isNull().alias("missing"), value.alias("value"))

    terms = []
    for name in RECORDS[entity].names:
        value = record[name]
        terms += [F.transform(value, pair).alias(name)] if name == "coordinates" else \
            [value.isNull().alias(f"{name}_missing"), value.alias(name)]
    return F.when(record.isNotNull(), F.struct(*terms))


def _unsorted(sortable: Column, entity: str) -> Column:
    """The record that :func:`_sortable` was given."""
    values = [F.transform(sortable[name], lambda pair: pair["value"]) if name == "coordinates"
              else sortable[name] for name in RECORDS[entity].names]
    return F.when(sortable.isNotNull(), F.struct(
        *[value.alias(name) for name, value in zip(RECORDS[entity].names, values)]))


def _wide(records: dict[str, DataFrame]) -> DataFrame:
    """One row per id from rows of (ind, landed, streamed) for each entity."""
    rows = []
    for entity, df in records.items():
        columns = []
        for other, record in RECORDS.items():
            arrived = StructType([STREAM_MESSAGES[name] for name in ARRIVAL]).add("record", record)
            for kind, of_kind in (("landed", record), ("streamed", arrived)):
                value = F.col(kind) if other == entity else F.lit(None)
                columns.append(value.cast(of_kind).alias(f"{other}_{kind}"))
        rows.append(df.select("ind", *columns))
    return _current(reduce(DataFrame.unionByName, rows))


def _current(rows: DataFrame) -> DataFrame:
    """The current records of each id; landed ones only where there is no message."""
    best = []
    for entity in ENTITY_ORDER:
        first = F.min(_sortable(F.col(f"{entity}_landed"), entity))
        streamed = F.max(f"{entity}_streamed")
        best += [F.when(streamed.isNull(), _unsorted(first, entity)).alias(f"{entity}_landed"),
                 streamed.alias(f"{entity}_streamed")]
    return rows.groupBy("ind").agg(*best)


def landed_events(tables: dict[str, DataFrame]) -> DataFrame:
    """Current records of landed raw tables (keys pin, geo and user)."""
    return _wide({entity: CLEANERS[entity](raw).where(F.col("ind").isNotNull()).select(
        "ind", F.struct(*RECORDS[entity].names).alias("landed"), F.lit(None).alias("streamed"))
        for entity, raw in tables.items()})


def message_events(messages: DataFrame) -> DataFrame:
    """Current records of stream messages; those without an id are left out."""
    return _wide({entity: clean_entity(messages, entity, ARRIVAL).where(F.col("ind").isNotNull())
                 .select("ind", F.lit(None).alias("landed"),
                         F.struct(*ARRIVAL, F.struct(*RECORDS[entity].names).alias("record"))
                         .alias("streamed")) for entity in ENTITY_ORDER})


def merge_events(events: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Merge current records into the table at ``target``.

    Only buckets that ``events`` touch are read and written. A merge that stopped
    half-way can be run again: what it has written already changes nothing.
    """
    def store(rows: DataFrame, version: int) -> None:
        # Rows of a bucket meet before the write; else every task adds a file to every bucket.
        write_batch(rows.withColumn("bucket", bucket).hint("rebalance", "bucket"), target, version,
                    ["bucket"])

    bucket = F.pmod(F.xxhash64("ind"), F.lit(buckets)).cast("int")
    stored = read_if_present(events.sparkSession, target)
    if stored is None:
        store(events, 0)
        return
    new = events.persist()
    touched = [row.bucket for row in new.select(bucket.alias("bucket")).distinct().collect()]
    if touched:
        version = stored.agg(F.max("batch_id")).first()[0] + 1
        old = newest_versions(stored.where(F.col("bucket").isin(touched))).drop("bucket")
        store(_current(old.unionByName(new)), version)
    new.unpersist()


def merge_stream(stream: DataFrame, target: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``target`` current as messages arrive."""
    def process(batch: DataFrame, batch_id: int) -> None:
        merge_events(message_events(batch), target)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def read_events(spark: SparkSession, target: str) -> DataFrame:
    """One row for each event that has a post, with its current records side by side."""
    events = newest_versions(spark.read.parquet(target))

    def value(entity: str, name: str) -> Column:
        return F.when(F.col(f"{entity}_streamed").isNull(), F.col(f"{entity}_landed")[name]) \
            .otherwise(F.col(f"{entity}_streamed")["record"][name])

    columns = [value(entity, name).alias("post_time" if name == "timestamp" else name)
               for entity in ENTITY_ORDER for name in RECORDS[entity].names]
    streamed = F.col("pin_streamed").isNotNull()
    return events.where(streamed | F.col("pin_landed").isNotNull()).select(
        "ind", *columns, F.when(streamed, "stream").otherwise("landed").alias("post_source"))


def run_current_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the landed tables, then the captured messages as a stream."""
    folder = new_work_folder(spark, "current-events")
    merge_events(landed_events({entity: read_raw(spark, source_dir, entity)
                                for entity in ENTITY_ORDER}), f"{folder}/events")
    merge_stream(open_capture(spark, source_dir), f"{folder}/events",
                 f"{folder}/checkpoint").awaitTermination()
    return read_events(spark, f"{folder}/events")
