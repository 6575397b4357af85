"""Comparison of the clean records that two paths hold for the same events.

The batch load and the streams deliver the same events and should clean them alike. First
each event's whole records are compared by their digests, as sets, so repeated records don't
matter. Events with the same records on both sides agree in every field. Only the records of
the others are read again, cut into single field values and compared field by field.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from postpulse.functions.rules import utc_wall_clock
from postpulse.plans.current_events import RECORDS
from postpulse.plans.reports import load_clean
from postpulse.session import new_work_folder
from postpulse.sources.sinks import store_table
from postpulse.sources.tables import read_stream_capture
from postpulse.streaming.ingest import ENTITY_ORDER, clean_entity

FIELD = ["entity", "ind", "field"]


def _as_text(entity: str, name: str) -> Column:
    """A value as text that differs whenever the value does; NULL stays NULL."""
    kind = RECORDS[entity][name].dataType
    if isinstance(kind, ArrayType):
        return F.to_json(name)
    return (utc_wall_clock(name) if isinstance(kind, TimestampType) else F.col(name)).cast("string")


def _digest(entity: str) -> Column:
    """A digest of all fields; their lengths keep neighbouring values and NULL apart."""
    texts = [_as_text(entity, name) for name in RECORDS[entity].names]
    return F.unhex(F.md5(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts])))


def _fields(entity: str) -> Column:
    """One row for each field."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("field"),
                                       _as_text(entity, name).alias("value"))
                              for name in RECORDS[entity].names]))


def _both(landed: dict[str, DataFrame], streamed: dict[str, DataFrame],
          content: Callable[[str], Column], events: DataFrame | None = None) -> DataFrame:
    """The content of each record, or of those of ``events``, with the side that holds it."""
    parts = []
    for is_landed, tables in ((True, landed), (False, streamed)):
        for entity, table in tables.items():
            records = table.where(F.col("ind").isNotNull())
            if events is not None:
                records = records.join(events.where(F.col("entity") == entity), "ind", "left_semi")
            parts.append(records.select(F.lit(entity).alias("entity"), "ind",
                                        F.lit(is_landed).alias("is_landed"), content(entity)))
    return reduce(DataFrame.union, parts)


def _sides() -> list[Column]:
    return [F.bool_or("is_landed").alias("landed"), F.bool_or(~F.col("is_landed")).alias("streamed")]


def _compare(contents: DataFrame, key: list[str]) -> DataFrame:
    """For each key, the sides that hold it and whether their sets of digests differ."""
    return contents.groupBy(*key, "digest").agg(*_sides()).groupBy(*key).agg(
        F.bool_or("landed").alias("landed"), F.bool_or("streamed").alias("streamed"),
        F.bool_or(F.col("landed") != F.col("streamed")).alias("unequal"))


def compare_records(landed: dict[str, DataFrame], streamed: dict[str, DataFrame]) -> DataFrame:
    """For each event of an entity, the sides that hold it and whether their records differ."""
    return _compare(_both(landed, streamed, lambda entity: _digest(entity).alias("digest")),
                    ["entity", "ind"])


def reconcile(landed: dict[str, DataFrame], streamed: dict[str, DataFrame],
              differences: str) -> DataFrame:
    """Count, for each entity and field, the events on one side only, those on both, and
    those whose values differ.

    Both arguments hold clean tables by entity. The values of each differing event and field
    are stored at ``differences``, one row each, with the sides that hold them.
    """
    # As stored tables, the few events and fields that differ have a known size, and joins
    # with them need no shuffle of the records.
    folder = new_work_folder(landed["pin"].sparkSession, "reconcile")
    events = store_table(compare_records(landed, streamed), f"{folder}/events")
    unequal = store_table(events.where("landed and streamed and unequal").select("entity", "ind"),
                          f"{folder}/unequal")
    values = _both(landed, streamed, _fields, unequal)
    differing = store_table(_compare(values.withColumn("digest", F.md5("value")), FIELD)
                            .where("unequal").select(*FIELD), f"{folder}/fields")
    store_table(values.join(differing, FIELD).groupBy(*FIELD, "value").agg(*_sides()), differences)

    counts = events.groupBy("entity").agg(
        F.count_if(F.expr("not streamed")).alias("landed_only"),
        F.count_if(F.expr("not landed")).alias("stream_only"),
        F.count_if(F.expr("landed and streamed")).alias("compared"))
    by_field = differing.groupBy("entity", "field").agg(F.count(F.lit(1)).alias("differing"))
    fields = landed["pin"].sparkSession.createDataFrame(
        [(entity, name) for entity, record in RECORDS.items() for name in record.names],
        "entity string, field string")
    return fields.join(counts, "entity", "left").join(by_field, ["entity", "field"], "left") \
        .fillna(0)


def run_reconcile_batch_and_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the landed tables with the captured messages."""
    messages = read_stream_capture(spark, source_dir)
    return reconcile(dict(zip(ENTITY_ORDER, load_clean(spark, source_dir))),
                     {entity: clean_entity(messages, entity) for entity in ENTITY_ORDER},
                     f"{new_work_folder(spark, 'reconcile')}/differences")
