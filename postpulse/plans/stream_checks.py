"""Checks on the message streams: late deliveries, and fields that no schema declares."""

from __future__ import annotations

import json
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators.quantiles import exact_lower_quantile
from postpulse.schemas import RAW_SCHEMAS
from postpulse.session import materialize
from postpulse.sources.messages import partition_key
from postpulse.sources.tables import read_stream_capture, read_table
from postpulse.streaming.stateful import MESSAGE_KEY

#: Positions in a piece of the delivery log, and so the most rows that one task orders.
PIECE = 1_000_000


def late_arrivals(deliveries: DataFrame, piece: int = PIECE) -> DataFrame:
    """Per stream, messages delivered after one that arrived later, and their delays.

    A message counts by its first delivery. Whether it is late depends on the latest
    arrival among all deliveries before it. The log is cut into pieces of equal length, so a
    busy stream is spread over many tasks: each finds the running latest arrival of its
    piece, and the latest of all earlier pieces is carried over to it.
    """
    first = F.min(F.struct("delivery_position", "approximate_arrival_timestamp")).alias("first")
    messages = materialize(deliveries.groupBy(*MESSAGE_KEY).agg(first).select(
        "stream_name", F.col("first.delivery_position").alias("position"),
        F.unix_micros("first.approximate_arrival_timestamp").alias("arrival"))
        .withColumn("piece", F.floor(F.col("position") / piece)))

    def before(order: str, *keys: str) -> Window:
        return Window.partitionBy("stream_name", *keys).orderBy(order) \
            .rowsBetween(Window.unboundedPreceding, -1)

    carried = messages.groupBy("stream_name", "piece").agg(F.max("arrival").alias("latest")) \
        .select("stream_name", "piece", F.max("latest").over(before("piece")).alias("carried"))
    running = F.max("arrival").over(before("position", "piece"))
    late = materialize(
        messages.withColumn("running", running).join(carried, ["stream_name", "piece"])
        .withColumn("delay", (F.greatest("running", "carried") - F.col("arrival")) / 1_000_000)
        .where("delay > 0").select("stream_name", "delay"))
    counts = late.groupBy("stream_name").agg(F.count("*").alias("late_messages"),
                                             F.max("delay").alias("max_delay"))
    quantiles = [exact_lower_quantile(late, ["stream_name"], "delay", p, name) for p, name in (
        (0.5, "median_delay"), (0.95, "p95_delay"), (0.99, "p99_delay"))]
    return reduce(lambda a, b: a.join(b, "stream_name", "left"), [
        messages.groupBy("stream_name").agg(F.count("*").alias("messages")), counts, *quantiles]) \
        .select("stream_name", "messages", F.coalesce("late_messages", F.lit(0)).alias("late_messages"),
                "median_delay", "p95_delay", "p99_delay", "max_delay")


class _Fields(list):
    """The fields of a JSON object in order, also where a name occurs twice."""


#: Names of JSON types by the Python types that the decoder returns.
_JSON_TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean",
               _Fields: "object", list: "array", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def fields_of(payload: bytes, declared: list[str]) -> list[tuple[str, str]] | None:
    """The top-level fields of a JSON object with their types, each pair once, and
    ``declared`` fields that it lacks as absent; None for anything else."""
    try:
        record = json.loads(payload.decode(errors="replace"), object_pairs_hook=_Fields,
                            parse_int=lambda _: 0, parse_float=lambda _: 0.0,
                            parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(record, _Fields):
        return None
    found = {(name, _JSON_TYPES[type(value)]) for name, value in record}
    return sorted(found | {(name, "absent") for name in set(declared) - {name for name, _ in record}})


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Fields and JSON types that payloads carry, compared with the declared schemas.

    ``status`` is 'unknown' for a field that the schema lacks, 'missing' for a declared field
    that is absent, 'mismatch' for a type that doesn't fit the column, else 'ok'. Payloads
    that are no JSON objects are left out.
    """
    names = {entity: schema.fieldNames() for entity, schema in RAW_SCHEMAS.items()}
    kind = pa.list_(pa.struct([("field", pa.string()), ("json_type", pa.string())]))

    def describe(streams: pa.Array, payloads: pa.Array) -> pa.Array:
        found = (fields_of(payload.as_py(), names[partition_key(stream.as_py())])
                 for stream, payload in zip(streams, payloads))
        return pa.array(([{"field": name, "json_type": of} for name, of in fields or []]
                         for fields in found), kind, size=len(streams))

    fields = F.arrow_udf(describe, "array<struct<field:string,json_type:string>>")
    types = {f"{entity}.{field.name}": field.dataType.simpleString()
             for entity, schema in RAW_SCHEMAS.items() for field in schema}
    declared = F.create_map(*[F.lit(part) for pair in types.items() for part in pair])
    column = declared[F.concat_ws(".", F.substring_index("stream_name", "-", -1), "field")]
    of_type = F.col("json_type")
    fits = (of_type == "null") | F.when(column == "string", of_type == "string") \
        .when(column == "double", of_type.isin("integer", "decimal")).otherwise(of_type == "integer")
    status = F.when(column.isNull(), "unknown").when(of_type == "absent", "missing") \
        .when(fits, "ok").otherwise("mismatch")
    known = reduce(lambda a, b: a | b, [F.col("stream_name").endswith(f"-{e}") for e in names])
    return messages.where(known) \
        .select("stream_name", F.explode(fields("stream_name", "data")).alias("found")) \
        .groupBy("stream_name", "found.field", "found.json_type").agg(F.count("*").alias("messages")) \
        .withColumn("status", status)


def run_stream_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late deliveries of the captured streams, from the consumer's log."""
    return late_arrivals(read_table(spark, source_dir, "stream_deliveries"))


def run_payload_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the captured payloads carry against what is declared."""
    return payload_schema_drift(read_stream_capture(spark, source_dir))
