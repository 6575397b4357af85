"""Message envelopes: encoding records for a stream or a topic proxy, and
decoding stream payloads back into typed records.

Both envelope encoders are single projections with ``to_json``; NULL fields
are kept as JSON null and timestamps are written as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from postpulse.functions.rules import utc_wall_clock
from postpulse.schemas import ID_COLUMNS, RAW_SCHEMAS

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def format_timestamps(df: DataFrame, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Render every timestamp column as text without fractions: instants as
    their UTC wall clock, timestamps without a zone as they are."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, TimestampType):
            cols.append(F.date_format(utc_wall_clock(field.name), fmt).alias(field.name))
        elif isinstance(field.dataType, TimestampNTZType):
            cols.append(F.date_format(F.col(field.name), fmt).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def stream_name(prefix: str, entity: str) -> str:
    return f"streaming-{prefix}-{entity}"


def partition_key(name: str) -> str:
    """The last hyphen-separated part of a stream name (pin, geo or user)."""
    return name.rsplit("-", 1)[-1]


def _record(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def encode_keyed_messages(df: DataFrame, entity: str, prefix: str,
                          key_column: str | None = None) -> DataFrame:
    """``{StreamName, Data, PartitionKey}`` messages, one per record.

    The partition key is the stream name's last part (all records of an
    entity on one key) unless ``key_column`` names a column whose text value
    becomes the key, spreading the records over the stream's shards.
    """
    df = format_timestamps(df)
    name = stream_name(prefix, entity)
    key = F.col(key_column).cast("string") if key_column else F.lit(partition_key(name))
    message = F.to_json(F.struct(F.lit(name).alias("StreamName"), _record(df).alias("Data"),
                                 key.alias("PartitionKey")),
                        _JSON_OPTIONS)
    return df.select(F.lit(entity).alias("entity"),
                     F.col(ID_COLUMNS[entity]).cast("bigint").alias("ind"),
                     message.alias("message"))


def encode_record_messages(df: DataFrame, entity: str) -> DataFrame:
    """``{"records": [{"value": record}]}`` messages, one per record."""
    df = format_timestamps(df)
    envelope = F.struct(F.array(F.struct(_record(df).alias("value"))).alias("records"))
    return df.select(F.lit(entity).alias("entity"),
                     F.col(ID_COLUMNS[entity]).cast("bigint").alias("ind"),
                     F.to_json(envelope, _JSON_OPTIONS).alias("message"))


def payload_text(data: Column | str) -> Column:
    """A binary payload read as UTF-8 text."""
    c = F.col(data) if isinstance(data, str) else data
    return c.cast("string")


def parse_payload(text: Column, schema: StructType) -> Column:
    """Parse JSON text against ``schema``: text that is not one JSON object
    gives a struct of NULLs; a field of the wrong JSON type is NULL."""
    return F.get(_parsed(text, schema), F.lit(0))


def _parsed(text: Column, schema: StructType) -> Column:
    """The parsed record as an array of one; so the text is parsed once for all fields."""
    return F.transform(F.array(json_object(text)), lambda record: F.struct(
        *[json_field(record, field).alias(field.name) for field in schema.fields]))


def json_object(text: Column) -> Column:
    """The JSON object that is all of ``text``, as a variant; NULL for anything else.

    A parser stops after the first value and ignores what follows. Inside
    brackets, and inside braces, text after the object is an error. If a key
    occurs twice in an object, its last value counts.
    """
    session = SparkSession.getActiveSession()
    if session is not None:  # the parser takes this setting from the session
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"record":'), text, F.lit("}")))
    first = F.array(F.try_variant_get(listed, "$[0]", "variant"))
    return F.get(F.filter(first, lambda record: F.schema_of_variant(record).startswith("OBJECT")
                          & named.isNotNull()), F.lit(0))


#: Names of the JSON types that a column type accepts.
_JSON_TYPES = {"string": "STRING", "double": "DOUBLE|FLOAT|BIGINT|DECIMAL.*"}


def json_field(record: Column, field: StructField) -> Column:
    """One field of a variant object, NULL unless it has the JSON type of the column."""
    value = F.try_variant_get(record, f"$.{field.name}", "variant")
    kind = _JSON_TYPES.get(field.dataType.simpleString(), "BIGINT")
    return F.when(F.schema_of_variant(value).rlike(f"^({kind})$"),
                  F.try_variant_get(value, "$", field.dataType.simpleString()))


def decode_payloads(messages: DataFrame, entity: str, keep: list[str] | None = None) -> DataFrame:
    """Decode the ``data`` column into the raw record columns of ``entity``,
    keeping the ``keep`` metadata columns in front; works on streams too."""
    # Later filters on the fields stay behind the inline, so they don't parse a payload again.
    return messages.select(*[F.col(c) for c in keep or []],
                           F.inline_outer(_parsed(payload_text("data"), RAW_SCHEMAS[entity])))


def decode_stream_batch(messages: DataFrame, entity: str = "geo") -> DataFrame:
    """Captured messages of one entity decoded in batch, with stream metadata."""
    chosen = messages.where(F.col("partition_key") == entity).select(
        "sequence_number", "shard_id",
        F.col("approximate_arrival_timestamp").alias("arrival"), "data")
    return decode_payloads(chosen, entity, ["sequence_number", "shard_id", "arrival"])
