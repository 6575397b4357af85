"""The persons behind the user records, which carry no person id.

Records are of one person if they share an event id. They also are if they share a
sign-up time and their names agree: at least one name part is present in both, and
no part that both have differs. A record that lacks the last name thus joins all with
its first name and sign-up time, which needs no comparison of pairs: such records
share a key, and each key joins its events to its smallest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.rules import parse_timestamp
from postpulse.operators.graph import connected_components
from postpulse.session import materialize, new_work_folder
from postpulse.sources.sinks import store_table
from postpulse.sources.tables import read_raw


def name_links(records: DataFrame) -> DataFrame:
    """``src``, ``dst`` links between events whose sign-up time and names agree.

    Records with both names join those with the same names. Those that share one
    part join if any of them lacks the other part.
    """
    first, last = F.col("first_name"), F.col("last_name")

    def key(kind: str, has: Column, open_: Column, *parts: Column) -> Column:
        return F.when(has, F.struct(F.lit(kind).alias("kind"), F.array(*parts).alias("parts"),
                                    open_.alias("open")))

    keys = F.array(key("both", first.isNotNull() & last.isNotNull(), F.lit(True), first, last),
                   key("first", first.isNotNull(), last.isNull(), first),
                   key("last", last.isNotNull(), first.isNull(), last))
    keyed = records.where(F.col("date_joined").isNotNull()) \
        .select("ind", "date_joined", F.explode(F.array_compact(keys)).alias("key")) \
        .select("ind", "date_joined", "key.*").distinct()
    group = ["date_joined", "kind", "parts"]
    hubs = keyed.groupBy(*group).agg(F.min("ind").alias("src"), F.max("ind").alias("largest"),
                                     F.max("open").alias("open")) \
        .where("open and src != largest").select(*group, "src")
    return keyed.join(hubs, group).select("src", F.col("ind").alias("dst")) \
        .where("src != dst").distinct()


def resolve_people(users: DataFrame, target: str) -> DataFrame:
    """One row for each person: ``person_id`` (its smallest event id), its most frequent
    names (ties to the smallest), first sign-up time, distinct ``events`` and ``records``.

    The person of each event is stored at ``target`` as (``ind``, ``person_id``). Empty
    names count as missing. Rows without an event id belong to nobody and are left out.
    """
    def present(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name)).alias(name)

    # Repeated sends are summed up first, so no event has more than a few rows.
    records = materialize(users.where(F.col("ind").isNotNull()).select(
        "ind", present("first_name"), present("last_name"),
        parse_timestamp("date_joined").alias("date_joined"))
        .groupBy("ind", "first_name", "last_name", "date_joined").agg(F.count("*").alias("n")))
    people = connected_components(records.select(F.col("ind").alias("id")), name_links(records))
    people = store_table(people.toDF("ind", "person_id"), target)

    named = records.join(people, "ind")
    part = F.explode(F.array(*[F.struct(F.lit(name).alias("part"), F.col(name).alias("value"))
                               for name in ("first_name", "last_name")])).alias("name")
    counts = named.select("person_id", "n", part).where("name.value is not null") \
        .groupBy("person_id", "name").agg((-F.sum("n")).alias("n"))

    def most_frequent(name: str) -> Column:
        order = F.when(F.col("name.part") == name, F.struct("n", F.col("name.value").alias("value")))
        return F.min(order)["value"].alias(name)

    names = counts.groupBy("person_id").agg(most_frequent("first_name"), most_frequent("last_name"))
    events = people.groupBy("person_id").agg(F.count("*").alias("events"))
    return named.groupBy("person_id").agg(F.min("date_joined").alias("date_joined"),
                                          F.sum("n").alias("records")) \
        .join(events, "person_id").join(names, "person_id", "left") \
        .select("person_id", "first_name", "last_name", "date_joined", "events", "records")


def run_resolve_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """The persons behind all landed user records."""
    return resolve_people(read_raw(spark, source_dir, "user"),
                          f"{new_work_folder(spark, 'people')}/person_of_event")
