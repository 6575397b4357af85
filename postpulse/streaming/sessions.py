"""Sessions of activity on the post stream, in a stored table that late messages correct.

A session is a run of one poster's messages with no longer break than the given one.
Each micro-batch stores the messages it adds, and then works out anew only the stretches
of time around them: from the start of the first stored session that they touch to the
end of the last. So a message may be delivered hours late and still extend a session or
join two of them, and no stream state is kept.

One account can send a large part of all messages. They are first summed up by slots as
long as the allowed break; messages in one slot always belong together, and a poster
has few slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.session import new_work_folder
from postpulse.sources.sinks import read_if_present
from postpulse.streaming.ingest import clean_entity, open_capture
from postpulse.streaming.stateful import MESSAGE_KEY, newest_versions, read_batches, write_batch

BREAK_MINUTES = 30
BUCKETS = 64
SESSION = ["poster_name", "session_start", "session_end", "messages", "events"]


def sessions_of(messages: DataFrame, minutes: int = BREAK_MINUTES) -> DataFrame:
    """Sessions of distinct messages with ``poster_name``, ``arrival`` and ``ind``."""
    slot = F.floor(F.unix_micros("arrival") / (minutes * 60_000_000))
    slotted = messages.withColumn("slot", slot)
    slots = slotted.groupBy("poster_name", "slot").agg(
        F.min("arrival").alias("first"), F.max("arrival").alias("last"),
        F.count("*").alias("messages"))
    in_order = Window.partitionBy("poster_name").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(pause > minutes * 60_000_000, F.lit(True)), F.col("first"))
    slots = slots.withColumn("begins", begins).withColumn(
        "session_start", F.last("begins", ignorenulls=True).over(in_order))
    sessions = slots.groupBy("poster_name", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("messages").alias("messages"))
    events = slotted.where("ind is not null").select("poster_name", "slot", "ind").distinct() \
        .join(slots.select("poster_name", "slot", "session_start"), ["poster_name", "slot"]) \
        .select("poster_name", "session_start", "ind").distinct() \
        .groupBy("poster_name", "session_start").agg(F.count("*").alias("events"))
    return sessions.join(events, ["poster_name", "session_start"], "left") \
        .withColumn("events", F.coalesce("events", F.lit(0))).select(*SESSION)


def _new_messages(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the posters' messages that earlier batches don't have, and return them."""
    time = "approximate_arrival_timestamp"
    fresh = clean_entity(batch, "pin", [*MESSAGE_KEY, time]).where("poster_name is not null") \
        .select(*MESSAGE_KEY, "poster_name", F.col(time).alias("arrival"), "ind",
                F.floor(F.unix_seconds(time) / 86_400).alias("day")).dropDuplicates(MESSAGE_KEY)
    seen = read_batches(batch.sparkSession, path, before=batch_id)
    if seen is not None:
        days = [row.day for row in fresh.select("day").distinct().collect()]
        # Copies of a message carry the same arrival time.
        fresh = fresh.join(seen.where(F.col("day").isin(days)), [*MESSAGE_KEY, "day"], "left_anti")
    write_batch(fresh, path, batch_id, ["day"])
    stored = read_batches(batch.sparkSession, path)
    return stored.where(F.col("batch_id") == batch_id) if stored is not None else fresh.limit(0)


def keep_sessions(stream: DataFrame, root: str, checkpoint: str, minutes: int = BREAK_MINUTES,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the sessions under ``<root>/sessions`` current as messages arrive.

    The table is split by a hash of the poster, and a batch writes new versions of
    the buckets it touches. A repeated batch starts from the same versions and
    messages as before, and replaces its own.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = _new_messages(batch, batch_id, f"{root}/messages")
        bucket = F.pmod(F.xxhash64("poster_name"), F.lit(BUCKETS)).cast("int").alias("bucket")
        allowed = F.make_dt_interval(mins=F.lit(minutes))
        touched = fresh.groupBy("poster_name").agg(F.min("arrival").alias("low"),
                                                   F.max("arrival").alias("high")).persist()
        buckets = [row.bucket for row in touched.select(bucket).distinct().collect()]
        if not buckets:
            return
        stored = read_if_present(spark, f"{root}/sessions")
        if stored is None:
            merged = sessions_of(fresh, minutes)
        else:
            old = newest_versions(stored.where(
                F.col("bucket").isin(buckets) & (F.col("batch_id") < batch_id))).select(*SESSION)
            near = (F.col("session_end") >= F.col("low") - allowed) \
                & (F.col("session_start") <= F.col("high") + allowed)
            near_old = old.join(touched, "poster_name").where(near)
            reach = near_old.groupBy("poster_name").agg(
                F.min("session_start").alias("start"), F.max("session_end").alias("end"))
            reach = touched.join(reach, "poster_name", "left").select(
                "poster_name", F.least("low", "start").alias("low"),
                F.greatest("high", "end").alias("high")).persist()
            first, last = reach.agg(F.min("low"), F.max("high")).select(*[
                F.floor(F.unix_seconds(F.col(name)) / 86_400)
                for name in ("min(low)", "max(high)")]).first()
            again = read_batches(spark, f"{root}/messages", before=batch_id + 1) \
                .where(F.col("day").between(first, last)).join(reach, "poster_name") \
                .where(F.col("arrival").between(F.col("low"), F.col("high")))
            kept = old.join(near_old, ["poster_name", "session_start"], "left_anti")
            merged = kept.select(*SESSION).unionByName(sessions_of(again, minutes))
        write_batch(merged.select("*", bucket), f"{root}/sessions", batch_id, ["bucket"])

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions as of the last batch."""
    stored = read_if_present(spark, f"{root}/sessions")
    if stored is None:
        return spark.createDataFrame([], "poster_name string, session_start timestamp, "
                                         "session_end timestamp, messages bigint, events bigint")
    return newest_versions(stored).select(*SESSION)


def run_stream_poster_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of every poster of the captured post stream."""
    folder = new_work_folder(spark, "poster-sessions")
    keep_sessions(open_capture(spark, source_dir), folder,
                  f"{folder}/checkpoint").awaitTermination()
    return read_sessions(spark, folder)
