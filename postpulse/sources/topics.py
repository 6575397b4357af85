"""JSON-lines topic folders: landing raw records and loading them back.

Layout: ``<root>/topics/<prefix>.<entity>/partition=<n>/part-*.json`` with one
bare JSON object per line, entity ``pin``, ``geo`` or ``user``. Loading reads
every partition folder with the declared raw schema, never an inferred one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postpulse.schemas import ENTITIES, ID_COLUMNS, RAW_SCHEMAS
from postpulse.sources.messages import parse_payload


def topic_folder(root: str, prefix: str, entity: str) -> str:
    return f"{root.rstrip('/')}/topics/{prefix}.{entity}"


def id_partition(id_col, partitions: int):
    """Topic partition of a record: the first 60 bits of the MD5 digest of its
    id text, modulo the partition count (NULL ids give a NULL partition)."""
    digest = F.conv(F.substring(F.md5(id_col.cast("string")), 1, 15), 16, 10).cast("bigint")
    return F.pmod(digest, F.lit(partitions)).cast("int")


def land_topic(df: DataFrame, root: str, prefix: str, entity: str,
               partitions: int = 1, mode: str = "overwrite") -> int:
    """Write ``df`` as the JSON-lines topic of ``entity`` and return the
    number of lines written (counted while writing, with no second pass).

    Records are spread over ``partitions`` folders by :func:`id_partition`,
    as a keyed message topic would. With ``mode="overwrite"`` a previous landing
    at the same place is replaced; with ``"append"`` the records are added as
    new files next to the old ones. NULL fields are written as JSON null.
    """
    id_col = ID_COLUMNS[entity]
    counter = Observation(f"land_{entity}")
    keyed = df.withColumn("partition", id_partition(F.col(id_col), partitions)) \
        if partitions > 1 else df.withColumn("partition", F.lit(0))
    keyed = keyed.observe(counter, F.count(F.lit(1)).alias("records"))
    (keyed.write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy("partition")
     .option("ignoreNullFields", "false").option("compression", "none")
     .json(topic_folder(root, prefix, entity)))
    return int(counter.get["records"])


def land_topic_folders(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                       prefix: str, partitions: int = 1, mode: str = "overwrite") -> DataFrame:
    """Land each entity's table (keys pin, geo, user) and report lines written.

    The entities are written as concurrent Spark jobs, so a small topic does
    not wait for a large one.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {entity: pool.submit(land_topic, df, root, prefix, entity, partitions, mode)
                   for entity, df in tables.items()}
        counts = [(entity, future.result()) for entity, future in futures.items()]
    return spark.createDataFrame(counts, "entity string, records bigint")


def parse_lines(lines: DataFrame, entity: str) -> DataFrame:
    """One raw record for each line of a topic file (column ``value``).

    A field of the wrong JSON type reads as NULL and the record stays; a line
    that is not a JSON object reads as a row of NULLs.
    """
    return lines.select(parse_payload(F.col("value"), RAW_SCHEMAS[entity]).alias("record")) \
        .select("record.*")


def load_topic(spark: SparkSession, root: str, prefix: str, entity: str,
               partition: int | None = None) -> DataFrame:
    """Read one topic with the declared raw schema: all its partition folders,
    or only that of ``partition``."""
    folder = topic_folder(root, prefix, entity)
    if partition is not None:
        folder = f"{folder}/partition={partition}"
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return parse_lines(lines, entity)


def load_topics(spark: SparkSession, root: str, prefix: str,
                register: bool = True) -> dict[str, DataFrame]:
    """Load the three topics; optionally register them as temporary views
    named ``raw_pin``, ``raw_geo`` and ``raw_user``."""
    tables = {entity: load_topic(spark, root, prefix, entity) for entity in ENTITIES}
    if register:
        for entity, df in tables.items():
            df.createOrReplaceTempView(f"raw_{entity}")
    return tables


def topic_load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per entity: lines read, distinct non-NULL ids and rows with a NULL id."""
    parts = []
    for entity, df in tables.items():
        id_col = F.col(ID_COLUMNS[entity])
        per_id = df.groupBy(id_col.alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_id.agg(
            F.lit(entity).alias("entity"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"),
            F.count("_id").alias("distinct_ind"),
            F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("null_ind")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
