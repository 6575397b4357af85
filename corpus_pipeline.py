"""From raw documents to token ids: the stages of a training corpus in order.

Each stage is a function of (spark, docs, source_dir) and returns documents
for the next one; the last returns token ids. Between stages the documents are
written as Parquet and read again, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.compression_bands import judge_documents
from postpulse.llm.order_minhash import near_duplicates
from postpulse.llm.piece_spans import default_model, encode_documents
from postpulse.llm.secret_novelty import find_secrets, redact_secrets
from postpulse.llm.source_mixing import draw_mix
from postpulse.session import new_work_folder
from postpulse.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_documents(docs, into="_judged").where("_judged.kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Groups depend on texts alone. Ids can be missing or repeated, so each row
    gets a key of its own, stored so that it stays the same.
    """
    folder = new_work_folder(spark, "keyed")
    docs.withColumn("_row", F.monotonically_increasing_id()) \
        .write.option("compression", "zstd").parquet(folder)
    keyed = spark.read.parquet(folder)
    classes = near_duplicates(keyed, id_column="_row").toDF("_row", "class")
    kept = keyed.select("_row", "doc_id").join(classes, "_row").groupBy("class").agg(
        F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row"))
    dropped = classes.select("_row").join(kept, "_row", "left_anti")
    return keyed.join(dropped, "_row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    masked = redact_secrets(find_secrets(docs, into="_secrets"), secrets="_secrets")
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of each source as often as its weight asks for."""
    return draw_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and a digest of the text they decode to."""
    return encode_documents(docs, default_model(), decoded="decoded").select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, source_dir, "documents")
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
