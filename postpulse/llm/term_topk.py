"""Exact top-k search by inner product, one term at a time.

Rows are sparse vectors: lists of (term, weight). Candidates are dealt into
blocks, and each block is turned into postings: for each term, the rows that
have it and their weights. A query walks its own terms, and adds its weight
times each posting to a dense array with one score per row of the block. The
best k of each block come from a partition of that array, and the best k of
all blocks from a merge of those. Every candidate gets a score; nothing is
approximated or left out.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.sources.tables import read_table

FOUND = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))), F.lit(False))


def postings(weights: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term: the rows whose weight isn't zero, and those weights."""
    rows = np.repeat(np.arange(len(weights)), [len(w) for w in weights])
    terms = np.concatenate([np.arange(len(w)) for w in weights])
    values = np.concatenate(weights)
    rows, terms, values = (x[values != 0] for x in (rows, terms, values))
    order = np.argsort(terms, kind="stable")
    found, starts = np.unique(terms[order], return_index=True)
    return {int(term): (r, v) for term, r, v in zip(
        found, np.split(rows[order], starts[1:]), np.split(values[order], starts[1:]))}


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; of equal ones, the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    limit = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > limit)
    return np.concatenate([above, np.flatnonzero(scores == limit)[:k - len(above)]])


def search_block(queries: list[tuple[int, np.ndarray]], ids: np.ndarray,
                 weights: list[np.ndarray], k: int) -> list[tuple[int, int, int]]:
    """The k best rows of a block (``ids`` ascending) for each query, except itself."""
    index, found = postings(weights), []
    for query, own in queries:
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(own):
            if posting := index.get(int(term)):
                scores[posting[0]] += own[term] * posting[1]
        others = np.flatnonzero(ids != query)
        found += [(query, int(ids[i]), int(scores[i])) for i in others[best(scores[others], k)]]
    return found


def top_k(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id",
          weights: str = "weights", block_rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``weights`` is an array of whole numbers, whose positions are the terms;
    ``queries`` is a condition on the rows that picks the queries.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id. Rows with a null id, vector or weight take no part. An id
    that is there several times counts once, with its smallest vector. Vectors may
    differ in length: a missing term weighs 0. Other columns are left out.

    Queries and candidates are both dealt into blocks by a hash of their id,
    and each pair of blocks is one unit of work of bounded size.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(weights).alias("weights"),
        F.coalesce(queries, F.lit(False)).alias("asked")) \
        .where(F.col("id").isNotNull() & F.forall("weights", lambda w: w.isNotNull())) \
        .groupBy("id").agg(F.min("weights").alias("weights"), F.max("asked").alias("asked"))
    asked = rows.where("asked")
    n_rows, n_asked = rows.count(), asked.count()
    blocks, query_blocks = -(-n_rows // block_rows) or 1, -(-n_asked // query_rows) or 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    left = dealt(asked, "query_block", query_blocks, "block", blocks)
    right = dealt(rows, "block", blocks, "query_block", query_blocks)

    def search(queries_: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries_) or not len(candidates):
            found = []
        else:
            candidates = candidates.sort_by("id")
            found = search_block(
                list(zip(queries_["id"].to_pylist(), arrays(queries_["weights"]))),
                candidates["id"].to_numpy(), arrays(candidates["weights"]), k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in
                         zip(("query_id", "vec_id", "score"), columns)})

    found = left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block")) \
        .applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The rows of a list column as integer arrays."""
    rows = column.combine_chunks()
    bounds = rows.offsets.to_numpy()
    return np.split(rows.flatten().to_numpy(), (bounds - bounds[0])[1:-1])


def run_exact_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five nearest rows of every fiftieth embedding, by whole-number weights."""
    vectors = read_table(spark, source_dir, "embeddings").where(usable(F.col("embedding")))
    scaled = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(
        x.cast("double") * 256)).alias("weights"))
    return top_k(scaled, F.col("vec_id") % 50 == 0)
