"""Hard negatives: rows of other labels that are close to an anchor, but not too close.

For each anchor and each of its nearest rows of the same label, the positives, a
negative's score must lie in a window below the positive's score. Scores are
inner products of whole-number vectors. Given the lengths of both vectors, a
window of scores is a range of distances: an annulus around the anchor.

Candidates are dealt into blocks, and each block is kept as a tree. A node has
several split points; each of its rows belongs to the nearest of them. For every
split point the node knows the range of its distances to the rows of each of the
other subtrees. From an anchor's distance to a split point and such a range
follows how far the anchor can be from those rows. If no such distance lies in
the annulus, the whole subtree is left out. Rows in leaves are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.term_topk import usable
from postpulse.session import materialize
from postpulse.sources.tables import read_table

FOUND = "anchor_id long, key long, key_score long, id long, score long"


@dataclass(frozen=True)
class MiningPlan:
    """``positives`` nearest rows of an anchor's label; for each, the first
    ``negatives`` rows of other labels that score between ``low`` and ``high``
    percent of it. The other numbers set the size of blocks and trees."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90
    block_rows: int = 16384
    anchor_rows: int = 1024
    split_points: int = 8
    leaf_rows: int = 256


@dataclass
class Node:
    """A subtree: its rows, the squared lengths they range over and, unless it is
    a leaf, split points with their distance ranges to each child."""

    rows: np.ndarray
    shortest: float
    longest: float
    points: np.ndarray | None = None
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def grow_tree(vectors: np.ndarray, rows: np.ndarray, plan: MiningPlan) -> Node:
    """The tree of the given rows of ``vectors``."""
    squares = (vectors[rows] ** 2).sum(1)
    node = Node(rows, squares.min(), squares.max())
    if len(rows) <= plan.leaf_rows:
        return node
    # Each split point is the row that is farthest from all points before it.
    chosen, apart = [0], distances(vectors[rows], vectors[rows[:1]])
    while len(chosen) < plan.split_points and apart.min(1).max() > 0:
        chosen.append(int(apart.min(1).argmax()))
        apart = np.hstack([apart, distances(vectors[rows], vectors[rows[chosen[-1:]]])])
    if len(chosen) == 1:  # all rows are equal
        return node
    owner = apart.argmin(1)
    parts = [owner == i for i in np.unique(owner)]
    node.points = rows[chosen]
    node.nearest = np.array([apart[part].min(0) for part in parts])
    node.farthest = np.array([apart[part].max(0) for part in parts])
    node.children = [grow_tree(vectors, rows[part], plan) for part in parts]
    return node


class Search:
    """The best ``k`` rows of a block for each of many score windows.

    ``low`` rises to the k-th best score found so far, which narrows the annulus.
    """

    def __init__(self, ids, labels, vectors, anchors, windows, k: int, same: bool,
                 plan: MiningPlan):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.anchor_ids, self.anchor_labels, self.anchor_vectors = anchors
        self.owner, self.low, self.high = windows
        self.squares = (self.anchor_vectors ** 2).sum(1)
        self.k, self.same, self.plan = k, same, plan
        self.best_scores = np.full((len(self.low), k), -np.inf)
        self.best_rows = np.full((len(self.low), k), -1)
        self.scored = 0

    def annulus(self, active: np.ndarray, node: Node) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and largest distance of rows of ``node`` that can matter."""
        own = self.squares[self.owner[active]]
        inner = np.maximum(own + node.shortest - 2 * self.high[active], 0)
        outer = own + node.longest - 2 * self.low[active]
        return np.sqrt(inner), np.where(outer < 0, -np.inf, np.sqrt(np.maximum(outer, 0)))

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not node.children:
            for start in range(0, len(node.rows), self.plan.leaf_rows):
                self.score(node.rows[start:start + self.plan.leaf_rows], active)
            return
        asked, place = np.unique(self.owner[active], return_inverse=True)
        apart = distances(self.anchor_vectors[asked], self.vectors[node.points])[place]
        slack = 1e-6 * (1 + apart.max(1, keepdims=True))
        least = np.stack([np.maximum(apart - far, near - apart).max(1) for near, far
                          in zip(node.nearest, node.farthest)], 1) - slack
        most = np.stack([(apart + far).min(1) for far in node.farthest], 1) + slack
        # The subtrees that may be closest come first, as they raise ``low`` most.
        for i in np.argsort(least.mean(0)):
            inner, outer = self.annulus(active, node.children[i])
            inside = (least[:, i] <= outer) & (most[:, i] >= inner)
            if inside.any():
                self.visit(node.children[i], active[inside])

    def score(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Score ``rows`` exactly and keep the best, of equal ones the smaller id."""
        self.scored += len(rows) * len(active)
        asked, place = np.unique(self.owner[active], return_inverse=True)
        scores = self.anchor_vectors[asked] @ self.vectors[rows].T
        allowed = (self.anchor_labels[asked][:, None] == self.labels[rows]) == self.same
        allowed &= self.anchor_ids[asked][:, None] != self.ids[rows]
        scores, allowed = scores[place], allowed[place]
        allowed &= (scores >= self.low[active][:, None]) & (scores <= self.high[active][:, None])
        hit = allowed.any(1)
        active = active[hit]
        scores = np.hstack([self.best_scores[active], np.where(allowed[hit], scores[hit], -np.inf)])
        found = np.hstack([self.best_rows[active], np.broadcast_to(rows, (len(active), len(rows)))])
        # ``ids`` ascend, so a smaller row has the smaller id.
        order = np.lexsort((found, -scores))[:, :self.k]
        self.best_scores[active] = np.take_along_axis(scores, order, 1)
        self.best_rows[active] = np.take_along_axis(found, order, 1)
        self.low[active] = np.maximum(self.low[active], self.best_scores[active, -1])


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The rows of a list column, filled up with zeros."""
    rows = column.combine_chunks()
    lengths = rows.value_lengths().to_numpy()
    filled = np.zeros((len(rows), width))
    filled[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy()
    return filled


def search_blocks(rows: DataFrame, anchors: DataFrame, k: int, same: bool,
                  plan: MiningPlan) -> DataFrame:
    """The best ``k`` rows for each window of each anchor, over all blocks.

    ``rows`` have ``id``, ``label`` and ``weights``; ``anchors`` also have
    ``windows``, an array of (key, key_score, low, high). Rows of the anchor's
    label are searched, or of all others if not ``same``.
    """
    blocks = -(-rows.count() // plan.block_rows) or 1
    anchor_blocks = -(-anchors.count() // plan.anchor_rows) or 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row once for every block of the other side. New columns keep
        the two sides apart, as both may come from one table."""
        return df.toDF(*df.columns).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def search(asked: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["anchor_id", "key", "key_score", "id", "score"]
        if not len(asked) or not len(candidates):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        candidates = candidates.sort_by("id")
        width = max(max(table["weights"].combine_chunks().value_lengths().to_numpy())
                    for table in (asked, candidates))
        windows = asked["windows"].combine_chunks()
        owner = np.repeat(np.arange(len(asked)), windows.value_lengths().to_numpy())
        windows = windows.flatten()
        low, high = (windows.field(name).to_numpy(zero_copy_only=False).astype(np.float64)
                     for name in ("low", "high"))
        ids = candidates["id"].to_numpy()
        vectors = matrix(candidates["weights"], width)
        found = Search(
            ids, candidates["label"].to_numpy(), vectors,
            (asked["id"].to_numpy(), asked["label"].to_numpy(), matrix(asked["weights"], width)),
            (owner, low, high), k, same, plan)
        found.visit(grow_tree(vectors, np.arange(len(ids)), plan), np.flatnonzero(low <= high))
        window, place = np.nonzero(found.best_rows >= 0)
        keep = np.isfinite(found.best_scores[window, place])
        window, place = window[keep], place[keep]
        return pa.table([
            pa.array(found.anchor_ids[owner[window]]),
            windows.field("key").take(pa.array(window)),
            windows.field("key_score").take(pa.array(window)),
            pa.array(ids[found.best_rows[window, place]]),
            pa.array(found.best_scores[window, place].astype(np.int64))], names=names)

    found = dealt(anchors, "anchor_block", anchor_blocks, "block", blocks) \
        .groupBy("anchor_block", "block").cogroup(
            dealt(rows, "block", blocks, "anchor_block", anchor_blocks)
            .groupBy("anchor_block", "block")).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: Column, plan: MiningPlan = MiningPlan(),
                   id_column: str = "vec_id", label: str = "label",
                   weights: str = "weights") -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``weights`` is an array of whole numbers; ``anchors`` is a condition on the rows.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; higher scores come first, ties go to
    the smaller id. Rows with a null id, label, vector or weight take no part. An id
    that is there several times counts once, with its smallest label and vector. In
    shorter vectors, missing weights are 0. Positives without a negative in the
    window, and anchors without positives, have no rows. Other columns are left
    out, and an empty table gives an empty result. Scores are exact below 2^53.
    """
    rows = materialize(vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(weights).cast("array<bigint>").alias("weights"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull()
               & F.forall("weights", lambda w: w.isNotNull()))
        .groupBy("id").agg(F.min(F.struct("label", "weights")).alias("row"),
                           F.max("anchor").alias("anchor")).select("id", "row.*", "anchor"))
    asked = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def window(key, score, low, high) -> Column:
        return F.struct(key.cast("long").alias("key"), score.cast("long").alias("key_score"),
                        low.cast("double").alias("low"), high.cast("double").alias("high"))

    every = window(F.lit(0), F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))
    positives = search_blocks(rows, asked.withColumn("windows", F.array(every)),
                              plan.positives, True, plan)
    score = F.col("score")
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(
        F.col("id"), score, score * plan.low / 100, score * plan.high / 100))
        .alias("windows"))
    negatives = search_blocks(rows, materialize(asked.join(windows, "id")),
                              plan.negatives, False, plan)
    return negatives.select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("key_score").alias("positive_score"), F.col("score").alias("negative_score"))


def run_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    The label of every seventh row is moved on by one, so that some rows close to
    an anchor carry another label.
    """
    vectors = read_table(spark, source_dir, "embeddings").where(usable(F.col("embedding")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = vectors.select("vec_id", moved.alias("label"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("weights"))
    return mine_negatives(scaled, F.col("vec_id") % 100 == 0)
