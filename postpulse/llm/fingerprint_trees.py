"""Near-duplicates by SimHash fingerprints, found with BK-trees.

A text's fingerprint has 64 bits; each is set if most of the text's shingles set
it in their hash. Similar texts differ in few bits. Fingerprints within the
radius are found with BK-trees, which keep the children of each value under
their Hamming distance to it: around a value at distance d from the root, all
values within radius r lie under the edges d - r to d + r.

One tree of all fingerprints would visit most of itself for each search. Two
fingerprints within the radius agree in at least two of ``radius + 2`` parts, so
there is a small shard, with a tree of its own, for each choice of two parts and
each value of them. A tree goes to the tasks that hold searches for it. A shard
with too many fingerprints is split into blocks, and any two blocks meet.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postpulse.operators.graph import connected_components
from postpulse.operators.spread_join import spread_join
from postpulse.session import materialize
from postpulse.sources.tables import read_table

BITS = 64


@dataclass(frozen=True)
class FingerprintPlan:
    """Shingles of ``shingle`` words; fingerprints link at ``radius`` or fewer
    differing bits. Shards over ``block`` fingerprints are split."""

    shingle: int = 3
    radius: int = 3
    block: int = 2048
    seed: int = 42


def fingerprint(text: bytes, plan: FingerprintPlan = FingerprintPlan()) -> int:
    """The fingerprint of a UTF-8 text; 0 if it has no words.

    Upper-case A to Z count as lower case. A text shorter than a shingle is one.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(plan.shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total = len(words) - size + 1
    hashes = np.fromiter((xxh64_intdigest(s, plan.seed) for s in shingles), "<u8", total)
    # In slices, so that a very long text needs little memory.
    ones = sum(np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(0, dtype=np.int64) for some in np.array_split(hashes, 1 + total // 100_000))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, plan: FingerprintPlan, id_column: str,
                          text: str) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed number) of every row."""
    def mark(texts: pa.Array) -> pa.Array:
        marks = np.fromiter((fingerprint(t.as_py(), plan) for t in texts), np.uint64, len(texts))
        return pa.array(marks.view(np.int64))

    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(F.col(id_column).alias("id"),
                       F.arrow_udf(mark, "bigint")(content).alias("fingerprint"))


def grow_tree(values: np.ndarray) -> tuple[list[int], list[dict[int, int]]]:
    """A BK-tree of positions in ``values``: each node's position, and its
    children as nodes by their distance to it."""
    nodes, edges, waiting = [], [], [(np.arange(len(values)), None)]
    while waiting:
        members, parent = waiting.pop()
        node = len(nodes)
        nodes.append(int(members[0]))
        edges.append({})
        if parent:
            edges[parent[0]][parent[1]] = node
        if len(members) > 1:
            distances = np.bitwise_count(values[members[1:]] ^ values[members[0]])
            waiting += [(members[1:][distances == d], (node, int(d)))
                        for d in np.flatnonzero(np.bincount(distances))]
    return nodes, edges


def link_near(values: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """Connect each of ``others`` with all ``values`` within the radius.

    Returns a label for each of ``values`` and then ``others``: the first
    position that it is connected to, over any number of links.
    """
    nodes, edges = grow_tree(values)
    labels = np.arange(len(values) + len(others))
    waiting = [(0, np.arange(len(others)))]
    while waiting:
        node, searches = waiting.pop()
        distances = np.bitwise_count(others[searches] ^ values[nodes[node]]).astype(np.int64)
        near = labels[len(values) + searches[distances <= radius]]
        own = labels[nodes[node]]
        if (near != own).any():
            joined = np.unique(np.append(near, own))
            labels[np.isin(labels, joined)] = joined[0]
        for distance, child in edges[node].items():
            inside = np.abs(distances - distance) <= radius
            if inside.any():
                waiting.append((child, searches[inside]))
    return labels


def links_of_shards(marks: DataFrame, plan: FingerprintPlan) -> DataFrame:
    """``src``, ``dst`` links that connect all distinct fingerprints of ``marks``
    within the radius, though not each such pair."""
    bounds = np.linspace(0, BITS, plan.radius + 3).astype(int)
    parts = [(1 << int(end)) - (1 << int(start)) for start, end in zip(bounds, bounds[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(parts, 2)]
    shard = ["choice", "agreed"]
    entries = marks.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask))
                 .alias("agreed")) for i, mask in enumerate(masks)])).alias("shard")) \
        .select("fingerprint", "shard.*")
    shards = entries.groupBy(shard).agg(F.count("*").alias("members")).where("members > 1") \
        .select(*shard, F.ceil(F.col("members") / plan.block).cast("int").alias("blocks"))
    cells = entries.join(shards, shard) \
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .groupBy(*shard, F.least("block", "other").alias("low"),
                 F.greatest("block", "other").alias("high")) \
        .agg(F.collect_list(F.when(F.col("block") <= F.col("other"), F.col("fingerprint")))
             .alias("tree"),
             F.collect_list(F.when(F.col("block") >= F.col("other"), F.col("fingerprint")))
             .alias("searches")) \
        .where((F.size("tree") > 0) & (F.size("searches") > 0))

    def link(trees: pa.Array, searches: pa.Array) -> pa.Array:
        found = []
        for tree, search in zip(trees, searches):
            values, others = (np.array(x.as_py(), np.int64) for x in (tree, search))
            both = np.concatenate([values, others])
            ends = both[link_near(values.view(np.uint64), others.view(np.uint64), plan.radius)]
            apart = both != ends
            found.append([{"src": int(a), "dst": int(b)} for a, b in
                          set(zip(both[apart].tolist(), ends[apart].tolist()))])
        return pa.array(found, pa.list_(pa.struct([("src", pa.int64()), ("dst", pa.int64())])))

    links = F.arrow_udf(link, "array<struct<src:bigint,dst:bigint>>")
    return cells.select(F.explode(links("tree", "searches")).alias("link")).select("link.*") \
        .distinct()


def linked_fingerprints(docs: DataFrame, plan: FingerprintPlan = FingerprintPlan(),
                        id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id among all rows that can be reached over
    links. A null text is an empty one. A row with a null id is linked like any
    other but never names a component; if all ids of a component are null, so is
    its ``component_id``. Repeated rows and rows that share an id keep a row each.
    An empty table gives an empty result, and other columns are left out.
    """
    marked = materialize(fingerprint_documents(docs, plan, id_column, text))
    marks = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    links = materialize(links_of_shards(marks, plan))
    linked = connected_components(links.select("src").union(links.select("dst")).toDF("id"), links)
    named = marks.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialize(named.select("fingerprint", "component").join(names, "component")
                        .select("fingerprint", "component_id"))
    # One fingerprint may be that of a third of all rows.
    return spread_join(marked, named, on="fingerprint").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_fingerprint_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the component it is linked to."""
    return linked_fingerprints(read_table(spark, source_dir, "documents"))
