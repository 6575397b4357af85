"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every vertex starts labelled with
itself; each round it takes the smallest label among itself and its
neighbours, then jumps to its label's label. Labels only decrease and always
name a vertex of the same component, and the jumps make the number of rounds
grow with the logarithm of the component diameter rather than the diameter.
Each round is two joins and a grouped ``min`` with map-side combining; the
label table is checkpointed each round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self-loops and repeats removed."""
    forward = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = forward.unionByName(forward.select(F.col("dst").alias("src"),
                                              F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame,
                         checkpoint: bool = True) -> DataFrame:
    """Label every vertex (column ``id``) with the smallest vertex id of its
    component. ``edges`` has ``src`` and ``dst`` columns of vertex ids."""
    links = undirected(edges).persist()
    labels = vertices.select("id").distinct().withColumn("label", F.col("id"))
    changed = 1
    while changed:  # labels only fall, so this ends
        offered = links.join(labels.withColumnRenamed("id", "dst"), "dst") \
            .groupBy("src").agg(F.min("label").alias("offer"))
        stepped = labels.join(offered.withColumnRenamed("src", "id"), "id", "left") \
            .select("id", F.least("label", F.coalesce("offer", "label")).alias("label"))
        parent = stepped.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("grand", "label")).alias("label"))
        jumped = jumped.checkpoint() if checkpoint else jumped.persist()
        changed = jumped.join(labels.withColumnRenamed("label", "before"), "id") \
            .where(F.col("label") != F.col("before")).limit(1).count()
        labels = jumped
    links.unpersist()
    return labels.select("id", F.col("label").alias("component"))
