"""Near-duplicate detection with Order MinHash.

A text is the sequence of its windows of five words, each labelled with how
often it occurred before. One sketch hashes them all, takes the few smallest
and keeps them in text order, so two texts agree in a sketch only if they
share these windows in the same order. Texts that agree in a sketch are
candidates. A banded alignment then counts the windows that both have in
order; the pair is linked if these are enough of all their windows.

Exact copies are grouped first and take part once. A class needs only a chain of
links, so each text is first aligned with one hub: of all texts that agree with it
in a sketch, the one that agrees with most others. Variants of a text are closer to
it than to each other, so this joins most of each class. Then every pair of candidates that
is still in two classes is checked as well. Profiles, small counts of a text's
windows, rule out pairs that can't be similar, and the others are aligned. So no
similar pair of candidates is left in two classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from postpulse.operators.graph import connected_components
from postpulse.operators.spread_join import spread_join
from postpulse.session import materialize
from postpulse.sources.tables import read_table


@dataclass(frozen=True)
class SketchPlan:
    """Two texts of similarity s agree in one sketch with probability of about
    s ** minima; of ``sketches``, candidates share at least one. Large groups of
    candidates are compared in blocks of about ``block_texts``."""

    window: int = 5
    minima: int = 6
    sketches: int = 32
    block_texts: int = 1000
    similarity: float = 0.8
    seed: int = 42


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """One hash for each window, mixed with how often it occurred before."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - window + 1
    if n <= 0:
        return hashes[:0]
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    ordered = mixed[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if not first.all():
        starts = np.flatnonzero(first)
        earlier = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
        mixed[order] += earlier.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def profile(hashes: np.ndarray) -> bytes:
    """How many windows fall to each of 256 hash ranges, up to 255.

    The profiles of two texts differ by no more than the number of windows that
    only one of the texts has.
    """
    ranges = (hashes >> np.uint64(56)).astype(np.int64)
    return np.minimum(np.bincount(ranges, minlength=256), 255).astype(np.uint8).tobytes()


def sketch_windows(hashes: np.ndarray, plan: SketchPlan) -> np.ndarray:
    """One number per sketch; none for a text shorter than a window."""
    if not len(hashes):
        return np.empty(0, np.int64)
    factors = np.random.default_rng(plan.seed).integers(
        1, 1 << 63, plan.sketches, np.uint64) * np.uint64(2) + np.uint64(1)
    found = []
    # A few sketches at a time, so that a very long text needs little memory.
    for some in np.array_split(factors, 1 + plan.sketches * len(hashes) // 1_000_000):
        keys = some[:, None] * hashes
        if len(hashes) > plan.minima:
            smallest = np.sort(np.argpartition(keys, plan.minima - 1)[:, :plan.minima])
            keys = np.take_along_axis(keys, smallest, 1)
        total = np.zeros(len(some), np.uint64)
        for column in keys.T:  # in text order
            total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(32)
        found.append(total)
    return np.concatenate(found).view(np.int64)


def aligned_windows(a: list, b: list, window: int, most_edits: int) -> int:
    """Windows that ``a`` and ``b`` share along the alignment with the fewest
    inserted and removed words; 0 if it takes more than ``most_edits``.

    ``reach`` holds, for each diagonal of the band, how far in ``a`` the edits
    so far lead and how many whole windows matched on the way.
    """
    reach = {1: (0, 0)}
    for edits in range(most_edits + 1):
        for diagonal in range(-edits, edits + 1, 2):
            down, right = reach.get(diagonal + 1, (-1, 0)), reach.get(diagonal - 1, (-2, 0))
            x, shared = max(down, (right[0] + 1, right[1]))
            start = x
            y = x - diagonal
            if min(x, y) < 0 or x > len(a) or y > len(b):
                reach[diagonal] = (-2, 0)
                continue
            while x < len(a) and y < len(b) and a[x] == b[y]:
                x += 1
                y += 1
            shared += max(0, x - start - window + 1)
            if x >= len(a) and y >= len(b):
                return shared
            reach[diagonal] = (x, shared)
    return 0


def windows(words: list, size: int) -> zip:
    return zip(*(words[i:] for i in range(size)))


def most_in_order(a: list, b: list, window: int) -> int:
    """No alignment of ``a`` and ``b`` can match more windows than this.

    Windows that ``b`` has once must match at growing places; the longest such run
    is found by keeping the lowest end of a run of each length. Others all count.
    """
    places = {}
    for place, of_b in enumerate(windows(b, window)):
        places[of_b] = -1 if of_b in places else place
    matched = [places[of_a] for of_a in windows(a, window) if of_a in places]
    ends, others = [], 0
    for place in matched:
        if place < 0:
            others += 1
        elif not ends or place > ends[-1]:
            ends.append(place)
        else:
            ends[bisect_left(ends, place)] = place
    return len(ends) + others


def similar(a: str, b: str, plan: SketchPlan) -> bool:
    """Whether the aligned windows are enough of all windows of both texts."""
    words_a, words_b = a.encode().split(), b.encode().split()
    total = len(words_a) + len(words_b) - 2 * (plan.window - 1)
    needed = plan.similarity / (1 + plan.similarity) * total
    most_edits = int(total - 2 * needed)
    if abs(len(words_a) - len(words_b)) > most_edits:
        return False
    if most_in_order(words_a, words_b, plan.window) < needed:
        return False
    return aligned_windows(words_a, words_b, plan.window, most_edits) >= needed


_SKETCH_ARROW = pa.struct([("sketches", pa.list_(pa.int64())), ("windows", pa.int32()),
                           ("profile", pa.binary())])
SKETCH = "struct<sketches:array<bigint>,windows:int,profile:binary>"


def sketch_documents(docs: DataFrame, plan: SketchPlan, id_column: str, text: str) -> DataFrame:
    """``id``, a digest of the text, its sketches, number of windows and profile,
    for every text that isn't null."""
    def sketch_text(text: str) -> dict:
        hashes = window_hashes(text.encode().split(), plan.window)
        return {"sketches": sketch_windows(hashes, plan), "windows": len(hashes),
                "profile": profile(hashes)}

    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([sketch_text(t.as_py()) for t in texts], _SKETCH_ARROW)

    return docs.where(F.col(text).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.md5(text).alias("digest"),
        F.arrow_udf(sketch, SKETCH).asNondeterministic()(F.col(text)).alias("sketch")) \
        .select("id", "digest", "sketch.*")


def verified(pairs: DataFrame, texts: DataFrame, plan: SketchPlan) -> DataFrame:
    """Those of the ``src``, ``dst`` pairs whose texts are similar."""
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((similar(x.as_py(), y.as_py(), plan) for x, y in zip(a, b)),
                        pa.bool_(), size=len(a))

    both = pairs.join(texts.toDF("src", "src_text"), "src") \
        .join(texts.toDF("dst", "dst_text"), "dst")
    return both.where(F.arrow_udf(check, "boolean")("src_text", "dst_text")).select("src", "dst")


def possible_pairs(component: np.ndarray, windows: np.ndarray, profiles: np.ndarray,
                   plan: SketchPlan) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs in two components whose profiles allow them to be similar."""
    first, second = [], []
    allowed = (1 - plan.similarity) / (1 + plan.similarity)
    for at in range(len(component) - 1):
        others = at + 1 + np.flatnonzero(component[at + 1:] != component[at])
        of_others = profiles[others]
        differ = (np.maximum(of_others, profiles[at]) - np.minimum(of_others, profiles[at])) \
            .sum(1, dtype=np.int64)
        near = others[differ <= allowed * (windows[others] + windows[at]) + 1e-6]
        first.append(np.full(len(near), at))
        second.append(near)
    return np.concatenate(first), np.concatenate(second)


def pairs_apart(crowded: DataFrame, sketched: DataFrame, classes: DataFrame,
                plan: SketchPlan) -> DataFrame:
    """All ``src``, ``dst`` pairs that agree in a sketch, are in two classes and may be similar."""
    entries = crowded.select("id", "bucket").join(classes, "id")
    mixed = entries.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.min("component").alias("low"),
        F.max("component").alias("high")).where("low != high") \
        .select("bucket", F.ceil(F.col("texts") / plan.block_texts).cast("int").alias("blocks"))
    # Any two blocks of a large group meet in one cell.
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    cells = entries.join(mixed, "bucket").withColumn("block", block) \
        .join(sketched.select("id", "windows", "profile"), "id") \
        .withColumn("other", F.explode(F.expr(
            "filter(sequence(0, blocks - 1), other -> other != block or blocks = 1)"))) \
        .groupBy("bucket", F.least("block", "other").alias("low"),
                 F.greatest("block", "other").alias("high")) \
        .agg(F.collect_list(F.struct("id", "component", "windows", "profile")).alias("texts")) \
        .where(F.size("texts") > 1)

    def compare(cells: pa.Array) -> pa.Array:
        texts = cells.flatten()
        ids, component = texts.field("id"), texts.field("component").dictionary_encode().indices
        component, windows = component.to_numpy(), texts.field("windows").to_numpy()
        ends = np.cumsum([0, *cells.value_lengths().to_pylist()])
        found = [np.empty((2, 0), np.int64)]
        for start, end in zip(ends, ends[1:]):
            rows = np.frombuffer(b"".join(texts.field("profile")[start:end].to_pylist()), np.uint8)
            found.append(start + np.array(possible_pairs(
                component[start:end], windows[start:end], rows.reshape(end - start, -1), plan),
                np.int64))
        first, second = np.concatenate(found, 1)
        offsets = np.cumsum([pairs.shape[1] for pairs in found])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [ids.take(pa.array(first)), ids.take(pa.array(second))], ["a", "b"]))

    kind = sketched.schema["id"].dataType.simpleString()
    pairs = F.arrow_udf(compare, f"array<struct<a:{kind},b:{kind}>>").asNondeterministic()
    return cells.select(F.explode(pairs("texts")).alias("pair")).select(
        F.least("pair.a", "pair.b").alias("src"), F.greatest("pair.a", "pair.b").alias("dst")) \
        .distinct()


def crowded_buckets(sketched: DataFrame) -> DataFrame:
    """``id`` and ``bucket`` of texts that agree in a sketch, and how many ``texts`` do."""
    entries = sketched.select("id", F.posexplode("sketches").alias("position", "value")) \
        .select("id", F.xxhash64("position", "value").alias("bucket"))  # keeps positions apart
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    return entries.join(buckets, "bucket")


def hub_pairs(crowded: DataFrame) -> DataFrame:
    """At most one ``src``, ``dst`` pair for each text: the text and its hub."""
    agreeing = crowded.groupBy("id").agg((-F.sum("texts")).alias("place"))
    hubs = crowded.join(agreeing, "id").groupBy("bucket") \
        .agg(F.min(F.struct("place", "id")).alias("hub"))
    return crowded.join(hubs, "bucket").groupBy("id").agg(F.min("hub").alias("hub")) \
        .where("id != hub.id") \
        .select(F.least("id", "hub.id").alias("src"), F.greatest("id", "hub.id").alias("dst")) \
        .distinct()


def join_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``id``, ``component``) after joining those that ``links`` connect."""
    of_src, of_dst = classes.toDF("src", "low"), classes.toDF("dst", "high")
    bridges = materialize(links.join(of_src, "src").join(of_dst, "dst").where("low != high")
                          .select(F.col("low").alias("src"), F.col("high").alias("dst")).distinct())
    if bridges.isEmpty():
        return classes
    joined = connected_components(
        bridges.select("src").union(bridges.select("dst")).toDF("id"), bridges)
    return materialize(classes.join(joined.toDF("component", "whole"), "component", "left")
                       .select("id", F.coalesce("whole", "component").alias("component")))


def near_duplicates(docs: DataFrame, plan: SketchPlan = SketchPlan(), id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The class of every document: ``doc_id`` and ``class_id``.

    ``class_id`` is the smallest id among all documents that are copies or are
    linked by a chain of similar pairs. One row per row of ``docs``. A document
    with a null text is alone in its class, and one with a null id has a null
    class; empty texts are copies of each other. Texts shorter than a window
    match exact copies only. Rows that share an id share a class. An empty
    table gives an empty result, and other columns are left out.
    """
    def similar_pairs(pairs: DataFrame) -> DataFrame:
        involved = pairs.select("src").union(pairs.select("dst")).distinct().toDF("id")
        texts = materialize(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
                            .where(F.col("text").isNotNull()).join(involved, "id", "left_semi"))
        return materialize(verified(pairs, texts, plan))

    sketched = materialize(sketch_documents(docs, plan, id_column, text))
    firsts = materialize(sketched.groupBy("digest").agg(F.min("id").alias("first")))
    # One text, and so one digest and one first id, may be that of a third of all rows.
    copies = materialize(spread_join(sketched.select("id", "digest"), firsts, on="digest")
                         .select("id", "first").distinct())
    distinct = sketched.join(copies.where("id = first").select("id"), "id", "left_semi")

    # Rows that share an id connect their texts.
    shared = copies.groupBy("id").agg(F.min("first").alias("low"), F.max("first").alias("high")) \
        .where("low != high").select("id", F.col("low").alias("src"))
    classes = join_classes(copies.select(F.col("first").alias("id")).distinct()
                           .withColumn("component", F.col("id")),
                           copies.join(shared, "id").select("src", F.col("first").alias("dst")))
    crowded = materialize(crowded_buckets(distinct))
    classes = join_classes(classes, similar_pairs(materialize(hub_pairs(crowded))))
    # What is still apart: check it all.
    apart = materialize(pairs_apart(crowded, distinct, classes, plan))
    classes = join_classes(classes, similar_pairs(apart))

    named = spread_join(copies.groupBy("id").agg(F.min("first").alias("first")),
                        classes.toDF("first", "component"), on="first").select("id", "component")
    return docs.select(F.col(id_column).alias("doc_id")).join(
        named.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
