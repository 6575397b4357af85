"""A quality classifier on learned subword embeddings.

A document is the average of the vectors of its features: each word, the
character n-grams inside it, and each immediate repeat of a word. Features
share a table of vectors by hashing. A softmax layer turns the average into
class probabilities; vectors and layer are learned together by stochastic
gradient descent on a bounded sample of labelled documents.

A trained feature acts on the result only through one number, its vector's
share in the difference of the two class scores. Workers get these numbers
instead of the vectors, and add them up word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.tables import read_table

#: Words whose sums a worker remembers; only speed depends on it.
REMEMBERED_WORDS = 200_000
#: Stands for a word that repeats the one before; has a space, so no word equals it.
REPEAT = b"same word again"


@dataclass(frozen=True)
class TrainingPlan:
    """``sample`` bounds the labelled documents to learn from."""

    sample: int = 4000
    buckets: int = 1 << 18
    dimensions: int = 16
    ngrams: tuple[int, ...] = (3, 4)
    epochs: int = 5
    rate: float = 2.0
    seed: int = 42


def word_features(word: bytes, plan: TrainingPlan) -> list[int]:
    """Buckets of a word and of its character n-grams, with its ends marked."""
    marked = (b"<" + word + b">").decode(errors="replace")
    grams = [marked[i:i + n] for n in plan.ngrams for i in range(len(marked) - n + 1)]
    return [crc32(gram.encode()) % plan.buckets for gram in (marked, *grams)]


def word_counts(text: str | None) -> Counter:
    """Words between ASCII spaces, and how often one repeats the word before."""
    words = (text or "").encode().split()
    counts = Counter(words)
    if repeats := sum(map(bytes.__eq__, words, words[1:])):
        counts[REPEAT] = repeats
    return counts


def features(text: str | None, plan: TrainingPlan) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of each in its average."""
    totals: Counter = Counter()
    for word, count in word_counts(text).items():
        for bucket in word_features(word, plan) if word != REPEAT else [crc32(REPEAT) % plan.buckets]:
            totals[bucket] += count
    buckets = np.fromiter(totals.keys(), np.int64, len(totals))
    shares = np.fromiter(totals.values(), np.float32, len(totals))
    return buckets, shares / max(1.0, shares.sum())


def train(examples: Iterable[tuple[str | None, int]], plan: TrainingPlan = TrainingPlan()
          ) -> tuple[np.ndarray, float]:
    """Learn from (text, label 0 or 1); return each bucket's part in the score
    difference of label 1 over 0, and the bias. Without examples both are 0."""
    data = [(*features(text, plan), label) for text, label in examples]
    random = np.random.default_rng(plan.seed)
    vectors = random.uniform(-1, 1, (plan.buckets, plan.dimensions)).astype(np.float32) \
        / plan.dimensions
    layer = np.zeros((plan.dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    steps, step = plan.epochs * len(data), 0
    for _ in range(plan.epochs):
        for i in random.permutation(len(data)):
            buckets, shares, label = data[i]
            rate = plan.rate * (1 - step / steps)
            step += 1
            average = shares @ vectors[buckets]
            scores = average @ layer + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
            vectors[buckets] -= rate * np.outer(shares, back)
    difference = layer[:, 1] - layer[:, 0]
    return vectors @ difference, float(bias[1] - bias[0])


class Scorer:
    """Probability of label 1 from the trained numbers."""

    def __init__(self, parts: np.ndarray, bias: float, plan: TrainingPlan):
        self.parts, self.bias, self.plan = parts, bias, plan
        self.known = {REPEAT: (float(parts[crc32(REPEAT) % plan.buckets]), 1)}

    def _sum(self, word: bytes) -> tuple[float, int]:
        if (found := self.known.get(word)) is None:
            buckets = word_features(word, self.plan)
            found = float(self.parts[buckets].sum()), len(buckets)
            if len(self.known) >= REMEMBERED_WORDS:
                self.known = {REPEAT: self.known[REPEAT]}
            self.known[word] = found
        return found

    def score(self, text: str | None) -> float:
        total = n = 0
        for word, count in word_counts(text).items():
            part, size = self._sum(word)
            total += count * part
            n += count * size
        return float(1 / (1 + np.exp(-(total / max(1, n) + self.bias))))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
                    plan: TrainingPlan, id_column: str = "doc_id", text: str = "text"
                    ) -> list[tuple[str | None, int]]:
    """At most ``plan.sample`` documents with their labels, picked by a hash of the id."""
    picked = labels.where(learn & F.col(label).isin(0, 1)).select(id_column, label) \
        .orderBy(F.xxhash64(F.lit(plan.seed), id_column), id_column, label).limit(plan.sample)
    rows = docs.select(id_column, text).join(F.broadcast(picked), id_column) \
        .select(id_column, text, label).collect()
    return [(row[1], row[2]) for row in sorted(rows, key=lambda r: (r[0], r[2], r[1] or ""))]


def score_documents(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text",
                    into: str = "score", plan: TrainingPlan = TrainingPlan()) -> DataFrame:
    """``docs`` with the probability of label 1 in column ``into``.

    Every row and column stays; an existing column named ``into`` is replaced.
    Null and empty texts get the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by plan.buckets

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(*shared.value, plan)
        for texts in batches:
            yield pa.array((scorer.score(t.as_py()) for t in texts), pa.float64(), size=len(texts))

    return docs.withColumn(into, F.arrow_udf(score, "double").asNondeterministic()(F.col(text)))


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out quarter."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    examples = labelled_sample(docs, read_table(spark, source_dir, "labels"), "quality",
                               ~held_out, TrainingPlan())
    return score_documents(docs, train(examples)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
