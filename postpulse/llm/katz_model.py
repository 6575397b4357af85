"""A Katz backoff language model over a corpus of any size.

The model gives each token a probability from the word before it. A pair seen
in training gets its share, discounted after Good and Turing; what the
discounts free goes to the other words, in proportion to their own discounted
frequency; and what that frees goes to unknown words. Each weight is computed
from the sums over the words really seen, so all probabilities after a word
add up to one.

Neither words nor pairs fit one machine, so the corpus is regrouped twice.
Documents are read in blocks, whose distinct words are sent to buckets by hash
to be counted and numbered; the answers turn a block into numbers. Its pairs
then go to buckets by their first word, where they are counted over all blocks
and stored as a partitioned table: pairs, counts, and the documents that hold
them. Scoring reads each bucket of that table once. A first word so frequent
that its pairs would overfill a bucket has them spread over several. Between
the steps, numbers travel as packed columns, not as a row for each token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from postpulse.session import materialize, new_work_folder
from postpulse.sources.tables import read_table


@dataclass(frozen=True)
class KatzPlan:
    """Counts up to ``discounted`` are discounted. A block holds about
    ``block_bytes`` of text, or one longer document; buckets hold the pairs of
    about as much text each."""

    discounted: int = 5
    block_bytes: int = 12 << 20


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all first bytes together, then all second ones."""
    planes = np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def unpack_all(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [unpack(value.as_py()) for value in column]


def scatter(numbers: np.ndarray) -> np.ndarray:
    """Spread numbers evenly over 0 to 2**31."""
    mixed = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(33)).astype(np.int64)


def discounts(of_count: np.ndarray, most: int) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``most``; ``of_count[c]`` items have count c.

    Where too few items leave a factor outside 0 to 1, the count stays whole.
    """
    factors = np.ones(most + 1)
    if of_count[1]:
        tail = (most + 1) * of_count[most + 1] / of_count[1]
        for count in range(1, most + 1):
            if of_count[count] and tail < 1:
                ratio = (count + 1) * of_count[count + 1] / (count * of_count[count])
                factor = (ratio - tail) / (1 - tail)
                if 0 < factor < 1:
                    factors[count] = factor
    return factors


@dataclass(frozen=True)
class Frequencies:
    """Sizes of the training text and the discounts of single tokens."""

    tokens: int
    distinct: int
    factors: np.ndarray
    unknown: float  # probability of all unknown words together

    @classmethod
    def of(cls, counts: np.ndarray, items: np.ndarray, most: int) -> Frequencies:
        """``items[i]`` tokens were seen ``counts[i]`` times."""
        few = np.zeros(most + 2, np.int64)
        small = counts <= most + 1
        np.add.at(few, counts[small], items[small])
        factors = discounts(few, most)
        tokens = int((counts * items).sum())
        kept = (np.where(counts <= most, factors[np.minimum(counts, most)], 1) * counts * items).sum()
        return cls(tokens, int(items.sum()), factors, float(1 - kept / (tokens + 1)))

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of tokens with these counts; one count of all is kept for unknown words."""
        factors = self.factors[np.minimum(counts, len(self.factors) - 1)]
        whole = np.where(counts < len(self.factors), factors, 1) * counts / (self.tokens + 1)
        return np.where(counts > 0, whole, self.unknown)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of add-one frequencies, for comparison."""
        return np.log10((counts + 1) / (self.tokens + self.distinct + 1))


def read_blocks(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[tuple]:
    """Blocks of documents as (number, marks, tokens, hashes, bounds).

    ``marks`` has the first column's value for each token. ``tokens`` are
    positions in ``hashes``, the hashes of the distinct words, which are sorted
    by bucket; bucket b has ``hashes[bounds[b]:bounds[b + 1]]``. Each document
    ends with a token of its own, whose word is empty.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        blocks = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // size
        starts = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1, [len(texts)]])
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            split = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(start, end - start)))
            words, row = split.flatten(), np.repeat(
                np.arange(end - start), np.diff(split.offsets.to_numpy()))
            real = pc.greater(pc.binary_length(words), 0)
            words, row = words.filter(real).dictionary_encode(), row[real.to_numpy(False)]
            distinct = words.dictionary.to_pylist()
            hashes = np.fromiter(map(xxh3_64_intdigest, [*distinct, ""]), np.uint64)
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((hashes, bucket))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            # The end tokens come last of their document in a stable sort by row.
            rows = np.concatenate([row, np.arange(end - start)])
            in_text = np.argsort(rows, kind="stable")
            codes = np.concatenate([words.indices.to_numpy(),
                                    np.full(end - start, len(distinct))])[in_text]
            marks = batch.column(0).slice(start, end - start).to_numpy()[rows[in_text]]
            yield (number, marks, place[codes], hashes[order].view(np.int64),
                   np.searchsorted(bucket[order], np.arange(buckets + 1)))
            number += 1


def count_words(marked: DataFrame, plan: KatzPlan, buckets: int) -> DataFrame:
    """Number and count the words of every block.

    Rows with a ``block`` of 0 or more answer that block: for its words in
    ``bucket``, in order, their ``ids`` and ``counts``. Unknown words have id
    and count 0. Rows with block -1 say how many words (``ids``) have each of
    the ``counts``.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, marks, tokens, hashes, bounds in read_blocks(batches, plan.block_bytes, buckets):
            counts = np.bincount(tokens[marks % 2 == 1], minlength=len(hashes))
            spans = [slice(*b) for b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(range(buckets), pa.int32()),
                "block": pa.array([block] * buckets, pa.int64()),
                "hashes": [pack(hashes[s]) for s in spans],
                "counts": [pack(counts[s]) for s in spans]})

    def answer(asked: pa.Table) -> pa.Table:
        bucket, hashes = asked["bucket"][0].as_py(), unpack_all(asked["hashes"])
        words, place = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.zeros(len(words), np.int64)
        np.add.at(totals, place, np.concatenate(unpack_all(asked["counts"])))
        rank = np.empty(len(words), np.int64)
        rank[np.argsort(-totals, kind="stable")] = np.arange(len(words))
        ids = np.where(totals > 0, rank * buckets + bucket + 1, 0)
        parts = np.split(place, np.cumsum([len(h) for h in hashes])[:-1])
        seen, items = np.unique(totals[totals > 0], return_counts=True)
        return pa.table({
            "block": pa.array([*asked["block"].to_pylist(), -1], pa.int64()),
            "bucket": pa.array([bucket] * (len(parts) + 1), pa.int32()),
            "ids": [*(pack(ids[part]) for part in parts), pack(items)],
            "counts": [*(pack(totals[part]) for part in parts), pack(seen)]})

    return marked.mapInArrow(ask, "bucket int, block long, hashes binary, counts binary") \
        .groupBy("bucket").applyInArrow(answer, "block long, bucket int, ids binary, counts binary")


def pair_blocks(marked: DataFrame, words: DataFrame, plan: KatzPlan, buckets: int,
                tokens_in_all: int) -> DataFrame:
    """Each block's pairs of neighbouring tokens, by bucket.

    Every column holds one number for each pair: the ids and counts of its
    ``first`` and ``second`` word, and the mark of its document.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, marks, tokens, _, _ in read_blocks(batches, plan.block_bytes, buckets):
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()), "marks": [pack(marks)],
                # The last token is an end; one also stands before the first word.
                "tokens": [pack(np.concatenate([tokens[-1:], tokens]))]})

    def pair(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(texts):  # the answers that belong to no block
            return PAIRS.empty_table()
        answers = answers.sort_by("bucket")
        ids = np.concatenate(unpack_all(answers["ids"]))
        counts = np.concatenate(unpack_all(answers["counts"]))
        tokens, marks = unpack(texts["tokens"][0].as_py()), unpack(texts["marks"][0].as_py())
        first, second = tokens[:-1], tokens[1:]
        bucket = bucket_of(ids[first], counts[first], ids[second], buckets, tokens_in_all)
        order = np.lexsort((ids[second], ids[first], bucket))
        first, second, marks = first[order], second[order], marks[order]
        found, starts = np.unique(bucket[order], return_index=True)
        parts = [slice(*b) for b in zip(starts, [*starts[1:], len(order)])]
        return pa.table([
            pa.array(found, pa.int32()),
            *([pack(column[part]) for part in parts] for column in (
                ids[first], counts[first], ids[second], counts[second], marks))],
            schema=PAIRS)

    return marked.mapInArrow(encode, "block long, marks binary, tokens binary") \
        .groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
            pair, "bucket int, first binary, first_count binary, second binary, "
                  "second_count binary, marks binary")


PAIRS = pa.schema([("bucket", pa.int32())] + [(name, pa.binary()) for name in (
    "first", "first_count", "second", "second_count", "marks")])


def shares(first_counts: np.ndarray, buckets: int, tokens: int) -> np.ndarray:
    """Over how many buckets the pairs of a first word are spread; 1 for most."""
    return first_counts * buckets // max(1, tokens) + 1


def bucket_of(first: np.ndarray, first_counts: np.ndarray, second: np.ndarray, buckets: int,
              tokens: int) -> np.ndarray:
    return (scatter(first) + scatter(second) % shares(first_counts, buckets, tokens)) % buckets


def backoff_sums(place: np.ndarray, size: int, counts: np.ndarray, second_counts: np.ndarray,
                 single: Frequencies) -> np.ndarray:
    """For each first word: how many pairs have count 1, 2 and so on, and the
    summed single probability of the second words that were seen after it."""
    seen = counts > 0
    rows = [np.bincount(place[counts == c], minlength=size) for c in range(1, len(single.factors))]
    rows.append(np.bincount(place[seen], single.probability(second_counts[seen]), size))
    return np.stack(rows, 1).astype(float)


STORED_PAIRS = ("bucket int, first binary, first_count binary, second binary, second_count binary, "
                "pair_count binary, held_by binary, marks binary, of_count array<long>, "
                "spread array<long>, spread_sums array<double>")


def store_pairs(pairs: DataFrame, single: Frequencies, plan: KatzPlan, buckets: int,
                folder: str) -> None:
    """Count pairs over all blocks and store them, one row for each bucket.

    ``of_count`` counts pairs by count. First words that are spread over
    buckets have the sums of this bucket in ``spread`` and ``spread_sums``.
    """
    def count(group: pa.Table) -> pa.Table:
        first, first_count, second, second_count, marks = (
            np.concatenate(unpack_all(group[name])) for name in PAIRS.names[1:])
        order = np.lexsort((second, first))
        first, second, marks = first[order], second[order], marks[order]
        new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        starts = np.flatnonzero(new)
        counts = np.add.reduceat(marks % 2, starts)
        first, second = first[starts], second[starts]
        first_count, second_count = first_count[order][starts], second_count[order][starts]
        spread = (shares(first_count, buckets, single.tokens) > 1) & (counts > 0)
        words, place = np.unique(first[spread], return_inverse=True)
        sums = backoff_sums(place, len(words), counts[spread], second_count[spread], single)
        few = np.bincount(np.minimum(counts, plan.discounted + 2), minlength=plan.discounted + 3)
        return pa.table({
            "bucket": group["bucket"].slice(0, 1),
            **{name: [pack(column)] for name, column in (
                ("first", first), ("first_count", first_count), ("second", second),
                ("second_count", second_count), ("pair_count", counts),
                ("held_by", np.diff(np.append(starts, len(marks)))), ("marks", marks))},
            "of_count": pa.array([few[:-1]], pa.list_(pa.int64())),
            "spread": pa.array([words], pa.list_(pa.int64())),
            "spread_sums": pa.array([sums.ravel()], pa.list_(pa.float64()))})

    pairs.groupBy("bucket").applyInArrow(
        count, STORED_PAIRS) \
        .write.partitionBy("bucket").parquet(folder)


#: What is summed for each document, and steps in which logarithms are packed.
SUMS = ("n_tokens", "n_known", "base_score", "score")
LOG_STEP = 2.0 ** -30


def score_pairs(stored: DataFrame, single: Frequencies, plan: KatzPlan, buckets: int) -> DataFrame:
    """The sums of each document (``mark``) over all buckets of the stored pairs."""
    # One number for each count, and a few for each of the spread words, which
    # are fewer than two for each bucket.
    few, spread = np.zeros(plan.discounted + 2, np.int64), {}
    for row in stored.select("of_count", "spread", "spread_sums").toLocalIterator():
        few += row.of_count
        for word, sums in zip(row.spread, np.reshape(row.spread_sums, (-1, plan.discounted + 1))):
            spread[word] = spread.get(word, 0) + sums
    factors = discounts(few, plan.discounted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, first_count, second_count, counts, held_by, marks = (
                    unpack(column[row].as_py()) for column in batch.columns)
                logs = pair_scores(first, first_count, second_count, counts, factors, single, spread)
                of_pair = np.repeat(np.arange(len(first)), held_by)
                documents, place = np.unique(marks, return_inverse=True)
                known = second_count[of_pair]
                sums = np.stack([
                    np.bincount(place), np.bincount(place, known > 0),
                    np.bincount(place, single.base(known)) / LOG_STEP,
                    np.bincount(place, logs[of_pair]) / LOG_STEP])
                part = scatter(documents >> 1) % buckets
                order = np.argsort(part, kind="stable")
                found, starts = np.unique(part[order], return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(found, pa.int32()),
                    "mark": [pack(m) for m in np.split(documents[order], starts[1:])],
                    "sums": [pack(np.rint(x).ravel()) for x in
                             np.split(sums[:, order], starts[1:], axis=1)]})

    def add_up(group: pa.Table) -> pa.Table:
        documents, place = np.unique(np.concatenate(unpack_all(group["mark"])), return_inverse=True)
        sums = np.concatenate([x.reshape(len(SUMS), -1) for x in unpack_all(group["sums"])], axis=1)
        tokens, known, base, own = (np.bincount(place, row) for row in sums)
        return pa.table({"mark": documents, "n_tokens": tokens.astype(np.int64),
                         "n_known": known.astype(np.int64),
                         "base_score": base * LOG_STEP, "score": own * LOG_STEP})

    return stored.select("first", "first_count", "second_count", "pair_count", "held_by", "marks") \
        .mapInArrow(score, "part int, mark binary, sums binary").groupBy("part").applyInArrow(
            add_up, "mark long, n_tokens long, n_known long, base_score double, score double")


def pair_scores(first: np.ndarray, first_count: np.ndarray, second_count: np.ndarray,
                counts: np.ndarray, factors: np.ndarray, single: Frequencies,
                spread: dict[int, np.ndarray]) -> np.ndarray:
    """log10 probability of each pair's second word after its first.

    A seen pair has its discounted share. Any other falls back to the second
    word's own probability, times the weight that makes the sum one. After an
    unknown word, that weight is one.
    """
    words, where, place = np.unique(first, return_index=True, return_inverse=True)
    sums = backoff_sums(place, len(words), counts, second_count, single)
    for i in np.flatnonzero(np.isin(words, list(spread))):
        sums[i] = spread[int(words[i])]
    total = first_count[where]
    sizes = np.arange(1, len(factors))
    freed = 1 + sums[:, :-1] @ ((1 - factors[1:]) * sizes)  # one count is always kept free
    weight = np.where(total > 0, freed / (total + 1) / (1 - sums[:, -1]), 1.0)
    small = np.where(counts < len(factors), factors[np.minimum(counts, len(factors) - 1)], 1)
    seen = small * counts / (first_count + 1)
    return np.log10(np.where(counts > 0, seen, weight[place] * single.probability(second_count)))


def score_documents(docs: DataFrame, learn: Column, id_column: str = "doc_id",
                    text: str = "text", plan: KatzPlan = KatzPlan()) -> DataFrame:
    """Train on the rows where ``learn`` holds and score every document.

    Words are what stands between ASCII spaces, with A to Z in lower case; each
    text ends with one more token. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one frequencies of single tokens) and ``score``, both as log10.

    A null text is empty, and still has its end. Rows that share an id are one
    document, and rows without a whole-number id are left out. An empty table
    gives an empty result; without training rows every token is unknown. Other
    columns are left out. ``docs`` is read more than once and must give the
    same rows in the same order each time, as a stored table does.
    """
    spark = docs.sparkSession
    marked = docs.where(F.col(id_column).isNotNull()).select(
        (F.col(id_column).cast("long") * 2 + F.coalesce(learn, F.lit(False)).cast("long")).alias("mark"),
        F.col(text).alias("text"))
    size = marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // plan.block_bytes + 1

    words = materialize(count_words(marked, plan, buckets))
    tallies = [(unpack(row.counts), unpack(row.ids)) for row in
               words.where("block = -1").select("counts", "ids").toLocalIterator()]
    counts, items = (np.concatenate([t[i] for t in tallies] or [np.zeros(0, np.int64)])
                     for i in (0, 1))
    single = Frequencies.of(counts, items, plan.discounted)

    folder = new_work_folder(spark, "katz-pairs")
    store_pairs(pair_blocks(marked, words.where("block >= 0"), plan, buckets, single.tokens),
                single, plan, buckets, folder)
    sums = score_pairs(spark.read.schema(STORED_PAIRS).parquet(folder), single, plan, buckets)
    return sums.groupBy(F.shiftright("mark", 1).alias("doc_id")).agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(single.tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))


def run_language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document, learning without the held-out seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, source_dir, "documents")
    return score_documents(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
