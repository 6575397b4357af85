"""Phrases whose words stand together more often than chance has them do.

The corpus has far more different phrases than memory holds, but few frequent
ones. A first pass finds all that can be frequent. Phrases are dealt into buckets
by hash, and each bucket is summed up after Misra and Gries: a summary holds a
bounded number of counters; when there are more, all lose as much as it takes to
leave no more than that. Summaries of different texts can be merged. A bucket's
summary has more counters than its phrases divided by the threshold, so no
counter loses as much as the threshold and no frequent phrase gets lost. A second
pass counts the phrases that are left, exactly and as text.

In both passes, what a block of texts has for a bucket travels as one packed row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from postpulse.session import materialize
from postpulse.sources.tables import read_table

#: Ends a piece of text; no word can be or hold it.
END = b"."
#: Lower case, and one mark for everything that ends a piece.
PLAIN = bytes(ord(END) if chr(byte) in ".,;:!?\n\v\f\r" else byte for byte in range(256)).lower()
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PhrasePlan:
    """Phrases of 2 to ``longest`` words that occur ``fewest`` times or more; the
    first ``kept`` of each language stay. A phrase is dropped for a longer one that
    holds it and occurs ``absorbed`` percent as often. The other numbers bound
    memory: text in a block, words for each bucket, and phrases sent to all tasks at once."""

    longest: int = 5
    fewest: int = 100
    kept: int = 2000
    absorbed: int = 100
    block_bytes: int = 8 << 20
    bucket_words: int = 8_000_000
    sent_phrases: int = 4_000_000


class Block:
    """The words of some texts of one language, as numbers; 0 ends a piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        numbers = defaultdict(count().__next__)
        numbers[END]
        content = END.join([*texts, b""]).translate(PLAIN).replace(END, b" . ")
        self.ids = np.fromiter(map(numbers.__getitem__, [END, *content.split()]), np.int64)
        self.words = list(numbers)
        self.lang = lang
        ends = np.flatnonzero(self.ids == 0)
        #: Words from each place to the end of its piece.
        self.left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(self.ids))
        self.hashes = np.fromiter(map(xxh3_64_intdigest, self.words), np.uint64, len(self.words))

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the places where a phrase starts, and its hash."""
        after = self.hashes[self.ids]
        places = np.flatnonzero(self.left >= 1)
        mixed = np.full(len(places), xxh3_64_intdigest(self.lang.encode()), np.uint64)
        for words in range(1, longest + 1):
            inside = self.left[places] >= words
            places, mixed = places[inside], mixed[inside]
            mixed = (mixed ^ after[places + words - 1]) * MIX
            mixed ^= mixed >> np.uint64(32)
            yield words, places, mixed


def blocks_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Block]:
    """Blocks of about ``size`` bytes, or one longer text, from (lang, text) rows."""
    texts, held = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            texts[lang.as_py()].append(text.as_py())
            held += len(texts[lang.as_py()][-1])
            if held >= size:
                yield from (Block(*group) for group in texts.items())
                texts, held = defaultdict(list), 0
    yield from (Block(*group) for group in texts.items())


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with all first bytes together, then all second ones."""
    planes = np.ascontiguousarray(numbers, np.uint32).view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


class Summary:
    """Counters of the most frequent keys; each is at most ``lost`` too low."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, place = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        # Sums in floating point are exact below 2^53.
        self.counts = np.bincount(place, np.concatenate([self.counts, counts]),
                                  len(self.keys)).astype(np.int64)
        excess = len(self.keys) - self.capacity
        if excess > 0:
            cut = np.partition(self.counts, excess - 1)[excess - 1]
            self.lost += int(cut)
            stay = self.counts > cut
            self.keys, self.counts = self.keys[stay], self.counts[stay] - cut

    def frequent(self, fewest: int) -> np.ndarray:
        """All keys that can have ``fewest`` or more."""
        return self.keys[self.counts + self.lost >= fewest]


def count_words(texts: DataFrame) -> DataFrame:
    """``lang`` and its number ``n`` of words."""
    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = (text.as_py().translate(PLAIN).replace(END, b" ") for text in batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((len(text.split()) for text in plain), pa.int64())],
                names=["lang", "n"])

    return texts.mapInArrow(count_texts, "lang string, n long") \
        .groupBy("lang").agg(F.sum("n").alias("n"))


def frequent_keys(texts: DataFrame, bits: int, plan: PhrasePlan) -> DataFrame:
    """The keys of all phrases that can be frequent: a row of packed keys for each bucket."""
    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, plan.block_bytes):
            hashes = np.concatenate([mixed for _, _, mixed in block.phrases(plan.longest)])
            keys, counts = np.unique(hashes >> np.uint64(32 - bits), return_counts=True)
            buckets, starts = np.unique(keys >> np.uint64(32), return_index=True)
            parts = [np.split(part, starts[1:]) for part in (keys.astype(np.uint32), counts)] \
                if len(keys) else [[], []]
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(buckets.astype(np.int64)),
                "phrases": pa.array([int(part.sum()) for part in parts[1]], pa.int64()),
                "keys": pa.array([pack(np.diff(part, prepend=np.uint32(0))) for part in parts[0]],
                                 pa.binary()),
                "counts": pa.array([pack(part) for part in parts[1]], pa.binary())})

    def sum_up(rows: pa.Table) -> pa.Table:
        phrases = sum(rows["phrases"].to_pylist())
        summary = Summary(phrases // plan.fewest + 1)
        for keys, counts in zip(rows["keys"], rows["counts"]):
            summary.merge(np.cumsum(unpack(keys.as_py()), dtype=np.uint32), unpack(counts.as_py()))
        found = summary.frequent(plan.fewest)
        return pa.table({"bucket": rows["bucket"][:1], "found": [len(found)],
                         "keys": pa.array([pack(found)], pa.binary())})

    return texts.mapInArrow(count_blocks, "bucket long, phrases long, keys binary, counts binary") \
        .groupBy("bucket").applyInArrow(sum_up, "bucket long, found long, keys binary")


def count_phrases(texts: DataFrame, keys: np.ndarray, bits: int, plan: PhrasePlan) -> DataFrame:
    """``lang``, ``phrase`` and exact number ``n`` of the phrases that have one of the
    sorted ``keys`` and are frequent."""
    sent = texts.sparkSession.sparkContext.broadcast(keys)

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = sent.value
        # Most phrases are ruled out by a few bits of their key.
        few = np.uint64((1 << 24) - 1)
        marked = np.zeros(1 << 24, bool)
        marked[keys & few] = True
        for block in blocks_of(batches, plan.block_bytes):
            found = defaultdict(lambda: ([], []))
            for size, places, mixed in block.phrases(plan.longest):
                own = mixed >> np.uint64(32 - bits)
                near = np.flatnonzero(marked[own & few])
                near = near[np.append(keys, 0)[np.searchsorted(keys, own[near])] == own[near]]
                places = places[near]
                # Equal phrases get equal numbers, word by word, so hashes don't matter here.
                number = block.ids[places]
                for later in range(1, size):
                    number = np.unique(number * len(block.words) + block.ids[places + later],
                                       return_inverse=True)[1]
                _, first, counts = np.unique(number, return_index=True, return_counts=True)
                words = [map(block.words.__getitem__, block.ids[places[first] + later].tolist())
                         for later in range(size)]
                buckets = (own[near[first]] >> np.uint64(32)).tolist()
                for bucket, phrase, n in zip(buckets, map(b" ".join, zip(*words)), counts.tolist()):
                    found[bucket][0].append(phrase)
                    found[bucket][1].append(n)
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(list(found), pa.int64()),
                "lang": pa.array([block.lang] * len(found), pa.string()),
                "phrases": pa.array([zstandard.compress(END.join(phrases), 1)
                                     for phrases, _ in found.values()], pa.binary()),
                "counts": pa.array([pack(np.array(n)) for _, n in found.values()], pa.binary())})

    def sum_up(rows: pa.Table) -> pa.Table:
        totals = defaultdict(lambda: defaultdict(int))
        for lang, phrases, counts in zip(*(rows[name] for name in ("lang", "phrases", "counts"))):
            of_lang = totals[lang.as_py()]
            phrases = zstandard.decompress(phrases.as_py()).split(END)
            for phrase, n in zip(phrases, unpack(counts.as_py()).tolist()):
                of_lang[phrase] += n
        frequent = [(lang, phrase, n) for lang, of_lang in totals.items()
                    for phrase, n in of_lang.items() if n >= plan.fewest]
        columns = zip(*frequent) if frequent else ([], [], [])
        return pa.table([pa.array(column, kind) for column, kind in
                         zip(columns, (pa.string(), pa.binary(), pa.int64()))],
                        names=["lang", "phrase", "n"])

    return texts.mapInArrow(
        count_blocks, "bucket long, lang string, phrases binary, counts binary") \
        .groupBy("bucket").applyInArrow(sum_up, "lang string, phrase binary, n long")


def frequent_phrases(texts: DataFrame, words: int, plan: PhrasePlan) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and exact number ``n`` of every
    frequent phrase of texts with so many words."""
    bits = max(1, (words // plan.bucket_words).bit_length())  # 2 ** bits buckets
    found = materialize(frequent_keys(texts, bits, plan))
    passes = -(-(found.agg(F.sum("found")).first()[0] or 0) // plan.sent_phrases) or 1
    counted = []
    for number in range(passes):
        rows = found.where(F.col("bucket") % passes == number).select("bucket", "keys").collect()
        keys = [unpack(row.keys).astype(np.uint64) | np.uint64(row.bucket << 32)
                for row in sorted(rows)]
        counted.append(count_phrases(texts, np.concatenate([np.empty(0, np.uint64), *keys]),
                                     bits, plan))
    phrase = F.col("phrase").cast("string")
    return reduce(DataFrame.union, counted) \
        .select("lang", phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("words"), "n")


def collocations(docs: DataFrame, plan: PhrasePlan = PhrasePlan(), text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The strongest phrases of each language.

    Upper-case A to Z count as lower case, and punctuation and line breaks end a
    piece, which phrases don't cross. ``a`` is how often a phrase occurs, ``l`` and
    ``r`` how often its parts do if it is cut in two, ``n`` the number of words.
    ``score`` is 1000 * a * n / (l * r), rounded down, for the cut where it is lowest.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``; ties go to the more frequent phrase, then to the first by bytes. Null
    texts are empty, and rows without a language have the language ``und``. Repeated rows
    count each time. An empty table gives an empty result; other columns are left out.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    totals = materialize(count_words(texts))
    counted = materialize(frequent_phrases(texts, totals.agg(F.sum("n")).first()[0] or 0, plan))
    candidates = counted.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    def count_of(name: str) -> DataFrame:
        return counted.select("lang", F.col("phrase").alias(f"{name}_part"),
                                                 F.col("n").alias(name))

    split = F.split("phrase", " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .withColumn("l_part", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ")) \
        .withColumn("r_part", F.array_join(
            F.slice(split, F.col("k") + 1, F.col("words") - F.col("k")), " ")) \
        .join(count_of("l"), ["lang", "l_part"]).join(count_of("r"), ["lang", "r_part"]) \
        .join(totals, "lang")
    # Whole numbers of up to 38 digits.
    score = F.expr("cast(1000 * cast(a as decimal(15, 0)) as decimal(19, 0)) "
                   "* cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) * r)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a", "n") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The next longer phrases are enough: one that is longer still isn't more frequent.
    longer = candidates.where("words > 2").select(
        "lang", F.col("a").alias("whole"), F.explode(F.array(
            F.array_join(F.slice(split, F.lit(1), F.col("words") - 1), " "),
            F.array_join(F.slice(split, F.lit(2), F.col("words") - 1), " "))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("whole").alias("whole"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.join(longer, ["lang", "phrase"], "left") \
        .where(F.coalesce(100 * F.col("whole") < plan.absorbed * F.col("a"), F.lit(True))) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= plan.kept) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, source_dir, "documents"))
