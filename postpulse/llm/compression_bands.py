"""Quality rules from zstandard compression ratios.

Prose compresses within a narrow band that widens with length. Text that
repeats itself compresses far better, and encoded or random data hardly at
all. A document is judged by its own ratio, against limits for its length, and
by the ratios of its chunks. Large chunks find text that repeats itself over a
distance, small ones a bad part anywhere in an otherwise good document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.tables import read_table

#: Characters that separate words: space, and tab to carriage return.
WORD_SPACES = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class CompressionLimits:
    """What counts as normal text.

    ``bands`` lists (bytes below which the band applies, lowest ratio, highest
    ratio) by length; short texts compress little whatever they hold. A
    document also fails when more than ``max_bad_chunks`` of its bytes lie in
    chunks with a bad ratio. ``chunks`` lists (bytes, lowest ratio, highest
    ratio); each size is judged on its own.
    """

    bands: tuple[tuple[float, float, float], ...] = (
        (256, 0.0, 3.0),
        (1024, 1.1, 3.0),
        (4096, 1.3, 3.5),
        (16384, 1.4, 4.5),
        (float("inf"), 1.4, 6.0),
    )
    chunks: tuple[tuple[int, float, float], ...] = ((256, 1.13, 3.0), (2048, 1.3, 4.0))
    max_bad_chunks: float = 0.2
    level: int = 3
    min_words: int = 50
    max_repeat_percent: int = 50


VERDICT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
           "n_repeat_words:bigint,base_failed:boolean,ratio:double,bad_chunks:double,kept:boolean>")
_VERDICT_ARROW = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("ratio", pa.float64()), ("bad_chunks", pa.float64()), ("kept", pa.bool_())])


def repeated_window_words(words: list) -> int:
    """Words that lie in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = covered = 0  # covered: end of the words counted so far
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, covered)
            covered = start + 3
    return total


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WORD_SPACES)]
    return len(lines) - len(set(lines))


def compression_ratio(data: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(data) / len(compressor.compress(data))


def bad_share(data: bytes, size: int, low: float, high: float,
              compressor: zstandard.ZstdCompressor) -> float:
    """Share of the bytes in chunks with a ratio outside the limits.

    The last chunk ends with the text and counts for the bytes that no other
    chunk covers. A text below one chunk has none.
    """
    bad = 0
    for end in range(size, len(data) + size, size) if len(data) >= size else ():
        at = min(end, len(data)) - size
        if not low <= compression_ratio(data[at:at + size], compressor) <= high:
            bad += size - (end - size - at)
    return bad / len(data) if bad else 0.0


def judge_text(text: str | None, limits: CompressionLimits,
               compressor: zstandard.ZstdCompressor) -> dict:
    """Counts, ratios and the verdict of one text; a null text is an empty one."""
    text = text or ""
    data = text.encode()
    words = data.split()  # of bytes, split() takes exactly WORD_SPACES as spaces
    repeats = repeated_window_words(words)
    failed = len(words) < limits.min_words \
        or 100 * repeats > limits.max_repeat_percent * len(words)
    ratio = compression_ratio(data, compressor) if data else 0.0
    bad = max((bad_share(data, *chunk, compressor) for chunk in limits.chunks), default=0.0)
    lowest, highest = next((lo, hi) for below, lo, hi in limits.bands if len(data) < below)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, WORD_SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "ratio": ratio,
        "bad_chunks": bad,
        "kept": not failed and lowest <= ratio <= highest and bad <= limits.max_bad_chunks,
    }


def judge_documents(docs: DataFrame, text: str = "text", into: str = "quality_rules",
                    limits: CompressionLimits = CompressionLimits()) -> DataFrame:
    """``docs`` with the struct column ``into``: counts, ratios and ``kept``.

    Every row and column stays; an existing column named ``into`` is replaced.
    Null and empty texts have no words and fail. Repeated rows are judged
    alike. Works row by row, without a shuffle.
    """
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=limits.level)
        for texts in batches:
            yield pa.array((judge_text(t.as_py(), limits, compressor) for t in texts),
                           _VERDICT_ARROW, size=len(texts))

    # Not deterministic in name only: keeps filters on the verdict from running it twice.
    rule = F.arrow_udf(judge, VERDICT).asNondeterministic()
    return docs.withColumn(into, rule(F.col(text)))


def run_compression_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict and counts of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return judge_documents(docs).select("doc_id", "quality_rules.*")
