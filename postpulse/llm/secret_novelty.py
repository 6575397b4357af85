"""Finding secrets in text by pattern and by compressed novelty.

Three patterns find secrets of known form. A fourth kind has no form: a string
near a word such as "credential" or "private" that nothing around it explains.
Its novelty is the number of bytes it adds to a zstandard frame whose
dictionary already holds common identifiers and the text around the string,
compared with what random strings of its length and alphabet add. Copies of the
string itself are left out of that text, so a secret that is repeated stays
novel. Names made of words can be new as well; their letter pairs tell them from
random strings.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.tables import read_table

#: Kinds of spans, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Words that announce a secret, and the strings after them that may be one.
SENSITIVE_WORDS = ("passw", "secret", "token", "apikey", "api_key", "api-key", "api key",
                   "private", "credential", "authorization", "bearer", "signature")
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.IGNORECASE | re.ASCII)
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")

#: Identifiers and settings that are common in code, for the dictionary.
IDENTIFIERS = (
    "password passwd secret token api_key apikey access_key private_key public_key client_id "
    "client_secret authorization bearer credential signature username user_name account_id "
    "session_id request_id database connection_string localhost example.com http:// https:// "
    "application/json Content-Type configuration environment development production default "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 0123456789abcdef "
    "xxxxxxxxxxxxxxxxxxxxxxxx 000000000000000000000000 changeme placeholder undefined null")

#: What strings are made of, from few characters to many.
ALPHABETS = (
    string.digits, string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_lowercase,
    string.ascii_uppercase, string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase, string.ascii_letters,
    string.digits + string.ascii_letters + "+/_=-")

#: Pairs of letters that are common in words.
WORD_PAIRS = frozenset((
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve "
    "co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no "
    "ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts "
    "mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo "
    "sa ay ex ke ui do bu ag od ov tt cl rd ap up bo ue fr qu ey va lu au da ei").split())


@dataclass(frozen=True)
class NoveltyRule:
    """A candidate is looked for up to ``reach`` characters after a sensitive
    word, and measured against ``context`` characters on either side. It is
    reported if it adds at least ``min_novelty`` of the bytes that a random
    string adds."""

    reach: int = 60
    context: int = 400
    min_novelty: float = 0.9


def added_bytes(data: str, known: str) -> int:
    """Compressed bytes that ``data`` adds to a frame that already holds ``known``."""
    compressor = zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(
        known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    return len(compressor.compress(data.encode())) - len(compressor.compress(b""))


@lru_cache(4096)
def random_bytes(length: int, alphabet: str) -> int:
    """Bytes that a random string adds, the least of a few."""
    pick = random.Random(length)
    return min(added_bytes("".join(pick.choices(alphabet, k=length)), IDENTIFIERS)
               for _ in range(8))


def novelty(candidate: str, context: str) -> float:
    """Bytes that ``candidate`` adds, as a share of those of a random string."""
    for part in candidate.split("="):  # a copy may have another name before it
        if len(part) >= 8:
            context = context.replace(part, "")
    used = set(candidate)
    alphabet = next(letters for letters in ALPHABETS if used.issubset(letters))
    return added_bytes(candidate, f"{IDENTIFIERS}\n{context}") / random_bytes(len(candidate), alphabet)


def made_of_words(candidate: str) -> bool:
    """Whether most neighbours are letters, in pairs that are common in words."""
    pairs = [a + b for a, b in zip(candidate.lower(), candidate[1:].lower())]
    letters = [pair for pair in pairs if pair.isalpha()]
    return 2 * len(letters) >= len(pairs) \
        and sum(map(WORD_PAIRS.__contains__, letters)) >= 0.6 * len(letters)


def surroundings(text: str, start: int, end: int, reach: int) -> str:
    """The text on both sides, without strings that its ends would cut in two."""
    first, last = max(0, start - reach), min(len(text), end + reach)
    before, after = text[first:start], text[end:last]
    if first and text[first - 1] in ALPHABETS[-1]:
        before = before.lstrip(ALPHABETS[-1])
    if last < len(text) and text[last] in ALPHABETS[-1]:
        after = after.rstrip(ALPHABETS[-1])
    return f"{before}\n{after}"


def novel_spans(text: str, rule: NoveltyRule) -> Iterator[tuple[int, int]]:
    """Strings after a sensitive word that their surroundings don't explain."""
    runs = [found.span() for found in CANDIDATE.finditer(text)]
    ends = [end for _, end in runs]
    done = 0
    for word in SENSITIVE.finditer(text):
        # Strings that end after the word; one that began before it counts from there.
        first = max(done, word.end())
        for place in range(bisect_right(ends, first), len(runs)):
            start, end = max(runs[place][0], first), ends[place]
            if start > word.end() + rule.reach:
                break
            candidate = text[start:end]
            if len(candidate) < SHORTEST:
                continue
            done = end
            if not made_of_words(candidate) and novelty(
                    candidate, surroundings(text, start, end, rule.context)) >= rule.min_novelty:
                yield start, end


def find_spans(text: str | None, rule: NoveltyRule = NoveltyRule()) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start, then kind.

    Spans of one kind don't overlap. A novel string is reported only where no
    pattern already covers it. A null text has none.
    """
    if not text:
        return []
    spans = [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in SENSITIVE_WORDS):  # else neither kind can occur
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        known = sorted((start, end) for _, start, end in spans)
        starts = [start for start, _ in known]
        reached = [0, *accumulate((end for _, end in known), max)]
        spans += [("novel", start, end) for start, end in novel_spans(text, rule)
                  if reached[bisect_left(starts, end)] <= start]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets",
                 rule: NoveltyRule = NoveltyRule()) -> DataFrame:
    """``docs`` with the array column ``into`` of (kind, start, end) spans.

    Every row and column stays; an existing column named ``into`` is replaced.
    Null and empty texts have an empty array. Works row by row.
    """
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(([{"kind": k, "start": s, "end": e}
                             for k, s, e in find_spans(t.as_py(), rule)] for t in texts),
                           _SPANS_ARROW, size=len(texts))

    return docs.withColumn(into, F.arrow_udf(scan, SPANS).asNondeterministic()(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text", secrets: str = "secrets",
                   mask: str = "[redacted]") -> DataFrame:
    """``docs`` with the spans that :func:`find_secrets` found masked in the text.

    A run of overlapping spans gets one mask.
    """
    content = F.col(text)

    def add(done: Column, span: Column) -> Column:
        before = F.substring(content, done.at + 1, span.start - done.at)
        return F.struct(F.greatest(done.at, span.end).alias("at"), F.when(
            span.start >= done.at, F.concat(done.masked, before, F.lit(mask)))
            .otherwise(done.masked).alias("masked"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("masked"))
    masked = F.aggregate(secrets, start, add, lambda done: F.concat(
        done.masked, F.substring(content, done.at + 1, F.char_length(content))))
    return docs.withColumn(text, F.when(F.size(secrets) > 0, masked).otherwise(content))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span.kind == kind


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern and all spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs)
    return found.select(
        "doc_id", *(F.size(F.filter("secrets", of_kind(kind))).cast("long").alias(f"n_{kind}")
                    for kind in KINDS),
        F.sha2(joined(F.filter("secrets", lambda s: s.kind != "novel")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))
