"""SentencePiece encoding that keeps track of the original text.

A model file normalises text before it cuts it into pieces: its compiled
character map replaces the longest prefix it knows, white space may collapse,
and spaces become a visible mark. Here the normaliser records for every
normalised byte where it came from, so each piece names the span of original
UTF-8 bytes that it stands for. The ids equal those of the sentencepiece
library, which cuts the normalised words.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import sentencepiece_model_pb2

from postpulse.sources.tables import read_table

SPACE_MARK = "▁"
#: Piece types of the model file.
USER_DEFINED, BYTE = 4, 6
#: Words whose pieces a worker remembers; only speed depends on it.
REMEMBERED_WORDS = 100_000
#: Tokens after which a batch of encoded documents is sent on.
TOKENS_PER_BATCH = 500_000


class CharacterMap:
    """The compiled character map of a model: a double-array trie of UTF-8 keys
    whose values are offsets into a block of zero-terminated replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size:] if size else b""
        # Bytes that start a key: others need no search.
        self.starts = {byte for byte in range(1, 256) if self._step(self._root(), byte)} \
            if size else set()

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def _root(self) -> int:
        return self._offset(self.units[0])

    def _step(self, base: int, byte: int) -> tuple[int, int] | None:
        """The next base and its node, if an edge for ``byte`` leaves ``base``."""
        node = base ^ byte
        unit = self.units[node] if node < len(self.units) else 0
        return (node ^ self._offset(unit), unit) if unit & 0x800000FF == byte else None

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that ``data`` has at ``at``."""
        if data[at] not in self.starts:
            return None
        base, best = self._root(), None
        for end in range(at, len(data)):
            if not (step := self._step(base, data[end])):
                break
            base, unit = step
            if unit & 0x100:  # a key ends here; its value is stored at the base
                best = end + 1 - at, self.units[base] & 0x7FFFFFFF
        if best is None:
            return None
        length, value = best
        return length, self.replacements[value:self.replacements.index(0, value)]


class SpanEncoder:
    """Encodes with the model in ``blob``, the content of a .model file."""

    def __init__(self, blob: bytes):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(blob)
        if any(piece.type == USER_DEFINED for piece in model.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(model.normalizer_spec)
        self.map = CharacterMap(model.normalizer_spec.precompiled_charsmap)
        self.suffix_mark = model.trainer_spec.treat_whitespace_as_suffix
        # Pieces never join two words if no piece has a mark after another character.
        self.by_word = not self.suffix_mark and not any(
            SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in model.pieces)
        self.piece_bytes = np.array(
            [1 if piece.type == BYTE else len(piece.piece.encode()) for piece in model.pieces],
            dtype=np.int32)
        # The cutter gets normalised words and must not change them again.
        plain = model.normalizer_spec
        plain.precompiled_charsmap = b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = False
        plain.escape_whitespaces = False
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the
        offset of the original byte that it came from."""
        data = text.encode()
        sources = np.arange(len(data) + 1, dtype=np.int32)
        if self.map.units:
            data, sources = self._mapped(data, sources)
        if self.rules.remove_extra_whitespaces:
            # Drop spaces at both ends and all but the first of a run.
            raw = np.frombuffer(data, np.uint8)
            space = raw == 0x20
            keep = ~(space & np.concatenate([[True], space[:-1]])) if len(raw) else space
            if len(raw) and space[-1]:
                keep[np.flatnonzero(keep)[-1:]] &= ~space[np.flatnonzero(keep)[-1:]]
            end = sources[np.flatnonzero(keep)[-1] + 1] if keep.any() else sources[-1]
            data, sources = raw[keep].tobytes(), np.append(sources[:-1][keep], end)
        if not data:
            return "", sources[-1:]
        if self.rules.add_dummy_prefix:
            if self.suffix_mark:
                data, sources = data + b" ", np.append(sources, sources[-1])
            else:
                data, sources = b" " + data, np.insert(sources, 0, sources[0])
        if self.rules.escape_whitespaces:
            widths = np.where(np.frombuffer(data, np.uint8) == 0x20, 3, 1)
            sources = np.append(np.repeat(sources[:-1], widths), sources[-1])
            data = data.replace(b" ", SPACE_MARK.encode())
        return data.decode(), sources

    def _mapped(self, data: bytes, sources: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Longest-prefix replacement by the character map."""
        parts, origins, at, kept = [], [], 0, 0
        while at < len(data):
            found = self.map.longest_prefix(data, at)
            if found is None:
                at += 1
                while at < len(data) and data[at] & 0xC0 == 0x80:
                    at += 1  # on to the next character
                continue
            length, replacement = found
            parts += [data[kept:at], replacement]
            origins += [sources[kept:at], np.full(len(replacement), at, np.int32)]
            at = kept = at + length
        return b"".join([*parts, data[kept:]]), np.concatenate([*origins, sources[kept:]])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and start and end of each piece in the original UTF-8 bytes.

        Byte pieces of an unknown character cover one byte each. A null text
        is an empty one, which has no pieces.
        """
        normal, sources = self.normalise(text or "")
        ids = np.frombuffer(b"".join(map(self._pieces, self._words(normal))), np.int32)
        bounds = np.concatenate([[0], np.cumsum(self.piece_bytes[ids])])
        return ids, sources[bounds[:-1]], sources[bounds[1:]]

    def _words(self, normal: str) -> list[str]:
        if not self.by_word:
            return [normal] if normal else []
        return re.findall(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+", normal)

    def _pieces(self, word: str) -> bytes:
        """The ids of a normalised word, packed."""
        if (ids := self.known.get(word)) is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            ids = np.array(self.cutter.encode(word), np.int32).tobytes()
            if len(word) < 100:
                self.known[word] = ids
        return ids


@functools.lru_cache(maxsize=2)
def encoder_of(blob: bytes) -> SpanEncoder:
    """One encoder for each model and worker process."""
    return SpanEncoder(blob)


@functools.lru_cache(maxsize=2)
def decoder_of(blob: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=blob)


def encode_documents(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                     text: str = "text", decoded: str | None = None) -> DataFrame:
    """Pieces of every text with their places in it.

    Returns one row per row of ``docs``: the id column, ``ids``, ``starts`` and
    ``ends`` (arrays of equal length; byte offsets into the UTF-8 text). Null
    and empty texts have empty arrays; other columns are left out. With
    ``decoded``, a column of that name has the text that the ids stand for. The
    model file is read by the caller's process alone.
    """
    blob = Path(model_path).read_bytes()
    schema = docs.select(id_column).schema
    for name in ("ids", "starts", "ends"):
        schema = schema.add(name, ArrayType(IntegerType()))
    if decoded:
        schema = schema.add(decoded, StringType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(blob)
        for batch in batches:
            first, size, done = 0, 0, []
            for row, value in enumerate(batch.column(1), 1):
                done.append(encoder.encode(value.as_py()))
                size += len(done[-1][0])
                if size >= TOKENS_PER_BATCH or row == len(batch):
                    ends = np.cumsum([0, *(len(ids) for ids, _, _ in done)], dtype=np.int32)
                    columns = [pa.ListArray.from_arrays(ends, np.concatenate(part).astype(np.int32))
                               for part in zip(*done)]
                    if decoded:
                        decode = decoder_of(blob).decode
                        columns.append(pa.array((decode(ids.tolist()) for ids, _, _ in done),
                                                pa.string(), size=len(done)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, row - first), *columns],
                        names=schema.names)
                    first, size, done = row, 0, []

    return docs.select(id_column, text).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model_path: str, ids: str = "ids",
               into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in column ``into``; null ids give no text."""
    blob = Path(model_path).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = decoder_of(blob)
        for batch in batches:
            values, bounds = batch.values.to_numpy(), batch.offsets.to_numpy()
            yield pa.array((decoder.decode(values[start:end].tolist()) for start, end
                            in zip(bounds, bounds[1:])), pa.string(), size=len(batch))

    return encoded.withColumn(into, F.arrow_udf(decode, "string")(F.col(ids)))


def default_model() -> str:
    """The 32k model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    docs = read_table(spark, source_dir, "documents")
    encoded = encode_documents(docs, default_model())
    return decode_ids(encoded, default_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
