"""Byte-level BPE encoding and decoding with a SentencePiece model.

A rank file (base64 token and rank on each line) is serialised directly as a
SentencePiece BPE model: each byte of a token becomes one letter, the score is
the negative rank, and normalisation is the identity.  SentencePiece merges
the best-scored neighbours first, so its pieces are those of the rank file.
Each match of the split pattern is encoded by itself; decoding maps ids back
to their bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

RANK_FILE = "byte_bpe_50k.tiktoken"
# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Letter that stands for byte 0; the other bytes follow it.
_FIRST_LETTER = 0x4E00
_LETTERS = {b: chr(_FIRST_LETTER + b) for b in range(256)}
# Characters of encoded pre-tokens that each worker remembers.
_REMEMBERED_CHARS = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in order of rank."""
    with open(path, "rb") as file:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranked[i] for i in range(len(ranked))]


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a whole number or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose ids are the ranks of ``tokens``.

    Fields of the public model format: pieces (1: text, 2: score, 3: type) with
    one unknown piece (type 2) after all others, the trainer's model type
    (3 = 2 for BPE), and a normaliser (1: name, 3 to 5: white-space rules, off).
    """
    pieces = [
        _field(1, _field(1, "".join(map(_LETTERS.get, token)).encode()) + _field(2, float(-rank)) + _field(3, 1))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(2, _field(3, 2))
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + trainer + normalizer


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        self.tokens = read_ranks(path)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, tuple[int, ...]] = {}
        self._known_chars = 0

    def _learn(self, pieces: list[str]) -> None:
        """Encode pre-tokens that are not remembered yet."""
        letters = [piece.encode("utf-8").decode("latin-1").translate(_LETTERS) for piece in pieces]
        self._known.update(zip(pieces, map(tuple, self._model.encode(letters, num_threads=1))))
        self._known_chars += sum(map(len, pieces))

    def encode(self, text: str) -> list[int]:
        if self._known_chars > _REMEMBERED_CHARS:
            self._known.clear()
            self._known_chars = 0
        pieces = self._split(text)
        new = set(pieces).difference(self._known)
        if new:
            self._learn(list(new))
        return list(chain.from_iterable(map(self._known.__getitem__, pieces)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _bpe(name: str) -> ByteBpe:
    """One encoder for each worker process, from the file that Spark has sent along."""
    return ByteBpe(SparkFiles.get(name))


def ship_rank_file(spark: SparkSession, path: str) -> str:
    """Send the rank file to all executors; returns the name to open it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, rank_file: str, digest: bool = False) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``token_ids`` (array of int).

    A null or empty text has no tokens.  Texts are encoded whole, however long.
    All other columns and repeated rows stay; a column that is already called
    token_ids is replaced.  With ``digest``, the ids are decoded again and
    ``decoded_sha256`` holds the SHA-256 of the bytes, which is that of the text.
    """
    name = ship_rank_file(docs.sparkSession, rank_file)
    kept = docs.drop("text", "token_ids", *["decoded_sha256"] * digest)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(name)
        for part in _slices(batches):
            ids = [bpe.encode(text or "") for text in part["text"].to_pylist()]
            out = _replace(part, "text", "token_ids", pa.array(ids, pa.list_(pa.int32())))
            if digest:
                out = out.append_column("decoded_sha256", pa.array([hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids], pa.string()))
            yield out

    schema = StructType([*kept.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])
    if digest:
        schema = schema.add("decoded_sha256", StringType())
    return docs.select(*kept.columns, "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The inverse of ``encode_documents``: ``token_ids`` back to ``text``."""
    name = ship_rank_file(encoded.sparkSession, rank_file)
    kept = encoded.drop("text", "token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(name)
        for part in _slices(batches):
            texts = [bpe.decode(ids or []).decode("utf-8", "replace") for ids in part["token_ids"].to_pylist()]
            yield _replace(part, "token_ids", "text", pa.array(texts, pa.string()))

    schema = StructType([*kept.schema.fields, StructField("text", StringType())])
    return encoded.select(*kept.columns, "token_ids").mapInArrow(decode, schema)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Short runs of rows, so that the ids of few texts are in memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _replace(part: pa.RecordBatch, old: str, new: str, values: pa.Array) -> pa.RecordBatch:
    """The columns of ``part`` without ``old``, and ``new`` as the last one."""
    names = [n for n in part.schema.names if n != old]
    return pa.RecordBatch.from_arrays([*(part[n] for n in names), values], [*names, new])


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the decoded bytes of each text.

    ids_sha256 is taken over the decimal ids joined by one space.  Ids and
    texts never leave the task, so only digests are returned to Spark.
    """
    name = ship_rank_file(docs.sparkSession, rank_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(name)
        decimal = [str(i) for i in range(len(bpe.tokens))]
        for part in _slices(batches):
            counts, of_ids, of_bytes = [], [], []
            for text in part["text"].to_pylist():
                ids = bpe.encode(text or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(columns).fields])
    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts, and digests of ids and decoded bytes, of every document."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
