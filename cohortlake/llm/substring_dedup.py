"""Remove passages that occur more than once, within or between documents.

A window of N words is repeated if the same words also start anywhere else.
Comparing all windows would move a hash for every word of the corpus.  Instead
short anchors are hashed only at cover positions: the set ``COVER`` modulo
``PERIOD`` holds every difference, so two equal windows, wherever they start,
share at least one anchor at the same offset.  Windows around an anchor that
occurs once cannot be repeated; the others are extended to their full length
and compared as wholes.

Equal texts are first reduced to one row and dealt to portions, whose words are
numbered through.  Hashes then travel in packets, one row for each portion and
hash bucket, and each packet is answered by one row of word numbers.  A hash
that is repeated within a portion is settled there and announced once, so a
passage that a third of all documents share does not gather in one task.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.names import free_name
from cohortlake.session import new_run_folder

WINDOW_WORDS = 35
# A perfect difference set: every offset modulo 21 is a difference of two members.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)

# Characters of text whose hashes are packed together, and of text for each bucket of hashes.
MIN_PORTION_CHARS, MAX_PORTION_CHARS = 1_000_000, 16_000_000
BUCKET_CHARS = 16_000_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Odd multipliers of the two independent window hashes, and their inverses modulo 2^64.
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_PACKET = "portion long, bucket int, places binary, hashes binary"
# Place of an entry that only announces its hash.
_NOWHERE = 2**32 - 1


def _words(text: str) -> list[bytes]:
    return _WORD.findall(text.encode("utf-8"))


@lru_cache(maxsize=8)
def _powers(factor: int, size: int) -> np.ndarray:
    powers = np.full(size, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def window_hashes(words: np.ndarray, starts: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """64-bit hashes of the windows of ``size`` word hashes at ``starts``."""
    room = 1 << max(10, len(words).bit_length())
    factor = _FACTORS[which]
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(factor, room)[: len(words)], out=sums[1:])
    h = (sums[starts + size] - sums[starts]) * _powers(pow(factor, -1, 1 << 64), room)[starts]
    return h ^ (h >> np.uint64(29))


def _word_hashes(text: str) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    words = _words(text)
    return np.fromiter(map(digest, words), np.uint64, len(words))


def anchor_starts(n_words: int, anchor: int) -> np.ndarray:
    """Cover positions at which an anchor fits into a text of ``n_words`` words."""
    periods = np.arange(0, max(0, n_words), PERIOD)
    starts = (periods[:, None] + np.array(COVER)).ravel()
    return starts[starts + anchor <= n_words]


def windows_around(anchors: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Starts of the windows that hold one of the anchors in their first PERIOD offsets."""
    edges = np.zeros(n_words + 2, np.int64)
    np.add.at(edges, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(edges, anchors + 1, -1)
    return np.flatnonzero(np.cumsum(edges[: max(0, n_words - window + 1)]) > 0)


def _repeats(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first entry of each distinct hash, and for every entry whether its hash
    occurs twice; a hash may consist of several columns."""
    order = np.lexsort(hashes)
    opens = np.ones(len(order), bool)
    opens[1:] = np.any([h[order][1:] != h[order][:-1] for h in hashes], axis=0)
    starts = np.flatnonzero(opens)
    repeated = np.empty(len(order), bool)
    repeated[order] = np.repeat(np.diff(starts, append=len(order)) > 1, np.diff(starts, append=len(order)))
    return order[starts], repeated


def _packets(portion: int, places: np.ndarray, hashes: list[np.ndarray], spread: np.ndarray, buckets: int, kind: str) -> pa.Table:
    """One packet for each bucket of the hashes that occur in a portion.

    A hash that is repeated within the portion is settled here: its places go
    into a packet without hashes, and it is announced to the others once.
    """
    first, repeated = _repeats(hashes)
    settled = places[repeated & (places != _NOWHERE)]
    sent = np.where(repeated, _NOWHERE, places)
    entries = np.concatenate([np.flatnonzero(~repeated), first[repeated[first]]])
    bucket = (spread[entries] % np.uint64(buckets)).astype(np.int64)
    entries = entries[np.argsort(bucket, kind="stable")]
    ends = np.cumsum(np.bincount(bucket, minlength=buckets)) if len(entries) else np.zeros(buckets, np.int64)
    rows = [(portion, portion % buckets, settled, None)] if len(settled) else []
    for b, part in enumerate(np.split(entries, ends[:-1])):
        if len(part):
            rows.append((portion, b, sent[part], np.column_stack([h[part] for h in hashes])))
    columns = [
        pa.array([r[0] for r in rows], pa.int64()),
        pa.array([r[1] for r in rows], pa.int32()),
        pa.array([r[2].astype("<u4").tobytes() for r in rows], pa.binary()),
        pa.array([b"" if r[3] is None else r[3].astype(kind).tobytes() for r in rows], pa.binary()),
    ]
    return pa.Table.from_arrays(columns, ["portion", "bucket", "places", "hashes"])


def _repeated(packets: DataFrame, buckets: int, kind: str, width: int) -> DataFrame:
    """The packets of repeated hashes: each portion's places of them, one row per packet."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        hashes = np.frombuffer(b"".join(r["hashes"] for r in rows), kind).reshape(-1, width)
        repeated, at = _repeats([hashes[:, k] for k in range(width)])[1], 0
        for row in rows:
            places = np.frombuffer(row["places"], "<u4")
            if row["hashes"]:
                found, at = repeated[at : at + len(places)], at + len(places)
                places = places[found & (places != _NOWHERE)]
            if len(places):
                yield pa.RecordBatch.from_arrays([pa.array([row["portion"]]), pa.array([places.tobytes()], pa.binary())], ["portion", "places"])

    return packets.repartition(buckets, "bucket").mapInArrow(settle, "portion long, places binary")


def _texts(portion: pa.Table) -> Iterator[tuple[str, bool, bytes]]:
    """The texts of a portion in the order in which their words are numbered."""
    ordered = portion.sort_by("text_key")
    for i in range(ordered.num_rows):
        yield ordered["text"][i].as_py(), ordered["copied"][i].as_py(), ordered["text_key"][i].as_py()


def _places(answers: pa.Table) -> np.ndarray:
    return np.unique(np.frombuffer(b"".join(answers["places"].to_pylist()), "<u4")).astype(np.int64)


def _portion_chars(chars: int) -> int:
    """Characters of text in one portion, about.

    The number of packets is that of portions times that of buckets, and both
    follow the input; larger portions keep it down.
    """
    return min(MAX_PORTION_CHARS, max(MIN_PORTION_CHARS, math.isqrt(chars * 2_000)))


def repeated_passages(docs: DataFrame, folder: str, window: int = WINDOW_WORDS) -> DataFrame:
    """What stays of each distinct text: text_key, n_words, n_removed and kept.

    Every word inside a window of ``window`` words that also starts anywhere
    else is removed; ``kept`` is the rest, joined by one space.  Windows are
    judged on the input, so all copies of a passage go.  A null text counts as
    empty; a text shorter than a window keeps all its words.  An empty table
    gives no rows.  ``folder`` is a new folder shared by all executors.
    """
    if window < PERIOD + 1:
        raise ValueError(f"a window needs more than {PERIOD} words")
    spark, anchor = docs.sparkSession, window - PERIOD + 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chars = docs.agg(F.sum(F.length("text"))).collect()[0][0] or 0
    portions, buckets = chars // _portion_chars(chars) + 1, min(tasks, chars // BUCKET_CHARS + 1)
    table = f"passages_{uuid.uuid4().hex}"
    # Bucketed by portion: the found places move to the texts, not the texts to them.
    (
        docs.select(text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("text_key")
        .agg(F.first("text").alias("text"), (F.count(F.lit(1)) > 1).alias("copied"))
        .withColumn("portion", F.pmod(F.xxhash64("text_key"), F.lit(portions)))
        .repartition(tasks, "portion")
        .write.bucketBy(tasks, "portion")
        .option("path", os.path.join(folder, "texts"))
        .option("compression", "zstd")
        .saveAsTable(table)
    )
    texts = spark.table(table).groupBy("portion")

    def anchors(portion: pa.Table) -> pa.Table:
        found, at = [], 0
        for text, copied, _ in _texts(portion):
            words = _word_hashes(text)
            starts = anchor_starts(len(words) if len(words) >= window else 0, anchor)
            found.append((np.full(len(starts), _NOWHERE) if copied else starts + at, window_hashes(words, starts, anchor)))
            at += len(words)
        places, h = (np.concatenate([f[k] for f in found]) for k in range(2))
        return _packets(portion["portion"][0].as_py(), places, [h & np.uint64(0xFFFFFFFF)], h >> np.uint64(32), buckets, "<u4")

    def windows(portion: pa.Table, answers: pa.Table) -> pa.Table:
        near, found, at = _places(answers), [], 0
        for text, copied, _ in _texts(portion):
            words = _word_hashes(text)
            own = near[slice(*np.searchsorted(near, [at, at + len(words)]))] - at
            starts = windows_around(anchor_starts(len(words), anchor) if copied else own, len(words), window)
            place = np.full(len(starts), _NOWHERE) if copied else starts + at
            found.append((place, window_hashes(words, starts, window), window_hashes(words, starts, window, 1)))
            at += len(words)
        places, h, second = (np.concatenate([f[k] for f in found]) for k in range(3))
        return _packets(portion["portion"][0].as_py(), places, [h, second], second, buckets, "<u8")

    def keep(portion: pa.Table, answers: pa.Table) -> pa.Table:
        repeated, out, at = _places(answers), [], 0
        for text, copied, key in _texts(portion):
            words = _words(text)
            starts = repeated[slice(*np.searchsorted(repeated, [at, at + len(words)]))] - at
            if copied:  # all of a copied text is repeated
                starts = np.arange(max(0, len(words) - window + 1))
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + window, -1)
            left = np.flatnonzero(np.cumsum(covered)[: len(words)] == 0)
            out.append((key, len(words), len(words) - len(left), b" ".join([words[i] for i in left]).decode("utf-8")))
            at += len(words)
        types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
        return pa.Table.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], ["text_key", "n_words", "n_removed", "kept"])

    near = _repeated(texts.applyInArrow(anchors, _PACKET), buckets, "<u4", 1)
    repeated = _repeated(texts.cogroup(near.groupBy("portion")).applyInArrow(windows, _PACKET), buckets, "<u8", 2)
    return texts.cogroup(repeated.groupBy("portion")).applyInArrow(keep, "text_key binary, n_words long, n_removed long, kept string")


def text_key():
    """MD5 of the text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def remove_repeated_passages(docs: DataFrame, folder: str, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; texts without any stay as
    they are, other columns too."""
    key, left = free_name(docs, "text_key"), free_name(docs, "kept")
    kept = repeated_passages(docs, folder, window).filter("n_removed > 0").select(F.col("text_key").alias(key), F.col("kept").alias(left))
    joined = docs.withColumn(key, text_key()).join(kept, key, "left")
    return joined.withColumn("text", F.coalesce(left, "text")).select(*docs.columns)


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    found = repeated_passages(docs, new_run_folder(spark, "substring_dedup"))
    digests = found.select("text_key", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    rows = docs.select("doc_id", text_key().alias("text_key"))
    return rows.join(digests, "text_key").select("doc_id", "n_words", "n_removed", "kept_sha256")
