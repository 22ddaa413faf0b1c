"""Find and remove benchmark text in a corpus by shared word windows.

The windows of all benchmark items become a hash set that every task gets
with the plan.  It is a table of flags of a fixed size, so a large benchmark
only lets more windows pass it.  Documents are scanned once, in place, with
built-in expressions: a cheap test on a window's first two words, then one on
the whole window.  The hashes that pass are joined with the benchmark's, and
what they find is verified word by word, so hash collisions never count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.names import free_name
from cohortlake.session import new_run_folder

# Words in a window.
WINDOW_WORDS = 13
# Slots of the hash set that travels with the plan, one byte each.
SLOTS = 1 << 20

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters that are neither digits nor lower-case letters, once A-Z are lowered.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    """Lower-cased (A-Z only) runs of letters, digits and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (window, length, head, item, hash) of the benchmark's (item_id, text) rows.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    return (
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), _words(F.col("text")).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(size)))
        .withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
        .select(
            F.expr("array_join(slice(words, start, length), ' ')").alias("window"),
            "length",
            F.expr("xxhash64(words[start - 1], words[if(length > 1, start, start - 1)])").alias("head"),
            "item",
        )
        .withColumn("hash", F.xxhash64("window"))
        .distinct()
    )


def _flags(hashes: DataFrame) -> bytes:
    """One byte for each of SLOTS slots: 1 if one of the hashes falls into it."""
    flags = bytearray(SLOTS)
    for row in hashes.select(F.pmod(hashes.columns[0], F.lit(SLOTS)).cast("int")).distinct().collect():
        flags[row[0]] = 1
    return bytes(flags)


def _candidates(windows: DataFrame):
    """The windows of the column ``words`` that may be benchmark windows: start, past and hash."""
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    heads, wholes = F.lit(_flags(windows.select("head"))), F.lit(_flags(windows.select("hash")))
    words = F.col("words")

    def flagged(flags, value):
        return F.substring(flags, (F.pmod(value, F.lit(SLOTS)) + 1).cast("int"), F.lit(1)) == F.lit(b"\x01")

    def of_length(n: int):
        head = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + int(n > 1)))
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(F.array().cast("array<int>"))
        hashed = F.transform(
            F.filter(starts, lambda i: flagged(heads, head(i))),
            lambda i: F.struct(i.alias("start"), (i + n).alias("past"), F.xxhash64(_window(words, i, n)).alias("hash")),
        )
        return F.filter(hashed, lambda w: flagged(wholes, w["hash"]))

    return F.concat(*map(of_length, lengths)) if lengths else F.lit(None).cast("array<struct<start:int,past:int,hash:bigint>>")


def _window(words, start, length):
    return F.array_join(F.slice(words, start + 1, length), " ")


def _verified(docs: DataFrame, scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """The benchmark windows in each distinct text: text_key, start, past and window.

    Candidates are 8-byte hashes until they equal a benchmark window's; only the
    texts with such a hit are read again, and their windows compared as text.
    """
    candidates = scanned.filter(F.size("found") > 0).select("text_key", F.explode("found").alias("hit")).select("text_key", "hit.*").distinct()
    near = candidates.join(windows.select("hash").distinct(), "hash", "left_semi")
    places = near.groupBy("text_key").agg(F.collect_list(F.struct("start", "past")).alias("places"))
    # Copies of a text are combined before the shuffle, so they do not gather in one task.
    texts = docs.select(_text_key().alias("text_key"), "text").groupBy("text_key").agg(F.first("text").alias("text"))
    hits = (
        texts.join(places, "text_key")
        .select("text_key", "places", _words(F.col("text")).alias("words"))
        .select("text_key", F.explode(F.transform("places", lambda p: F.struct(p["start"], p["past"], _window(F.col("words"), p["start"], p["past"] - p["start"]).alias("window")))).alias("hit"))
        .select("text_key", "hit.*")
    )
    return hits.join(windows.select("window").distinct(), "window", "left_semi")


def _text_key():
    return F.md5(F.coalesce("text", F.lit("")))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, folder: str, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its benchmark overlap.

    Returns doc_id, text_key (MD5 of the text), n_words, n_hit (words inside
    any occurrence of a benchmark window), items (ids of the items with such
    windows, as sorted strings) and spans (merged hit ranges of word
    positions, from 0, end excluded).  A null text has no words, and a null
    item id counts as the item ''.  Repeated rows are kept; empty tables give
    no rows or no hits.  ``folder`` is a new folder shared by all executors.
    """
    spark = docs.sparkSession
    windows_path, scanned_path, hits_path = (os.path.join(folder, name) for name in ("windows", "scanned", "hits"))
    benchmark_windows(benchmark, size).write.parquet(windows_path)
    windows = spark.read.parquet(windows_path)
    (
        docs.select("doc_id", _text_key().alias("text_key"), _words(F.col("text")).alias("words"))
        .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), _candidates(windows).alias("found"))
        .write.parquet(scanned_path)
    )
    scanned = spark.read.parquet(scanned_path)
    _verified(docs, scanned, windows).write.parquet(hits_path)
    hits = spark.read.parquet(hits_path)
    before = Window.partitionBy("text_key").orderBy("start", "past").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("past").over(before), F.lit(-1))
    run = Window.partitionBy("text_key").orderBy("start", "past").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        hits.withColumn("opens", (F.col("start") > reached).cast("int"))
        .withColumn("run", F.sum("opens").over(run))
        .groupBy("text_key", "run")
        .agg(F.min("start").alias("start"), F.max("past").alias("past"))
        .groupBy("text_key")
        .agg(F.sum(F.col("past") - F.col("start")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("start", "past"))).alias("spans"))
    )
    items = (
        hits.select("text_key", "window").distinct()
        .join(windows.select("window", "item"), "window")
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    columns = ["doc_id", "text_key", "n_words", "n_hit", "items", "spans"]
    touched = scanned.filter(F.size("found") > 0).join(spans.join(items, "text_key"), "text_key", "left")
    clean = scanned.filter(F.coalesce(F.size("found"), F.lit(0)) <= 0).select(
        "doc_id", "text_key", "n_words", F.lit(None).cast("long").alias("n_hit"),
        F.lit(None).cast("array<string>").alias("items"), F.lit(None).cast("array<struct<start:int,past:int>>").alias("spans"),
    )
    return clean.unionByName(touched.select(*columns)).select(
        "doc_id", "text_key", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
        F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,past:int>>)")).alias("spans"),
    )


def is_contaminated():
    """At least a twentieth of a document's words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def _with_overlap(docs: DataFrame, found: DataFrame, condition) -> tuple[DataFrame, DataFrame, str, str]:
    """``docs`` with a text key, the spans of each text that meets the condition, and both columns' names."""
    key, spans = free_name(docs, "text_key"), free_name(docs, "spans")
    per_text = found.filter(condition).select(F.col("text_key").alias(key), F.col("spans").alias(spans))
    return docs.withColumn(key, _text_key()), per_text.dropDuplicates([key]), key, spans


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without contaminated documents."""
    keyed, texts, key, _ = _with_overlap(docs, find_benchmark_text(docs, benchmark, folder), is_contaminated())
    return keyed.join(texts, key, "left_anti").select(*docs.columns)


def remove_spans(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """``docs`` with every word that lies in a benchmark window cut from ``text``,
    together with the separators after it; other documents stay as they are."""
    keyed, texts, key, spans = _with_overlap(docs, find_benchmark_text(docs, benchmark, folder), F.col("n_hit") > 0)
    word = r"[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]"
    other = word.replace("[^", "[")
    cut = F.expr(
        f"concat(regexp_extract(text, '^{other}*', 0), array_join(filter(regexp_extract_all(text, '{word}+{other}*', 0), "
        f"(piece, i) -> not exists({spans}, s -> i >= s.start and i < s.past)), ''))"
    )
    joined = keyed.join(texts, key, "left")
    return joined.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(cut)).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with the verdict and a digest of the items."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(source_dir, "benchmark.parquet"))
    found = find_benchmark_text(docs, benchmark, new_run_folder(spark, "decontamination"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
