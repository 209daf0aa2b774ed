"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from airlake.llm.spans import covered_length
from airlake.llm.storage import numbered, saved

# Hashes of benchmark windows that a task holds at a time, some 100 MB.
HASHES_AT_ONCE = 2_000_000
# The column that tells rows apart.
ROW = "_row"


def normal_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _window(words: str, start: Column, length: Column | int) -> Column:
    return F.slice(words, start + 1, length)


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``(gram, length, hash, item_id)``: each item's windows of ``size`` words; a shorter item is one."""
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    grams = items.select("item_id", length.alias("length"), "words", F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("at"))
    gram = _window("words", F.col("at"), F.col("length"))
    hashed = F.xxhash64(F.transform(gram, lambda w: F.xxhash64(w)))
    return grams.select(F.array_join(gram, " ").alias("gram"), "length", hashed.alias("hash"), "item_id").distinct()


def _windows(length: int) -> Column:
    """Start, end and hash of all windows of that length in ``hashes``."""
    last = F.size("hashes") - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts,
        lambda at: F.struct(at.alias("start"), (at + length).alias("end"), F.xxhash64(_window("hashes", at, length)).alias("hash")),
    )


def _scan(docs: DataFrame, wanted: DataFrame, lengths: list[int]) -> DataFrame:
    """The windows of each document whose hash is wanted, with their text, and one row without a window.

    Every task holds the wanted hashes; a document's other windows end where they are made.
    """
    none = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"), F.lit(None).cast("long").alias("hash"))
    each = docs.select(ROW, "doc_id", "words", F.explode(F.concat(F.array(none), *map(_windows, lengths))).alias("w"))
    met = each.join(F.broadcast(wanted.withColumn("met", F.lit(True))), F.col("w.hash") == F.col("wanted"), "left")
    text = F.when(F.col("met"), F.array_join(F.slice("words", F.col("w.start") + 1, F.col("w.end") - F.col("w.start")), " "))
    return met.where(F.col("met") | (F.col("w.start") < 0)).select(
        ROW, "doc_id", F.size("words").cast("long").alias("n_words"), "w.start", "w.end", text.alias("gram")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Which words of each document lie in a benchmark passage of ``size`` words, and of which items.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted item ids as text) and
    ``contaminated`` for each row, also where ids repeat or are missing. Null texts have no words. An item
    without an id still marks words but is not listed. An empty benchmark marks nothing.

    The hashes of all benchmark windows form a set that every task searches while it scans
    document windows; found windows are then compared word by word. A set too large to hold at
    once is searched in several scans, each for its share of the hashes.
    """
    grams = saved(benchmark_windows(benchmark, size))
    lengths = sorted(r["length"] for r in grams.select("length").distinct().collect())
    docs = numbered(docs.select("doc_id", "text"), ROW).select(ROW, "doc_id", normal_words(F.col("text")).alias("words"))
    docs = docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    wanted = saved(grams.select(F.col("hash").alias("wanted")).distinct())
    scans = max(1, -(-wanted.count() // HASHES_AT_ONCE))
    share = F.pmod("wanted", F.lit(scans))
    rows = reduce(DataFrame.union, [_scan(docs, wanted.where(share == k), lengths) for k in range(scans)])
    # Stored, so that Spark knows its size and spares the found windows a shuffle if it is small.
    items = saved(grams.groupBy("gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
    matched = rows.join(items, "gram", "left")
    real = F.when(F.col("items").isNotNull(), F.struct("start", "end"))
    result = matched.groupBy(ROW, "doc_id").agg(
        F.max("n_words").alias("n_words"),
        covered_length(F.collect_set(real)).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return result.drop(ROW).withColumn("contaminated", F.col("n_hit") > 0)
