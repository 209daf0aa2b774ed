"""Turn raw documents into packed training sequences, stage by stage.

Each stage of ``STAGES`` takes ``(spark, docs, root)`` and returns what it keeps, which ``run``
writes and rereads as the next stage's ``docs``. All stages but the last return the columns
of ``documents``. Rows may share a ``doc_id`` or have none: the stages tell them apart by a
number of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from airlake.llm import decontaminate, language, neardup, packing, substrings
from airlake.llm.encoding import tokenizer_path
from airlake.llm.queries import BYTE_LEVEL, END_ID, documents
from airlake.llm.storage import numbered, saved

# The column that tells rows apart within a stage.
ROW = "_row"


def _by_row(rows: DataFrame) -> DataFrame:
    """The texts with the row's number as their id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def identified_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are no language, having no letter at all; fill in missing languages.

    Languages are learned from the documents that name theirs. Where none does, missing
    ones stay missing. A text in several languages is kept, however little it has of each.
    """
    network = language.fit(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, network)
    kept = found.where(F.col("lang_pred") != language.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document by id of each group that agrees by 80 % of five-word shingles."""
    rows = numbered(docs, ROW)
    dropped = neardup.near_duplicates(_by_row(rows)).where(~F.col("kept")).select(F.col("doc_id").alias(ROW))
    return rows.join(dropped, ROW, "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; drop what is left without words."""
    rows = numbered(docs, ROW)
    cut = substrings.remove_repeats(_by_row(rows)).where("n_removed > 0")
    cut = cut.select(F.col("doc_id").alias(ROW), "kept_text", "n_words", "n_removed")
    joined = rows.join(cut, ROW, "left").where("n_removed is null or n_removed < n_words")
    text = F.when(F.col("n_removed").isNotNull(), F.col("kept_text")).otherwise(F.col("text"))
    joined = joined.withColumn("text", text)
    changed = {"n_chars": F.when(F.col("n_removed").isNull(), F.col("n_chars")).otherwise(F.length("text"))}
    return joined.withColumns(changed if "n_chars" in docs.columns else {}).select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage of ten words."""
    rows = numbered(docs, ROW)
    leaks = decontaminate.find_leaks(_by_row(rows), spark.read.parquet(f"{root}/benchmark.parquet"))
    return rows.join(leaks.where("contaminated").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay out what is left in training sequences."""
    return packing.pack_documents(docs, tokenizer_path(BYTE_LEVEL), END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identified_language),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents in ``root``, each written and read again by the next."""
    docs = documents(spark, root)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, root))
    return docs
