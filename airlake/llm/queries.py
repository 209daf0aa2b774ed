"""Jobs over a folder of corpus tables: each runs one operator on a whole table.

``root`` holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels.parquet`` (``doc_id``, ``toxic``), ``benchmark.parquet`` (``item_id``, ``text``),
``conversations.parquet`` (``conv_id``, ``turn``, ``role``, ``text``) and ``embeddings.parquet``
(``vec_id``, ``embedding``, ``label``). Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from airlake.llm import (
    decontaminate,
    language,
    mixing,
    neardup,
    packing,
    quality,
    sharding,
    substrings,
    token_counts,
    tokenfile,
    vector_codes,
)
from airlake.llm.encoding import tokenizer_path
from airlake.session import shared_folder

BYTE_LEVEL, WORD_LEVEL = "byte_bpe_50k.json", "word_bpe_49k.json"
END_ID = 2
# Weights of sources in the mix, repeated along their names in code-point order.
MIX_WEIGHTS = (5, 2, 1)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus' documents."""
    return spark.read.parquet(f"{root}/documents.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, laid out in training sequences of at most 1024 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer_path(BYTE_LEVEL), END_ID)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 24 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(documents(spark, root)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules count in each document, and whether they keep it.

    Abuse is learned from labelled documents outside a fixed fifth.
    """
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    abuse = quality.learn_abuse(docs, labels.where(~language.held_out(F.col("doc_id"))))
    rules = quality.default_rules() | {"abuse": quality.abuse_rule(abuse)}
    judged = quality.judge(docs, rules)
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (rules["short"] | rules["repetitive"]).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
        "rejected_by",
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write a token file of all documents and read back where each lies in it."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    tokenfile.write_tokens(documents(spark, root), path, tokenizer_path(WORD_LEVEL), END_ID)
    return tokenfile.read_tokens(spark, path, with_ids=False)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of 50 words from earlier ones."""
    return substrings.remove_repeats(documents(spark, root)).drop("kept_text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from labelled documents outside a fixed fifth."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    held = language.held_out(F.col("doc_id"))
    found = language.identify(docs.select("doc_id", "text"), language.fit(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "agreement")


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document by field (source, language, text) and line."""
    fields = {name: F.col(name) for name in ("source", "lang", "text")}
    return token_counts.count_tokens(documents(spark, root), tokenizer_path(BYTE_LEVEL), fields)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 85 % or more."""
    return neardup.near_duplicates(documents(spark, root), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words in the documents, and the items they are from."""
    found = decontaminate.find_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four bytes for each embedding, what they miss of it, and a digest of the codebooks they refer to."""
    codes, books = vector_codes.compress(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, no source more than three times."""
    weigh = lambda sources: [MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i in range(len(sources))]
    return mixing.mix_sources(documents(spark, root), weigh)
