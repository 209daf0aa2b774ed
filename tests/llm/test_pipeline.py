"""Stages of the corpus pipeline on tables without languages and with repeated or missing ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def say(n: int, seed: int) -> str:
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeiou", k=6)) for _ in range(n))


def table(spark, rows: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    docs = table(spark, [(1, say(30, 1)), (2, None), (3, "12 !"), (4, ""), (5, "é")])
    kept = corpus_pipeline.identified_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 5]


@pytest.mark.parametrize("doc_id", [7, None])
def test_one_of_repeated_rows_stays(spark, doc_id):
    docs = table(spark, [(doc_id, say(80, 1))] * 5 + [(doc_id, say(80, 2)), (9, say(80, 3))])
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted(say(80, k) for k in (1, 2, 3))


@pytest.mark.parametrize("doc_id", [7, None])
def test_passages_are_cut_by_row(spark, doc_id):
    passage = say(60, 1)
    texts = [f"{say(k * 20, 10 + k)} {passage} {say(5, 20 + k)}" for k in (1, 2, 3)]
    docs = table(spark, [(1, passage), *((doc_id, t) for t in texts), (doc_id, say(3, 4))])
    kept = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    expected = [passage, say(3, 4), *(t.replace(passage + " ", "") for t in texts)]
    assert sorted(r.text for r in kept) == sorted(expected)
    assert all(r.n_chars == len(r.text) for r in kept)


@pytest.mark.parametrize("doc_id", [7, None])
def test_benchmark_passages_are_found_by_row(spark, doc_id, tmp_path):
    item = say(12, 1)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, [(doc_id, f"{say(9, 2)} {item}"), (doc_id, say(30, 3)), (9, say(30, 4))])
    kept = corpus_pipeline.without_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted([say(30, 3), say(30, 4)])
