"""Vector codes, hard negatives and source mixes against brute force, odd rows included."""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.llm import hard_negatives, mixing, queries, vector_codes
from tests.conftest import data_root

VECTORS = "vec_id long, embedding array<float>, label int, vector string, code string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors: clusters, copies, ties, repeated ids and rows that must be left out."""
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 0.4, (6, 8))
    points = [centres[i % 6] + draw.normal(0, 0.05, 8) for i in range(700)]
    points[100:160] = [points[100]] * 60
    out = [(i, [float(np.float32(x)) for x in p], [None, *range(5)][i % 6], "clash", "clash") for i, p in enumerate(points)]
    odd = [None, [], [0.5] * 7 + [None], [0.5] * 7 + [float("nan")], [0.5] * 7 + [float("-inf")], [0.5] * 3]
    return out + [(1000 + i, v, 1, None, None) for i, v in enumerate(odd)] + [out[30], out[200]]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def usable(rows, scale: int) -> list[tuple]:
    good = [r for r in rows if r[1] and len(r[1]) == 8 and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], [math.floor(x * scale) for x in r[1]], r[2]) for r in good]


def nearest(part, book) -> tuple[int, int]:
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))


def compressed_by_hand(rows, parts: int, entries: int, rounds: int):
    kept = sorted(rows, key=lambda r: r[:2])
    width = len(kept[0][1]) // parts
    cut = lambda v, k: v[k * width : (k + 1) * width]
    books = [[cut(v, k) for _, v, _ in kept[:entries]] for k in range(parts)]
    for _ in range(rounds):
        for k, book in enumerate(books):
            near = defaultdict(list)
            for _, v, _ in kept:
                near[nearest(cut(v, k), book)[1]].append(cut(v, k))
            books[k] = [[sum(c) // len(near[j]) for c in zip(*near[j])] if near[j] else entry for j, entry in enumerate(book)]
    found = [[nearest(cut(v, k), book) for k, book in enumerate(books)] for _, v, _ in kept]
    return books, sorted((i, bytes(n for _, n in f), sum(d for d, _ in f)) for (i, _, _), f in zip(kept, found))


def test_codes_equal_a_full_search(spark, vectors, rows):
    whole = usable(rows, 1024)
    codes, books = vector_codes.compress(vectors, parts=4, entries=40, rounds=3)
    expected_books, expected = compressed_by_hand(whole, 4, 40, 3)
    assert books.entries.tolist() == expected_books
    got = codes.collect()
    assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in got) == expected
    # A code stands for a vector that is as far away as the error says.
    by_id = {i: v for i, v, _ in whole}
    for r in got[:50]:
        assert ((books.restore(bytes(r["code"])) - by_id[r["vec_id"]]) ** 2).sum() == r["error"]


def test_errors_are_summed_over_equal_labels(spark, vectors):
    codes, _ = vector_codes.compress(vectors, entries=9, rounds=1)
    summed = vector_codes.with_label_error(codes).collect()
    totals = defaultdict(int)
    for r in summed:
        totals[r["label"]] += r["error"]
    assert None in totals and all(r["label_error"] == totals[r["label"]] for r in summed)


@pytest.mark.parametrize("spread", [1, 4])
def test_equal_average_search_prefers_the_first_of_equally_near_entries(spread):
    draw = np.random.default_rng(spread)
    book, parts = draw.integers(-spread, spread + 1, (200, 4)), draw.integers(-spread, spread + 1, (500, 4))
    number, distance = vector_codes.EqualAverageSearch(book).nearest(parts.astype(float))
    apart = ((parts[:, None] - book) ** 2).sum(axis=2)
    assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_no_vectors_give_no_codes_and_no_negatives(spark, vectors):
    none = vectors.where("vec_id >= 1000")
    codes, books = vector_codes.compress(none.where("vec_id < 1005"))
    assert codes.count() == 0 and books.entries.size == 0
    assert hard_negatives.mine(none.limit(0), lambda i: i % 2 == 0).count() == 0


def test_vectors_that_do_not_split_evenly_are_refused(vectors):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(vectors, parts=3)


@pytest.mark.parametrize("bits,dimensions", [(2, 3), (3, 2), (1, 5)])
def test_hilbert_curve_steps_to_a_neighbour_each_time(bits, dimensions):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)), np.uint8)
    keys = hard_negatives.hilbert_keys(cells, bits)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)].astype(int)
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def mined_by_hand(rows, every: int, positives: int, negatives: int) -> list[tuple]:
    out = []
    for a, v, label in rows:
        if label is None or a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, l) for b, w, l in rows if l is not None)
        for p, b, _ in [x for x in scored if x[2] == label and x[1] != a][:positives]:
            window = [(n, c) for n, c, l in scored if l != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(a, b, k + 1, c, -p, -n) for k, (n, c) in enumerate(window[:negatives])]
    return sorted(out)


def test_mined_negatives_equal_brute_force_over_small_blocks(spark, vectors, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 32)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    mined = hard_negatives.mine(vectors, lambda i: i % 10 == 0)
    assert sorted(map(tuple, mined.collect())) == mined_by_hand(usable(rows, 256), 10, 5, 10)


def test_zone_maps_bound_every_score(spark, vectors):
    draw = np.random.default_rng(1)
    block, own = draw.integers(-9, 9, (50, 8)).astype(float), draw.integers(-9, 9, (20, 8)).astype(float)
    none = np.zeros((20, 1))
    anchors = hard_negatives.Anchors(np.arange(20), np.arange(20), own, none, none)
    least, greatest = anchors.bounds(block.min(axis=0), block.max(axis=0))
    scores = own @ block.T
    assert (least <= scores.min(axis=1)).all() and (greatest >= scores.max(axis=1)).all()


# ---- mixing ------------------------------------------------------------------


def test_shares_above_the_most_are_passed_on():
    assert mixing.shared_out([100, 10, 90], [1, 5, 2], 3) == [Fraction(170, 3), 30, Fraction(340, 3)]
    assert mixing.shared_out([0, 0], [1, 1], 3) == [0, 0]
    assert mixing.shared_out([], [], 3) == []


def test_each_source_comes_near_its_target(spark):
    # Made-up documents: one source has a third of all, one a single document, one no words.
    draw = np.random.default_rng(8)
    texts = {"a": 400, "b": 200, "é": 100, None: 80, "single": 1}
    docs = [(s, " ".join(["w"] * int(draw.integers(0, 60)))) for s, n in texts.items() for _ in range(n)]
    docs += [("empty", None), ("empty", " \n"), ("b", None)]
    rows = [(i, t, s, 7, "clash") for i, (s, t) in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, target string")
    weights = {None: 1, "a": 1, "b": 6, "é": 9, "single": 2, "empty": 4}
    mixed = mixing.mix_sources(df, lambda sources: [weights[s] for s in sources])
    got = mixed.collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(df.repartition(5), lambda s: [weights[x] for x in s]).collect()))
    words, taken, target, most = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    source = {r[0]: r[2] for r in rows}
    for r in got:
        s = source[r["doc_id"]]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r["doc_id"]][1] or "")) and r["taken"] <= 3 * r["size"]
        words[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        most[s] = max(most[s], r["size"])
    assert len(got) == len(rows) and all(r["source_size"] == words[source[r["doc_id"]]] for r in got)
    assert math.isclose(sum(target.values()), sum(words.values()))
    assert all(abs(taken[s] - target[s]) <= most[s] / 2 for s in target)


def test_a_larger_weight_only_adds_documents(spark):
    docs = spark.range(500).selectExpr("id doc_id", "repeat('w ', int(id % 9)) text", "if(id % 3 = 0, 'a', 'b') source")
    small, large = (
        {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs, lambda _: w).where("doc_id % 3 = 0").collect()}
        for w in ([1, 4], [1, 3])
    )
    assert all(large[i] >= small[i] for i in small) and sum(large.values()) > sum(small.values())


def test_empty_tables_mix_to_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs, lambda sources: [1 for _ in sources]).count() == 0


def test_registered_jobs_run_on_whole_tables(spark):
    root = f"{data_root()}/sf0.001"
    n = spark.read.parquet(f"{root}/documents.parquet").count()
    mixed = queries.mixed_sources(spark, root)
    assert mixed.columns == ["doc_id", "size", "source_size", "target", "taken"] and mixed.count() == n
    codes = queries.compressed_vectors(spark, root)
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert codes.where(F.length("code") != 8).count() == 0 and codes.count() > 0
