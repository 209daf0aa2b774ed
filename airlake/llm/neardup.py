"""Near-duplicate documents by bottom-k sketches of their word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from airlake.llm.arrow import pieces
from airlake.llm.graph import components
from airlake.llm.idfilter import possibly_in
from airlake.llm.storage import by_row, saved
from airlake.llm.words import Hashes, mix, shingles

# Smallest shingle hashes kept of each document.
SKETCH = 64
# Sketch neighbours that form one key of the inverted lists. A pair of at least 80 % shares
# such a run but for a chance below one in ten thousand million; sets of up to SMALL
# shingles, which one difference can part everywhere, are listed under each value too.
RUN, SMALL = 3, 8
# Undecided documents that one task holds to compare a list's members with.
BLOCK = 1024
# Documents that one task compares with the first member of a list.
SLICE = 4096


def _signed(x: Hashes) -> pa.Array:
    return pa.array(x.view(np.int64))


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set, and the keys of its sketch."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, prints, keys = [], [], []
            for text in batch["text"].to_pylist():
                s = shingles(text, words)
                low = s[:SKETCH]
                key = low[: len(low) - RUN + 1] if len(low) >= RUN else low[:0]
                for k in range(1, RUN if len(key) else 1):
                    key = mix(key + low[k : len(low) - RUN + 1 + k] * np.uint64(2 * k + 1))
                keys.append((np.concatenate([key, low]) if len(s) <= SMALL else key).view(np.int64))
                sizes.append(len(s))
                with np.errstate(over="ignore"):
                    prints.append((int(s.sum().view(np.int64)), int(mix(s ^ np.uint64(0x5BD1E995)).sum().view(np.int64))))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
            first, second = (pa.array([p[i] for p in prints], pa.int64()) for i in (0, 1))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), first, second, lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "print_a", "print_b", "keys"])

    schema = "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def compare(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the held and the passing documents of each group.

    ``rows``: ``block``, ``held`` (boolean), ``id``, ``part`` (held and passing documents
    of the same part are not compared) and ``text``. A task holds one block at a time and
    lets the other documents pass by, so memory follows the size of a block only.
    """

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, _Block()
        for batch in pieces(batches):
            a, b = [], []
            for block, hold, doc, part, text in zip(*(c.to_pylist() for c in batch.columns)):
                if block != now:
                    now, held = block, _Block()
                own = shingles(text, words)
                if hold:
                    held.add(doc, part, own)
                else:
                    found = held.similar(doc, part, own, percent)
                    a += found
                    b += [doc] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    dealt = rows.select("block", "held", "id", "part", "text").repartition("block")
    return dealt.sortWithinPartitions("block", F.desc("held"), "id").mapInArrow(match, "a long, b long")


class _Block:
    """Shingle sets held in memory, searched by all shingles of a passing document at once."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.parts: list[int] = []
        self.sets: list[Hashes] = []
        self.index: tuple[Hashes, np.ndarray, np.ndarray, np.ndarray, tuple[Hashes, np.ndarray]] | None = None

    def add(self, doc: int, part: int, own: Hashes) -> None:
        self.ids.append(doc)
        self.parts.append(part)
        self.sets.append(own)

    def similar(self, doc: int, part: int, own: Hashes, percent: int) -> list[int]:
        if not self.ids:
            return []
        if self.index is None:
            sizes = np.array([len(s) for s in self.sets])
            sketched = _inverted([s[:SKETCH] for s in self.sets])
            self.index = *_inverted(self.sets), sizes, np.array(self.parts), sketched
        values, owner, sizes, parts, sketched = self.index
        small, large = np.minimum(sizes, len(own)), np.maximum(sizes, len(own))
        fit = (parts != part) & (100 * small >= percent * large)
        if not fit.any():
            return []
        fit &= _possible(sketched, sizes, own, percent)
        if not fit.any():
            return []
        if fit.sum() <= 4:
            shared = np.zeros(len(sizes), np.int64)
            for i in np.flatnonzero(fit):
                shared[i] = len(np.intersect1d(self.sets[i], own, assume_unique=True))
        else:
            shared = _shared(values, owner, own, len(sizes))
        fit &= 100 * shared >= percent * (sizes + len(own) - shared)
        return [self.ids[i] for i in np.flatnonzero(fit) if self.ids[i] != doc]


def _inverted(sets: list[Hashes]) -> tuple[Hashes, np.ndarray]:
    """All values of the sets in order, and whose each is."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    return values[order], owner[order]


def _shared(values: Hashes, owner: np.ndarray, own: Hashes, count: int) -> np.ndarray:
    """How many of the values in ``own`` each of the ``count`` sets has."""
    start, end = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
    n = end - start
    at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
    return np.bincount(owner[at], minlength=count)


def _possible(sketched: tuple[Hashes, np.ndarray], sizes: np.ndarray, own: Hashes, percent: int) -> np.ndarray:
    """Which held sets may be similar enough, by the sketch of their union with ``own``.

    The share of the union's smallest values that both have estimates the similarity; what the
    two sketches share is no less. The estimate is 0.3 too low less than once in a thousand
    million cases, so only what is below by more is left out.
    """
    both = _shared(*sketched, own[:SKETCH], len(sizes))
    return both >= (percent / 100 - 0.3) * np.minimum(SKETCH, np.maximum(sizes, len(own)))


def _block(part: Column) -> Column:
    return F.xxhash64("first", part).alias("block")


def _upto(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id it is
    linked with, directly or through others) and ``kept`` (it is that smallest one).
    Null and empty texts have no shingles and no links. Of documents that share an id, or have
    none, one counts as the first; those without an id come last and may belong to a null one.

    Copies with the same set are one vertex. Vertices that share a run of sketch values
    meet in an inverted list; each is compared with the list's first member. Those
    still undecided are then held in blocks and compared with the members of other
    components that pass by, so a list is never spread out into all its pairs.
    """
    if percent < 80:
        raise ValueError("the keys of the inverted lists are made for similarities of 80 % or more")
    return by_row(docs, lambda rows: _groups(rows, words, percent), ("doc_id", "component_id"))


def _groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    sketched = saved(sketch_documents(docs, words))
    prints = ["n_shingles", "print_a", "print_b"]
    classes = sketched.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("id"))
    lists = sketched.select(F.col("doc_id").alias("id"), *prints, "keys").join(classes, ["id", *prints], "left_semi")
    lists = lists.select("id", F.explode("keys").alias("key"))
    firsts = lists.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    met = saved(lists.join(firsts, "key").where("id > first").select("first", "id").distinct())

    # Texts of the documents that meet any other.
    involved = met.select("id").union(met.select(F.col("first").alias("id"))).distinct()
    texts = possibly_in(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), involved)
    texts = saved(texts.join(involved, "id"))  # a semi-join would be moved before the filter

    # A long list passes its first member in several slices, each a task's work.
    slices = met.groupBy("first").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    passing = met.join(slices, "first").select(
        _block(F.pmod(F.xxhash64("id"), "slices")), F.lit(False).alias("held"), "id", F.col("id").alias("part")
    )
    heads = slices.select("first", F.explode(_upto("slices")).alias("k")).select(
        _block(F.col("k")), F.lit(True).alias("held"), F.col("first").alias("id"), F.lit(-1).cast("long").alias("part")
    )
    links = saved(compare(heads.unionByName(passing).join(texts, "id"), words, percent))

    known = saved(components(links))
    part = F.coalesce("component", "id")
    members = met.union(met.select("first", F.col("first").alias("id")).distinct()).join(known, "id", "left")
    members = saved(members.select("first", "id", part.alias("part")))
    main = members.where("first = id").select("first", F.col("part").alias("main"))
    members = members.join(main, "first")
    open_count = members.where("part <> main").groupBy("first").agg(F.count("*").alias("n"))
    open_count = open_count.select("first", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = members.join(open_count, "first")
    held = members.where("part <> main").select(
        _block(F.pmod(F.xxhash64("id"), "blocks")), F.lit(True).alias("held"), "id", "part"
    )
    passing = members.select("first", "id", "part", F.explode(_upto("blocks")).alias("k"))
    passing = passing.select(_block(F.col("k")), F.lit(False).alias("held"), "id", "part")
    more = compare(held.unionByName(passing).join(texts, "id"), words, percent)
    groups = components(links.union(more))

    classes = classes.join(groups, "id", "left").select(*prints, F.coalesce("component", "id").alias("component_id"))
    return sketched.drop("keys").join(classes, prints, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
