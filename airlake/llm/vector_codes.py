"""Compress vectors to one byte per part: the number of the nearest entry in that part's codebook."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import numpy.typing as npt
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from airlake.llm.storage import saved
from airlake.llm.vectors import Floats, common_length, matrix, whole_vectors

Whole = npt.NDArray[np.int64]

# Entries with neighbouring sums that are compared at once.
RUN = 32


class EqualAverageSearch:
    """Nearest entries of a codebook, found outward from the entry whose component sum is most alike.

    A vector and an entry whose sums differ by g are at least g * g / width apart, squared. So the
    search in a direction ends where that exceeds the best distance. Distances are exact below 2 ** 53.
    """

    def __init__(self, book: Whole) -> None:
        by_sum = np.argsort(book.sum(axis=1), kind="stable")
        # Within a run, entries stand by their numbers, so the first of equally near ones has the lowest.
        self.runs = [np.sort(by_sum[at : at + RUN]) for at in range(0, len(book), RUN)]
        self.entries = [book[run].astype(np.float64) for run in self.runs]
        sums = [entries.sum(axis=1) for entries in self.entries]
        self.low, self.high = np.array([s.min() for s in sums]), np.array([s.max() for s in sums])
        self.width = book.shape[1]

    def nearest(self, parts: Floats) -> tuple[Whole, Floats]:
        """The number of each part's nearest entry, the lowest of equally near ones, and its squared distance."""
        number, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.inf)
        sums, squares = parts.sum(axis=1), (parts * parts).sum(axis=1)
        home = np.minimum(np.searchsorted(self.high, sums), len(self.runs) - 1)
        for first in np.unique(home):
            members = np.flatnonzero(home == first)
            for way in (range(first, len(self.runs)), range(first - 1, -1, -1)):
                rows = members
                for k in way:
                    gap = np.maximum(0, np.maximum(self.low[k] - sums[rows], sums[rows] - self.high[k]))
                    rows = rows[gap * gap / self.width <= best[rows]]
                    if not len(rows):
                        break
                    entries = self.entries[k]
                    apart = squares[rows, None] - 2 * parts[rows] @ entries.T + (entries * entries).sum(axis=1)
                    place = apart.argmin(axis=1)
                    found, distance = self.runs[k][place], apart[np.arange(len(rows)), place]
                    nearer = (distance < best[rows]) | ((distance == best[rows]) & (found < number[rows]))
                    number[rows[nearer]], best[rows[nearer]] = found[nearer], distance[nearer]
        return number, best


@dataclass(frozen=True)
class Codebooks:
    """One codebook per part of a vector: ``entries`` has the shape (parts, entries, components)."""

    entries: Whole

    def assign(self, vectors: Floats) -> Iterator[tuple[Floats, Whole, Floats]]:
        """For each part position: the vectors' parts, the numbers of their nearest entries, squared distances."""
        for part, book in zip(np.split(vectors, len(self.entries), axis=1), self.entries):
            yield part, *EqualAverageSearch(book).nearest(part)

    def restore(self, code: bytes) -> Whole:
        """The vector that a code stands for."""
        return np.concatenate([book[number] for book, number in zip(self.entries, code)])


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.entries.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((parts, entries * width)), np.zeros((parts, entries))
        for batch in batches:
            for k, (part, number, _) in enumerate(books.assign(matrix(batch["vector"]))):
                places = number[:, None] * width + np.arange(width)
                totals[k] += np.bincount(places.ravel(), part.ravel(), entries * width)
                counts[k] += np.bincount(number, minlength=entries)
        rows = [np.arange(totals.size), totals.ravel().astype(np.int64), counts.repeat(width).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["place", "total", "n"])

    sums = vectors.select("vector").mapInArrow(add, "place long, total long, n long")
    sums = sums.where("n > 0").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    better = books.entries.copy()
    for row in sums.collect():  # one row per component of the codebooks, however many vectors there are
        better.reshape(-1)[row["place"]] = row["total"] // row["n"]
    return Codebooks(better)


def compress(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors and encode each vector by them.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Components are counted in steps of
    1 / ``scale``. Codebooks start as the parts of the vectors with the smallest ids and are improved
    ``rounds`` times. Returns ``vec_id``, ``label``, ``code`` (binary, a byte per part) and ``error``
    (squared distance to what the code stands for), and the codebooks.

    Left out: vectors that are null, empty or miss components, and those of another length than most.
    Repeated ids are encoded as often as they occur. No vectors, no rows and no entries. A length
    that ``parts`` does not divide, or more than 256 entries, is an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    whole = saved(whole_vectors(vectors, scale))
    length = common_length(whole)
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    whole = whole.where(F.size("vector") == length)
    first = [r["vector"] for r in whole.orderBy("vec_id", "vector").limit(entries).collect()]
    start = np.array(first, np.int64).reshape(len(first), parts, length // parts)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
    for _ in range(rounds if first else 0):
        books = _improved(whole, books)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = list(books.assign(matrix(batch["vector"])))
                codes = np.stack([number for _, number, _ in found], axis=1).astype(np.uint8)
                error = sum(distance for _, _, distance in found).astype(np.int64)
                columns = [batch["vec_id"], batch["label"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    schema = whole.select("vec_id", "label").schema.add("code", "binary").add("error", "long")
    return whole.mapInArrow(encode, schema), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the errors of all vectors with the same label, those without one together.

    Labels are summed first and stored, so Spark sees their size and sends them to all tasks if they are few.
    """
    codes = saved(codes)
    totals = saved(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
