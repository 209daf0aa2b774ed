"""Mine hard negatives: vectors of other labels that score almost as high as an anchor's own kind.

All vectors are laid out in blocks along a Hilbert curve, label by label, so neighbours share a block.
Each block carries the smallest and largest value of every dimension. From these, interval arithmetic
bounds the score that any of its vectors can reach with an anchor, and an anchor only
reads blocks that can hold something for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import numpy.typing as npt
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from airlake.llm.arrow import pieces
from airlake.llm.storage import saved
from airlake.llm.vectors import Floats, common_length, matrix, whole_vectors

Whole = npt.NDArray[np.int64]

BLOCK = 2048  # vectors in a block
PER_TASK = 4 * BLOCK  # vectors laid out by one task
ANCHORS = 16_384  # anchors that search at a time; their vectors travel to every task
ABREAST = 256  # anchors that are compared with a block at once
CURVE_BITS = 2

FOUND = "anchor int, window int, other long, score long"


def hilbert_keys(cells: npt.NDArray[np.uint8], bits: int) -> list[bytes]:
    """Places along a Hilbert curve of points with ``bits`` bits in each of their dimensions.

    Follows Skilling's transformation (Programming the Hilbert curve, 2004), for all points at once.
    """
    axes = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for axis in axes:
            high = (axis >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axis) & below)
            axis ^= swapped
            axes[0] ^= np.where(high, below, swapped)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(len(cells), np.uint8)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, np.uint8((1 << bit) - 1), 0).astype(np.uint8)
    axes ^= turned
    planes = [axes >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return [key.tobytes() for key in np.packbits(np.concatenate(planes).T, axis=1)]


def candidate_blocks(vectors: DataFrame) -> DataFrame:
    """All vectors in stored blocks: ``ids``, ``labels`` and ``vectors`` along the curve, ``low`` and ``high`` per dimension.

    The label is the first dimension of ``low`` and ``high``.
    """
    middle = F.avg(F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.abs(x)) / F.size("vector"))
    row = vectors.agg(middle.alias("middle"), F.count("*").alias("n")).first()
    edges = np.array([-row["middle"], 0, row["middle"]]) if row["n"] else np.zeros(3)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.searchsorted(edges, matrix(batch["vector"]), side="right").astype(np.uint8)
                keys = pa.array(hilbert_keys(cells, CURVE_BITS), pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, keys], [*batch.schema.names, "key"])

    def lay_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, BLOCK):
            # By id within a block, so that the first of equal scores has the smallest id.
            batch = batch.sort_by("vec_id")
            rows = matrix(batch["vector"])
            zone = np.column_stack([batch["label"].to_numpy(zero_copy_only=False), rows])
            values = [batch["vec_id"].to_pylist(), batch["label"].to_pylist(), rows.astype("<i4").tobytes(), zone.min(0), zone.max(0)]
            types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
            names = ["ids", "labels", "vectors", "low", "high"]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    order = ["label", "key", "vec_id"]
    placed = saved(vectors.mapInArrow(place, "vec_id long, label long, vector array<long>, key binary"))
    dealt = placed.repartitionByRange(max(1, -(-row["n"] // PER_TASK)), *order).sortWithinPartitions(*order)
    schema = "ids array<long>, labels array<long>, vectors binary, low array<double>, high array<double>"
    return saved(dealt.select("vec_id", "label", "vector").mapInArrow(lay_out, schema))


@dataclass
class Anchors:
    """Some anchors with the score windows that each searches, both ends included."""

    ids: Whole
    labels: Whole
    vectors: Floats
    low: Floats  # (anchors, windows)
    high: Floats

    def bounds(self, low: Floats, high: Floats) -> tuple[Floats, Floats]:
        """The least and the greatest score of each anchor with any vector between ``low`` and ``high``."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return up @ low + down @ high, up @ high + down @ low


def search(blocks: DataFrame, anchors: Anchors, same_label: bool, most: int) -> DataFrame:
    """For each anchor and window, the ``most`` vectors with the highest scores in the window, of the
    anchor's label (but not itself) or of all others. Equal scores go by the smallest id.

    Returns ``anchor`` and ``window`` (places in ``anchors``), ``other`` and ``score``.
    """
    sent = blocks.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        best = np.full((*own.low.shape, most), -np.inf)
        ids = np.full(best.shape, np.iinfo(np.int64).max)
        for batch in pieces(batches, 1):
            block = {name: batch[name][0] for name in batch.schema.names}
            zone_low, zone_high = (np.array(block[x].as_py()) for x in ("low", "high"))
            least, greatest = own.bounds(zone_low[1:], zone_high[1:])
            # A window needs the block if a score in it may beat the worst one held so far.
            useful = (greatest[:, None] >= np.maximum(own.low, best[:, :, -1])) & (least[:, None] <= own.high)
            inside = (own.labels >= zone_low[0]) & (own.labels <= zone_high[0])
            alone = zone_low[0] == zone_high[0]
            useful &= (inside if same_label else ~(inside & alone))[:, None]
            readers = np.flatnonzero(useful.any(axis=1))
            if not len(readers):
                continue
            others, labels = (np.array(block[x].as_py(), np.int64) for x in ("ids", "labels"))
            vectors = np.frombuffer(block["vectors"].as_py(), "<i4").reshape(len(others), -1).T.astype(np.float64)
            for at in range(0, len(readers), ABREAST):
                rows = readers[at : at + ABREAST]
                found = _best_in_block(own, rows, others, labels, vectors, same_label, most)
                score = np.concatenate([best[rows], found[0]], axis=2)
                other = np.concatenate([ids[rows], found[1]], axis=2)
                order = np.lexsort((other, -score), axis=2)[:, :, :most]
                best[rows], ids[rows] = (np.take_along_axis(x, order, axis=2) for x in (score, other))
        anchor, window, place = np.nonzero(best > -np.inf)
        columns = [anchor.astype(np.int32), window.astype(np.int32), ids[anchor, window, place]]
        columns.append(best[anchor, window, place].astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "window", "other", "score"])

    ranked = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "other")
    found = blocks.mapInArrow(scan, FOUND).withColumn("rank", F.row_number().over(ranked))
    return found.where(F.col("rank") <= most)


def _best_in_block(
    own: Anchors, rows: Whole, others: Whole, labels: Whole, vectors: Floats, same_label: bool, most: int
) -> tuple[Floats, Whole]:
    """Scores and ids of the best vectors of one block for the anchors in ``rows``, by window."""
    count = len(others)
    # Score and place in one number, so that sorting leaves the smallest of equal scores' ids on top.
    keys = own.vectors[rows] @ vectors * count + np.arange(count - 1, -1, -1)
    fits = labels == own.labels[rows, None]
    fits = fits & (others != own.ids[rows, None]) if same_label else ~fits
    keys[~fits] = -np.inf
    keys.sort(axis=1)
    upper = (own.high[rows] + 1) * count
    ends = np.stack([(keys < upper[:, [w]]).sum(axis=1) for w in range(upper.shape[1])], axis=1)
    places = ends[:, :, None] - 1 - np.arange(most)
    top = np.take_along_axis(keys[:, None, :], np.maximum(places, 0), axis=2)
    good = (places >= 0) & (top >= own.low[rows][:, :, None] * count) & (top > -np.inf)
    score = np.floor(np.where(good, top, 0) / count)
    other = others[count - 1 - (np.where(good, top, 0) - score * count).astype(np.int64)]
    return np.where(good, score, -np.inf), np.where(good, other, np.iinfo(np.int64).max)


def mine(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for each anchor and each of its best ``positives``.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``; ``is_anchor`` picks anchors by
    ``vec_id``. Components are counted in steps of 1 / ``scale``, and a score is an inner product of
    such counts, exact below 2 ** 40. Positives are the anchor's best others of its label. Negatives are
    the best of other labels with ``lowest`` to ``highest`` percent of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Equal scores go by the smallest id. Rows without an id or a label, and vectors that are
    null, empty, miss components or have another length than most, take no part. Vectors with the anchor's own id
    are not its positives. Repeated anchors search on their own. An anchor without positives or
    negatives has no rows.

    Anchors search in blocks of bounded size, all candidates each time, so the work grows with both.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors.where("vec_id is not null and label is not null"), scale)
    whole = saved(whole.withColumn("label", F.col("label").cast("long")))
    length = common_length(whole)
    whole = whole.where(F.size("vector") == length)
    blocks = candidate_blocks(whole)
    chosen = whole.where(is_anchor(F.col("vec_id")))
    turns = -(-chosen.count() // ANCHORS)
    chosen = saved(chosen.withColumn("turn", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(1, turns)))))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    mined = spark.createDataFrame([], schema)
    for turn in range(turns):
        mined = mined.union(_mine_block(blocks, chosen.where(F.col("turn") == turn), positives, negatives, lowest, highest))
    return mined


def _mine_block(blocks: DataFrame, chosen: DataFrame, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame:
    table = chosen.toArrow()
    ids, labels = (table[x].to_numpy().astype(np.int64) for x in ("vec_id", "label"))
    wide = np.full((len(ids), 1), np.inf)
    anchors = Anchors(ids, labels, matrix(table["vector"]) if len(ids) else np.zeros((0, 0)), -wide, wide)
    own = search(blocks, anchors, True, positives).toArrow()
    anchor, slot = own["anchor"].to_numpy(), own["rank"].to_numpy() - 1
    score, other = np.full((len(ids), positives), np.nan), np.zeros((len(ids), positives), np.int64)
    score[anchor, slot], other[anchor, slot] = own["score"].to_numpy(), own["other"].to_numpy()
    # Whole scores n with lowest * score <= 100 * n <= highest * score; no positive, no window.
    anchors.low = np.nan_to_num(np.ceil(score * lowest / 100), nan=np.inf)
    anchors.high = np.nan_to_num(np.floor(score * highest / 100), nan=-np.inf)
    found = search(blocks, anchors, False, negatives)
    rows = [(a, w, int(ids[a]), int(other[a, w]), int(score[a, w])) for a, w in zip(anchor.tolist(), slot.tolist())]
    pairs = found.sparkSession.createDataFrame(
        rows, "anchor int, window int, anchor_id long, positive_id long, positive_score long"
    )
    return saved(
        found.join(F.broadcast(pairs), ["anchor", "window"]).select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("other").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
