"""Mix sources of documents to target weights: repeat or thin out each source by thresholds on a hash."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, functions as F

from airlake.llm.storage import saved

# A document's place is a hash of 60 bits. Each histogram looks at 10 of them.
BITS, STEP = 60, 10


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shared_out(sizes: Sequence[int], weights: Sequence[int], most: int) -> list[Fraction]:
    """Split the sum of ``sizes`` by weight, with no share above ``most`` times its own size.

    What a full source can't take is shared again by the others, until none is above.
    """
    shares, open_ones, left = [Fraction(0)] * len(sizes), set(range(len(sizes))), Fraction(sum(sizes))
    while open_ones:
        unit = left / sum(weights[i] for i in open_ones)
        full = {i for i in open_ones if weights[i] * unit > most * sizes[i]}
        for i in full or open_ones:
            shares[i] = Fraction(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        open_ones -= full
        left -= sum(shares[i] for i in full)
    return shares


def _ends(rows: DataFrame, budgets: dict[str | None, Fraction]) -> dict[str | None, int]:
    """Per source, the place below which documents have about ``budgets`` words together.

    A histogram of words by the first bits of the place shows in which bucket the budget ends. Only
    that bucket is looked at again, by its next bits, until all its documents share one place.
    They are taken if that brings the sum nearer to the budget.
    """
    ends = {source: 0 for source in budgets}
    # Per source, the bucket that its budget ends in, and how much of the budget is left for it.
    within = {source: (0, budget) for source, budget in budgets.items() if budget > 0}
    for shift in range(BITS - STEP, -1, -STEP):
        if not within:
            break
        wanted = rows.sparkSession.createDataFrame([(s, b) for s, (b, _) in within.items()], "_source string, _bucket long")
        same = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("place", shift + STEP) == F.col("_bucket"))
        rows = saved(rows.join(F.broadcast(wanted), same).select("source", "place", "size"))
        buckets = rows.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("place").alias("first"), F.max("place").alias("last")
        )
        open_ones, within = within, {}
        for row in buckets.orderBy("bucket").collect():  # at most 2 ** STEP rows per source
            if row["source"] not in open_ones:
                continue
            left = open_ones[row["source"]][1]
            if row["size"] < left:
                open_ones[row["source"]] = 0, left - row["size"]
                continue
            del open_ones[row["source"]]
            if row["first"] == row["last"]:
                ends[row["source"]] = row["first"] + (2 * left >= row["size"])
            else:
                within[row["source"]] = row["bucket"], left
    return ends


def mix_sources(
    docs: DataFrame, weigh: Callable[[list[str | None]], list[int]], most: int = 3, size: Column | None = None
) -> DataFrame:
    """Say how many words a mix takes from each document so that sources come near their weights.

    ``weigh`` gives a weight above 0 for each source; they are listed by code point, null last, and
    expected to be few, as people name them. The mix has as many words as all documents. No source is
    repeated more than ``most`` times; what it can't give is shared by the others.

    Returns ``doc_id``, ``size`` (words, or what ``size`` counts), ``source_size``, ``target`` of the
    source and ``taken``. Whole documents are taken, each as often as the others of its source or
    once more. Those taken once more have the smallest hashes, so a larger target only adds
    documents, and reruns agree. Documents alike in id and text are treated alike. A null text has
    no words; a source without words has the target 0.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS)
    counted = word_count(F.col("text")) if size is None else size
    rows = saved(docs.select("doc_id", F.col("source").cast("string").alias("source"), counted.cast("long").alias("size"), place.alias("place")))
    found = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(found, key=lambda s: (s is None, s or ""))
    targets = shared_out([found[s] for s in sources], weigh(sources), most)
    repeats = {s: int(t / found[s]) if found[s] else 0 for s, t in zip(sources, targets)}
    ends = _ends(rows, {s: t - repeats[s] * found[s] for s, t in zip(sources, targets)})
    plan = rows.sparkSession.createDataFrame(
        [(s, found[s], float(t), repeats[s], ends[s]) for s, t in zip(sources, targets)],
        "_source string, source_size long, target double, _repeats long, _end long",
    )
    mixed = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
    times = F.col("_repeats") + (F.col("place") < F.col("_end")).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))
