"""Deal documents out to shards of nearly equal size, keeping equal texts together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from airlake.llm.storage import saved

# Equal texts share a cell. The number of cells is fixed, so their sizes always fit the
# planning process; a shard misses its best size by about one cell at most.
CELLS = 65_536
# Pieces into which rows are counted off at least; a cell of many copies takes several.
PIECES = 4096


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ordered groups so that the largest of ``shards`` runs is as small as can be.

    Returns the index of the first group of each shard but the first. The smallest feasible
    capacity is found by binary search; each try fills shard after shard up to it.
    Within that capacity the cuts go where they split what is left most evenly.
    """
    ends = [0, *accumulate(sizes)]

    def runs(capacity: int) -> int:
        at = used = 0
        while at < len(sizes) and used <= shards:
            at, used = bisect_right(ends, ends[at] + capacity) - 1, used + 1
        return used

    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if runs(middle) <= shards else (middle + 1, high)
    # earliest[k]: the first place from which the rest fits into k shards.
    earliest = [len(sizes)]
    for _ in range(shards):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        even = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = bisect_left(ends, even)
        if near and even - ends[near - 1] < ends[min(near, len(sizes))] - even:
            near -= 1
        at = min(max(near, earliest[left], at), bisect_right(ends, ends[at] + low) - 1)
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Give every document a shard and a slot, with shard sizes in bytes as equal as equal texts allow.

    A document's size is its text's UTF-8 bytes plus 8; a null text counts as empty. Returns
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0
    without gaps). With fewer distinct texts than shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
        )
    )
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("cell").collect()
    numbers, total = [c["cell"] for c in cells], sum(c["rows"] for c in cells)
    firsts = [numbers[i] if i < len(numbers) else CELLS for i in minimax_cuts([c["size"] for c in cells], shards)]
    shard = reduce(add, [(F.col("cell") >= first).cast("int") for first in firsts], F.lit(0))

    # A cell that holds more than its share of the rows is counted off in several pieces.
    large = {c["cell"]: -(-c["rows"] * PIECES // total) for c in cells if c["rows"] * PIECES > 2 * total}
    pieces = F.lit(1)
    if large:
        counts = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
        pieces = F.coalesce(F.try_element_at(counts, F.col("cell")), F.lit(1))
    rows = rows.withColumn("shard", shard).withColumn("piece", F.pmod(F.xxhash64("doc_id", "size"), pieces).cast("int"))
    before = Window.partitionBy("shard").orderBy("cell", "piece").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("shard", "cell", "piece").agg(F.count("*").alias("rows"))
    bases = bases.select("cell", "piece", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("cell", "piece").orderBy("doc_id")
    return rows.join(bases, ["cell", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.row_number().over(within) - 1).alias("slot")
    )
