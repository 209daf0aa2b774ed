"""Token files: ids of whole documents in compact blocks that can be read from any place.

A token file is a Parquet folder. Each row is a segment of whole documents: ``part`` and
``first`` (place of its first id in that part), ``doc_ids`` and ``lengths``, and ``payload``
with ``block_starts``. Parts follow each other in ascending ``doc_id`` order.

The payload holds blocks of 256 ids. A block is its smallest id (4 bytes), a width in bits and a
number of exceptions (2 bytes each), the differences to the smallest id packed at that
width, then the exceptions: places (1 byte each) and what their differences exceed the
width by (4 bytes each). The width is the one that nine differences in ten fit into. Byte
order is little-endian throughout; the last block is filled up with its smallest id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import numpy.typing as npt
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from airlake.llm.arrow import pieces
from airlake.llm.encoding import encoder, pack

Ids = npt.NDArray[np.uint32]
Places = npt.NDArray[np.int64]

BLOCK = 256
LANES = 8  # ids packed side by side, each lane 32 ids deep
FITTING = 230  # of 256 differences, those the width is chosen for
SEGMENT = 262_144  # ids after which a segment ends with the document it is in

SCHEMA = (
    "part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, block_starts array<int>, payload binary"
)


def _pack_bits(values: Ids, width: int) -> Ids:
    """Blocks of 256 values of ``width`` bits as ``(blocks, width * LANES)`` words."""
    rows = values.reshape(len(values), 32, LANES)
    out = np.zeros((len(values), width, LANES), np.uint32)
    for i in range(32):
        word, bit = divmod(i * width, 32)
        if width:
            out[:, word] |= rows[:, i] << np.uint32(bit)
        if bit + width > 32:
            out[:, word + 1] |= rows[:, i] >> np.uint32(32 - bit)
    return out.reshape(len(values), width * LANES)


def _unpack_bits(words: Ids, width: int) -> Ids:
    rows = words.reshape(len(words), width, LANES)
    out = np.zeros((len(words), 32, LANES), np.uint32)
    mask = np.uint32(2**width - 1)
    for i in range(32 if width else 0):
        word, bit = divmod(i * width, 32)
        value = rows[:, word] >> np.uint32(bit)
        if bit + width > 32:
            value = value | rows[:, word + 1] << np.uint32(32 - bit)
        out[:, i] = value & mask
    return out.reshape(len(words), BLOCK)


def encode_blocks(ids: Ids) -> tuple[bytes, list[int]]:
    """The payload for ``ids`` and where each of its blocks starts."""
    blocks = np.empty((-(-len(ids) // BLOCK), BLOCK), np.uint32)
    blocks.reshape(-1)[: len(ids)] = ids
    if len(ids) % BLOCK:
        blocks[-1, len(ids) % BLOCK :] = blocks[-1, : len(ids) % BLOCK].min()
    low = blocks.min(axis=1)
    rest = blocks - low[:, None]
    widths = np.ceil(np.log2(np.partition(rest, FITTING - 1, axis=1)[:, FITTING - 1].astype(np.float64) + 1)).astype(int)
    over = (rest.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype("<u4")
    owner, places = np.nonzero(over)
    exceptions = np.bincount(owner, minlength=len(blocks))
    sizes = 8 + widths * LANES * 4 + 5 * exceptions
    starts = np.cumsum(sizes) - sizes
    out = np.empty(sizes.sum(), np.uint8)
    head = np.column_stack([low.astype("<u4")[:, None].view(np.uint8), np.column_stack([widths, exceptions]).astype("<u2").view(np.uint8)])
    out[starts[:, None] + np.arange(8)] = head
    for width in np.unique(widths[widths > 0]):
        which = np.flatnonzero(widths == width)
        packed = _pack_bits(rest[which] & np.uint32(2 ** int(width) - 1), int(width)).astype("<u4").view(np.uint8)
        out[(starts[which] + 8)[:, None] + np.arange(packed.shape[1])] = packed
    at, rank = _exceptions(starts, widths, exceptions)
    out[at + rank] = places
    out[(at + exceptions[owner] + 4 * rank)[:, None] + np.arange(4)] = over[owner, places][:, None].view(np.uint8)
    return out.tobytes(), starts.tolist()


def _exceptions(starts: Places, widths: Places, counts: Places) -> tuple[Places, Places]:
    """For each exception of all blocks in order: where its block's list of places starts, and its rank in it."""
    rank = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(starts + 8 + widths * LANES * 4, counts), rank


def decode_blocks(payload: bytes, starts: list[int]) -> Ids:
    """The ids of the blocks that start at ``starts``, the last one with its filling."""
    raw = np.frombuffer(payload, np.uint8)
    at = np.asarray(starts, np.int64)
    field = lambda offset, size: raw[(at + offset)[:, None] + np.arange(size)]
    low = field(0, 4).copy().view("<u4")[:, 0]
    widths, exceptions = field(4, 4).copy().view("<u2").T.astype(np.int64)
    out = np.empty((len(at), BLOCK), np.uint32)
    for width in np.unique(widths):
        which = np.flatnonzero(widths == width)
        size = int(width) * LANES * 4
        words = raw[(at[which] + 8)[:, None] + np.arange(size)].view("<u4") if size else np.zeros((len(which), 0), "<u4")
        out[which] = _unpack_bits(words.astype(np.uint32), int(width))
    first, rank = _exceptions(at, widths, exceptions)
    owner = np.repeat(np.arange(len(at)), exceptions)
    over = raw[(first + exceptions[owner] + 4 * rank)[:, None] + np.arange(4)].view("<u4")[:, 0]
    out[owner, raw[first + rank]] += (over.astype(np.uint64) << widths[owner].astype(np.uint64)).astype(np.uint32)
    return (out + low[:, None]).reshape(-1)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document, add ``end_id``, and write a token file in ascending ``doc_id`` order.

    A null text counts as empty. Documents without an id come first, repeated ids side by side.
    A document must fit into one segment, 2 GB. A lost task is run again with the same result.
    """
    end = pack([end_id])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        docs_in: list[int | None] = []
        texts: list[bytes] = []

        def segment() -> pa.RecordBatch:
            payload, starts = encode_blocks(np.frombuffer(b"".join(texts), "<u4"))
            n = sum(map(len, texts)) // 4
            values = [part, first, n, docs_in, [len(t) // 4 for t in texts], starts, payload]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            names = ["part", "first", "n_ids", "doc_ids", "lengths", "block_starts", "payload"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        size = 0
        for batch in pieces(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                docs_in.append(doc)
                texts.append(encode(text or "") + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield segment()
                    first, size = first + size, 0
                    docs_in, texts = [], []
        if texts:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document of a token file: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids`` (binary).

    ``start`` counts the ids of all documents before it. Without ``with_ids`` no ids leave the tasks.
    """
    file = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = file.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            row = {k: v[0] for k, v in batch.to_pydict().items()}
            ids = memoryview(decode_blocks(row["payload"], row["block_starts"]).astype("<u4", copy=False)).cast("B")
            ends = np.cumsum(row["lengths"])
            texts = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), row["lengths"])]
            starts = row["base"] + row["first"] + ends - row["lengths"]
            columns = [row["doc_ids"], starts, row["lengths"], [zlib.crc32(t) for t in texts]]
            arrays = [pa.array(c, pa.int64()) for c in columns]
            if with_ids:
                arrays.append(pa.array([t.tobytes() for t in texts], pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(arrays)])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    # One row per write task goes to all readers, so that payloads stay where they are.
    return file.join(F.broadcast(parts), "part").mapInArrow(read, schema)
