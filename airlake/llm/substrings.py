"""Remove long passages that already occur in an earlier document."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from airlake.llm.arrow import pieces
from airlake.llm.storage import by_row, saved
from airlake.llm.words import Hashes, mix, window_hashes, word_hashes

# Words of the k-mers that stand for nodes of the graph; a window is placed by its smallest one.
NODE = 10
_SECOND_KEY = "another 16 bytes"
_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")

PATHS = "doc_id long, start int, windows int, node long, path long"


def _bytes(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_paths(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, Hashes, Hashes]:
    """A document as a walk: ``start`` and number of windows of each path, its node and its content hash.

    Every window of ``size`` words is an edge; neighbouring windows with the same
    smallest k-mer follow each other without a branch and form one path.
    """
    count = len(words) - size + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = word_hashes(words)
    kmers = window_hashes(hashes, min(NODE, size))
    span, low, done = len(kmers) - count + 1, kmers, 1
    while done < span:  # sliding minimum by doubling
        step = min(done, span - done)
        low, done = np.minimum(low[:-step], low[step:]), done + step
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    windows = np.diff(np.append(starts, count))
    # Content of words [start, start + windows + size - 1), from prefix sums of powers times word hashes.
    odd = np.multiply.accumulate(np.full(len(words) + 1, 0xD6E8FEB86659FD93, np.uint64))
    other = mix(word_hashes(words, _SECOND_KEY))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(other * odd[:-1], dtype=np.uint64)])
    ends = starts + windows + size - 1
    content = (sums[ends] - sums[starts]) * odd[len(words) - starts]
    return starts, windows, low[starts], _rescale(content, len(words)) + windows.astype(np.uint64)


def _rescale(content: Hashes, length: int) -> Hashes:
    """Free a path's sum from the length of its document: divide by the factor's power."""
    inverse = pow(0xD6E8FEB86659FD93, -(length + 2), 2**64)
    return mix(content * np.uint64(inverse))


def document_paths(docs: DataFrame, size: int) -> DataFrame:
    """All paths of all documents, as ``PATHS``."""

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [find_paths(_bytes(t), size) for t in batch["text"].to_pylist()]
            starts, windows, nodes, content = (np.concatenate([f[i] for f in found]) for i in range(4))
            ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            columns = [ids, pa.array(starts, pa.int32()), pa.array(windows, pa.int32())]
            columns += [pa.array(x.view(np.int64)) for x in (nodes, content)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "windows", "node", "path"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(walk, PATHS)


def repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, start, windows)``: runs of windows that also start in a document with a smaller id.

    Paths with the same content are one path of the graph, and its first document is
    their source. Where all paths through a node are the same, they are settled by one
    comparison of ids. Where they branch, one copy of each path is split into single
    windows at its source's coordinates, and windows are matched across the branches.
    """
    text = docs.select(F.col("doc_id").cast("long"), "text")
    paths = saved(document_paths(docs, size))
    by_path = paths.groupBy("node", "path").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
    by_node = by_path.groupBy("node").agg(
        F.min("source").alias("lowest"), F.max("last").alias("highest"), (F.min("path") < F.max("path")).alias("branches")
    )
    shared = saved(by_path.join(by_node.where("lowest < highest").select("node", "branches"), "node"))
    copies = paths.join(shared.where("source < last").select("node", "path", "source"), ["node", "path"])
    copies = copies.where("doc_id > source").select("doc_id", "start", "windows")

    # All places of a branching path in its source: the same windows, at other coordinates.
    branching = paths.join(shared.where("branches").select("node", "path", F.col("source").alias("doc_id")), ["node", "path", "doc_id"])
    places = branching.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "node")).alias("places"))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 64):
            docs_out, starts, nodes, contents = [], [], [], []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                windows = window_hashes(word_hashes(_bytes(text), _SECOND_KEY), size)
                for place in found:
                    at = np.arange(place["start"], place["start"] + place["windows"])
                    docs_out.append(np.full(len(at), doc))
                    starts.append(at)
                    nodes.append(np.full(len(at), place["node"]))
                    contents.append(windows[at].view(np.int64))
            if starts:
                columns = [pa.array(np.concatenate(x)) for x in (docs_out, starts, nodes, contents)]
                columns[1] = columns[1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "node", "window"])

    windows = saved(text.join(places, "doc_id").mapInArrow(split, "doc_id long, start int, node long, window long"))
    sources = windows.groupBy("node", "window").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
    single = windows.join(sources.where("source < last").drop("last"), ["node", "window"]).where("doc_id > source")
    return copies.union(single.select("doc_id", "start", F.lit(1).alias("windows")))


def covered(spans: list[dict[str, int]] | None, words: int, size: int) -> np.ndarray:
    """Which words the spans' windows cover."""
    edge = np.zeros(words + 1, np.int64)
    for span in spans or []:
        edge[span["start"]] += 1
        edge[span["start"] + span["windows"] + size - 1] -= 1
    return np.cumsum(edge[:-1]) > 0


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Cut every word that lies in a ``size``-word passage starting in a document with a smaller id.

    Of documents that share an id, and of those without one, which come last, one is taken as the earlier.

    Words are what ASCII white space parts. Adds ``n_words``, ``n_removed``, ``kept_sha256``
    (of the kept words joined by spaces) and ``kept_text`` (the text without the cut words and
    the space after them) to ``doc_id``. Null and short texts stay as they are.
    """
    return by_row(docs, lambda rows: _cut_repeats(rows, size))


def _cut_repeats(docs: DataFrame, size: int) -> DataFrame:
    spans = repeated_spans(docs, size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows: list[tuple[int | None, int, int, str, str | None]] = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                words = _bytes(text)
                kept, kept_text = words, text
                if found:
                    out = covered(found, len(words), size)
                    kept = [w for w, cut in zip(words, out) if not cut]
                    parts = _WORD.findall(text.encode())
                    kept_text = b"".join(w for w, cut in zip(parts, out) if not cut).decode()
                rows.append((doc, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(), kept_text))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    text = docs.select(F.col("doc_id").cast("long"), "text")
    return text.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
