"""Count the tokens of each field and section of documents that are encoded as a whole."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from airlake.llm.arrow import pieces
from airlake.llm.encoding import encoder

RULES = ("first", "last", "most")


def attribute(lengths: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section: ``lengths`` of all tokens in bytes, ``borders`` the sections' starts and the end.

    A token inside one section is that section's. One that crosses borders goes to the
    section of its ``first`` or ``last`` byte, or to the one that holds ``most`` of its
    bytes (the earliest of equals). Empty sections get none.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, ends - 1, "right") - 1
    if rule == "last":
        first = last
    elif rule == "most":
        for t in np.flatnonzero(first != last):
            inside = np.minimum(borders[first[t] + 1 : last[t] + 2], ends[t]) - np.maximum(borders[first[t] : last[t] + 1], starts[t])
            first[t] += int(np.argmax(inside))
    return np.bincount(first, minlength=len(borders) - 1)


def count_tokens(docs: DataFrame, tokenizer: str, fields: dict[str, Column] | None = None, rule: str = "first") -> DataFrame:
    """Tokens per field and section of every document, which is encoded once as a whole.

    A document is its ``fields`` in order (the text alone by default), each on a new line; a
    section is a line of a field with its line break. Returns ``doc_id``, ``field``, ``section``
    (from 0 in each field), ``n_bytes`` and ``n_tokens``; the counts of a document add up to
    those of its whole text. ``rule`` says whose a token is that crosses a border (see
    ``attribute``). A null field counts as empty and still is one section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    fields = fields or {"text": F.col("text")}
    names = list(fields)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer).lengths
        for batch in pieces(batches):
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for i, values in enumerate(zip(*(batch[f"f{k}"].to_pylist() for k in range(len(names))))):
                lines = [(v or "").split("\n") for v in values]
                texts = [line for field in lines for line in field]
                sizes = np.array([len(line.encode()) + 1 for line in texts])
                sizes[-1] -= 1  # no line break at the end
                found = attribute(tokens("\n".join(texts)), np.concatenate([[0], np.cumsum(sizes)]), rule)
                each = [len(field) for field in lines]
                new = [np.full(len(texts), i), np.repeat(np.arange(len(names)), each), np.concatenate([np.arange(n) for n in each]), sizes, found]
                for column, x in zip(columns, new):
                    column.append(x)
            doc, field, section, size, n = (np.concatenate(c) for c in columns)
            field_names = pa.array(names).take(pa.array(field))
            out = [batch["doc_id"].take(pa.array(doc)), field_names, pa.array(section, pa.int32()), pa.array(size, pa.int64()), pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "field", "section", "n_bytes", "n_tokens"])

    values = [c.cast("string").alias(f"f{i}") for i, c in enumerate(fields.values())]
    schema = "doc_id long, field string, section int, n_bytes long, n_tokens long"
    return docs.select(F.col("doc_id").cast("long"), *values).mapInArrow(count, schema)
