"""Pack documents into training sequences of a fixed length with as little padding as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from airlake.llm.arrow import pieces
from airlake.llm.encoding import encoder, pack
from airlake.llm.storage import saved

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces packed together by one task; each such group leaves less than one sequence unfilled on average.
GROUP = 50_000


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut only where longer than ``size``.

    The first piece of a long document takes the remainder, the others are full.
    A null text counts as empty, so its only token is ``end_id``.
    """
    end = pack([end_id])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in pieces(batches):
            rows: list[tuple[int | None, int, int, int, int]] = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text or "") + end
                n = len(ids) // 4
                starts = [0, *range(n % size or size, n, size)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Sequences as lists of indexes into ``lengths``: longest first, each where it leaves least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[b].append(i)
        else:
            room, b = size, len(bins)
            bins.append([i])
        by_room[room - n].append(b)
        rooms |= 1 << (room - n)
    return bins


class _Offers:
    """What underfull sequences can give: single pieces and pairs of pieces, found by their length.

    A pair is offered by the lengths of its pieces; equal pieces count once, so a sequence of many short
    ones stays cheap to list.
    """

    def __init__(self, size: int) -> None:
        self.by_length: tuple[list[dict[int, tuple[int, ...]]], ...] = tuple([{} for _ in range(size + 1)] for _ in range(2))
        self.lengths = [0, 0]  # bit n is set if a single piece, or a pair, of length n is offered

    def change(self, b: int, members: list[int], lengths: list[int], add: bool) -> None:
        """List what sequence ``b`` offers, or take it off the list."""
        distinct = {lengths[i]: i for i in members}
        twice = {lengths[i]: (i, distinct[lengths[i]]) for i in members if distinct[lengths[i]] != i}
        own = list(distinct.items())
        pairs = [(m + n, (i, j)) for k, (m, i) in enumerate(own) for n, j in own[k + 1 :]]
        pairs += [(2 * n, pair) for n, pair in twice.items()]
        for kind, offers in enumerate(([(n, (i,)) for n, i in own], pairs)):
            table = self.by_length[kind]
            for n, pieces_given in offers:
                if n >= len(table):
                    continue
                if add:
                    table[n][b] = pieces_given
                    self.lengths[kind] |= 1 << n
                elif table[n].pop(b, None) and not table[n]:
                    self.lengths[kind] &= ~(1 << n)

    def longest(self, most: int, kind: int) -> int:
        """The greatest length up to ``most`` on offer by a single piece (kind 0) or a pair (1); -1 if none."""
        return (self.lengths[kind] & ((1 << (most + 1)) - 1)).bit_length() - 1


def fewer_bins(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Exchange pieces between sequences for as long as that empties some."""
    while len(better := exchange_pieces(bins, lengths, size)) < len(bins):
        bins = better
    return bins


def exchange_pieces(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Fill the fuller sequences from the emptier ones, until some of these are empty.

    The fullest sequence with room takes one or two pieces of another, and gives none, one or two for
    them, whatever fills it most. Its fill was the greater one and grows, so the sum of squared fills
    grows with each exchange. When nothing adds to it, the next fullest has its turn.
    """
    bins = [list(b) for b in bins]
    fill = [sum(lengths[i] for i in b) for b in bins]
    offers, by_fill = _Offers(size), [[] for _ in range(size)]
    for b, f in enumerate(fill):
        if f < size:
            offers.change(b, bins[b], lengths, add=True)
            by_fill[f].append(b)
    for level in range(size - 1, 0, -1):
        while by_fill[level]:
            a = by_fill[level].pop()
            if fill[a] != level:
                continue  # it gave pieces away since, and stands at a lower level too
            offers.change(a, bins[a], lengths, add=False)
            while fill[a] < size:
                step = _best_exchange(bins[a], lengths, size - fill[a], offers)
                if step is None:
                    break
                given, b, taken = step
                offers.change(b, bins[b], lengths, add=False)
                for source, target, moved in ((a, b, given), (b, a, taken)):
                    for i in moved:
                        bins[source].remove(i)
                        bins[target].append(i)
                gain = sum(lengths[i] for i in taken) - sum(lengths[i] for i in given)
                fill[a] += gain
                fill[b] -= gain
                offers.change(b, bins[b], lengths, add=True)
                by_fill[fill[b]].append(b)
    return [b for b in bins if b]


def _best_exchange(own: list[int], lengths: list[int], room: int, offers: _Offers) -> tuple[tuple[int, ...], int, tuple[int, ...]] | None:
    """The pieces to give, the sequence to deal with, and the pieces to take, so that most room is filled."""
    distinct = {lengths[i]: i for i in own}
    gives = [((), 0), *(((i,), n) for n, i in distinct.items())]
    singles = list(distinct.items())
    gives += [((i, j), m + n) for k, (m, i) in enumerate(singles) for n, j in singles[k + 1 :]]
    gain, length, kind, given = 0, 0, 0, ()
    for pieces_given, n in gives:
        for k in (0, 1) if len(pieces_given) < 2 else (0,):
            found = offers.longest(n + room, k)
            if found - n > gain:
                gain, length, kind, given = found - n, found, k, pieces_given
        if gain == room:
            break
    if not gain:
        return None
    b, taken = next(iter(offers.by_length[kind][length].items()))
    return given, b, taken


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = 1024) -> DataFrame:
    """Lay all documents out in sequences of at most ``size`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``piece``, ``start`` in the
    document's ids, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the
    sequence. Full pieces are sequences by themselves; the others are packed in
    groups of about fifty thousand, so tasks stay even however many there are.
    Repeated documents are packed as often as they occur; no documents, no rows.
    """
    cut = saved(cut_documents(docs, tokenizer, end_id, size))
    groups = max(1, round(cut.where(F.col("length") < size).count() / GROUP))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].tolist()
        sequence, offset = [0] * len(rows), [0] * len(rows)
        for b, members in enumerate(fewer_bins(best_fit(lengths, size), lengths, size)):
            at = 0
            for i in members:
                sequence[i], offset[i] = b * groups + int(rows["_group"].iat[0]), at
                at += lengths[i]
        return rows.drop(columns="_group").assign(sequence_id=sequence, offset=offset)

    schema = PIECES + ", sequence_id long, offset long"
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int")
    packed = cut.where(F.col("length") < size).withColumn("_group", part).groupBy("_group").applyInPandas(place, schema)
    # Sequences of one full piece are numbered below zero, apart from the packed ones.
    full = cut.where(F.col("length") == size)
    return packed.unionByName(
        full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    )
