"""Conversations as one token stream in which shared beginnings occur once.

Conversations that start with the same turns form a tree of turns. The stream holds the tree
depth first: the first conversation whole, then of each other one only the turns that no
earlier one has. Position ids count along a conversation's own path, and attention spans name
the stretches of the stream that hold the turns before, so training sees each token in the
same context as if every conversation stood alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from airlake.llm.arrow import pieces
from airlake.llm.encoding import encoder
from airlake.llm.storage import saved, with_offsets

TURN, END = "<|turn|>", "<|end|>\n"
TRAINED_ROLE = "assistant"
# Control strings of this and other common templates; a backslash after the first letter defuses them.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_DEFUSED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
_PARTS = re.compile(re.escape(TURN) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """Defuse control strings; ``unescape`` gives back the text exactly."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _DEFUSED.sub(r"\1\2", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def encode_turns(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth``, ``node`` (hash of all turns so far), ``ids`` and ``loss``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(tokenizer).encode
        now, depth, path = None, 0, b""
        for batch in pieces(batches):
            nodes, depths, ids, loss = [], [], [], []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != now:
                    now, depth, path = conv, 0, b""
                head, body = f"{TURN}{_role_line(role)}\n", escape(text)
                path = hashlib.sha256(path + f"{head}{body}".encode()).digest()
                parts = [memoryview(to_ids(x)).cast("I").tolist() for x in (head, body, END)]
                nodes.append(path)
                depths.append(depth)
                ids.append([i for part in parts for i in part])
                trained = [False, role == TRAINED_ROLE, False]
                loss.append([t for part, t in zip(parts, trained) for _ in part])
                depth += 1
            columns = [batch["conv_id"], pa.array(depths, pa.int32()), pa.array(nodes, pa.binary())]
            columns += [pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "depth", "node", "ids", "loss"])

    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(encode, "conv_id long, depth int, node binary, ids array<int>, loss array<boolean>")


def format_conversations(conversations: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """The stream and where each conversation lies in it.

    ``conversations`` has one row per turn: ``conv_id``, ``turn`` (the order; equal ones go by role
    and text), ``role`` and ``text``; null roles and texts count as empty, and rows without
    ``conv_id`` are left out. The tokenizer must be byte-level, so that texts can be read back.

    Stream: a row per conversation that adds turns, with ``conv_id``, ``start`` (place of its first
    token), ``position`` (position id of that token), ``ids``, ``loss`` (tokens to train on) and
    ``attends`` (earlier stretches it sees). Paths: per ``conv_id`` its ``runs``, the beginnings of
    the rows of ``owner`` conversations that make it up.
    """
    turns = saved(encode_turns(conversations, tokenizer))
    owners = turns.groupBy("node").agg(F.min("conv_id").alias("owner"))
    owned = turns.withColumn("length", F.size("ids").cast("long")).join(owners, "node")
    runs = owned.groupBy("conv_id", "owner").agg(F.min("depth").alias("depth"), F.sum("length").alias("length"))
    runs = runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "owner", "length"))).alias("runs"))
    # Depth first: what branches off late comes before what branches off early.
    last = F.element_at("runs", -1)
    order = F.transform("runs", lambda r: F.struct((-r["depth"]).alias("up"), r["owner"].alias("owner")))
    adds = last["owner"] == F.col("conv_id")
    placed = runs.select(
        "conv_id",
        "runs",
        order.alias("order"),
        F.when(adds, last["length"]).otherwise(0).alias("own"),
        F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["length"]).alias("total"),
    )
    placed = saved(with_offsets(placed, ["order", "conv_id"], "own", "start"))

    starts = placed.where("own > 0").select(F.col("conv_id").alias("owner"), F.col("start").alias("at"))
    before = placed.where("own > 0").select("conv_id", F.explode("runs").alias("run")).where("run.owner <> conv_id")
    before = before.select("conv_id", "run.*").join(starts, "owner")
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("length")).alias("end"))
    attends = before.groupBy("conv_id").agg(F.array_sort(F.collect_list(span)).alias("attends"))
    parts = owned.where("owner = conv_id").groupBy("conv_id")
    parts = parts.agg(F.array_sort(F.collect_list(F.struct("depth", "ids", "loss"))).alias("parts"))
    stream = parts.join(placed, "conv_id").join(attends, "conv_id", "left").select(
        "conv_id",
        "start",
        (F.col("total") - F.col("own")).alias("position"),
        F.flatten("parts.ids").alias("ids"),
        F.flatten("parts.loss").alias("loss"),
        F.coalesce("attends", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("attends"),
    )
    return saved(stream), placed.select("conv_id", "runs")


def read_conversations(stream: DataFrame, paths: DataFrame, tokenizer: str) -> DataFrame:
    """Conversations as the stream holds them: ``conv_id``, ``turns``, ``loss_text`` and ``formatted``."""
    runs = paths.select("conv_id", F.explode("runs").alias("run")).select("conv_id", "run.*")
    found = runs.join(stream.select(F.col("conv_id").alias("owner"), "ids", "loss"), "owner")
    part = F.struct("depth", *(F.slice(c, F.lit(1), F.col("length").cast("int")).alias(c) for c in ("ids", "loss")))
    whole = found.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    whole = whole.select("conv_id", F.flatten("parts.ids").alias("ids"), F.flatten("parts.loss").alias("loss"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = encoder(tokenizer).tokenizer.decode
        for batch in pieces(batches):
            turns, trained, formatted = [], [], []
            for ids, loss in zip(batch["ids"].to_pylist(), batch["loss"].to_pylist()):
                text = text_of(ids, skip_special_tokens=False)
                formatted.append(text)
                turns.append([{"role": _role(r), "text": unescape(t)} for r, t in _PARTS.findall(text)])
                edges = [i for i in range(len(loss) + 1) if (i > 0 and loss[i - 1]) != (i < len(loss) and loss[i])]
                spans = zip(edges[::2], edges[1::2])
                trained.append("".join(unescape(text_of(ids[a:b], skip_special_tokens=False)) for a, b in spans))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            columns = [batch["conv_id"], pa.array(turns, kind), pa.array(trained), pa.array(formatted)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "loss_text", "formatted"])

    schema = "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted string"
    return whole.mapInArrow(decode, schema)
