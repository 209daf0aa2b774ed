"""Language identification by a small bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import numpy.typing as npt
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from airlake.llm.arrow import pieces

Floats = npt.NDArray[np.float32]
Bytes = npt.NDArray[np.uint8]

UNKNOWN = "und"
# Bytes that the network reads at a stretch; a text is read in such windows from end to end.
WINDOW = 64
HIDDEN = 8
# Labelled documents per language, at most, that the network learns from, and characters of each.
PER_LANGUAGE, EXCERPT = 1000, 400
STEPS, BATCH = 240, 192
# Windows read side by side: large enough to spare calls, small enough for the cache.
_ABREAST = 4096


def _squash(x: Floats) -> Floats:
    """x / (1 + |x|): as S-shaped as tanh, and several times cheaper."""
    return x / (1 + np.abs(x))


@dataclass
class Direction:
    """One reading direction: gate inputs of each byte (update, reset, candidate) and of the state."""

    table: Floats  # (256, 3 * hidden)
    state: Floats  # (hidden, 3 * hidden)

    def read(self, x: Bytes, trace: list[tuple[Floats, ...]] | None = None) -> Floats:
        """States after each byte of the columns of ``x``; ``trace`` gets what the gradient needs."""
        size = self.state.shape[0]
        h = np.zeros((x.shape[1], size), np.float32)
        out = np.empty((*x.shape, size), np.float32)
        for t in range(len(x)):
            given, own = self.table[x[t]], h @ self.state
            gates = 0.5 + 0.5 * _squash(given[:, : 2 * size] + own[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = _squash(given[:, 2 * size :] + reset * own[:, 2 * size :])
            if trace is not None:
                trace.append((h, own, update, reset, new))
            h = new + update * (h - new)
            out[t] = h
        return out

    def states(self, x: Bytes) -> Floats:
        """What ``read`` gives, without a trace and with as few passes over memory as possible."""
        size, count = self.state.shape[0], x.shape[1]
        tables, weights = (np.stack(np.split(w, 3, axis=1)) for w in (self.table, self.state))
        given, own = np.empty((2, 3, count, size), np.float32)
        gates, new, reset = given[:2], given[2], given[1]
        out = np.zeros((len(x) + 1, count, size), np.float32)
        for t in range(len(x)):
            h = out[t]
            for table, place in zip(tables, given):
                np.take(table, x[t], axis=0, out=place, mode="clip")
            np.matmul(h, weights, out=own)
            gates += own[:2]
            np.abs(gates, out=own[:2])
            own[:2] += 1
            gates /= own[:2]
            gates += 1
            gates *= 0.5
            reset *= own[2]
            new += reset
            np.abs(new, out=reset)
            reset += 1
            new /= reset
            np.subtract(h, new, out=reset)
            reset *= given[0]
            np.add(new, reset, out=out[t + 1])
        return out[1:]

    def gradient(self, x: Bytes, trace: list[tuple[Floats, ...]], above: Floats) -> tuple[Floats, Floats]:
        """Backpropagation through time: gradients of ``table`` and ``state`` from those of the states."""
        size = self.state.shape[0]
        table, state = np.zeros_like(self.table), np.zeros_like(self.state)
        back = np.zeros_like(trace[0][0])
        given = np.empty((*x.shape, 3 * size), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, own, update, reset, new = trace[t]
            back = back + above[t]
            inner = back * (1 - update) * (1 - np.abs(new)) ** 2
            gates = np.concatenate([back * (h - new), inner * own[:, 2 * size :]], axis=1)
            level = np.concatenate([update, reset], axis=1) * 2 - 1
            gates = gates * 0.5 * (1 - np.abs(level)) ** 2
            given[t] = np.concatenate([gates, inner], axis=1)
            own_back = np.concatenate([gates, inner * reset], axis=1)
            state += h.T @ own_back
            back = back * update + own_back @ self.state.T
        flat, order = x.reshape(-1), np.argsort(x.reshape(-1), kind="stable")
        firsts = np.flatnonzero(np.diff(flat[order], prepend=-1))
        table[flat[order][firsts]] = np.add.reduceat(given.reshape(-1, 3 * size)[order], firsts)
        return table, state


@dataclass
class Network:
    """The trained network and the languages it tells apart."""

    languages: list[str]
    forward: Direction
    backward: Direction
    head: Floats  # (2 * hidden + 1, languages)

    def _scores(self, ahead: Floats, back: Floats) -> Floats:
        size = ahead.shape[-1]
        return ahead @ self.head[:size] + back[::-1] @ self.head[size : 2 * size] + self.head[-1]

    def label(self, x: Bytes) -> Floats:
        """Probability of each language at every position of the windows in ``x``'s columns."""
        size = self.forward.state.shape[0]
        ahead, back = (
            (head.T @ states.reshape(-1, size).T).reshape(-1, *x.shape)
            for head, states in (
                (self.head[:size], self.forward.states(x)),
                (self.head[size : 2 * size], self.backward.states(x[::-1])),
            )
        )
        scores = ahead + back[:, ::-1] + self.head[-1][:, None, None]
        scores = np.exp(scores - scores.max(axis=0))
        return scores / scores.sum(axis=0)

    def pool(self, texts: list[bytes]) -> tuple[Floats, Floats]:
        """Per text, the mean probabilities over all its bytes and the share of positions each language leads."""
        windows = np.array([-(-len(t) // WINDOW) for t in texts])
        data = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, windows)), np.uint8)
        data, owner = data.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), windows)
        sizes = np.full(len(owner), WINDOW)
        sizes[np.cumsum(windows)[windows > 0] - 1] = [(len(t) - 1) % WINDOW + 1 for t in texts if t]
        sums = np.zeros((2, len(self.languages), len(owner)))
        for at in range(0, len(data), _ABREAST):
            part = slice(at, at + _ABREAST)
            found = self.label(np.ascontiguousarray(data[part].T))
            real = np.arange(WINDOW)[:, None] < sizes[part]
            sums[0, :, part] = (found * real).sum(axis=1)
            sums[1, :, part] = ((found == found.max(axis=0)) & real).sum(axis=1)
        lengths = np.maximum([len(t) for t in texts], 1)
        totals = [[np.bincount(owner, row, len(texts)) / lengths for row in kind] for kind in sums]
        return np.array(totals[0]).T, np.array(totals[1]).T

def train(texts: list[str], labels: list[str], seed: int = 7) -> Network:
    """Fit the network on labelled texts: random windows, every position labelled as its text."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    data = [np.frombuffer(t.encode().ljust(WINDOW, b"\0"), np.uint8) for t in texts]
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(HIDDEN), shape).astype(np.float32)
    net = Network(
        languages,
        *(Direction(draw(256, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN)) for _ in range(2)),
        np.zeros((2 * HIDDEN + 1, len(languages)), np.float32),
    )
    weights = [net.forward.table, net.forward.state, net.backward.table, net.backward.state, net.head]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        rows = random.integers(0, len(data), BATCH)
        starts = [random.integers(0, len(data[i]) - WINDOW + 1) for i in rows]
        x = np.stack([data[i][s : s + WINDOW] for i, s in zip(rows, starts)], axis=1)
        traces: tuple[list, list] = ([], [])
        ahead, back = net.forward.read(x, traces[0]), net.backward.read(x[::-1], traces[1])
        error = net._scores(ahead, back)
        error = np.exp(error - error.max(axis=-1, keepdims=True))
        error /= error.sum(axis=-1, keepdims=True)
        error[:, np.arange(BATCH), target[rows]] -= 1
        error /= BATCH
        states = np.concatenate([ahead, back[::-1], np.ones((*x.shape, 1), np.float32)], axis=-1)
        below = error @ net.head.T
        gradients = [
            *net.forward.gradient(x, traces[0], below[..., :HIDDEN]),
            *net.backward.gradient(x[::-1], traces[1], below[::-1, :, HIDDEN : 2 * HIDDEN]),
            np.einsum("tbi,tbj->ij", states, error, optimize=True),
        ]
        for w, g, m, v in zip(weights, gradients, first, second):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def fit(labelled: DataFrame) -> Network | None:
    """Train on ``text`` and ``lang`` of up to ``PER_LANGUAGE`` random documents per language; none, no network."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    chosen = usable.sampleBy("lang", {k: min(1.0, PER_LANGUAGE / n) for k, n in counts.items()}, seed=7)
    # An excerpt from anywhere in the text keeps what reaches the driver small.
    place = 1 + F.floor(F.rand(7) * F.greatest(F.lit(1), F.length("text") - EXCERPT)).cast("int")
    rows = chosen.select("lang", F.substring(F.col("text"), place, F.lit(EXCERPT)).alias("text")).collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``agreement`` to every document.

    Every byte of the text is labelled; ``lang_pred`` has the highest mean probability, which is
    the ``score``, and ``agreement`` is the share of positions labelled the same. A text that is
    null or has no letter, or a missing network, gives ``und`` with score 0.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "agreement")]
    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double").add("agreement", "double")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            known = [i for i, t in enumerate(texts) if network and any(map(str.isalpha, t))]
            langs, scores, shares = [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
            if network and known:
                means, votes = network.pool([texts[i].encode() for i in known])
                for i, mean, vote in zip(known, means, votes):
                    k = int(mean.argmax())
                    langs[i], scores[i] = network.languages[k], min(1.0, float(mean[k]))
                    shares[i] = min(1.0, float(vote[k]))
            columns = [pa.array(langs), pa.array(scores, pa.float64()), pa.array(shares, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*names, "lang_pred", "score", "agreement"])

    return docs.select(*names).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by their id, that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
