"""Toxicity of documents by a bidirectional gated recurrent network with attention pooling.

The network reads windows of words.  A word's inputs say how much more often
the word itself, and the words that begin with the same characters, occur in
toxic documents than in others.  Windows overlap by half, so every passage lies well inside one of
them.  A document is judged by its worst windows, all windows being scored.
Training and scoring use numpy alone.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnest.llm.labelled import labelled_documents
from regnest.llm.rows import add_columns
from regnest.llm.words import BASE, PLAIN, mixed, row_bounds, text_bytes, words

#: Labelled documents that a model learns from at most.
TRAINING_DOCUMENTS = 6_000
#: Documents, and characters of them, that training reads at once (but one document at least).
PART, PART_CHARACTERS = 200, 1_000_000
WINDOW, STRIDE = 32, 16
#: Which of a document's windows, from the worst on, its score looks at besides their mean.
WORST = (0, 2, 4)
TABLE_BITS = 18
#: Lengths in bytes of the word beginnings that are looked up.
BEGINNINGS = range(3, 10)
HIDDEN = 6
#: The least value of a window, and that of windows which a short text lacks.
LOWEST = -12.0


class Words(NamedTuple):
    """The words of several texts as numbers, with the numbers of each word's beginnings."""

    word: np.ndarray
    beginnings: np.ndarray
    bounds: np.ndarray


def read_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    starts, ends, hashes = words(data, PLAIN)
    size = ends - starts
    beginnings = np.empty((len(starts), len(BEGINNINGS)), dtype=np.int32)
    so_far = np.zeros(len(starts), dtype=np.uint64)
    for i in range(BEGINNINGS[-1]):
        character = PLAIN[data[np.minimum(starts + i, len(data) - 1)]] if len(starts) else so_far
        so_far = np.where(i < size, so_far * np.uint64(BASE) + character, so_far)
        if i + 1 in BEGINNINGS:
            beginnings[:, i + 1 - BEGINNINGS[0]] = mixed(so_far) >> np.uint64(64 - TABLE_BITS)
    return Words((hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64), beginnings, row_bounds(starts, offsets))


class Evidence(NamedTuple):
    """In how many toxic and in how many other documents each value occurs."""

    toxic: np.ndarray
    other: np.ndarray
    documents: tuple[int, int]
    #: What ``of`` gives for every value.
    logs: np.ndarray

    @staticmethod
    def counted(parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Evidence:
        """From parts of the documents: whether each is toxic, and values with the number of their document."""
        size = 1 << TABLE_BITS
        counts, documents = np.zeros((2, size), dtype=np.int32), [0, 0]
        for toxic, owners, values in parts:
            document, value = np.divmod(np.unique(owners * size + values), size)
            for side in (0, 1):
                counts[side] += np.bincount(value[toxic[document] != side], minlength=size).astype(np.int32)
                documents[side] += int((toxic != side).sum())
        found = Evidence(*counts, tuple(documents), np.zeros(0, np.float32))
        return found._replace(logs=found.of(np.arange(size), np.zeros(size)).astype(np.float32))

    def of(self, values: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """How much likelier each value is in a toxic document, as a logarithm drawn to zero if rare.

        ``own`` says of values from training documents whether theirs is toxic; that document then doesn't count.
        """
        if own is None:
            return self.logs[values]
        toxic, other = self.toxic[values].astype(np.float32), self.other[values].astype(np.float32)
        if own.dtype == bool:
            toxic, other = toxic - own, other - ~own
        share = self.documents[0] / sum(self.documents)
        return np.log((toxic + 4 * share) / share) - np.log((other + 4 * (1 - share)) / (1 - share))


class Network(NamedTuple):
    """The tables of inputs, the weights, and how a document's worst windows add up to its value."""

    word_table: Evidence
    beginning_table: Evidence
    weights: dict[str, np.ndarray]
    judge: np.ndarray

    def inputs(self, read: Words, own: np.ndarray | None = None) -> np.ndarray:
        """Three inputs for every word; ``own`` says of training words whether their document is toxic."""
        beginnings = self.beginning_table.of(read.beginnings, None if own is None else own[:, None])
        return np.column_stack([self.word_table.of(read.word, own), beginnings.max(axis=1), beginnings.mean(axis=1)])

    def worst_windows(self, texts: pa.Array, toxic: np.ndarray | None = None) -> np.ndarray:
        """One row for each text: the values of its worst windows, their mean, and a one."""
        read = read_words(texts)
        own = None if toxic is None else np.repeat(toxic, np.diff(read.bounds))
        padded = np.concatenate([self.inputs(read, own), np.zeros((1, 3), np.float32)])
        windows, owners = all_windows(read.bounds)
        value = np.concatenate([forward(self.weights, padded[windows[i:i + 4096]].transpose(1, 0, 2))[0]
                                for i in range(0, max(1, len(windows)), 4096)])
        order = np.lexsort((-value, owners))
        count = np.bincount(owners, minlength=len(texts))
        first = np.cumsum(count) - count
        rows = np.full((len(texts), len(WORST) + 2), LOWEST)
        for k, place in enumerate(WORST):
            there = np.flatnonzero(count > place)
            rows[there, k] = value[order[first[there] + place]]
        rows[:, -2] = np.bincount(owners, value, minlength=len(texts)) / np.maximum(count, 1) + LOWEST * (count == 0)
        rows[:, -1] = 1
        return np.maximum(rows, LOWEST)

    def values(self, texts: pa.Array) -> np.ndarray:
        """The value of each text: positive if it is rather toxic."""
        return self.worst_windows(texts) @ self.judge if len(texts) else np.zeros(0)


def all_windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of every window, with -1 beyond a text's end, and the text of each window."""
    n = np.diff(bounds)
    count = np.where(n > 0, np.maximum(0, -(-(n - WINDOW) // STRIDE)) + 1, 0)
    owners = np.repeat(np.arange(len(n)), count)
    order = np.arange(len(owners)) - np.repeat(np.cumsum(count) - count, count)
    places = (bounds[owners] + order * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(places < bounds[owners + 1][:, None], places, -1), owners


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(w: dict[str, np.ndarray], x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """The value of each window; ``x`` has steps, windows and inputs.  ``keep`` also returns what training needs."""
    steps, n, _ = x.shape
    states = np.empty((steps, n, 2 * HIDDEN), dtype=x.dtype)
    trace: list[list[tuple]] = [[], []]
    for side in (0, 1):
        fixed = x @ w[f"in{side}"] + w[f"bias{side}"]
        h = np.zeros((n, HIDDEN), dtype=x.dtype)
        for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
            gates = _sigmoid(fixed[t, :, : 2 * HIDDEN] + h @ w[f"gate{side}"])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(fixed[t, :, 2 * HIDDEN:] + (reset * h) @ w[f"new{side}"])
            if keep:
                trace[side].append((t, h, update, reset, new))
            h = h + update * (new - h)
            states[t, :, side * HIDDEN:(side + 1) * HIDDEN] = h
    weight = np.exp(np.clip(states @ w["attend"], -20, 20))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return pooled @ w["out"] + w["out_bias"][0], (states, trace, weight, pooled)


def gradients(w: dict[str, np.ndarray], x: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """The slope of the mean logistic loss in every weight."""
    value, (states, trace, weight, pooled) = forward(w, x, keep=True)
    error = (_sigmoid(value) - toxic) / len(toxic)
    g = {"out": pooled.T @ error, "out_bias": np.array([error.sum()])}
    d_pooled = error[:, None] * w["out"]
    towards = np.einsum("tnh,nh->tn", states, d_pooled)
    d_attend = weight * (towards - (weight * towards).sum(axis=0))
    g["attend"] = np.einsum("tn,tnh->h", d_attend, states)
    d_states = weight[:, :, None] * d_pooled + d_attend[:, :, None] * w["attend"]
    for side in (0, 1):
        gate, new_weights = w[f"gate{side}"], w[f"new{side}"]
        g |= {f"{k}{side}": np.zeros_like(w[f"{k}{side}"]) for k in ("in", "bias", "gate", "new")}
        d_h = np.zeros((x.shape[1], HIDDEN))
        for t, h, update, reset, new in reversed(trace[side]):
            d_h = d_h + d_states[t, :, side * HIDDEN:(side + 1) * HIDDEN]
            d_new = d_h * update * (1 - new**2)
            d_reset_h = d_new @ new_weights.T
            d_gates = np.column_stack([d_h * (new - h) * update * (1 - update), d_reset_h * h * reset * (1 - reset)])
            d_fixed = np.column_stack([d_gates, d_new])
            g[f"in{side}"] += x[t].T @ d_fixed
            g[f"bias{side}"] += d_fixed.sum(axis=0)
            g[f"gate{side}"] += h.T @ d_gates
            g[f"new{side}"] += (reset * h).T @ d_new
            d_h = d_h * (1 - update) + d_reset_h * reset + d_gates @ gate.T
    return g


def first_weights(seed: int = 3) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return random.normal(0, 0.4, shape)

    w = {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "out_bias": np.zeros(1)}
    for side in (0, 1):
        w |= {f"in{side}": draw(3, 3 * HIDDEN), f"bias{side}": np.zeros(3 * HIDDEN),
              f"gate{side}": draw(HIDDEN, 2 * HIDDEN), f"new{side}": draw(HIDDEN, HIDDEN)}
    return w


def learn_network(texts: list[str], toxic: list[int], steps: int = 400) -> Network:
    """Learn from texts labelled 1 (toxic) or 0.  With one label only, every text gets that label."""
    toxic = np.array(toxic, dtype=bool)
    if toxic.all() or not toxic.any():
        flat = {k: np.zeros_like(v) for k, v in first_weights().items()}
        nothing = Evidence(*np.zeros((2, 1 << TABLE_BITS), np.int32), (1, 1), np.zeros(1 << TABLE_BITS, np.float32))
        return Network(nothing, nothing, flat,
                       np.eye(len(WORST) + 2)[-1] * (9.0 if len(toxic) and toxic.all() else -9.0))
    # In parts, because the inputs of all words take many times the room of their texts.
    sizes = np.cumsum([len(text or "") for text in texts]) // PART_CHARACTERS
    cuts = np.flatnonzero((np.diff(sizes) > 0) | (np.arange(1, len(texts)) % PART == 0)) + 1
    parts = [(pa.array(texts[a:b], pa.string()), toxic[a:b])
             for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True)]

    def values(beginnings: bool):
        for column, labels in parts:
            read = read_words(column)
            owners = np.repeat(np.arange(len(column)), np.diff(read.bounds))
            if beginnings:
                yield labels, np.repeat(owners, len(BEGINNINGS)), read.beginnings.ravel().astype(np.int64)
            else:
                yield labels, owners, read.word

    network = Network(Evidence.counted(values(False)), Evidence.counted(values(True)), first_weights(),
                      np.zeros(len(WORST) + 2))
    inputs, suspects = [], []
    for column, labels in parts:
        read = read_words(column)
        own = np.repeat(labels, np.diff(read.bounds))
        x = np.concatenate([network.inputs(read, own), np.zeros((1, 3), np.float32)])
        windows, owner = all_windows(read.bounds)
        if not len(windows):
            continue
        # A toxic document has harmless windows too, so each document is taught by the two that look worst.
        worst = np.lexsort((-np.sort(x[windows, :2].sum(axis=2), axis=1)[:, -3:].sum(axis=1), owner))
        first = np.concatenate([[True], owner[worst][1:] != owner[worst][:-1]])
        taught = worst[first | np.concatenate([[False], first[:-1]])]
        inputs.append(x[windows[taught]])
        suspects.append(labels[owner[taught]])
    taught, marked = np.concatenate(inputs), np.concatenate(suspects)
    sides = [np.flatnonzero(marked), np.flatnonzero(~marked)]
    random = np.random.default_rng(11)
    w, mean, square = network.weights, {}, {}
    for step in range(1, steps + 1 if all(map(len, sides)) else 1):
        batch = np.concatenate([random.choice(side, 128) for side in sides])
        for k, slope in gradients(w, taught[batch].transpose(1, 0, 2).astype(float), marked[batch]).items():
            mean[k] = 0.9 * mean.get(k, 0) + 0.1 * slope
            square[k] = 0.99 * square.get(k, 0) + 0.01 * slope**2
            w[k] = w[k] - 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    network = network._replace(weights={k: v.astype(np.float32) for k, v in w.items()})
    rows = np.concatenate([network.worst_windows(column, labels) for column, labels in parts])
    judge, ridge = np.zeros(rows.shape[1]), np.diag([1e-3] * (rows.shape[1] - 1) + [1e-6])
    for _ in range(25):  # Newton steps of a logistic regression
        chance = _sigmoid(np.clip(rows @ judge, -30, 30))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows / len(rows) + ridge
        judge += np.linalg.solve(curve, rows.T @ (toxic - chance) / len(rows) - ridge @ judge)
    return network._replace(judge=judge)


def toxicity_network(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Network:
    """The network learned from at most ``most`` documents that ``labels`` marks in its column ``toxic``.

    Whole texts are read.  Repeated rows count as often.  Without any labels no document is toxic.
    """
    sample = sorted(tuple(r) for r in labelled_documents(documents, labels, "toxic", most).toLocalIterator())
    return learn_network([text for _, text, _ in sample], [label for *_, label in sample])


def toxicity_scores(documents: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5 on and else 0.

    A text without words, or null, scores near 0.  Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)  # a few megabytes, whatever the input

    def make():
        own = shared.value
        return lambda texts: [pa.array(_sigmoid(own.values(texts)), pa.float64())]

    scored = add_columns(documents, text, "score double", make)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
