"""Document quality learned from preferences: a good document should score above a poor one.

A score is a weighted sum of measures of the whole text.  The weights are those
under which good documents win most of their comparisons with poor ones
(Bradley-Terry: the logistic loss of the difference of their measures).  The
limit between good and poor is the quantile of the scores that matches the
share of poor documents among the labelled ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnest.llm.labelled import labelled_documents
from regnest.llm.rows import add_columns, unused_name
from regnest.llm.words import SPACED, row_bounds, text_bytes, words

#: Labelled documents that a model learns from at most, and the pairs of them that are compared.
TRAINING_DOCUMENTS = 6_000
COMPARISONS = 40_000

KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|<>{}[]\\/=_~^`", b"#$%&*@+", b".,;:'\"()-", b" \t\r\v\f", b"\n",
]


def measures(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text: what its characters are, how long its words, and how much repeats."""
    data, offsets = text_bytes(texts)
    starts, ends, hashes = words(data, SPACED)
    bounds = row_bounds(starts, offsets)
    size, n = np.diff(offsets) - 1, np.diff(bounds)
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(n, 1)

    def within(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])

    kinds = np.zeros(256, dtype=np.uint8)
    for number, characters in enumerate(KINDS, 1):
        kinds[list(characters)] = number
    kind = kinds[data]
    shares = [within(kind == number, offsets) * per_byte for number in range(1, len(KINDS) + 1)]
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], dtype=float)
    length = within(ends - starts, bounds) * per_word
    # Longer texts repeat more words, so distinct words are set against the length by logarithms.
    columns = [*shares, *(np.sqrt(s) for s in shares), within(same, bounds) * per_word, distinct * per_word,
               np.log1p(distinct) / np.log1p(np.maximum(n, 1)), np.log1p(n), length, np.minimum(n, 5)]
    return np.column_stack(columns) if len(texts) else np.zeros((0, 2 * len(KINDS) + 6))


class Ranking(NamedTuple):
    """Weights of the standardised measures, and the score that separates good from poor documents."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    limit: float

    def strengths(self, values: np.ndarray) -> np.ndarray:
        return np.clip((values - self.centre) / self.scale, -8, 8) @ self.weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; 0.5 is the limit."""
        return 1 / (1 + np.exp(np.clip(self.limit - self.strengths(measures(texts)), -500, 500)))


def learn_ranking(values: np.ndarray, good: list[int], comparisons: int = COMPARISONS) -> Ranking:
    """Learn from the ``measures`` of texts labelled 1 (good) or 0 (poor).

    With one label only, every text gets that label; without any, every text counts as good.
    """
    good = np.array(good, dtype=bool)
    if good.all() or not good.any():
        width = values.shape[1]
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), -1.0 if good.all() else 1.0)
    centre, scale = values.mean(axis=0), values.std(axis=0) + 1e-6
    scaled = np.clip((values - centre) / scale, -8, 8)
    random = np.random.default_rng(7)
    better, worse = (random.choice(np.flatnonzero(x), comparisons) for x in (good, ~good))
    difference = scaled[better] - scaled[worse]
    weights, ridge = np.zeros(values.shape[1]), 1e-3 * np.eye(values.shape[1])
    for _ in range(25):  # Newton steps on a convex loss
        won = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - won) / comparisons - ridge @ weights
        curve = (difference * (won * (1 - won))[:, None]).T @ difference / comparisons + ridge
        weights += np.linalg.solve(curve, slope)
    strengths = np.sort(scaled @ weights)
    poor = int((~good).sum())
    return Ranking(centre, scale, weights, float(strengths[poor - 1:poor + 1].mean()))


def quality_ranking(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Ranking:
    """The ranking learned from at most ``most`` documents that ``labels`` marks in its column ``quality``.

    The executors measure the whole texts; only the measures reach the driver.  Repeated rows count as often.
    """
    chosen = labelled_documents(documents, labels, "quality", most)
    measured = add_columns(chosen, "text", "measures array<double>",
                           lambda: lambda texts: [pa.array(list(measures(texts)), pa.list_(pa.float64()))])
    rows = sorted((r.doc_id, r.label, r.measures) for r in measured.select("doc_id", "label", "measures").toLocalIterator())
    width = measures(pa.array([""])).shape[1]
    return learn_ranking(np.array([r[2] for r in rows]).reshape(-1, width), [r[1] for r in rows])


def quality_scores(documents: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5 on and else 0.

    A null text counts as empty.  Columns of these names are replaced.
    """
    scored = add_columns(documents, text, "score double", lambda: lambda texts: [pa.array(ranking.scores(texts))])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(documents: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """Those of ``documents`` that score 0.5 or more; columns stay as they are."""
    score = unused_name(documents, "quality_score")
    whole = documents.withColumn(read := unused_name(documents, "scored_text"), F.col(text))
    scored = add_columns(whole, read, f"`{score}` double", lambda: lambda texts: [pa.array(ranking.scores(texts))])
    return scored.filter(F.col(score) >= 0.5).select(*documents.columns)
