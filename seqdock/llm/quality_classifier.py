"""Text quality by positive-unlabelled learning.

Only good documents are trusted: the classifier is fitted on documents labelled good and on
unlabelled ones, a mixture of good and bad. It minimises the non-negative unbiased risk

    prior * E_good[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_good[loss(-)])

with the logistic loss, where ``prior`` is the share of good documents among the unlabelled. The
prior is estimated from the same two samples, so labels of bad documents are never needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.llm.batches import add_columns, by_position
from seqdock.llm.labelled import features_of, held_out, sample_rows
from seqdock.llm.statistics import FEATURES, measure

SAMPLE_ROWS = 40_000  # good documents, and unlabelled ones, that a classifier is fitted on at most
THRESHOLD = 0.3  # score from which a document counts as good
FOLDS, HELD_OUT = 5, 0


@dataclass
class QualityModel:
    """A logistic model over standardised document statistics."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the constant
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that a document is good, 0 to 1."""
        return _sigmoid(self._inputs(features) @ self.weights)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.column_stack([x, np.ones(len(x))])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def fit(good: np.ndarray, unlabelled: np.ndarray, steps: int = 600) -> QualityModel:
    """Fit on two feature matrices. Without good or unlabelled rows every score is the prior."""
    if not len(good) or not len(unlabelled):
        prior = 1.0 if len(good) else 0.5
        n = len(FEATURES)
        constant = np.zeros(n + 1)
        constant[-1] = np.log(prior + 1e-3) - np.log(1 - prior + 1e-3)
        return QualityModel(np.zeros(n), np.ones(n), constant, prior)
    # Scaled by the good rows: what is rare among them lies far out.
    model = QualityModel(good.mean(0), good.std(0) + 1e-3, np.zeros(good.shape[1] + 1), 0.5)
    p, u = model._inputs(good), model._inputs(unlabelled)
    # Told apart from each other, the samples show the prior.
    model.weights = _descend(model.weights, lambda w: _apart(w, p, u), steps // 2)
    model.prior = estimate_prior(p @ model.weights, u @ model.weights)
    model.weights = _descend(model.weights, lambda w: _risk_gradient(w, p, u, model.prior), steps)
    return model


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good rows among the unlabelled, from scores that tell the samples apart.

    Above a threshold that bad rows don't reach, the unlabelled sample holds the prior's share of
    what the good sample holds. The threshold is where the ratio of the two tails, with a
    margin for the sampling error of short tails, is smallest.
    """
    at = np.quantile(good, np.linspace(0, 0.95, 96))
    tail = lambda z: 1 - np.searchsorted(np.sort(z), at, side="left") / len(z)
    margin = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(unlabelled))
    best = int(np.argmin((tail(unlabelled) + margin) / tail(good)))
    return float(np.clip(tail(unlabelled)[best] / tail(good)[best], 0.01, 0.99))


def _apart(w: np.ndarray, p: np.ndarray, u: np.ndarray) -> np.ndarray:
    return (_sigmoid(p @ w) - 1) @ p / len(p) + _sigmoid(u @ w) @ u / len(u)


def _risk_gradient(w: np.ndarray, p: np.ndarray, u: np.ndarray, prior: float) -> np.ndarray:
    zp, zu = p @ w, u @ w
    as_good = prior * ((_sigmoid(zp) - 1) @ p) / len(p)
    bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
    as_bad = _sigmoid(zu) @ u / len(u) - prior * (_sigmoid(zp) @ p) / len(p)
    # A negative risk is overfitting: step back from it instead of on.
    return as_good + as_bad if bad_risk >= 0 else -as_bad


def _descend(w: np.ndarray, gradient, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam with a little weight decay and a falling rate."""
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        g = gradient(w) + 1e-4 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w - rate * (1 - t / (steps + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on documents outside the held-out fold: those with ``quality`` 1 in ``labels``, and a
    sample of all, each at most about ``SAMPLE_ROWS``."""
    usable = F.col("doc_id").isNotNull() & ~held_out("doc_id", FOLDS, HELD_OUT)
    ids = sample_rows(labels.where((F.col("quality") == 1) & usable).select("doc_id"), SAMPLE_ROWS)
    texts = docs.where(usable).select("doc_id", "text")
    good, _ = features_of(texts.join(F.broadcast(ids), "doc_id"))
    unlabelled, _ = features_of(sample_rows(texts, SAMPLE_ROWS, seed=8))
    return fit(good, unlabelled)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``: the probability that the whole text is good. A null text scores
    as an empty one; a column named ``score`` is replaced."""
    return add_columns(
        docs, "text", lambda texts: [model.score(measure(texts)[1])], "score double", keep=keep
    )


def is_good() -> Column:
    return F.col("score") >= THRESHOLD


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its fold, its score and the verdict at ``THRESHOLD``."""
    return score_quality(docs, train(docs, labels), keep=["doc_id"]).select(
        "doc_id", held_out("doc_id", FOLDS, HELD_OUT).alias("held_out"), "score",
        is_good().cast("int").alias("predicted"),
    )


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text is good, with their own columns."""
    own = by_position(docs)
    scored = score_quality(own, train(docs, labels))
    return scored.where(is_good()).select(*own.columns).toDF(*docs.columns)
