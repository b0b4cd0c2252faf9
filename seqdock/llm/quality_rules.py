"""Quality rules: fixed limits first, then boosted trees over document statistics.

The trees are fitted on labelled documents. On the statistics that only ever speak against a text
(symbols, capitals, repetition and the like) the score may only fall, so a text can't gain by
getting worse.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.llm.batches import add_columns
from seqdock.llm.boosted_trees import Forest, fit_forest
from seqdock.llm.labelled import features_of, held_out, sample_rows
from seqdock.llm.statistics import COUNTS, FEATURES, measure

SAMPLE_ROWS = 40_000  # labelled documents that the trees are fitted on at most
FOLDS, HELD_OUT = 5, 0  # this fold stays out of the fit, to measure accuracy on
THRESHOLD = 0.3  # score from which a document is kept
#: Statistics on which the score may only fall.
AGAINST = ("symbols_per_char", "capitals_per_char", "shouts_per_word", "bars_per_word", "stutters")


def train(docs: DataFrame, labels: DataFrame) -> Forest:
    """Fit the trees on the documents with a ``quality`` of 0 or 1 in ``labels``."""
    usable = F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id", FOLDS, HELD_OUT)
    ids = sample_rows(labels.where(usable).select("doc_id", F.col("quality").cast("double")), SAMPLE_ROWS)
    x, y = features_of(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id"), "quality")
    return fit_forest(x, y, np.array([-(name in AGAINST) for name in FEATURES]))


def apply_rules(docs: DataFrame, forest: Forest, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the counts of ``statistics.COUNTS`` and ``score``, the trees' probability
    that the text is good. Columns of these names are replaced; a null text has no words."""

    def compute(texts: pa.Array) -> list:
        counts, features = measure(texts)
        return [*(counts[c] for c in COUNTS), 1 / (1 + np.exp(-forest.margin(features)))]

    schema = ", ".join(f"{c} long" for c in COUNTS) + ", score double"
    return add_columns(docs, "text", compute, schema, keep=keep)


def fails_limits() -> Column:
    """Fewer than 50 words, or over half of the words inside repeated runs of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it fails the fixed limits, and whether it is
    kept by both the limits and the trees."""
    return apply_rules(docs, train(docs, labels), keep=["doc_id"]).select(
        "doc_id", *COUNTS, fails_limits().alias("base_failed"),
        (~fails_limits() & (F.col("score") >= THRESHOLD)).alias("kept"), "score",
    )
