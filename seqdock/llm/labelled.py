"""Bounded samples of labelled documents for fitting classifiers, and the fold rule.

A document is held out of all fitting when the CRC-32 of its id, as text, leaves the remainder
that its operator names. An id that is null is never fitted on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.llm.batches import add_columns
from seqdock.llm.statistics import FEATURES, measure


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold; false for a null id."""
    rest = F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
    return F.coalesce(rest == fold, F.lit(False))


def sample_rows(rows: DataFrame, bound: int, seed: int = 7) -> DataFrame:
    """All rows, or a random sample of about ``bound`` where there are more."""
    n = rows.count()
    return rows if n <= bound else rows.sample(bound / n, seed=seed)


def features_of(docs: DataFrame, target: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The feature matrix of a bounded set of documents, and the column ``target`` if named."""
    keep = [target] if target else []
    rows = add_columns(
        docs, "text", lambda texts: [list(measure(texts)[1])], "features array<double>", keep=keep
    ).toArrow()
    x = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return x, (rows.column(target).to_numpy() if target else np.zeros(0))
