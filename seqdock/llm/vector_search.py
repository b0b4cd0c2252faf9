"""Exact search for the vectors with the greatest inner products.

Every vector is keyed by its nearest pivot and its distance to it. Around each pivot the vectors lie in
rings; their counts and bounds are a small table of fixed size. By the triangle inequality, a query
whose distance to a pivot is D is at least |D - d| away from a vector at distance d, which limits their
inner product. Each query visits the ring with the highest limit first, and then, in descending order, the rings
whose limit reaches the worst of the results it has. Visits are compared in blocks of queries and
vectors, so that neither a popular ring nor a popular query meets a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seqdock.llm.batches import byte_lengths
from seqdock.session import shared_dir

NEIGHBOURS = 5
SCALE = 256  # components are multiplied by this and rounded down
LARGEST = 2**25  # of a scaled component; larger ones count as this
PIVOTS, RINGS = 64, 64  # of all vectors, and around each pivot
CELL_ROWS, QUERY_ROWS = 4096, 4096  # of vectors and queries that are compared at once
CHUNK = 256  # queries whose scores are held at once


def scaled(vectors: pa.Array, dims: int) -> np.ndarray:
    """The vectors as whole numbers, a row each. Shorter ones are filled up with zeros."""
    lengths = byte_lengths(vectors)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < lengths[:, None]] = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    return out


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(square, 0))


@dataclass(frozen=True)
class Rings:
    """The rings around all pivots, at most ``PIVOTS`` times ``RINGS``."""

    pivots: np.ndarray
    pivot: np.ndarray  # of each ring
    low: np.ndarray  # least distance to the pivot
    high: np.ndarray
    norm: np.ndarray  # greatest length of a vector
    first: np.ndarray  # number of its first cell
    cells: np.ndarray

    def limits(self, queries: np.ndarray) -> np.ndarray:
        """The greatest inner product that each query can have with a vector of each ring."""
        away = distances(queries, self.pivots)[:, self.pivot]
        gap = np.maximum(np.maximum(away - self.high, self.low - away), 0)
        reach = (queries**2).sum(axis=1)[:, None] + self.norm**2
        return (reach - gap**2) / 2 + 1e-6 * reach + 1


def _index(vectors: DataFrame) -> tuple[DataFrame, Rings, int]:
    """The stored vectors (``row``, ``id``, ``vector`` and their ``cell``), the rings and the dimensions."""
    shared_dir(vectors.sparkSession)
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vector").isNotNull() & fit & F.col("id").isNotNull())
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()
    pivots = scaled(sample.column("vector").combine_chunks(), dims)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = scaled(batch.column("vector"), dims)
            away = distances(own, pivots)
            nearest = away.argmin(axis=1)
            added = [pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(own)), nearest]), pa.array(np.sqrt((own**2).sum(axis=1)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "pivot", "away", "norm"])

    kind = vectors.schema["vector"].dataType.simpleString()
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), F.col("id").cast("long").alias("id"), "vector")
    keyed = numbered.mapInArrow(key, f"row long, id long, vector {kind}, pivot int, away double, norm double").checkpoint()
    widest = dict(keyed.groupBy("pivot").agg(F.max("away")).collect())  # a row per pivot
    widths = F.array(*(F.lit((widest.get(k) or 0.0) / RINGS + 1e-9) for k in range(max(1, len(pivots)))))
    ring = F.floor(F.col("away") / F.element_at(widths, F.col("pivot") + 1)).cast("int")
    found = keyed.groupBy("pivot", ring.alias("ring")).agg(
        F.count(F.lit(1)).alias("n"), F.min("away").alias("low"), F.max("away").alias("high"), F.max("norm").alias("norm")
    ).orderBy("pivot", "ring").toArrow()  # at most PIVOTS times RINGS rows
    rings, number = _merge(found, pivots)
    numbers = vectors.sparkSession.createDataFrame(number, "pivot int, ring int, first int, cells int")
    cell = F.col("first") + F.pmod(F.xxhash64("row"), F.col("cells")).cast("int")
    placed = keyed.withColumn("ring", ring).join(F.broadcast(numbers), ["pivot", "ring"])
    return placed.select("row", "id", "vector", cell.alias("cell")), rings, dims


def _merge(found: pa.Table, pivots: np.ndarray) -> tuple[Rings, list[tuple]]:
    """Join neighbouring rings with few vectors and cut those with many into cells of about ``CELL_ROWS``.
    Also gives the first cell and their number for each ring before."""
    merged: list[dict] = []
    for x in found.to_pylist():
        last = merged[-1] if merged else None
        if last and last["pivot"] == x["pivot"] and last["n"] + x["n"] <= CELL_ROWS:
            last |= {"n": last["n"] + x["n"], "high": x["high"], "norm": max(last["norm"], x["norm"]), "of": [*last["of"], x["ring"]]}
        else:
            merged.append(x | {"of": [x["ring"]]})
    cells = np.array([-(-x["n"] // CELL_ROWS) for x in merged], np.int64)
    first = np.cumsum(cells) - cells
    column = lambda name: np.array([x[name] for x in merged])
    rings = Rings(pivots, column("pivot").astype(int), column("low"), column("high"), column("norm"), first, cells)
    return rings, [(x["pivot"], ring, int(f), int(c)) for x, f, c in zip(merged, first, cells, strict=True) for ring in x["of"]]


def _visits(queries: DataFrame, rings: Rings, dims: int, later: bool) -> DataFrame:
    """A row per query and cell that it must visit: the cells of the ring with the highest limit, or, if
    ``later``, of all others whose limit reaches ``least``, the score that a result needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, CHUNK) for k in range(0, whole.num_rows, CHUNK)):
                limits = rings.limits(scaled(batch.column("vector"), dims))
                wanted = np.arange(limits.shape[1]) == limits.argmax(axis=1)[:, None]
                if later:
                    least = batch.column("least").fill_null(-(2**63)).to_numpy(zero_copy_only=False)
                    wanted = ~wanted & (limits >= least[:, None])
                query, ring = np.nonzero(wanted)
                cells = rings.cells[ring]
                within = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
                rows = batch.take(pa.array(np.repeat(query, cells))).select(["row", "id", "vector", "block"])
                cell = np.repeat(rings.first[ring], cells) + within
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cell.astype(np.int32))], names=["row", "id", "vector", "block", "cell"])

    kind = queries.schema["vector"].dataType.simpleString()
    return queries.mapInArrow(run, f"row long, id long, vector {kind}, block int, cell int")


def best_scores(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of each query: query, vector and score. Vectors are in the order
    that settles ties; ``own`` is the vector that is the query itself, or -1."""
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1]) < 2**53
    kind = np.float64 if exact else np.int64
    scores = (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
    taking = np.ones(scores.shape, bool)
    taking[np.flatnonzero(own >= 0), own[own >= 0]] = False
    scores[~taking] = -(2**63)
    if scores.shape[1] > k:
        taking &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    query, vector = np.nonzero(taking)
    score = scores[query, vector]
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    first = np.searchsorted(query, query)
    top = np.arange(len(query)) - first < k
    return query[top], vector[top], score[top]


def _compare(visits: DataFrame, index: DataFrame, dims: int, k: int) -> DataFrame:
    """The ``k`` best vectors of each cell for each query that visits it."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by([("id", "ascending"), ("row", "ascending")])
        row, theirs = (t.column("row").to_numpy() for t in (vectors, queries))
        points = scaled(vectors.column("vector").combine_chunks(), dims)
        sought = scaled(queries.column("vector").combine_chunks(), dims)
        by_row = np.argsort(row)
        at = by_row[np.minimum(np.searchsorted(row[by_row], theirs), len(row) - 1)]
        own = np.where(row[at] == theirs, at, -1)
        found = []
        for low in range(0, len(sought), CHUNK):
            query, vector, score = best_scores(sought[low : low + CHUNK], points, own[low : low + CHUNK], k)
            found.append((query + low, vector, score))
        query, vector, score = (np.concatenate(x) for x in zip(*found, strict=True))
        pick = lambda table, column, places: table.column(column).take(pa.array(places))
        return pa.table({
            "row": pick(queries, "row", query), "query_id": pick(queries, "id", query),
            "vec_id": pick(vectors, "id", vector), "vec_row": pick(vectors, "row", vector), "score": score,
        })

    wanted = visits.select("cell", "block").distinct()
    sent = index.join(wanted, "cell").select("row", "id", "vector", F.col("cell").alias("in_cell"), F.col("block").alias("for_block"))
    return visits.groupBy("cell", "block").cogroup(sent.groupBy("in_cell", "for_block")).applyInArrow(
        run, "row long, query_id long, vec_id long, vec_row long, score long"
    )


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, with their ``rank``."""
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id", "vec_row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the greatest inner products for every query: ``query_id``, ``rank``, ``vec_id``
    and ``score``.

    ``vectors`` has ``id`` and ``vector``; ``is_query`` chooses the queries among them by ``id``. Components are
    scaled by ``SCALE`` and rounded down first, so scores are exact whole numbers. Ties go to the
    smaller id. Rows without an id, null vectors, and vectors with a component that is null or not
    finite take no part. Rows that share an id are vectors of their own: each is a query, and only the
    very row of a query is left out of its results. A query has fewer results where there are fewer
    other vectors. A shorter vector counts as filled up with zeros. The pivots are up to ``PIVOTS`` of
    the vectors; they decide how much is compared, not what is found.
    """
    index, rings, dims = _index(vectors.select("id", "vector"))
    queries = index.where(is_query)
    blocks = F.lit(1 + queries.count() // QUERY_ROWS)
    queries = queries.drop("cell").withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), blocks).cast("int"))
    first = _best(_compare(_visits(queries, rings, dims, later=False).checkpoint(), index, dims, k), k).checkpoint()
    least = first.where(F.col("rank") == k).select("row", F.col("score").alias("least"))
    later = _visits(queries.join(least, "row", "left"), rings, dims, later=True).checkpoint()
    return _best(first.drop("rank").union(_compare(later, index, dims, k)), k).select("query_id", "rank", "vec_id", "score")
