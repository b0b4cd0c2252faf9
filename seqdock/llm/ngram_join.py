"""Join documents whose sets of five-word n-grams have a Jaccard similarity of 0.8 or more.

MinHash bands propose pairs; full n-gram sets decide. Two texts that agree in any band share a
bucket, and buckets that share texts grow into candidate groups, nearly all of them tiny. Each
text is sent to its group once, where all pairs are compared exactly; a large group is cut into
blocks, and every pair of blocks is a piece of work of its own. Equal texts take part as one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.llm.batches import add_columns, by_position
from seqdock.llm.words import mix, split_words, weights, windows
from seqdock.operators.components import connected_components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999  # share of pairs at exactly SIMILARITY that some band must catch
HASHES = 220  # MinHash values per text, at most
BLOCK_BYTES, BLOCK_TEXTS = 4_000_000, 1_000  # of a block of texts compared in one piece of work


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows per band: the longest, so most selective, bands that catch a pair of this
    similarity with this probability, within the number of hashes."""
    best = (1, 1)
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def band_hashes(hashes: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A row of band hashes per text from its n-grams; all texts must have some."""
    starts = np.cumsum(counts) - counts
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    scale = (weights(bands * rows, seed=3) >> np.uint64(16)).astype(np.uint32) | np.uint32(1)
    shift = (weights(bands * rows, seed=4) >> np.uint64(16)).astype(np.uint32)
    out, own = np.zeros((len(counts), bands), np.uint64), weights(rows, seed=5)
    for band in range(bands):
        for row in range(rows):
            k = band * rows + row
            least = np.minimum.reduceat(low * scale[k] + shift[k], starts)
            out[:, band] += mix(least.astype(np.uint64) + np.uint64(1)) * own[row]
        out[:, band] = mix(out[:, band] + np.uint64(band))
    return out


def text_key() -> Column:
    """Equal texts share a key; texts without a word have none."""
    return F.when(F.col("text").rlike(r"[^\x09-\x0D\x20]"), F.unhex(F.md5(F.col("text").cast("binary"))))


def _sketch(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``key``, ``size`` of the text in bytes and its ``bands``."""
    bands, rows = choose_bands()

    def compute(texts: pa.Array) -> list:
        hashes, counts = windows(split_words(texts), WORDS)
        found = band_hashes(hashes, counts[counts > 0], bands, rows).view(np.int64)
        ends = np.concatenate([[0], np.cumsum((counts > 0) * bands)]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, found.ravel())]

    source = docs.select("doc_id", "text", text_key().alias("key"), F.octet_length("text").alias("size"))
    return add_columns(source, "text", compute, "bands array<long>", keep=["doc_id", "key", "size"])


def _candidates(texts: DataFrame) -> DataFrame:
    """``key`` and ``root`` of the texts that share a bucket with others, directly or in turn."""
    node = texts.select(F.xxhash64("key").alias("node"), F.explode("bands").alias("band"))
    bucket = node.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    edges = node.join(bucket, "band").select(F.col("node").alias("a"), F.col("low").alias("b"))
    groups = connected_components(edges)
    return texts.withColumn("node", F.xxhash64("key")).join(groups, "node").select("key", "size", "copies", "root")


def share_work(candidates: DataFrame, keep: Sequence[str] = ("key", "copies")) -> DataFrame:
    """The columns ``keep`` and ``root`` with the piece of work (``work``, ``i``, ``j``) and the text's own
    ``block``. Small groups share a piece of work; a large one has one for each pair of blocks."""
    groups = candidates.groupBy("root").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("texts"))
    blocks = F.ceil(F.greatest(F.col("bytes") / BLOCK_BYTES, F.col("texts") / BLOCK_TEXTS)).cast("int")
    groups = groups.withColumn("blocks", blocks)
    total = groups.agg(F.sum("bytes"), F.sum("texts")).first()
    shared = 1 + max((total[0] or 0) // BLOCK_BYTES, (total[1] or 0) // BLOCK_TEXTS)
    block = F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int")
    placed = candidates.join(groups.select("root", "blocks"), "root").withColumn("block", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return placed.select("*", other.alias("other")).select(
        *keep, "root", "block",
        F.when(F.col("blocks") == 1, F.pmod("root", F.lit(shared))).otherwise(F.col("root")).alias("work"),
        (F.col("blocks") > 1).alias("alone"),
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
    )


def _compare(table: pa.Table) -> pa.Table:
    """Compare the texts of each group in one piece of work. Per text: its ``links`` to others, with
    their copies, and ``partner``, a text that it is connected with by links found here."""
    table = table.sort_by("key")  # so the text that stands for others has the smallest key
    hashes, counts = windows(split_words(table.column("text").combine_chunks()), WORDS)
    root, block, copies = (table.column(c).to_numpy() for c in ("root", "block", "copies"))
    across = table.column("i")[0].as_py() != table.column("j")[0].as_py()
    ends = np.cumsum(counts)
    sets = [np.unique(hashes[e - n : e]) for e, n in zip(ends, counts, strict=True)]
    links, partner = np.zeros(len(sets), np.int64), np.arange(len(sets))
    order = np.argsort(root, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
        alike = similar([sets[k] for k in group])
        np.fill_diagonal(alike, False)
        if across:  # pairs within a block are another piece of work
            alike &= block[group][:, None] != block[group][None, :]
        links[group] = alike @ copies[group]
        partner[group] = group[lowest_reached(alike)]
    key = table.column("key").combine_chunks()
    return pa.table({"key": key, "partner": key.take(pa.array(partner)), "links": links, "alone": table.column("alone")})


def linked_classes(found: DataFrame) -> DataFrame:
    """``node`` and ``root`` of its class for the compared texts. In a group that was compared at once all
    texts of a class have the same ``partner``; only groups cut into blocks need to be joined up."""
    cut = connected_components(found.where("alone").select(F.col("key").alias("a"), F.col("partner").alias("b")))
    return cut.union(found.where("not alone").select("key", "partner"))


def similar(sets: list[np.ndarray], threshold: float = SIMILARITY) -> np.ndarray:
    """Which pairs of sets (ascending, without repeats) have this Jaccard similarity or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    held, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n > 1  # n-grams of one set only can't be in an intersection
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        first, last = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[first:last], column[first:last] - low] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return common >= threshold * union - 1e-6 * union


def lowest_reached(alike: np.ndarray) -> np.ndarray:
    """For each row, the lowest index that it is connected with."""
    label = np.arange(len(alike))
    while True:
        near = np.where(alike, label[None, :], len(label)).min(axis=1)
        lower = np.minimum(label, near)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored sketch of each row, and per distinct text ``key``, ``class_key`` (the text that
    stands for its class), ``class_id`` and ``links`` to other texts."""
    rows = _sketch(docs).checkpoint()
    texts = rows.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"),
        F.first("size").alias("size"), F.first("bands").alias("bands"),
    )
    work = share_work(_candidates(texts)).checkpoint()
    whole = docs.select(text_key().alias("key"), "text").where("key is not null").groupBy("key").agg(F.first("text").alias("text"))
    found = (
        whole.join(work, "key").groupBy("work", "alone", "i", "j")
        .applyInArrow(_compare, "key binary, partner binary, links long, alone boolean").checkpoint()
    )
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = linked_classes(found)
    member = (
        texts.select("key", "copies", "first_id").join(links, "key", "left")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    first = F.struct(F.col("first_id").isNull(), "first_id", "key")
    lead = member.groupBy("root").agg(F.min(first).alias("lead"))
    return rows, member.join(lead, "root").select(
        "key", F.col("lead.key").alias("class_key"), F.col("lead.first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Documents linked directly or in turn share a class, named by its smallest ``doc_id``;
    ``n_links`` counts the other documents that are similar to this one, copies included. A text
    of one to four words is similar only to the same words. A text without words (or null) has no
    links and is a class of its own.
    """
    rows, classes = _classes(docs)
    return rows.select("doc_id", "key").join(classes, "key", "left").select(
        "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest ``doc_id``, with its own columns. Texts
    without words all stay."""
    _, classes = _classes(docs)
    own = by_position(docs).withColumns({"_key": text_key(), "_id": F.col(f"_{docs.columns.index('doc_id')}")})
    kept = classes.where("key = class_key").select(F.col("key").alias("_key"))
    row = F.struct(*by_position(docs).columns)
    one = own.where("_key is not null").groupBy("_key").agg(
        F.min_by(row, F.struct(F.col("_id").isNull(), "_id")).alias("row")
    )
    left = one.join(kept, "_key", "left_semi").select("row.*")
    return left.union(own.where("_key is null").select(*left.columns)).toDF(*docs.columns)
