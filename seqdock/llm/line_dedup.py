"""Find lines that repeat others, word for word or nearly, by an exact set-similarity join.

A line's tokens are its runs of five words, or all its words if it has fewer; lines match when the
Jaccard similarity of their token sets is 0.8 or more. Two such lines share a token among the first
fifth of their tokens in any common order, so only this prefix is searched. Rare tokens come first in
the order, which keeps text that many lines share out of the prefixes. Lines that share a prefix token
and pass the length, positional and parity filters, directly or in turn, form a candidate group, where
all pairs are compared on their whole sets. Large groups are cut into blocks, and every pair of blocks
is a piece of work of its own. Equal lines take part as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from seqdock.llm.batches import add_columns, by_position, text_slices
from seqdock.llm.ngram_join import linked_classes, lowest_reached, share_work, similar
from seqdock.llm.words import split_words, windows
from seqdock.operators.components import connected_components
from seqdock.session import remove_scratch, scratch_path

WORDS = 5
SIMILARITY = 0.8
BUCKET_BITS = 16  # tokens are counted in 2**16 buckets by their hash, at any size of the input
SMALL_ROWS = 1_000_000  # of a few numbers each: up to this a table is sent to all tasks, beyond it joined by shuffle
WORD_KEYS = 8  # hashes of a large table for each 64 bits of its bitmap: one in eight rows without a match gets through

_WORD = r"[^\x09-\x0D\x20]"


def _checked(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it is small."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def _sift(table: DataFrame, found: DataFrame, key: str, n: int) -> DataFrame:
    """The rows of ``table`` whose 64-bit hash ``key`` is one of the ``n`` in ``found``, and about one in eight
    of the others. A bitmap of the hashes is sent to all tasks, so nothing of ``table`` is shuffled."""
    word, bit = F.pmod(key, F.lit(n // WORD_KEYS + 1)), F.shiftrightunsigned(key, 58).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = found.groupBy(word.alias("_word")).agg(F.bit_or(mark).alias("_bits"))
    return table.join(F.broadcast(marks), word == F.col("_word")).where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")


def _join_found(table: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``table`` joined with a stored table by their hash ``key``. Beside a large one, only the rows that are
    likely to have a match are shuffled: most lines and tokens have none."""
    n = found.count()
    return table.join(F.broadcast(found), key) if n <= SMALL_ROWS else _sift(table, found, key, n).join(found, key)


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that have a word, with their ``place``: document id (nulls last), checksum of the
    text, and line number from 0."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("n", "line"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "doc", F.col("n").alias("line_no"))
    return rows.where(F.col("line").rlike(_WORD)).select(place.alias("place"), "line", F.xxhash64("line").alias("key"))


def _buckets(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _frequencies(docs: DataFrame) -> np.ndarray:
    """How many tokens of all texts fall into each bucket, copies and runs across line ends included.
    Tokens that share a bucket with a frequent one count as frequent: this order decides how much is
    compared, not what is found."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for part in text_slices(batches, "text"):
            tokens, _ = windows(split_words(part.column("text")), WORDS)
            total += np.bincount(_buckets(tokens), minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << BUCKET_BITS, np.uint32)
    total[sums.column("bucket").to_numpy()] = np.minimum(sums.column("n").to_numpy(), 2**32 - 1)
    return total


def _token_sets(lines: pa.Array, frequencies: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of each line, line after line, rare ones first where ``frequencies`` are
    given, and their number per line."""
    tokens, counts = windows(split_words(lines), WORDS)
    group = np.repeat(np.arange(len(counts), dtype=np.uint64) << np.uint64(32), counts)
    if frequencies is not None:
        group |= frequencies[_buckets(tokens)]
    order = np.lexsort((tokens, group))
    tokens, group = tokens[order], group[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (group[1:] != group[:-1])
    sizes = np.bincount((group[new] >> np.uint64(32)).astype(np.int64), minlength=len(counts))
    return tokens[new], sizes


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``values`` cut into one list per size."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _with_prefixes(lines: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``key`` of each line with the ``size``, parity ``bits`` and ``prefix`` of its token set."""

    def compute(texts: pa.Array) -> list:
        tokens, sizes = _token_sets(texts, frequencies)
        lengths = np.where(sizes > 0, sizes - np.ceil(sizes * SIMILARITY - 1e-9).astype(np.int64) + 1, 0)
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return [sizes, _parity(tokens, sizes), _lists(tokens[place < np.repeat(lengths, sizes)], lengths)]

    return add_columns(lines, "line", compute, "size int, bits long, prefix array<long>", keep=["key"])


def _parity(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64 bits per set that say of how many tokens with each hash remainder it has an odd number. Every
    bit in which two sets differ stands for a token that only one of them has."""
    bits = np.zeros(len(sizes), np.uint64)
    held = sizes > 0
    if held.any():
        starts = (np.cumsum(sizes) - sizes)[held]
        bits[held] = np.bitwise_xor.reduceat(np.uint64(1) << (tokens & np.uint64(63)), starts)
    return bits.view(np.int64)


def _can_match(size_a: np.ndarray, size_b: np.ndarray, left: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Length and positional filter: from their first common token on, both lines must have enough
    tokens ``left`` for the overlap that a match needs. Nor may their parities ``differ`` in more bits
    than the tokens that a match may have on one side only."""
    needed = SIMILARITY / (1 + SIMILARITY) * (size_a + size_b) - 1e-6
    return (left >= needed) & (differ <= size_a + size_b - 2 * needed)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, the lowest row that each row is connected with, after rows ``a`` and ``b`` are linked."""
    while (apart := label[a] != label[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label[label] != label).any():
            label = label[label]
    return label


def _propose(table: pa.Table) -> pa.Table:
    """Compare the lines of each token in one piece of work by their filters. Per line: another that it
    is connected with by pairs that can match."""
    table = table.select(["root", "key", "at", "size", "bits"]).sort_by("root")
    root, key, at, size, bits = (c.to_numpy() for c in table.columns)
    bits, left = bits.view(np.uint64), size - at
    label, a, gap = np.arange(len(root)), np.arange(len(root)), 0
    while len(a):  # all pairs of a token's lines, by their distance in the table
        gap += 1
        a = a[a + gap < len(root)]
        a = a[root[a] == root[a + gap]]
        x = a[label[a] != label[a + gap]]
        y = x + gap
        fits = _can_match(size[x], size[y], np.minimum(left[x], left[y]), np.bitwise_count(bits[x] ^ bits[y]))
        label = _merge(label, x[fits], y[fits])
    linked = label != np.arange(len(label))
    return pa.table({"a": key[linked], "b": key[label[linked]]})


def _candidates(sketches: DataFrame) -> DataFrame:
    """``key`` and ``root`` of the lines that can match others, directly or in turn."""
    entries = sketches.select("key", "size", "bits", F.posexplode("prefix").alias("at", "root"))
    ends = entries.groupBy("root").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    held = ends.where("low != high").select("root").checkpoint()  # copies of one line don't count
    shared = _join_found(entries, held, "root").distinct().checkpoint()
    work = share_work(shared, keep=["key", "at", "size", "bits"])
    edges = work.groupBy("work", "alone", "i", "j").applyInArrow(_propose, "a long, b long").checkpoint()
    return connected_components(edges).withColumnRenamed("node", "key").checkpoint()


def _compare(table: pa.Table) -> pa.Table:
    """Compare the lines of each group in one piece of work. Per line: its ``links`` to others, with their
    copies; ``partner``, a line that it is connected with by links found here; and its ``earliest`` match
    before it, with their ``similarity``."""
    place = table.column("place").combine_chunks()
    parts = pa.table(place.flatten(), names=[f.name for f in place.type])
    table = table.take(pc.sort_indices(parts, sort_keys=[(c, "ascending") for c in parts.column_names]))
    place, key = (table.column(c).combine_chunks() for c in ("place", "key"))
    root, block, copies = (table.column(c).to_numpy() for c in ("root", "block", "copies"))
    across = table.column("i")[0].as_py() != table.column("j")[0].as_py()
    tokens, sizes = _token_sets(table.column("line").combine_chunks())
    sets = np.split(tokens, np.cumsum(sizes)[:-1])
    links, partner, earliest = np.zeros(len(sets), np.int64), np.arange(len(sets)), np.arange(len(sets))
    order = np.argsort(root, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
        alike = similar([sets[k] for k in group])
        np.fill_diagonal(alike, False)
        if across:  # pairs within a block are another piece of work
            alike &= block[group][:, None] != block[group][None, :]
        links[group] = alike @ copies[group]
        partner[group] = group[lowest_reached(alike)]
        first = np.where(alike.any(axis=1), alike.argmax(axis=1), len(group))
        earliest[group] = group[np.minimum(first, np.arange(len(group)))]
    by_key = np.argsort(key.to_numpy())
    least = np.full(len(sets), len(sets))
    np.minimum.at(least, partner[by_key], np.arange(len(sets)))
    partner = by_key[least[partner]]  # the line that stands for others has the smallest key
    none = earliest == np.arange(len(sets))
    common = np.array([0 if e == k else len(np.intersect1d(sets[k], sets[e], True)) for k, e in enumerate(earliest)])
    return pa.table({
        "key": key, "partner": key.take(pa.array(partner)), "links": links,
        "earliest": place.take(pa.array(earliest, mask=none)),
        "similarity": pa.array(common / (sizes + sizes[earliest] - common), mask=none),
        "alone": table.column("alone"),
    })


def _edited(lines: DataFrame, candidates: DataFrame, copied: DataFrame) -> DataFrame:
    """Per distinct line that matches others: ``key``, ``root`` of its class, ``links`` to other lines,
    copies included, and its earliest match before it (``edited``)."""
    texts = _join_found(lines, candidates, "key").groupBy("key").agg(
        F.min("place").alias("place"), F.first("line").alias("line"), F.first("root").alias("root")
    ).join(_checked(copied.select("key", "copies")), "key", "left").na.fill(1, ["copies"]).checkpoint()
    work = share_work(texts.withColumn("size", F.octet_length("line")))
    schema = StructType().add("key", LongType()).add("partner", LongType()).add("links", LongType())
    schema = schema.add("earliest", texts.schema["place"].dataType).add("similarity", DoubleType()).add("alone", BooleanType())
    found = texts.select("key", "place", "line").join(work, "key").groupBy("work", "alone", "i", "j").applyInArrow(_compare, schema).checkpoint()
    roots = linked_classes(found)
    match = F.when(F.col("similarity").isNotNull(), F.struct(F.col("earliest").alias("first"), "similarity"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"), F.min(match).alias("edited"))
    return links.join(roots.withColumnRenamed("node", "key"), "key")


def line_links(docs: DataFrame) -> DataFrame:
    """One row per line that matches another: its ``place``, the ``class_id`` that it shares with all
    lines linked to it directly or in turn, and ``n_links``, the number of lines that match it. If it
    matches an earlier line, ``first`` is the place of the earliest one (for a copy, of the first copy)
    and ``similarity`` theirs; otherwise both are null.

    Earlier means a smaller ``doc_id``, then text checksum, then line number. Lines of one to four
    words match only the same words. Rows that repeat both id and text count as one document. Null
    texts have no lines.
    """
    spark = docs.sparkSession
    lines = _lines(docs)
    path = scratch_path(spark, "lines")
    lines.select("key", "place").distinct().write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")
    copied = places.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").checkpoint()
    # Copies get prefixes too: leaving them out would take a shuffle of all lines.
    _with_prefixes(lines, _frequencies(docs)).write.parquet(f"{path}/prefixes")
    edited = _edited(lines, _candidates(spark.read.parquet(f"{path}/prefixes")), copied)
    linked = copied.join(edited, "key", "full").where("copies is not null or links > 0").checkpoint()
    match = F.when(F.col("place") != F.col("first"), F.struct("first", F.lit(1.0).alias("similarity"))).otherwise(F.col("edited"))
    found = _join_found(places, linked, "key").select(
        "place", F.coalesce("root", "key").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), match.alias("match"),
    ).select("place", "class_id", "n_links", "match.first", "match.similarity").checkpoint()
    remove_scratch(spark, path)
    return found


def line_report(docs: DataFrame) -> DataFrame:
    """One row per line that matches another: where it is, its class and number of links, and which
    earlier line it repeats, if any."""
    return line_links(docs).select(
        "place.doc_id", "place.line_no", "class_id", "n_links", F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"), "similarity",
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones. A document that has no word left is
    dropped; one that had none before stays."""
    own = by_position(docs).withColumns({"_id": F.col(f"_{docs.columns.index('doc_id')}"), "_doc": F.xxhash64("text")})
    gone = line_links(docs).where("similarity is not null").groupBy(F.col("place.doc_id").alias("_gone_id"), F.col("place.doc").alias("_gone_doc")).agg(
        F.collect_set("place.line_no").alias("_gone")
    )
    joined = own.join(gone, F.expr("_doc = _gone_doc and _id <=> _gone_id"), "left")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i))
    cut = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    kept = cut.where(F.col("_gone").isNull() | F.col("text").rlike(_WORD))
    return kept.select(*by_position(docs).columns).toDF(*docs.columns)
