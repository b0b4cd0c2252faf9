"""Repeated lines against a comparison of all pairs of lines."""

import random

import pyarrow as pa

from pyspark.sql import functions as F

from seqdock.llm import line_dedup as d
from seqdock.llm import ngram_join


def tokens(line):
    w = line.split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def lines_of(rows):
    return [(i, n, tokens(x)) for i, t in rows if t is not None for n, x in enumerate(t.split("\n")) if tokens(x)]


def alike(a, b):
    return len(a & b) >= 0.8 * len(a | b) - 1e-9


def invented(seed=1):
    """Documents that share lines, some of them edited; made up for the test."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdefgh", k=3))
    pool = [" ".join(word() for _ in range(rnd.randrange(1, 60))) for _ in range(60)]

    def line():
        words = rnd.choice(pool).split(" ")
        if rnd.random() < 0.5:
            words[rnd.choice([0, -1, rnd.randrange(len(words))])] = word()
        return " ".join(words)

    return [(i, "\n".join(line() for _ in range(rnd.randrange(1, 9)))) for i in range(120)]


def classes(lines):
    """(line, class, links) from every pair of lines; a class is named by its first line."""
    near = [[k for k, t in enumerate(lines) if k != i and alike(s[2], t[2])] for i, s in enumerate(lines)]
    out = {}
    for i, (doc, n, _) in enumerate(lines):
        seen, todo = {i}, [i]
        while todo:
            todo += [k for k in near[todo.pop()] if k not in seen and not seen.add(k)]
        if near[i]:
            out[doc, n] = (lines[min(seen)][:2], len(near[i]))
    return out


def named(rows):
    """The same from a report."""
    first = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.line_no)):
        first.setdefault(r.class_id, (r.doc_id, r.line_no))
    return {(r.doc_id, r.line_no): (first[r.class_id], r.n_links) for r in rows}


def test_equals_all_pairs(spark, monkeypatch):
    rows = invented()
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = d.line_report(docs).collect()
    got = {(r.doc_id, r.line_no): r for r in found if r.similarity is not None}
    lines = lines_of(rows)
    want = {(i, n) for k, (i, n, s) in enumerate(lines) if any(alike(s, t) for _, _, t in lines[:k])}
    assert set(got) == want and len(want) > 50
    at = {(i, n): s for i, n, s in lines}
    for (i, n), r in got.items():
        first = (r.first_doc_id, r.first_line_no)
        a, b = at[i, n], at[first]
        assert first < (i, n) and abs(r.similarity - len(a & b) / len(a | b)) < 1e-9
    assert named(found) == classes(lines)
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 3)  # groups cut into blocks give the same
    assert set(d.line_report(docs).collect()) == set(found)


def test_a_line_keeps_its_links_to_lines_that_do_not_match(spark):
    words = [f"w{i}" for i in range(60)]
    a, b = ["x"] * 5 + words[5:], words[:-5] + ["y"] * 5
    rows = [(i, " ".join(w)) for i, w in enumerate([a, b, words])]
    found = d.line_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert named(found) == classes(lines_of(rows)) == {(0, 0): ((0, 0), 1), (1, 0): ((0, 0), 1), (2, 0): ((0, 0), 2)}


def test_order_is_that_of_the_places(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words[:-1], f"end{i}"])) for i in range(20)]
    for small in (d.SMALL_ROWS, 0):
        monkeypatch.setattr(d, "SMALL_ROWS", small)
        docs = spark.createDataFrame(rows[::-1], "doc_id long, text string")
        got = d.line_report(docs).where("similarity is not null").collect()
        assert sorted(r.doc_id for r in got) == list(range(1, 20)) and all(r.first_doc_id < r.doc_id for r in got)


def test_few_rows_without_a_match_are_shuffled(spark, monkeypatch):
    table = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    found = table.where("id % 10 = 0").select("key", F.col("id").alias("match"))
    near = d._sift(table, found, "key", 2_000)
    assert near.where("id % 10 = 0").count() == 2_000 and near.count() < 5_000
    monkeypatch.setattr(d, "SMALL_ROWS", 0)
    joined = d._join_found(table, found, "key")
    assert joined.columns == ["key", "id", "match"] and joined.where("id = match").count() == joined.count() == 2_000


def test_large_tables_give_the_same_links(spark, monkeypatch):
    docs = spark.createDataFrame(invented(), "doc_id long, text string")
    small = set(d.line_report(docs).collect())
    monkeypatch.setattr(d, "SMALL_ROWS", 0)
    assert set(d.line_report(docs).collect()) == small and len(small) > 50


def test_texts_lose_their_repeated_lines(spark):
    long = "this line is long enough to count as a repeat"
    rows = [
        (long + "\nshort", 1, "x"), ("new\n" + long + "\nshort", 2, "x"), (long, 3, "x"), (None, 4, None), ("", 5, "x"),
        (long + " \n end", None, "x"), ("kept as it is\n\n", 6, "x"), (long + "\nshort", 1, "y"),
    ]
    docs = spark.createDataFrame(rows, "text string, doc_id long, line string")
    left = d.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(
        [rows[0], ("new", 2, "x"), rows[3], rows[4], (" end", None, "x"), rows[6], rows[7]], key=repr
    )


def test_large_corpora_lose_the_same_lines(spark, monkeypatch):
    docs = spark.createDataFrame(invented(), "doc_id long, text string")
    small = set(d.drop_repeated_lines(docs).collect())
    sifted, sift = [], d._sift
    monkeypatch.setattr(d, "_sift", lambda table, found, key, n: sifted.append(key) or sift(table, found, key, n))
    monkeypatch.setattr(d, "SMALL_ROWS", 0)
    assert set(d.drop_repeated_lines(docs).collect()) == small and small != set(docs.collect())
    assert sifted == ["root", "key", "key"]  # tokens, texts and places of lines


def test_a_row_repeated_many_times_is_one_document(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words))] * 500 + [(2, " ".join([*words[:-1], "other"]))]
    got = d.line_report(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.n_links) for r in got) == [(1, None, 1), (2, 1, 1)]


def test_the_most_frequent_tokens_come_last(spark):
    common, rare = "a b c d e f", [f"{i} {i}x {i}y {i}z {i}q" for i in range(40)]
    docs = spark.createDataFrame([(i, f"{common} {r}") for i, r in enumerate(rare)], "doc_id long, text string")
    shared = set(d._token_sets(pa.array([common]))[0].view("int64").tolist())
    assert len(shared) == 2
    prefixes = [set(r.prefix) for r in d._with_prefixes(d._lines(docs), d._frequencies(docs)).collect()]
    assert len(prefixes) == 40 and all(p and not p & shared for p in prefixes)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert d.line_report(docs).count() == 0 and d.drop_repeated_lines(docs).count() == 0
