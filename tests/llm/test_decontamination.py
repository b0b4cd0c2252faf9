"""Benchmark passages found by the search against a plain window-by-window comparison."""

import hashlib
import random
import re

from seqdock.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1) if w else ():
            windows.setdefault(tuple(w[i : i + size]), set()).add("null" if item is None else str(item))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if (k := tuple(w[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[k]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=repr)


def invented(seed=5):
    """Texts of few different words, so that windows overlap and repeat; made up for the test."""
    rnd = random.Random(seed)
    say = lambda n: " ".join(rnd.choice(["on", "Off", "né", "x9", "the", "a"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([40, 13, 14, 12, 9, 60])]
    items += [(6, items[0][1]), (None, say(20)), (8, None), (9, ""), (10, " ?! "), (1, say(30))]
    docs = [(i, say(rnd.randrange(0, 400))) for i in range(40)]
    for i in range(40, 80):
        text = rnd.choice(items[:8])[1]
        docs.append((i, f"{say(rnd.randrange(600))}, {text.upper()}! {say(rnd.randrange(3))}"))
    return docs + [(80, None), (81, ""), (82, "..."), (None, items[5][1]), (3, docs[50][1]), docs[50]], items


def test_equals_window_by_window_comparison(spark):
    docs, items = invented()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((tuple(r) for r in d.contamination_report(frame, bench).collect()), key=repr)
    assert got == brute_force(docs, items)


def test_a_benchmark_searched_in_parts_gives_the_same(spark, monkeypatch):
    docs, items = invented(6)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(d, "PART_BYTES", 300)
    got = sorted((tuple(r) for r in d.contamination_report(frame, bench).collect()), key=repr)
    assert got == brute_force(docs, items)


def test_dropping_keeps_clean_rows_and_clashing_columns(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage, "a", 7), (2, "clean text", "b", None), (3, None, None, 9), (None, "", "c", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, items string, n_hit int")
    bench = spark.createDataFrame([(5, passage)], "item_id long, text string")
    left = d.drop_contaminated(frame, bench)
    assert left.columns == frame.columns
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(rows[1:], key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert d.contamination_report(none, bench).count() == 0
    one = spark.createDataFrame([(1, "some text")], none.schema)
    row = d.contamination_report(one, bench).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (2, 0, 0, False)
