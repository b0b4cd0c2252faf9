"""Near duplicates against a comparison of all pairs."""

import random

from seqdock.llm import ngram_join as j


def grams(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def all_pairs(rows):
    """(doc_id, class, links) from every pair of rows."""
    sets = [grams(t) for _, t in rows]
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b) - 1e-9
    near = [[k for k in range(len(rows)) if k != i and alike(sets[i], sets[k])] for i in range(len(rows))]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            todo += [k for k in near[todo.pop()] if k not in seen and not seen.add(k)]
        ids = [rows[k][0] for k in seen if rows[k][0] is not None]
        out.append((doc_id, min(ids) if ids else None, len(near[i])))
    return sorted(out, key=repr)


def invented(seed=1):
    """Families of edited copies, made up for the test."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdefgh", k=4))
    rows = []
    for _ in range(40):
        base = [word() for _ in range(rnd.randrange(1, 150))]
        for _ in range(rnd.choice([1, 1, 2, 3, 12])):
            text = list(base)
            for _ in range(rnd.randrange(4)):
                text[rnd.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rows += [rows[0]] * 30 + [None, None, "", " ", "one", "one", "one two"]
    rnd.shuffle(rows)
    return [(i, t) for i, t in enumerate(rows)] + [(None, rows[5]), (None, "nobody else has this text at all"), (3, rows[3])]


def test_equals_all_pairs(spark, monkeypatch):
    rows = invented()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = all_pairs(rows)
    assert sorted(map(tuple, j.near_duplicates(docs).collect()), key=repr) == want
    monkeypatch.setattr(j, "BLOCK_TEXTS", 3)  # groups cut into blocks give the same
    assert sorted(map(tuple, j.near_duplicates(docs).collect()), key=repr) == want


def test_one_of_each_class_stays(spark):
    rows = invented(2)
    docs = spark.createDataFrame([(t, i, i) for i, t in rows], "text string, doc_id long, key long")
    left = j.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    got = sorted((r.doc_id for r in left.collect() if grams(r.text)), key=repr)
    assert got == sorted({c for (_, c, _) in all_pairs([r for r in rows if grams(r[1])])}, key=repr)
    assert sum(not grams(r.text) for r in left.collect()) == sum(not grams(t) for _, t in rows)


def test_bands_reach_the_recall():
    bands, rows = j.choose_bands()
    assert bands * rows <= j.HASHES and 1 - (1 - 0.8**rows) ** bands >= j.RECALL


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert j.near_duplicates(docs).count() == 0 and j.drop_near_duplicates(docs).count() == 0
