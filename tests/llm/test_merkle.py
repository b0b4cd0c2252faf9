"""Proofs against a plain hash tree."""

import hashlib
import zlib

import numpy as np

from seqdock.llm import merkle

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS))


def climb(nodes):
    """The top of a tree and the siblings before and after each leaf on each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            run = i // 8 * 8
            way.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes, at = [h("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], ways


def expected(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r["lang"] == x), key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf(r))) for x in langs]
    trees = [climb([leaf(r) for r in g]) for g in groups]
    root, above = climb([top for top, _ in trees])
    out = []
    for group, (top, ways), rest in zip(groups, trees, above, strict=True):
        for row, way in zip(group, ways, strict=True):
            tampered = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"]
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"]) if tampered else row["text"]
            node = leaf(row | {"text": text})
            for before, after in way + rest:
                node = h(before + node + after)
            out.append((row["doc_id"], leaf(row), top, root, h("".join(b + a for b, a in way + rest)), node, node == root))
    return sorted(out, key=repr)


def documents(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, leaf int, part int"
    return spark.createDataFrame([(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], 1, 2) for r in rows], schema)


def invented(n):
    texts = ["Über A", "", None, "plain", "Long É " * 50]
    rows = [
        {"doc_id": i * 7 % 1009, "text": texts[i % 5], "lang": [None, "", "en", "en", "en", "é", "z"][i % 7], "source": "s" if i % 3 else None, "n_chars": i % 4 or None}
        for i in range(n)
    ]
    return rows + [dict(rows[3]), dict(rows[3]), rows[4] | {"text": "other"}, rows[4] | {"doc_id": None}]


def test_equals_a_plain_tree(spark, monkeypatch):
    for n in (0, 9, 700):
        rows = invented(9)[: n + 4] if n < 10 else invented(n)
        got = merkle.proof_report(documents(spark, rows)).collect()
        assert sorted(map(tuple, got), key=repr) == expected(rows)
    monkeypatch.setattr(merkle, "PART", 8)  # parts that lack nodes give the same
    leaves = merkle.document_leaves(documents(spark, rows))
    monkeypatch.setattr(merkle, "PART", merkle.FANOUT**4)
    got = merkle.prove(leaves, merkle.build_nodes(leaves)).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)
    some = merkle.prove(leaves.where("at % 5 = 2"), merkle.build_nodes(leaves)).collect()  # so do some of the leaves
    assert some and {tuple(r) for r in some} <= set(expected(rows))


def test_one_document_and_none(spark):
    rows = [{"doc_id": 5, "text": "A", "lang": "en", "source": None, "n_chars": 1}]
    assert [tuple(r) for r in merkle.proof_report(documents(spark, rows)).collect()] == expected(rows)
    assert merkle.proof_report(documents(spark, rows).where("false")).count() == 0


def test_asks_for_no_node_twice():
    lacks = dict(merkle.missing_nodes(np.arange(8, 24), 100))
    assert [list(lacks[k]) for k in (0, 1, 2)] == [[], [0, 3, 4, 5, 6, 7], [1]]


def test_tall_trees(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('T', id) as text", "'en' as lang", "'s' as source", "5 as n_chars")
    rows = [r.asDict() for r in docs.collect()]
    assert sorted(map(tuple, merkle.proof_report(docs).collect()), key=repr) == expected(rows)
