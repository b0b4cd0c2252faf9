"""Document statistics against plain Python, and held-out accuracy of both classifiers."""

import random
import re

import numpy as np
import pyarrow as pa

from seqdock.llm import quality_classifier, quality_rules
from seqdock.llm.boosted_trees import fit_forest
from seqdock.llm.statistics import COUNTS, measure

ODD = [None, "", " \n ", "one", "a\na\n a\na", "x y z x y z", "so so so so", "é é é", "# | $\n# | $\n\n\n", "  b", "a b\n" * 40]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_counts_equal_plain_python():
    rnd = random.Random(3)
    texts = ODD + ["".join(rnd.choices("ab é\n\t|", k=rnd.randrange(200))) for _ in range(300)]
    counts, features = measure(pa.array(texts, pa.string()))
    assert list(zip(*(counts[c].tolist() for c in COUNTS), strict=True)) == [plain_counts(t) for t in texts]
    assert np.isfinite(features).all()


def tables(spark, data_dir):
    return (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))


def test_classifiers_on_held_out_documents(spark, data_dir):
    docs, labels = tables(spark, data_dir)
    known = labels.select("doc_id", "quality")
    scored = quality_classifier.quality_scores(docs, labels).where("held_out").join(known, "doc_id").collect()
    assert len(scored) > 50 and np.mean([r.predicted == r.quality for r in scored]) > 0.94
    ids = {r.doc_id for r in scored}
    judged = [r for r in quality_rules.quality_verdicts(docs, labels).join(known, "doc_id").collect() if r.doc_id in ids]
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in judged]) > 0.94
    assert all(r.kept == (not r.base_failed and r.score >= 0.3) for r in judged)


def test_scores_only_fall_along_a_constrained_feature():
    rnd = np.random.default_rng(1)
    x = rnd.random((3000, 2))
    y = ((np.sin(9 * x[:, 0]) + x[:, 1] + rnd.normal(0, 0.3, 3000)) > 0.8).astype(float)
    forest = fit_forest(x, y, np.array([-1, 0]))
    grid = np.linspace(0, 1, 200)
    for other in (0.1, 0.5, 0.9):
        assert (np.diff(forest.margin(np.column_stack([grid, np.full(200, other)]))) <= 1e-9).all()


def test_scores_equal_a_plain_walk_of_each_tree():
    rnd = np.random.default_rng(2)
    x = rnd.integers(0, 9, (800, 3)).astype(float)  # many ties with the thresholds
    forest = fit_forest(x, (x[:, 0] * x[:, 1] > x[:, 2] * 4).astype(float), np.array([1, 0, -1]))

    def walk(row):
        total = forest.base
        for node in forest.roots:
            while forest.left[node] != node:
                node = (forest.left if row[forest.feature[node]] <= forest.threshold[node] else forest.right)[node]
            total += forest.value[node]
        return total

    assert len(set(forest.left)) > len(forest.roots)
    np.testing.assert_allclose(forest.margin(x[:200]), [walk(row) for row in x[:200]])


def test_dropping_keeps_good_rows_and_clashing_columns(spark, data_dir):
    docs, labels = tables(spark, data_dir)
    given = docs.selectExpr("doc_id", "text", "n_chars as score", "lang as features").limit(300)
    left = quality_classifier.drop_poor(given, labels)
    assert left.columns == given.columns
    assert 200 < left.count() < 300 and left.exceptAll(given).count() == 0


def test_without_labels_or_documents(spark, data_dir):
    docs, labels = tables(spark, data_dir)
    assert quality_classifier.quality_scores(docs.where("false"), labels).count() == 0
    assert quality_rules.quality_verdicts(docs.where("false"), labels).count() == 0
    few = docs.limit(5)
    assert {r.predicted for r in quality_classifier.quality_scores(few, labels.where("false")).collect()} == {1}
    assert quality_rules.quality_verdicts(few, labels.where("false")).count() == 5


def test_odd_rows_are_scored(spark):
    rows = [(None if i == 3 else i % 5, t) for i, t in enumerate(ODD)] + [(1, "word " * 60)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, None), (2, 0), (None, 1)], "doc_id long, quality int")
    scores = quality_classifier.quality_scores(docs, labels).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
