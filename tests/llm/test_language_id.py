"""Languages predicted for held-out documents and odd texts."""

import random

import numpy as np

from seqdock.llm import language_id


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.language_report(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)


def test_odd_texts(spark):
    # Invented sentences, repeated so that a profile can be learned from them.
    known = [(i, "the cat and the dog went home", "en") for i in range(30)]
    known += [(i, "der Hund und die Katze gehen nach Haus", "de") for i in range(30, 60)]
    odd = [(60, None, "en"), (61, "", None), (62, "12 !? 3", "en"), (None, "THE DOG", None), (63, "ß", None), (1, None, None), (64, "日本", None), (65, "❤️ 5\u0301", "en")]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string, lang string")
    rows = language_id.language_report(docs).collect()
    assert len(rows) == len(known + odd) and all(0 <= r.score <= 1 for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].lang_pred for i in (60, 61, 62, 65, None)] == ["und", "und", "und", "und", "en"]
    assert by_id[60].score == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_id.language_report(docs).collect()] == ["und"]
    assert language_id.language_report(docs.where("false")).count() == 0


def test_equals_a_plain_out_of_place_distance():
    """Ranks compared one by one."""
    rnd = random.Random(1)
    grams = {k: rnd.sample([*"abcdefgh"], 8) for k in ("x", "y", "z")}
    every = sorted({ord(g) for p in grams.values() for g in p})
    ranks = np.array([[p.index(chr(g)) for g in every] for p in grams.values()])
    profiles = language_id.Profiles(list(grams), np.array(every), ranks)
    for _ in range(50):
        text = "".join(rnd.choices("abcdefghij", k=30))
        found, counts = language_id.count_ngrams(language_id.ngrams(text))
        own = [found[k] for k in sorted(range(len(found)), key=lambda k: (-counts[k], found[k]))][: language_id.PROFILE]
        away = {
            lang: sum(abs(p.index(chr(g)) - i) if g < 128 and chr(g) in p else language_id.PROFILE for i, g in enumerate(own))
            for lang, p in grams.items()
        }
        assert profiles.identify(text)[0] == min(away, key=away.get)
