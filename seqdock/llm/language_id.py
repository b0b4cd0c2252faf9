"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent runs of one to three characters, most frequent first.
A text gets the language whose profile orders the text's own most frequent n-grams most alike: the
distance adds up how far each n-gram is out of place.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqdock.llm.batches import add_columns, text_slices
from seqdock.llm.labelled import held_out

PROFILE = 300  # n-grams in a profile, and most frequent ones looked at in a text
HELD_BACK = 1_000_000  # different n-grams that a training task holds before it hands them on
FOLDS, HELD_OUT = 3, 1
UNKNOWN = "und"
_BLANK = 0x20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's own number if it is a letter (or a mark on one), else a blank's."""
    is_letter = [unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)]
    return np.where(is_letter, np.arange(0x110000), _BLANK)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """The packed n-grams of a text in lower case: single letters, and runs of two or three
    characters within a word and the blank on either side. Everything but letters is a blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = _letters()[codes]
    blank = codes == _BLANK
    codes = codes[~(blank & np.append(False, blank[:-1]))]  # one blank between words
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    pairs = (codes[:-1] << 21) | codes[1:]
    within = b != _BLANK
    return np.concatenate([b[within], pairs, ((a << 42) | (b << 21) | c)[within]])


def count_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams in ascending order, and their numbers."""
    grams = np.sort(grams)
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, int)
    return grams[starts], np.diff(np.append(starts, len(grams)))


@dataclass
class Profiles:
    languages: list[str]
    grams: np.ndarray  # of all profiles, ascending
    ranks: np.ndarray  # a row per language; PROFILE where the profile lacks the n-gram

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and the share of all likeness that is its own."""
        grams, counts = count_ngrams(ngrams(text or ""))
        single = grams[grams < len(_is_letter())]
        if not _is_letter()[single].any() or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE]]
        place = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        known = self.grams[place] == top
        ranks = np.where(known, self.ranks[:, place], PROFILE)
        out_of_place = np.where(ranks == PROFILE, PROFILE, np.abs(ranks - np.arange(len(top))))
        likeness = 1 - out_of_place.sum(1) / (PROFILE * len(top))
        best = int(np.argmax(likeness))
        return self.languages[best], float(likeness[best] / max(likeness.sum(), 1e-9))


def learn_profiles(docs: DataFrame) -> Profiles:
    """Profiles of every non-null ``lang`` from the whole ``text`` of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in text_slices(batches, "text"):
            texts: dict[str, list[str]] = {}
            for text, lang in zip(*(part.column(c).to_pylist() for c in ("text", "lang")), strict=True):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                held[lang] = _add(held.get(lang), count_ngrams(ngrams("\n".join(own))))
            if sum(len(g) for g, _ in held.values()) > HELD_BACK:
                yield _rows(held)
                held = {}
        yield _rows(held)

    counted = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(
        count, "lang string, gram long, n long"
    )
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(first) - 1).where(F.col("rank") < PROFILE)
        .select("lang", "gram", "rank").collect()
    )
    languages = sorted({r["lang"] for r in rows})
    grams = np.array(sorted({r["gram"] for r in rows}), np.int64)
    ranks = np.full((len(languages), len(grams)), PROFILE)
    for r in rows:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["rank"]
    return Profiles(languages, grams, ranks)


def _add(old, new):
    if old is None:
        return new
    grams, at = np.unique(np.concatenate([old[0], new[0]]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([old[1], new[1]])).astype(np.int64)


def _rows(held: dict) -> pa.RecordBatch:
    n = [len(g) for g, _ in held.values()]
    join = lambda i: np.concatenate([np.zeros(0, np.int64), *(x[i] for x in held.values())]).astype(np.int64)
    langs = pa.array(np.repeat(np.array(list(held), object), n), pa.string())
    return pa.RecordBatch.from_arrays([langs, pa.array(join(0)), pa.array(join(1))], ["lang", "gram", "n"])


def identify_languages(docs: DataFrame, profiles: Profiles, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text. A text that is null or
    has no letter (marks and signs aren't letters) is ``und`` with score 0. Among languages that fit
    equally well the first by name is taken. Very long texts are read whole. Columns with the new names are replaced."""

    def compute(texts: pa.Array) -> list:
        found = [profiles.identify(t) for t in texts.to_pylist()]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

    return add_columns(docs, "text", compute, "lang_pred string, score double", keep=keep)


def language_report(docs: DataFrame) -> DataFrame:
    """One row per document: its fold, language and score. Profiles are learned from the documents
    outside the held-out fold whose ``lang`` is known."""
    usable = F.col("doc_id").isNotNull() & ~held_out("doc_id", FOLDS, HELD_OUT)
    profiles = learn_profiles(docs.where(usable))
    return identify_languages(docs, profiles, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id", FOLDS, HELD_OUT).alias("held_out"), "lang_pred", "score"
    )
