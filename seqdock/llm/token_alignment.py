"""Align the tokens of two tokenizers, and say how common each pairing is in the corpus.

Both tokenizers cover the same bytes. Where tokens of both end, the text falls into groups; tokens that
share bytes are linked. An id pair counts the documents that link it. Most groups hold one token of
each with the same bytes: an identity map from ids of the one tokenizer to ids of the other knows
these pairs in advance, so they are counted in a vector as long as the vocabulary. Only other pairs are
counted by a shuffle.

Neither tokenizer merges across a blank that follows another character, so texts are cut there and each
distinct piece is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.llm.batches import text_slices
from seqdock.session import scratch_path

CHUNK_BYTES = 8_000_000  # of text whose pairs are looked up together
KEPT_PIECES, KEPT_LINKS = 250_000, 2_000_000  # beyond these, a worker forgets the pieces it has seen
MARK = "▁"  # stands for a blank in the pieces of the second tokenizer

_CUT = re.compile(r" (?<=\S )(?!\Z)")


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the
    rest for characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes pieces with both tokenizers and aligns their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_file)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        alphabet = _byte_alphabet()
        vocabulary = self.first.get_vocab()
        self.first_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            if all(c in alphabet for c in token):
                self.first_bytes[i] = bytes(alphabet[c] for c in token)
        if self.first.normalizer or {bytes([b]) for b in range(256)} - {*self.first_bytes}:
            raise ValueError(f"{byte_file} doesn't give back every text byte for byte")
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError(f"{piece_file} has tokens that span words; texts can't be cut at blanks")
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)
        ]
        of = {}
        for i, data in enumerate(self.second_bytes):
            if not self.second.is_byte(i) and not self.second.is_control(i) and not self.second.is_unknown(i):
                of.setdefault(data, i)
        #: The id in the second vocabulary of the token with the same bytes, or -1.
        self.same = np.array([of.get(data, -1) for data in self.first_bytes], np.int64)
        self.lengths = tuple(np.array([len(b) for b in t], np.int64) for t in (self.first_bytes, self.second_bytes))
        #: Each id as text with what follows it in a list of groups.
        self.texts = [f"{i}{mark}" for size, last in ((len(self.first_bytes), "|"), (len(self.second_bytes), ";")) for mark in (",", last) for i in range(size)]
        self.text_lengths = np.array([len(t) for t in self.texts], np.int64)
        self._forget()

    def _forget(self) -> None:
        """Start with no pieces. Each has an index, ``counts`` of tokens and groups, its ``groups`` as text and
        its part of ``links``."""
        self.index: dict[str, int] = {}
        self.counts, self.groups = np.zeros((0, 3), np.int64), []
        self.links, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode and align new pieces, with a blank before each. One whose tokens' bytes aren't its own has
        counts of -1."""
        whole = [f" {p}".encode() for p in pieces]
        sizes = np.array([len(w) for w in whole], np.int64)
        first = self._encode_first(pieces)
        ends = np.searchsorted(np.cumsum(self.lengths[0][first]), np.cumsum(sizes), side="right")
        second = self.second.encode(pieces, num_threads=1)
        tokens = [np.diff(ends, prepend=0), np.array([len(x) for x in second], np.int64)]
        ids = [first, np.fromiter(chain.from_iterable(second), np.int64, tokens[1].sum())]
        fit = np.ones(len(pieces), bool)
        for i, n, lengths in zip(ids, tokens, self.lengths, strict=True):
            sums = np.cumsum(np.concatenate([[0], lengths[i]]))[np.cumsum(np.concatenate([[0], n]))]
            fit &= np.diff(sums) == sizes
        stops = np.cumsum(sizes[fit])
        want = np.frombuffer(b"".join([w for w, f in zip(whole, fit.tolist(), strict=True) if f]), np.uint8)
        unlike = np.zeros(len(want), bool)
        for k, table in enumerate((self.first_bytes, self.second_bytes)):
            held = ids[k][np.repeat(fit, tokens[k])]
            unlike |= np.frombuffer(b"".join(map(table.__getitem__, held.tolist())), np.uint8) != want
        fit[np.flatnonzero(fit)[np.searchsorted(stops, np.flatnonzero(unlike), side="right")]] = False
        ids = [i[np.repeat(fit, n)] for i, n in zip(ids, tokens, strict=True)]
        counts = np.full((len(pieces), 3), -1, np.int64)
        links, ends, groups = self._align(ids, np.cumsum(sizes[fit]))
        counts[fit] = np.column_stack([tokens[0][fit], tokens[1][fit], [g.count(";") + 1 for g in groups]]) if fit.any() else 0
        self.index |= zip(pieces, range(len(self.index), len(self.index) + len(pieces)), strict=True)
        self.counts = np.concatenate([self.counts, counts])
        found = np.zeros(len(pieces), np.int64)
        found[fit] = np.diff(ends, prepend=0)
        self.ends = np.concatenate([self.ends, len(self.links) + np.cumsum(found)])
        self.links = np.concatenate([self.links, links])
        own = iter(groups)
        self.groups += [next(own) if f else "" for f in fit.tolist()]

    def _encode_first(self, pieces: list[str]) -> np.ndarray:
        """The first tokenizer's ids of all pieces, encoded many at once with blanks between them. Only the
        last may end with white space, which tokens share with a blank that follows."""
        runs: list[list[str]] = [[]]
        for piece in pieces:
            runs[-1].append(piece)
            if len(runs[-1]) == 500 or piece[-1].isspace():
                runs.append([])
        texts = [" " + " ".join(run) for run in runs if run]
        return np.array([*chain.from_iterable(e.ids for e in self.first.encode_batch(texts, add_special_tokens=False))], np.int64)

    def _align(self, ids: list[np.ndarray], stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The linked id pairs of pieces in a row, that end at the bytes ``stops``, where those of each piece
        end, and each piece's groups as text."""
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids, strict=True)]
        both = np.sort(np.concatenate(ends), kind="stable")
        again = np.zeros(len(both), bool)
        again[1:] = both[1:] == both[:-1]
        # Each stretch between neighbouring ends, of either tokenizer, belongs to one linked pair.
        cuts, common = both[~again], both[again]
        a, b = (i[np.searchsorted(e, cuts)] for i, e in zip(ids, ends, strict=True))
        # Groups as text: each group's first ids, then its second ids, each with the mark that follows.
        group = [np.searchsorted(common, e) for e in ends]
        last = [e == common[g] for e, g in zip(ends, group, strict=True)]
        width, more = len(self.first_bytes), len(self.second_bytes)
        codes = np.concatenate([ids[0] + width * last[0], 2 * width + ids[1] + more * last[1]])
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        codes = codes[order]
        text = "".join(map(self.texts.__getitem__, codes.tolist()))
        at = np.cumsum(np.concatenate([[0], self.text_lengths[codes]]))
        held = np.searchsorted(ends[0], stops, side="right") + np.searchsorted(ends[1], stops, side="right")
        edges = [0, *at[held].tolist()]
        groups = [text[low : high - 1] for low, high in zip(edges, edges[1:], strict=False)]
        return a * more + b, np.searchsorted(cuts, stops, side="right"), groups

    def documents(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text: numbers of tokens and groups, the digest of the groups, and the number of links; then the
        links of all texts. A text without tokens has zeros and an empty digest."""
        if len(self.index) > KEPT_PIECES or len(self.links) > KEPT_LINKS:
            self._forget()
        cut = [_CUT.split(t) if t else [] for t in texts]
        if new := [*{p: None for pieces in cut for p in pieces if p not in self.index}]:
            self._learn(new)
        codes = [[*map(self.index.__getitem__, pieces)] for pieces in cut]
        counts, digests, sizes, links = np.zeros((len(texts), 3), np.int64), [], np.zeros(len(texts), np.int64), []
        for k, own in enumerate(codes):
            at = np.array(own, np.int64)
            held = self.counts[at]
            if not own or held[:, 0].min() < 0:
                digests.append("")
                continue
            counts[k] = held.sum(axis=0)
            digests.append(hashlib.sha256(";".join(map(self.groups.__getitem__, own)).encode()).hexdigest())
            ends = self.ends[at]
            n = ends - np.where(at > 0, self.ends[at - 1], 0)
            sizes[k] = n.sum()
            links.append(self.links[np.repeat(ends - np.cumsum(n), n) + np.arange(sizes[k])])
        return counts, digests, sizes, np.concatenate([np.zeros(0, np.int64), *links])


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_LINKS = "same array<long>, same_n array<long>, other array<long>, other_n array<long>"


def _aligned(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document its counts, and its distinct linked pairs with their numbers: ``same``, ids of the first
    tokenizer that are linked with the same bytes, and ``other`` pairs. ``chunk`` numbers documents whose
    pairs are looked up together; its first row lists all their ``other`` pairs and in how many of them
    each occurs (``asked``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        task = TaskContext.get()
        chunk, held, size = (task.partitionId() if task else 0) << 32, [], 0

        def flush() -> pa.RecordBatch:
            counts, digests, sizes, links = ([h[1][k] for h in held] for k in range(4))
            counts, sizes, links = (np.concatenate(x) for x in (counts, sizes, links))
            n = len(sizes)
            doc = np.repeat(np.arange(n), sizes)
            order = np.lexsort((links, doc))
            links, doc = links[order], doc[order]
            first = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(links, prepend=-1))
            times, pairs, doc = np.diff(first, append=len(links)), links[first], doc[first]
            a = pairs // len(aligner.second_bytes)
            known = aligner.same[a] == pairs % len(aligner.second_bytes)
            lists = []
            for values, those in ((a, known), (pairs, ~known)):
                ends = np.concatenate([[0], np.cumsum(np.bincount(doc[those], minlength=n))]).astype(np.int32)
                lists += [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[those])) for x in (values, times)]
            ends = np.repeat([0, 1], [1, n]).astype(np.int32)
            for x in np.unique(pairs[~known], return_counts=True):  # on the first row
                lists.append(pa.ListArray.from_arrays(pa.array(ends * np.int32(len(x))), pa.array(x)))
            return pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([h[0] for h in held]), pa.array([chunk] * n, pa.int64()), *map(pa.array, counts.T),
                    pa.array(sizes), pa.array([d for part in digests for d in part], pa.string()), *lists,
                ],
                names=["doc_id", "chunk", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "same", "same_n", "other", "other_n", "asked", "asked_n"],
            )

        for part in text_slices(batches, "text"):
            held.append((part.column("doc_id"), aligner.documents(part.column("text").to_pylist())))
            size += part.column("text").nbytes
            if size >= CHUNK_BYTES:
                yield flush()
                chunk, held, size = chunk + 1, [], 0
        if held:
            yield flush()

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_id}, chunk long, {_COUNTS}, {_LINKS}, asked array<long>, asked_n array<long>"
    )


def _same_counts(stored: DataFrame, size: int) -> np.ndarray:
    """In how many documents each id of the first tokenizer is linked with the same bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("same").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["a", "n"])

    sums = stored.select("same").mapInArrow(run, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
    return _vector(sums, size)


def _vector(counts: DataFrame, size: int) -> np.ndarray:
    """``n`` for each id ``a``: at most a row for every token of the vocabulary."""
    held, out = counts.toArrow(), np.zeros(size, np.int64)
    out[held.column("a").to_numpy()] = held.column("n").to_numpy()
    return out


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per document: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links whose pair
    is the most common one of its first id, ties included), ``count_sum`` (of the pairs' counts over all
    links) and ``groups_sha256``.

    ``byte_file`` is a byte-level BPE file of the tokenizers library, whose text has a blank before it;
    ``piece_file`` a sentencepiece model, which adds one by itself. Special tokens in a text are plain
    text. Null and empty texts, and texts that a tokenizer doesn't give back byte for byte, have no
    tokens: zeros and an empty digest. Rows that repeat are documents of their own.
    """
    path = scratch_path(docs.sparkSession, "token-links")
    _aligned(docs, byte_file, piece_file).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    aligner = _aligner(byte_file, piece_file)
    size, width = len(aligner.first_bytes), len(aligner.second_bytes)
    asked = stored.where(F.size("asked") > 0).select("chunk", F.explode(F.arrays_zip("asked", "asked_n")).alias("pair"))
    asked = asked.select("chunk", F.col("pair.asked").alias("pair"), F.col("pair.asked_n").alias("n"))
    counts = asked.groupBy("pair").agg(F.sum("n").alias("count")).checkpoint()
    same = _same_counts(stored, size)
    best = np.maximum(same, _vector(counts.groupBy(F.floor(F.col("pair") / width).alias("a")).agg(F.max("count").alias("n")), size))

    def rate(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("pair")
        pairs, count = (answers.column(c).to_numpy() for c in ("pair", "count"))
        n_best, total = np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
        for kind in ("same", "other"):
            lists = rows.column(kind).combine_chunks()
            owner = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
            ids = lists.flatten().to_numpy()
            times = rows.column(f"{kind}_n").combine_chunks().flatten().to_numpy()
            held = same[ids] if kind == "same" else count[np.searchsorted(pairs, ids)]
            top = best[ids if kind == "same" else ids // width]
            np.add.at(n_best, owner, times * (held == top))
            np.add.at(total, owner, times * held)
        kept = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return kept.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(total)).append_column(
            "groups_sha256", rows.column("groups_sha256")
        )

    answers = asked.join(counts, "pair").select(F.col("chunk").alias("of"), "pair", "count")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return stored.drop("asked", "asked_n").groupBy("chunk").cogroup(answers.groupBy("of")).applyInArrow(
        rate, f"doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
