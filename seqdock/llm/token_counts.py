"""Exact token counts of byte-level BPE at every prefix of a text, by dynamic programming.

The encoding of a prefix ends in exactly one token: the one that, next to the last token of the
encoding before it, survives the merges unchanged. So a prefix has one token more than the
shorter prefix that this token leaves, and one pass over a text gives the counts of all its
prefixes. Budgets and cuts are then looked up instead of encoding again and again.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.llm.batches import add_columns, byte_lengths
from seqdock.llm.pieces import SPACES, split_pieces

CACHED = 500_000  # pieces or token pairs that a worker remembers


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in a vocabulary file: printable Latin-1 characters
    stand for themselves, the other bytes for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-level BPE file."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        kind = model["pre_tokenizer"] or {}
        if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or model["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer or added spaces is supported")
        letters = byte_letters()
        to_bytes = lambda s: bytes(letters[c] for c in s)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        self.rank = {(to_bytes(a), to_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.made = {a + b: (i, a, b) for (a, b), i in self.rank.items()}
        added = [t["content"] for t in model["added_tokens"]]
        self.tokens = {to_bytes(t) for t in model["model"]["vocab"] if t not in added}
        self.longest = max(map(len, self.tokens))
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.totals = _Totals(self)
        self.steps = _Steps(self)
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def _stay_apart(self, before: bytes, token: bytes) -> bool:
        """Whether two tokens side by side encode to themselves.

        Undo the merges that made them, the latest first. Each time the two parts that meet at
        the seam could have merged with each other before the merge just undone, they would
        have done so, and the tokens can't stand side by side.
        """
        key = (before, token)
        seam = self.rank.get(key)
        apart = seam is None
        while apart:
            left, right = self.made.get(before), self.made.get(token)
            if left is None and right is None:
                break
            # Of equal merges, the one further left comes first.
            if right is None or (left is not None and left[0] > right[0]):
                limit, before = left[0], left[2]
            else:
                limit, token = right[0] + 1, right[1]
            seam = self.rank.get((before, token))
            apart = seam is None or seam >= limit
        if len(self.pairs) >= CACHED:
            self.pairs.clear()
        self.pairs[key] = apart
        return apart

    def piece_prefixes(self, piece: bytes) -> list[int]:
        """Tokens of ``piece[:k]`` for k from 0 to its length."""
        last, count = [b""], [0]
        tokens, pairs = self.tokens, self.pairs
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = piece[start:end]
                if token in tokens:
                    before = last[start]
                    apart = pairs.get((before, token))
                    if apart is None:
                        apart = not before or self._stay_apart(before, token)
                    if apart:
                        last.append(token)
                        count.append(count[start] + 1)
                        break
        return count

    def _stretches(self, text: str) -> list[list[str] | None]:
        """The text's pieces between added tokens; an added token is None."""
        out, at = [], 0
        for found in self.added.finditer(text) if self.added else ():
            out += [split_pieces(text[at : found.start()]), None]
            at = found.end()
        return [*out, split_pieces(text[at:])]

    def total(self, text: str) -> int:
        """Tokens of the whole text."""
        return sum(1 if s is None else sum(map(self.totals.__getitem__, s)) for s in self._stretches(text))

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of the first k bytes of the text encoded by themselves, for k from 0 to its length.
        Part of a character counts as a part of the piece that the whole character belongs to."""
        counts, at = [np.zeros(1, np.int32)], 0
        for found in self.added.finditer(text) if self.added else ():
            # Up to its last byte, an added token is text like any other.
            own = self.prefixes(text[at : found.end() - 1])[1:]
            before, size = counts[-1][-1], len(text[at : found.start()].encode())
            whole = before + (own[size - 1] if size else 0) + 1
            last = np.full(len(text[found.end() - 1].encode()), whole, np.int32)
            counts += [before + own, last]
            at = found.end()
        steps, before = [], "."
        for piece in split_pieces(text[at:]):
            steps.append(self.steps[(before, piece) if piece[0] in SPACES and before[-1] in SPACES else piece])
            before = piece
        counts.append(counts[-1][-1] + np.cumsum(np.frombuffer(b"".join(steps), np.int32), dtype=np.int32))
        return np.concatenate(counts)


class _Steps(dict):
    """By how much each byte of a piece changes the token count of the text up to there, as bytes of
    32-bit numbers. White space that follows a piece of white space has both as its key: a text that
    ends between them and the next word has them in one piece."""

    def __init__(self, counter: PrefixCounter):
        self.counter = counter

    def __missing__(self, key: str | tuple[str, str]) -> bytes:
        blanks, piece = key if isinstance(key, tuple) else ("", key)
        count = self.counter.piece_prefixes
        counts = count(piece.encode())
        if piece in ("'re", "'ve", "'ll"):  # cut after its first letter, it is two pieces
            counts[2] = counts[1] + count(piece[1].encode())[-1]
        if blanks:
            joined, size = count((blanks + piece[0]).encode()), len(blanks.encode())
            for k in range(1, len(joined) - size):
                counts[k] = joined[size + k] - joined[size]
        steps = np.diff(np.array(counts, np.int32)).tobytes()
        if len(blanks) + len(piece) <= 64:  # longer ones hardly come back
            if len(self) >= CACHED:
                self.clear()
            self[key] = steps
        return steps


class _Totals(dict):
    """Token counts of pieces, worked out when first asked for."""

    def __init__(self, counter: PrefixCounter):
        self.counter = counter

    def __missing__(self, piece: str) -> int:
        n = self.counter.piece_prefixes(piece.encode())[-1]
        if len(piece) <= 64:  # longer ones hardly come back
            if len(self) >= CACHED:
                self.clear()
            self[piece] = n
        return n


@lru_cache(maxsize=2)
def load_counter(spec: str) -> PrefixCounter:
    """One counter per worker process and vocabulary."""
    return PrefixCounter(spec)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text; a null text has 0 of
    both. ``tokenizer`` is a byte-level BPE file of the ``tokenizers`` library on the driver's
    disk. Columns with the new names are replaced."""
    spec = docs.sparkSession.sparkContext.broadcast(_read(tokenizer))

    def compute(texts: pa.Array) -> list:
        counter = load_counter(spec.value)
        return [byte_lengths(texts), [counter.total(t or "") for t in texts.to_pylist()]]

    return add_columns(docs, "text", compute, "n_bytes long, n_tokens long", keep=keep)


def store_prefix_counts(docs: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``prefix_tokens``: element k (from 0) is the number of tokens of the text's
    first k bytes. Keep this column to answer ``tokens_of_prefix`` and ``bytes_within`` later."""
    spec = docs.sparkSession.sparkContext.broadcast(_read(tokenizer))

    def compute(texts: pa.Array) -> list:
        counter = load_counter(spec.value)
        counts = [counter.prefixes(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts)))]

    return add_columns(docs, "text", compute, "prefix_tokens array<int>", keep=keep)


def tokens_of_prefix(n_bytes: Column) -> Column:
    """Tokens of the first ``n_bytes`` bytes, from the stored counts."""
    return F.get("prefix_tokens", n_bytes.cast("int"))


def bytes_within(budget: int) -> Column:
    """Length in bytes of the longest prefix that costs at most ``budget`` tokens."""
    fits = F.transform("prefix_tokens", lambda n, k: F.when(n <= budget, k))
    return F.array_max(fits)


def token_budget_report(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per document: its bytes, its tokens and whether they exceed ``limit``."""
    stored = store_prefix_counts(docs, tokenizer, keep=["doc_id"])
    n_bytes = F.size("prefix_tokens") - 1
    return stored.select("doc_id", n_bytes.cast("long").alias("n_bytes"), tokens_of_prefix(n_bytes).cast("long").alias("n_tokens")).select(
        "*", (F.col("n_tokens") > limit).alias("over_limit")
    )
