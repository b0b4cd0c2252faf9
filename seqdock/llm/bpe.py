"""Encode texts to token ids with a local rank file, and decode ids to bytes.

Long texts are cut where the split pattern cuts anyway, so every chunk is encoded by itself to the
same ids and the library never holds the matches of a huge text at once.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.llm.batches import add_columns
from seqdock.llm.pieces import PIECES, split_pieces

CHUNK = 20_000  # characters after which a long text may be cut
#: A single blank between two letters starts a new match of the pattern, whatever surrounds it.
_SAFE = regex.compile(r"(?<=\p{L})(?= \p{L})")


CACHED = 200_000  # pieces whose ids a worker remembers


class Encoder(dict):
    """The packed ids of each piece of text, encoded by the library when first asked for."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in (x.split() for x in ranks.splitlines() if x)}
        self.library = tiktoken.Encoding("local", pat_str=PIECES, mergeable_ranks=table, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.library.encode_ordinary(piece), np.int32).tobytes()
        if len(piece) <= 64:  # longer ones hardly come back
            if len(self) >= CACHED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        ids = (b"".join(map(self.__getitem__, split_pieces(c))) for c in chunks(text))
        return np.frombuffer(b"".join(ids), np.int32)


@lru_cache(maxsize=2)
def load_encoder(ranks: bytes) -> Encoder:
    """One encoder per worker process and rank file."""
    return Encoder(ranks)


def chunks(text: str, size: int = CHUNK) -> list[str]:
    """The text in parts of about ``size`` characters that encode on their own."""
    out, at = [], 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        out.append(text[at : cut.start()])
        at = cut.start()
    return [*out, text[at:]]


def _ranks(docs: DataFrame, path: str):
    with open(path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, ranks: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``tokens``, the ids of each whole text. A null text is encoded as an empty
    one. ``ranks`` is a rank file on the driver's disk; a column named ``tokens`` is replaced."""
    table = _ranks(docs, ranks)

    def compute(texts: pa.Array) -> list:
        encoder = load_encoder(table.value)
        ids = [encoder.encode(t or "") for t in texts.to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, np.concatenate(ids))]

    return add_columns(docs, "text", compute, "tokens array<int>", keep=keep)


def decode_tokens(encoded: DataFrame, ranks: str, keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the raw bytes that each row's ``tokens`` stand for. They are
    bytes, not text: a run of ids may end within a character. Null tokens give no bytes."""
    table = _ranks(encoded, ranks)

    def compute(tokens: pa.Array) -> list:
        decode = load_encoder(table.value).library.decode_bytes
        return [pa.array([decode(ids or []) for ids in tokens.to_pylist()], pa.binary())]

    return add_columns(encoded, "tokens", compute, "decoded binary", keep=keep)


def round_trip(docs: DataFrame, ranks: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``tokens`` and ``decoded``, as from ``encode_texts`` and ``decode_tokens``, by a single
    worker process for each task instead of two."""
    table = _ranks(docs, ranks)

    def compute(texts: pa.Array) -> list:
        encoder = load_encoder(table.value)
        ids = [encoder.encode(t or "") for t in texts.to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        decoded = pa.array([encoder.library.decode_bytes(x.tolist()) for x in ids], pa.binary())
        return [pa.ListArray.from_arrays(ends, np.concatenate(ids)), decoded]

    return add_columns(docs, "text", compute, "tokens array<int>, decoded binary", keep=keep)


def encoding_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """One row per document: its number of tokens, and digests of its ids and of the bytes that
    they decode to."""
    ids = F.concat_ws(",", F.col("tokens").cast("array<string>"))
    return round_trip(docs, ranks, keep=["doc_id"]).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_corpus(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``tokens`` and ``exact``: whether the ids decode to the text, byte for
    byte (a null text is an empty one)."""
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return round_trip(docs.select("doc_id", "text"), ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", same.alias("exact")
    )
