"""Aligned tokens against a comparison of all token pairs of whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from seqdock.llm import token_alignment as t


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows, files):
    """From the libraries' tokens of whole texts and every pair of tokens."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    alphabet = t._byte_alphabet()
    assert decoders.ByteLevel().decode(["".join(c for c, b in sorted(alphabet.items(), key=lambda x: x[1]) if b < 128)]) == bytes(range(128)).decode()

    def spans(tokens):
        at, out = 0, []
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    docs, counts = [], Counter()
    for _, text in rows:
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            docs.append(None)
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]
        counts.update(set(links))
        groups, ends = [], sorted({e for *_, e in a} & {e for *_, e in b})
        for low, high in zip([0, *ends], ends, strict=False):
            groups.append("|".join(",".join(str(i) for i, s, e in x if low <= s and e <= high) for x in (a, b)))
        docs.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (doc_id, *d[:3], len(d[3]), sum(counts[x] == best[x[0]] for x in d[3]), sum(counts[x] for x in d[3]), d[4]) if d else (doc_id, *[0] * 6, "")
        for (doc_id, _), d in zip(rows, docs, strict=True)
    ]


TEXTS = [
    "The cat sat on the mat.", "the cat  sat\n on   the mat. ", " leading", "trailing   ", "   ", " ", "", None, "\n", "a\n b \t c", "Ünïcode – “quotes” 日本語 テスト 🙂 x",
    "<|endoftext|> and </s> are text", "bad ▁ mark", "non breaking   space", "x" * 3000 + " yy" * 2000, "don't can't 12345 3.14", "  line \u0085 next", "\x1c a \x1f b", "The cat sat on the mat.",
    "aaaa aaaaa aaaaaaa", "é combining", "a ́b", "﻿ start", "\x00 zero \x00",
]


def test_equals_all_pairs(spark, files, monkeypatch):
    rows = [*enumerate(TEXTS), (3, "the cat"), (None, "the cat")]
    docs = spark.createDataFrame([(i, x, 0, 0) for i, x in rows], "doc_id long, text string, chunk int, same int").repartition(3)
    want = sorted(plain(rows, files), key=repr)
    assert sorted(map(tuple, t.align_tokens(docs, *files).collect()), key=repr) == want
    monkeypatch.setattr(t, "CHUNK_BYTES", 100)
    assert sorted(map(tuple, t.align_tokens(docs, *files).collect()), key=repr) == want
    assert t.align_tokens(docs.where("false"), *files).count() == 0


def test_equals_all_pairs_on_documents(spark, files, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("length(text) < 3000")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, t.align_tokens(docs, *files).collect())) == sorted(plain(rows, files))


def test_unlike_bytes_of_equal_length(files):
    aligner = t.Aligner(*files)
    aligner.second_bytes[aligner.second.piece_to_id("▁cat")] = b" dog"  # as a tokenizer that replaces words would
    counts, digests, _, _ = aligner.documents(["the cat", "the mat"])
    assert not counts[0].any() and digests[0] == "" and counts[1].all() and digests[1]
