"""Token counts and ids against the tokenizer libraries."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqdock.llm import bpe, token_counts
from seqdock.llm.pieces import split_pieces

TEXTS = [
    None, "", " ", "  two  blanks \n\n\tand tabs ", "I'm they're we'LL 's", "naïve café Straße", "日本語のテキスト 한국어",
    "𝒳𝒴 \U0001f600 emoji", "x" * 3000, "ab" * 900 + "\r\n" + " " * 50, "12345 6.7 ١٢٣", "end<|endoftext|>start <|endoftext|>",
    "\x1c\x85　 odd spaces", "The and attion to thanedble the, anea. " * 800, "<|endoftext|>",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")


def test_counts_equal_the_library(docs, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in token_counts.token_budget_report(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 1024)


def test_stored_prefixes_answer_cuts_and_budgets(docs, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    stored = token_counts.store_prefix_counts(docs, path)
    rows = stored.select("text", "prefix_tokens", token_counts.bytes_within(20).alias("fits"),
                         token_counts.tokens_of_prefix(F.lit(3)).alias("three")).collect()
    for text, prefix, fits, three in rows:
        data = (text or "").encode()
        assert len(prefix) == len(data) + 1
        assert three == (prefix[3] if len(data) >= 3 else None)
        assert prefix[fits] <= 20 and all(n > 20 for n in prefix[fits + 1 :])
        at = 0
        for piece in split_pieces(text or "") if "<|" not in (text or "") else ():
            for k in range(1, min(len(piece), 40) + 1):  # every cut inside a piece, encoded by itself
                cut = at + len(piece[:k].encode())
                assert prefix[cut] - prefix[at] == len(library.encode(piece[:k], add_special_tokens=False).ids)
            at += len(piece.encode())


def test_stored_prefixes_equal_the_encoded_cuts(spark, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = [(t or "")[:150] for t in TEXTS] + [
        "a  b", "a   \n\n  b \t c\t\td", "\u3000\u3000x \u3000 y", "we're they've he'll 'tis 'r", " " * 70 + "x",
        "a!  <|endoftext|>  b<|endoftext|><|endoftext|> <|endof",
    ]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, prefix in token_counts.store_prefix_counts(docs, path).select("text", "prefix_tokens").collect():
        cuts = [text[:k] for k in range(len(text) + 1)]
        assert [prefix[len(c.encode())] for c in cuts] == [len(library.encode(c, add_special_tokens=False).ids) for c in cuts]


def test_ids_equal_the_library_and_decode_to_the_text(docs, folder, monkeypatch):
    path = f"{folder}/byte_bpe_multi_50k.tiktoken"
    monkeypatch.setattr(bpe, "CHUNK", 100)
    with open(path, "rb") as f:
        library = bpe.load_encoder(f.read()).library
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for row in bpe.encoding_digests(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == digest(",".join(map(str, ids)).encode())
        assert row.decoded_sha256 == digest(text.encode())


def test_long_texts_are_cut_where_the_pattern_cuts():
    text = "One two  three. 'tis x 4 five\n six " * 60
    parts = bpe.chunks(text, 30)
    assert len(parts) > 20 and "".join(parts) == text
    assert [p for c in parts for p in split_pieces(c)] == split_pieces(text)


def test_no_rows(docs, folder):
    none = docs.where("false")
    assert bpe.encoding_digests(none, f"{folder}/byte_bpe_multi_50k.tiktoken").count() == 0
    assert token_counts.count_tokens(none, f"{folder}/byte_bpe_50k.json").count() == 0
