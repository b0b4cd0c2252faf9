"""The corpus operators over a tables folder with ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Tokenizer files are read from the folder ``tokenizers``, by default the one that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm import (
    bpe, decontamination, language_id, line_dedup, merkle, ngram_join, quality_classifier, quality_rules,
    secrets, sharding, token_alignment, token_counts, vector_search,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    """The path of a tokenizer file."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and its number of links."""
    return ngram_join.near_duplicates(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, learned from good and unlabelled documents."""
    docs, labels = (table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality_classifier.quality_scores(docs, labels)


def token_budgets(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, and which documents exceed a context of 1,024 tokens."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return token_counts.token_budget_report(table(spark, tables_dir, "documents"), path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document by its most frequent character n-grams."""
    return language_id.language_report(table(spark, tables_dir, "documents"))


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document in a shuffled corpus of 24 shards."""
    return sharding.shard_plan(table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of any document, exactly or nearly."""
    return line_dedup.line_report(table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other random strings in each document."""
    return secrets.secret_report(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether the rules keep it."""
    docs, labels = (table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality_rules.quality_verdicts(docs, labels)


def encoding_digests(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of each document and the bytes they decode to, as digests."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    return bpe.encoding_digests(table(spark, tables_dir, "documents"), path)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and whether it is contaminated."""
    return decontamination.contamination_report(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every vector whose id 50 divides."""
    vectors = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.nearest(vectors, F.col("id") % 50 == 0)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common the matches are."""
    files = (tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(table(spark, tables_dir, "documents"), *files)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof for each document that it is part of the dataset."""
    return merkle.proof_report(table(spark, tables_dir, "documents"))
