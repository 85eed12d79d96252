"""Ready-to-run text jobs over a folder of Parquet tables.

Each function takes a session and the folder holding ``documents.parquet`` and,
where needed, ``labels.parquet`` or ``benchmark.parquet``. Rank files come from
the folder that the environment variable TOKENIZER_DIR names, which every
executor must have.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackwatch.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    language_model,
    lexical_search,
    line_dedup,
    near_duplicates,
    personal_data,
    secrets,
    toxicity,
)
from rackwatch.sources.tables import table_path


def ranks_file() -> str:
    """Rank file of the multilingual byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(folds: int) -> Column:
    """Fold of a document, from its id; rows without an id are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)), F.lit(0))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents never trains the model."""
    docs = table(spark, data_dir, "documents")
    found = language_id.detect_languages(docs, language_id.train(docs, fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    return byte_bpe.token_digests(table(spark, data_dir, "documents"), ranks_file())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under word counts and under the attention model."""
    docs = table(spark, data_dir, "documents")
    scores = language_model.language_model_scores(docs, fold(5) != 1, ranks_file())
    return scores.select("doc_id", (fold(5) == 1).alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the passages in question."""
    return decontamination.benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat a similar line elsewhere."""
    return line_dedup.duplicate_lines(table(spark, data_dir, "documents"))


def secret_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and random-looking tokens in every document."""
    return secrets.secret_digests(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents never trains the model."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(docs, table(spark, data_dir, "labels"), fold(5) != 0)
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def personal_data_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, payment cards and phone numbers in every document."""
    return personal_data.personal_data_digests(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by a similarity of at least 0.9 over three-word shingles."""
    return jaccard_join.similar_documents(table(spark, data_dir, "documents"), words=3, percent=90)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item by its terms."""
    return lexical_search.best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by a similarity of at least 0.85 over five-word shingles, and which of each group stays."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), words=5, percent=85)
