"""The corpus operators applied to a folder that holds ``documents.parquet`` and its companions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castfold.llm.contamination import contamination
from castfold.llm.language_model import train_language_model
from castfold.llm.lexical_search import search_documents
from castfold.llm.licences import find_licences
from castfold.llm.near_duplicates import near_duplicate_groups
from castfold.llm.packing import pack_documents
from castfold.llm.personal_data import FORMATS, find_personal_data
from castfold.llm.secret_filter import find_secrets
from castfold.llm.shards import assign_shards
from castfold.llm.text_quality import text_quality
from castfold.llm.token_counts import count_section_tokens
from castfold.llm.toxicity import REJECT_FROM, score_toxicity, train_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, all spans and a digest of those found by format."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*FORMATS))
    return found.select("doc_id", *map(count, FORMATS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(_table(spark, folder, "documents").select("doc_id", "source", "n_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence that every piece of every document goes to."""
    return pack_documents(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stems from the benchmark."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def _held_out(folds: int = 4) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> dict[int, float]:
    """A model of the labelled documents, without the quarter that is held out to measure it."""
    labels = _table(spark, folder, "labels").where(~_held_out()).select("doc_id", "toxic")
    return train_toxicity(docs, labels)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))


def section_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines.

    Without ``vocabulary``, the 50k byte-level one in the folder ``TOKENIZER_DIR`` is used.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(_table(spark, folder, "documents"), vocabulary)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every possible credential in the documents, with the chance that it is one."""
    return find_secrets(_table(spark, folder, "documents"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return text_quality(_table(spark, folder, "documents"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licences(_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a language model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    model = train_language_model(docs.where(~_held_out(7)))
    return model.score(docs).select(
        "doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
