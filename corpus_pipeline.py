"""Turn a folder of raw documents into packed training sequences.

``STAGES`` run in order: toxic documents go, one document of each near-duplicate group stays,
documents with benchmark passages go, personal data is masked, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castfold.llm.contamination import drop_contaminated
from castfold.llm.near_duplicates import keep_one_of_each_group
from castfold.llm.packing import pack_documents
from castfold.llm.personal_data import mask_personal_data
from castfold.llm.queries import toxicity_model
from castfold.llm.toxicity import drop_toxic
from castfold.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones finds toxic go."""
    return drop_toxic(docs, toxicity_model(spark, docs, folder))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which at least a twentieth stems from the benchmark go."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masking changes the length of a text, so ``n_chars`` is counted anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of a sequence carries its text, as the earlier stages left it."""
    return pack_documents(docs, with_text=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("personal_data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
