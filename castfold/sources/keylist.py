"""The lookup key list as a one-column, headerless text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_key_list(keys: DataFrame, path: str, key: str = "itunes_id") -> None:
    """Write the keys as one headerless text column (a sharded folder), replacing it."""
    keys.select(key).write.mode("overwrite").text(path)


def read_key_list(spark: SparkSession, path: str, key: str = "itunes_id") -> DataFrame:
    """Read the key list back as text: leading zeros survive, nothing becomes a number.

    Each line is one key, so the list is read in parallel and never passes through one
    machine.
    """
    return spark.read.text(path).withColumnRenamed("value", key)
