"""Aggregations of the star-schema job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str = "itunes_id") -> DataFrame:
    """Distinct non-NULL values of ``key`` as exact text (no trimming, zeros kept)."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def grouped_average(df: DataFrame, by: str, value: str = "rating", alias: str = "average_rating") -> DataFrame:
    """Mean of ``value`` per group, one vote per row; NULL forms its own group."""
    return df.groupBy(by).agg(F.avg(value).alias(alias))


def lookup_success_summary(results: DataFrame) -> DataFrame:
    """One row: keys, hits, misses, errors and whether every lookup succeeded.

    ``all_ok`` is true when there are no keys.
    """
    return results.agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count_if(F.col("ok")).cast("bigint").alias("hits"),
        F.count_if(~F.col("ok") & F.col("error").isNull()).cast("bigint").alias("misses"),
        F.count_if(F.col("error").isNotNull()).cast("bigint").alias("errors"),
        F.coalesce(F.bool_and("ok"), F.lit(True)).alias("all_ok"),
    )
