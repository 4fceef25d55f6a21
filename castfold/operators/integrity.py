"""Constraint checks run as actions on materialized rows before anything is written.

Parquet tables do not enforce NOT NULL or primary keys, so the checks are explicit: one
aggregate for the NULL counts of all required columns, and one grouped count for keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """A write was rejected because its rows break a declared constraint."""


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the number of NULLs in each listed column (0 included)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])


def check_not_null(df: DataFrame, columns: Sequence[str], table: str) -> None:
    """Raise ``ConstraintViolation`` when a required column holds NULL."""
    if not columns:
        return
    row = null_counts(df, columns).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise ConstraintViolation(f"{table}: NULL in required columns {bad}")


def duplicate_keys(df: DataFrame, key: Sequence[str] | str, existing: DataFrame | None = None) -> DataFrame:
    """Keys on two or more rows, with their row count.

    With ``existing`` (the stored table on append), a key already stored counts as one more
    row. The count is a partial-then-final aggregate, so a hot key is combined map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    if existing is not None:
        stored = existing.select(*keys).distinct().withColumn("_stored", F.lit(1))
        counted = counted.join(stored, keys, "left").select(
            *keys, (F.col("row_count") + F.coalesce(F.col("_stored"), F.lit(0))).cast("bigint").alias("row_count")
        )
    return counted.where(F.col("row_count") > 1)


def check_primary_key(
    df: DataFrame, key: Sequence[str] | str, table: str, existing: DataFrame | None = None
) -> None:
    """Raise ``ConstraintViolation`` when a key repeats in the batch or against stored rows."""
    dupes = duplicate_keys(df, key, existing).limit(5).collect()
    if dupes:
        raise ConstraintViolation(f"{table}: repeated primary key, e.g. {[r.asDict() for r in dupes]}")
