"""Row-preserving cleaning operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_string_columns(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every ``StringType`` column, keys included; other columns untouched.

    One projection, so the whole step stays in a single code-generated stage.
    """
    targets = {f.name: fn(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(targets) if targets else df


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop a row when any column is NULL, or NaN in a floating-point column.

    An empty string is a value, not a missing one, and is kept.
    """
    return df.dropna(how="any")
