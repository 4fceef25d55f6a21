"""Cleaning of the three source tables (narrow: no shuffle, one stage per table).

Order: ASCII and special-character rules on every text column, timestamp parsing of the
listed columns, then rows with any missing value are dropped. Nothing is deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castfold import schemas
from castfold.functions.text import clean_text
from castfold.functions.timestamps import parse_timestamp_ntz
from castfold.operators.cleaning import map_string_columns


def with_declared_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give each column its declared type; a value that cannot be converted becomes NULL."""
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def clean_columns(df: DataFrame, timestamp_columns: Sequence[str] = (), extra_formats: Sequence[str] = ()) -> DataFrame:
    """Text rules on every string column, then the listed columns parsed to ``timestamp_ntz``."""
    cleaned = map_string_columns(df, clean_text)
    if timestamp_columns:
        cleaned = cleaned.withColumns({c: parse_timestamp_ntz(c, extra_formats) for c in timestamp_columns})
    return cleaned


def clean_table(df: DataFrame, timestamp_columns: Sequence[str] = (), extra_formats: Sequence[str] = ()) -> DataFrame:
    """Clean a source table: text rules, timestamps, then drop incomplete rows.

    The text rules keep NULL as NULL and never turn a value into NULL, so completeness of
    every column except the parsed timestamps is tested on the raw values. The test then
    reaches the Parquet scan as ``IsNotNull`` filters, and each text rule runs once per value
    instead of once in the filter and again in the projection. Same rows as cleaning first
    and dropping afterwards.
    """
    complete = F.lit(True)
    for f in df.schema.fields:
        if f.name in timestamp_columns:
            continue
        complete = complete & F.col(f.name).isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            complete = complete & ~F.isnan(f.name)
    cleaned = clean_columns(df.where(complete), timestamp_columns, extra_formats)
    for c in timestamp_columns:
        cleaned = cleaned.where(F.col(c).isNotNull())
    return cleaned


def clean_reviews(raw: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    return clean_table(with_declared_types(raw, schemas.RAW_REVIEWS), ["created_at"], extra_formats)


def clean_podcasts(raw: DataFrame) -> DataFrame:
    return clean_table(with_declared_types(raw, schemas.RAW_PODCASTS))


def clean_categories(raw: DataFrame) -> DataFrame:
    return clean_table(with_declared_types(raw, schemas.RAW_CATEGORIES))
