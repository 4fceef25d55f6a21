"""Declared schemas of the raw inputs and of the six staged and star-schema tables.

``REQUIRED`` lists the NOT NULL and key columns of each table, surrogate numbers excepted
(they are generated, never NULL); ``KEYS`` lists primary keys checked on write.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Raw source tables, every column nullable.
RAW_REVIEWS = _schema(
    ("podcast_id", S, True), ("title", S, True), ("content", S, True),
    ("rating", D, True), ("author_id", S, True), ("created_at", S, True),
)
RAW_PODCASTS = _schema(
    ("podcast_id", S, True), ("itunes_id", S, True), ("slug", S, True),
    ("itunes_url", S, True), ("title", S, True),
)
RAW_CATEGORIES = _schema(("podcast_id", S, True), ("category", S, True))

# Cleaned review rows as staged (before numbering).
CLEAN_REVIEWS = _schema(
    ("podcast_id", S, True), ("title", S, True), ("content", S, True),
    ("rating", D, True), ("author_id", S, True), ("created_at", TS, True),
)

S_REVIEWS = _schema(
    ("review_id", L, False), ("podcast_id", S, False), ("title", S, True), ("content", S, True),
    ("rating", D, True), ("author_id", S, True), ("created_at", TS, True),
)
S_CATEGORIES = _schema(("podcast_id", S, False), ("category", S, True))
S_PODCASTS_KAGGLE = _schema(
    ("podcast_id", S, False), ("itunes_id", S, False), ("slug", S, True),
    ("itunes_url", S, True), ("title", S, True),
)
S_PODCASTS_ITUNES = _schema(("metadata_staging_id", L, False), ("metadata", S, False))
F_REVIEWS = _schema(
    ("review_id", L, False), ("itunes_id", S, False), ("podcast_id", S, False), ("title", S, True),
    ("content", S, True), ("rating", D, True), ("author_id", S, True), ("created_at", TS, True),
)
D_PODCASTS = _schema(
    ("itunes_id", S, False), ("podcast_id", S, False), ("slug", S, True), ("title", S, True),
    ("artist_name", S, False), ("price", D, True), ("genres", T.ArrayType(S), True),
    ("primary_genre", S, True), ("explicitness", S, True), ("advisory_rating", S, True),
    ("track_count", I, True), ("country", S, True), ("release_date", TS, True),
)

TABLES: dict[str, T.StructType] = {
    "s_reviews": S_REVIEWS,
    "s_categories": S_CATEGORIES,
    "s_podcasts_kaggle": S_PODCASTS_KAGGLE,
    "s_podcasts_itunes": S_PODCASTS_ITUNES,
    "f_reviews": F_REVIEWS,
    "d_podcasts": D_PODCASTS,
}

SURROGATE = {"s_reviews": "review_id", "s_podcasts_itunes": "metadata_staging_id", "f_reviews": "review_id"}
KEYS = {"s_reviews": "review_id", "s_podcasts_itunes": "metadata_staging_id", "f_reviews": "review_id", "d_podcasts": "itunes_id"}

REQUIRED: dict[str, list[str]] = {
    name: [f.name for f in schema.fields if not f.nullable and f.name != SURROGATE.get(name)]
    for name, schema in TABLES.items()
}


def ddl(schema: T.StructType) -> str:
    """Column list for ``CREATE TABLE``, NOT NULL included."""
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields
    )
