"""Expressions over metadata-service answers and the documents they carry.

An answer body is ``{"resultCount": n, "results": [doc, ...]}``. Only ``results`` is
trusted; ``resultCount`` is never consulted. A document is one element of ``results``.

Scalars are read as text first and cast afterwards. A typed ``from_json`` field would turn
a malformed number into NULL silently; reading text keeps the strict checks explicit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castfold.functions.timestamps import ISO_TIMESTAMP_PATTERN, parse_timestamp_ntz

# Output column name -> top-level document key, in the dimension's column order.
DOCUMENT_FIELDS = {
    "collection_id": "collectionId",
    "artist_name": "artistName",
    "price": "collectionPrice",
    "genres": "genres",
    "primary_genre": "primaryGenreName",
    "explicitness": "collectionExplicitness",
    "advisory_rating": "contentAdvisoryRating",
    "track_count": "trackCount",
    "country": "country",
    "release_date": "releaseDate",
}

_RESULTS_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(T.StringType()))])
_TEXT_FIELDS_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in DOCUMENT_FIELDS.values()])
_GENRES_SCHEMA = T.StructType([T.StructField("genres", T.ArrayType(T.StringType()))])

_DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT_TEXT = r"^[+-]?[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_json_object(body: Column | str) -> Column:
    """True when the body, ignoring surrounding JSON white space, parses as a JSON object.

    The body is read as the first of two elements of a list, before a hash of itself. The parser stops
    where a list ends, so text after the object hides the hash, adds elements or makes the list invalid.
    Repeated keys are fine; single quotes and ``NaN`` are not JSON. The result is never NULL.
    """
    b = _c(body)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(b).cast("string")
    read = F.from_json(F.concat(F.lit("["), b, F.lit(","), mark, F.lit("]")), T.ArrayType(T.StringType()), strict)
    alone = (F.size(read) == 2) & (F.get(read, 1) == mark)
    return F.coalesce(b.rlike(r"^[ \t\n\r]*\{") & alone, F.lit(False))


def results_list(body: Column | str) -> Column:
    """The ``results`` array of an answer, each element as compact JSON text.

    NULL when the body is not an object or has no ``results`` list.
    """
    return F.from_json(_c(body), _RESULTS_SCHEMA).getField("results")


def result_count(body: Column | str) -> Column:
    """Number of elements of ``results``; 0 when the list is empty or absent."""
    return F.coalesce(F.size(results_list(body)), F.lit(0))


def first_result(body: Column | str) -> Column:
    """First element of ``results`` as JSON text, NULL when there is none."""
    return F.get(results_list(body), 0)


def document_field_texts(document: Column | str) -> Column:
    """Struct of the ten document fields as text, keyed by document key.

    A missing key or JSON null is NULL, a string is its decoded value, a number is its JSON
    text and a list is its JSON text. A repeated key keeps its last value.
    """
    return F.from_json(_c(document), _TEXT_FIELDS_SCHEMA)


def genres_array(document: Column | str) -> Column:
    """The ``genres`` list as ``array<string>``; ``[]`` is empty and an absent key is NULL."""
    return F.from_json(_c(document), _GENRES_SCHEMA).getField("genres")


def genres_literal_array(genres_text: Column | str) -> Column:
    """Literal string editing of the list text: strip brackets and split on ``,``.

    Elements keep their JSON quotes and the separator space, so ``["A", "B, C"]`` gives
    ``'"A"'``, ``' "B'`` and ``' C"'``. Spark renders JSON compactly, so elements are
    re-joined with ``", "`` first; ``[]`` gives an empty array.
    """
    arr = F.from_json(_c(genres_text), T.ArrayType(T.StringType()))
    quoted = F.transform(arr, lambda g: F.to_json(F.array(g)).substr(F.lit(2), F.length(F.to_json(F.array(g))) - 2))
    text = F.array_join(quoted, ", ")
    return F.when(F.size(arr) == 0, F.array().cast("array<string>")).otherwise(F.split(text, ","))


def strict_double_ok(text: Column | str) -> Column:
    """NULL, or a decimal number within double range."""
    t = _c(text)
    return t.isNull() | (
        t.rlike(_DOUBLE_TEXT)
        & t.try_cast("double").isNotNull()
        & ~F.isnan(F.coalesce(t.try_cast("double"), F.lit(0.0)))
        & (F.abs(F.coalesce(t.try_cast("double"), F.lit(0.0))) != F.lit(float("inf")))
    )


def strict_int_ok(text: Column | str) -> Column:
    """NULL, or an optional sign and digits within the 32-bit range ('12.0' fails)."""
    t = _c(text)
    return t.isNull() | (t.rlike(_INT_TEXT) & t.try_cast("int").isNotNull())


def strict_timestamp_ok(text: Column | str) -> Column:
    """NULL, or an ISO date-time that parses (offset allowed, dropped on conversion)."""
    t = _c(text)
    return t.isNull() | (F.trim(t).rlike(ISO_TIMESTAMP_PATTERN) & parse_timestamp_ntz(t).isNotNull())
