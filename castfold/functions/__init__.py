"""Column expressions. Every function returns a ``Column`` that stays inside the JVM."""

from castfold.functions.text import clean_text, replace_special_chars, strip_non_ascii
from castfold.functions.timestamps import parse_timestamp_ntz, timestamp_text_is_valid
from castfold.functions.documents import (
    DOCUMENT_FIELDS,
    document_field_texts,
    first_result,
    genres_array,
    genres_literal_array,
    is_json_object,
    result_count,
    results_list,
    strict_double_ok,
    strict_int_ok,
    strict_timestamp_ok,
)
from castfold.functions.urls import build_lookup_url

__all__ = [
    "DOCUMENT_FIELDS",
    "build_lookup_url",
    "clean_text",
    "document_field_texts",
    "first_result",
    "genres_array",
    "genres_literal_array",
    "is_json_object",
    "parse_timestamp_ntz",
    "replace_special_chars",
    "result_count",
    "results_list",
    "strict_double_ok",
    "strict_int_ok",
    "strict_timestamp_ok",
    "strip_non_ascii",
    "timestamp_text_is_valid",
]
