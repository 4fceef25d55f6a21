"""DataFrame operators: cleaning steps, dense keys, constraint checks, joins, lookups."""

from castfold.operators.cleaning import drop_incomplete_rows, map_string_columns
from castfold.operators.keys import number_rows
from castfold.operators.integrity import (
    ConstraintViolation,
    check_not_null,
    check_primary_key,
    duplicate_keys,
    null_counts,
)
from castfold.operators.joins import (
    join_fact_dimension,
    join_on_json_key,
    join_resolve_key,
    semi_join_in,
)
from castfold.operators.aggregates import distinct_keys, grouped_average, lookup_success_summary
from castfold.operators.limits import limit_keys

__all__ = [
    "ConstraintViolation",
    "check_not_null",
    "check_primary_key",
    "distinct_keys",
    "drop_incomplete_rows",
    "duplicate_keys",
    "grouped_average",
    "join_fact_dimension",
    "join_on_json_key",
    "join_resolve_key",
    "limit_keys",
    "lookup_success_summary",
    "map_string_columns",
    "null_counts",
    "number_rows",
    "semi_join_in",
]
