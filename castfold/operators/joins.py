"""The star schema's equi-joins.

No join forces a broadcast: the planner broadcasts a side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (statically, or at runtime with adaptive
execution), and otherwise sort-merges. Joins of the review table split hot keys explicitly
(``castfold.operators.skew``), so a heavily reviewed podcast never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from castfold.operators.skew import split_hot_join


def join_on_json_key(documents: DataFrame, podcasts: DataFrame, key: str = "itunes_id") -> DataFrame:
    """Left join that keeps every document; podcast columns are NULL without a match.

    A document matching k podcast rows gives k rows.
    """
    return documents.join(podcasts, key, "left")


def join_resolve_key(
    reviews: DataFrame,
    keys: DataFrame,
    on: str = "podcast_id",
    key: str = "itunes_id",
    key_source: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Give each review its podcast's ``key``.

    Inner join on ``on``: reviews of unknown podcasts vanish and a podcast listed twice
    repeats its reviews. Podcast rows without ``key`` never match. A podcast holding a large
    share of the reviews is spread over many tasks (``split_hot_join``); ``key_source`` is an
    optional cheap source of the review keys to find such podcasts, and ``spread_by`` names the columns that
    spread their reviews.
    """
    return split_hot_join(reviews, keys.select(on, key).where(keys[key].isNotNull()), on, "inner", key_source=key_source, spread_by=spread_by)


def join_fact_dimension(fact: DataFrame, dim: DataFrame, key: str = "itunes_id") -> DataFrame:
    """Attach dimension attributes to every fact; facts without a dimension row keep NULLs."""
    return fact.join(dim, key, "left")


def semi_join_in(fact: DataFrame, dim: DataFrame, key: str = "itunes_id") -> DataFrame:
    """Keep facts whose key occurs in the dimension (``key IN (SELECT key FROM dim)``)."""
    return fact.join(dim.select(key), key, "left_semi")
