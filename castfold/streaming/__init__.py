"""Structured Streaming versions of the incremental jobs.

Sources are folders that receive new Parquet files; every job keeps its progress in a
checkpoint folder, so a stopped query resumes without losing or repeating rows. Jobs that
number rows or call the metadata service use ``foreachBatch`` with idempotent, per-batch
writes keyed by the batch id.
"""

from castfold.streaming.reviews import (
    daily_review_counts,
    rating_by_advisory_stream,
    review_fact_append,
    review_stream,
    stream_clean_reviews,
)
from castfold.streaming.retries import DelayedLookup
from castfold.streaming.lookup import metadata_lookup_stream, podcast_stream

__all__ = [
    "DelayedLookup",
    "daily_review_counts",
    "metadata_lookup_stream",
    "podcast_stream",
    "rating_by_advisory_stream",
    "review_fact_append",
    "review_stream",
    "stream_clean_reviews",
]
