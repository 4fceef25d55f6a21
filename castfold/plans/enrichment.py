"""Metadata enrichment: distinct keys -> optional trial limit -> lookup -> stored documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castfold.operators.aggregates import distinct_keys, lookup_success_summary
from castfold.operators.limits import limit_keys
from castfold.operators.lookup import MetadataLookup, ReplayTransport
from castfold.sources.keylist import read_key_list, write_key_list

DEFAULT_BASE_URL = "https://lookup.example.invalid/lookup"

log = logging.getLogger(__name__)


def lookup_keys(raw_podcasts: DataFrame) -> DataFrame:
    """Distinct non-NULL ``itunes_id`` of the raw (uncleaned) podcasts, as exact text."""
    return distinct_keys(raw_podcasts, "itunes_id")


def staged_keys(keys: DataFrame, path: str) -> DataFrame:
    """Hand the key list over as a one-column text file and read it back as text."""
    write_key_list(keys, path)
    return read_key_list(keys.sparkSession, path)


def recorded_service(responses: DataFrame) -> ReplayTransport:
    """Transport answering from an audit table of service responses."""
    return ReplayTransport(responses.select("request_id", "itunes_id", "attempt", "status", "body"))


def enrich_keys(
    keys: DataFrame,
    transport,
    store: str,
    base_url: str = DEFAULT_BASE_URL,
    n_limit: int | None = None,
    max_attempts: int = 3,
    fail_on_error: bool = True,
) -> DataFrame:
    """Fetch one document per key; returns ``itunes_id, attempts, ok, document, error``.

    Results, request records and documents are stored under ``store`` before anything else
    reads them. With ``fail_on_error`` the job fails after storing when a key ended in error.
    """
    lookup = MetadataLookup(store, transport, base_url, max_attempts)
    results = lookup.run(limit_keys(keys, n_limit), fail_on_error=fail_on_error)
    flag = lookup_success_summary(results).select("all_ok").first()[0]
    log.info("metadata lookup: all keys succeeded = %s", flag)
    return results


def hits(results: DataFrame) -> DataFrame:
    return results.where(F.col("document").isNotNull())
