"""Ready-made jobs over a folder of source tables, one function per job.

Every function takes ``(spark, folder)``, where ``folder`` holds ``reviews.parquet``,
``podcasts.parquet``, ``categories.parquet`` and ``lookup_responses.parquet``, and returns a
DataFrame. The metadata service is replayed from ``lookup_responses`` (the audit of a
recorded run). Jobs that write (staged files, stores) write under a fresh folder below
``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castfold import schemas
from castfold.functions.documents import first_result, is_json_object, result_count
from castfold.functions.timestamps import parse_timestamp_ntz
from castfold.functions.text import clean_text
from castfold.functions.urls import build_lookup_url
from castfold.operators.aggregates import lookup_success_summary as success_summary
from castfold.operators.cleaning import drop_incomplete_rows as drop_incomplete
from castfold.operators.cleaning import map_string_columns
from castfold.operators.keys import number_rows
from castfold.operators.limits import limit_keys
from castfold.operators.lookup import round_report
from castfold.plans import enrichment, reports, star
from castfold.plans.star_inputs import StarInputs
from castfold.sources import fs
from castfold.workspace import materialize, scratch_path


def clean_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews with the text rules applied to every string column; nothing dropped."""
    return map_string_columns(StarInputs(spark, folder).raw_reviews, clean_text)


def parse_review_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw review time with its parsed wall-clock timestamp (NULL if invalid)."""
    raw = StarInputs(spark, folder).raw_reviews.select("created_at").distinct()
    return raw.select("created_at", parse_timestamp_ntz("created_at").alias("parsed"))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews without any missing value (NULL, or NaN rating)."""
    return drop_incomplete(StarInputs(spark, folder).raw_reviews)


def number_rows_densely(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews numbered 1..N in a declared order, independent of partitioning."""
    raw = StarInputs(spark, folder).raw_reviews
    order = ["podcast_id", "created_at", "author_id", "title", "content", "rating"]
    return number_rows(raw, order, "row_id", offset=0)


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column and rows dropped per source table by cleaning."""
    s = StarInputs(spark, folder)
    return (
        reports.cleaning_loss(s.raw_reviews, "reviews", ("created_at",))
        .unionByName(reports.cleaning_loss(s.raw_podcasts, "podcasts"))
        .unionByName(reports.cleaning_loss(s.raw_categories, "categories"))
    )


def repeated_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw review rows occurring more than once, with their number of copies."""
    return reports.repeated_rows(StarInputs(spark, folder).raw_reviews)


def shared_itunes_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Directory keys carried by two or more podcasts, with those podcasts."""
    return reports.shared_itunes_ids(StarInputs(spark, folder).raw_podcasts)


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Podcasts whose cleaned reviews cannot enter the fact table, and why."""
    s = StarInputs(spark, folder)
    return reports.orphan_reviews(s.clean_reviews, s.clean_podcasts, s.raw_podcasts)


# -- keys and lookup --------------------------------------------------------------------
def extract_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lookup keys of the raw podcasts, handed over as a text key list."""
    s = StarInputs(spark, folder)
    return enrichment.staged_keys(s.keys, scratch_path(spark, "keys"))


def key_list_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup key list written as one text column and read back unchanged."""
    return extract_lookup_keys(spark, folder)


def limit_lookup_keys(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n smallest lookup keys in text order, for trial runs."""
    return limit_keys(StarInputs(spark, folder).keys, n)


def lookup_request_urls(spark: SparkSession, folder: str, base_url: str = enrichment.DEFAULT_BASE_URL) -> DataFrame:
    """One request URL per lookup key."""
    keys = StarInputs(spark, folder).keys
    return keys.select("itunes_id", build_lookup_url(base_url, "itunes_id").alias("url"))


def enrich_itunes_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """One result per key from the stored metadata lookup: attempts, ok, document, error."""
    return StarInputs(spark, folder).results


def http_lookup_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Every request the lookup made, with status, body and whether it failed."""
    return StarInputs(spark, folder).records.select("itunes_id", "attempt", "status", "body", "failed")


def lookup_success_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, hits, misses, errors and whether every lookup succeeded."""
    return success_summary(StarInputs(spark, folder).results)


def lookup_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per (status, outcome), with the keys involved."""
    return reports.lookup_failure_report(StarInputs(spark, folder).records)


def retry_failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, failures and hits per retry round of the lookup."""
    return round_report(StarInputs(spark, folder).records)


def first_lookup_result(spark: SparkSession, folder: str) -> DataFrame:
    """First element and size of the results list of every JSON answer."""
    responses = StarInputs(spark, folder).responses
    return responses.where(is_json_object("body")).select(
        "request_id", "itunes_id", result_count("body").cast("int").alias("result_count"),
        first_result("body").alias("first_result"),
    )


def extract_document_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The ten metadata fields of each stored document as text."""
    return star.document_fields(StarInputs(spark, folder).results).drop("document")


def strict_document_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Document values that a strict cast to the dimension's types would reject."""
    return star.cast_failures(star.document_fields(StarInputs(spark, folder).results))


# -- star schema ------------------------------------------------------------------------
def _quarantine_build(spark: SparkSession, folder: str) -> str:
    """Store ``d_podcasts`` and ``d_podcasts_quarantine``, which together hold every candidate row."""
    candidates = materialize(StarInputs(spark, folder).candidates, "dimension-candidates")
    dim, bad = star.build_dimension(candidates, mode="quarantine")
    out = scratch_path(spark, "dimension")
    star.quarantine_rows(bad).write.mode("overwrite").parquet(f"{out}/d_podcasts_quarantine")
    dim.write.mode("overwrite").parquet(f"{out}/d_podcasts")
    return out


def build_podcast_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine build: violations to a side table, the passing rows to ``d_podcasts``."""
    return spark.read.parquet(f"{_quarantine_build(spark, folder)}/d_podcasts")


def quarantined_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The side table of the quarantine build: rejected rows with their documents and reasons."""
    return spark.read.parquet(f"{_quarantine_build(spark, folder)}/d_podcasts_quarantine")


def dimension_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate dimension rows breaking a constraint, with one flag per reason."""
    bad = star.violating(StarInputs(spark, folder).candidates)
    return bad.select("itunes_id", "podcast_id", *star.REASONS)


def duplicate_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys on two or more candidate rows, with their podcasts."""
    return reports.duplicate_key_report(StarInputs(spark, folder).candidates)


def required_column_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in the required columns of each table a refresh would write."""
    s = StarInputs(spark, folder)
    tables = {
        "s_reviews": s.clean_reviews,
        "s_podcasts_kaggle": s.clean_podcasts,
        "s_categories": s.clean_categories,
        "s_podcasts_itunes": enrichment.hits(s.results).select(F.col("document").alias("metadata")),
        "f_reviews": s.fact,
        "d_podcasts": s.candidates,
    }
    parts = []
    for name, df in tables.items():
        key = schemas.KEYS.get(name)
        cols = list(schemas.REQUIRED[name])
        if key is not None and key != schemas.SURROGATE.get(name) and key not in cols:
            cols.append(key)
        parts.append(reports.required_nulls(name, df, cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rating_by_advisory(spark: SparkSession, folder: str) -> DataFrame:
    """Average fact rating per content advisory rating of podcasts with metadata."""
    s = StarInputs(spark, folder)
    return star.rating_by(s.clean_reviews, s.clean_podcasts, s.dim, "advisory_rating")


def review_metadata_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact with its podcast's metadata attributes (NULL without metadata)."""
    s = StarInputs(spark, folder)
    cols = ("podcast_id", "rating", "author_id", "created_at")
    return reports.review_metadata_wide(s.facts_with(*reports.WIDE_ATTRIBUTES, how="left", review_columns=cols))


def rating_by_explicitness(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and average rating per explicitness value."""
    return reports.rating_by_attribute(StarInputs(spark, folder).totals_with("explicitness"), "explicitness")


def rating_by_primary_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and average rating per primary genre."""
    return reports.rating_by_attribute(StarInputs(spark, folder).totals_with("primary_genre"), "primary_genre")


def rating_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and average rating per storefront country."""
    return reports.rating_by_attribute(StarInputs(spark, folder).totals_with("country"), "country")


def rating_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and average rating per genre of the podcast's genre list."""
    return reports.rating_by_genre(StarInputs(spark, folder).totals_with("genres"))


def rating_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and average rating per release year of the podcast."""
    return reports.rating_by_release_year(StarInputs(spark, folder).totals_with("release_date"))


def rating_by_track_count_band(spark: SparkSession, folder: str) -> DataFrame:
    """Podcasts, reviews and average rating per power-of-ten band of track count."""
    return reports.rating_by_track_count_band(StarInputs(spark, folder).totals_with("track_count"))


def rating_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Podcasts, reviews and average rating per staged podcast category."""
    s = StarInputs(spark, folder)
    return reports.rating_by_category(s.clean_reviews, s.clean_podcasts, s.clean_categories)


def rating_distribution_by_advisory(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and share per star rating within each advisory rating."""
    totals = StarInputs(spark, folder).totals_with("advisory_rating", by=("rating",))
    return reports.rating_distribution(totals, "advisory_rating")


def monthly_review_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, distinct reviewers and average rating per month of writing."""
    return reports.monthly_review_volume(StarInputs(spark, folder).fact)


def podcast_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewed podcast: reviews, reviewers, average rating, first and last review."""
    s = StarInputs(spark, folder)
    return reports.podcast_review_summary(s.clean_reviews, s.clean_podcasts)


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: reviews, podcasts, average rating given and active period."""
    return reports.author_activity(StarInputs(spark, folder).fact)


def top_rated_podcasts(spark: SparkSession, folder: str, min_reviews: int = 20, top: int = 10) -> DataFrame:
    """The best-rated podcasts among those with enough reviews, ranked without ties."""
    s = StarInputs(spark, folder)
    return reports.top_rated_podcasts(reports.podcast_review_summary(s.clean_reviews, s.clean_podcasts), min_reviews, top)


def metadata_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the fact table the dimension describes, by rows and podcasts."""
    s = StarInputs(spark, folder)
    described = s.dim.select("itunes_id").distinct().withColumn("described", F.lit(True))
    totals = star.review_totals(s.clean_reviews, s.clean_podcasts).join(described, "itunes_id", "left")
    return reports.metadata_coverage(totals)


def metadata_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Why each cleaned podcast without a dimension row lacks one."""
    s = StarInputs(spark, folder)
    return reports.metadata_gaps(s.clean_podcasts, s.results, s.dim)


def approx_distinct_reviewers_per_podcast(spark: SparkSession, folder: str, log_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate per podcast, capped by the group's fact rows.

    The sketches keep small groups as lists, which makes them all but exact. They are built
    per podcast from the reviews (partial sketches merged map-side), then attached to the
    podcast rows; a podcast listed twice keeps its estimate and doubles its fact rows.
    """
    s = StarInputs(spark, folder)
    per_podcast = s.clean_reviews.groupBy("podcast_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author_id", log_registers)).alias("_estimate"), F.count(F.lit(1)).alias("_n")
    )
    keyed = s.clean_podcasts.select("podcast_id", "itunes_id").where(F.col("itunes_id").isNotNull())
    return per_podcast.join(keyed, "podcast_id", "inner").groupBy("podcast_id", "itunes_id").agg(
        F.least(F.max("_estimate"), F.sum("_n")).cast("bigint").alias("authors_estimate")
    )


def approx_rating_quantiles_by_advisory(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile rating per advisory rating, from counts per podcast and rating."""
    counts = StarInputs(spark, folder).totals_with("advisory_rating", by=("rating",))
    counts = counts.groupBy("advisory_rating", "rating").agg(F.sum("_n").alias("_n"))
    # The windows run over one row per rating value, not over reviews.
    group = Window.partitionBy("advisory_rating")
    upto = group.orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"_upto": F.sum("_n").over(upto), "_all": F.sum("_n").over(group)})
    quantile = lambda q: F.min(F.when(F.col("_upto") >= q * F.col("_all"), F.col("rating")))
    return ranked.groupBy("advisory_rating").agg(
        F.max("_all").cast("bigint").alias("reviews"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90")
    )


# -- whole job and streams ----------------------------------------------------------------
def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh into a fresh output folder, the service replayed from the audit table."""
    from castfold.plans.refresh import refresh_star_schema as run

    s = StarInputs(spark, folder)
    inputs = {t: f"{folder.rstrip('/')}/{t}.parquet" for t in ("reviews", "podcasts", "categories")}
    return run(spark, inputs, scratch_path(spark, "refresh"), transport=enrichment.recorded_service(s.responses))


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = scratch_path(spark, label)
    return f"{base}/sink", f"{base}/checkpoint"


def _arriving(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Where a stream finds the files of ``table``, and their names: it is one file, or a folder of files."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    return (path, "*") if fs.is_folder(spark, path) else (folder, f"{table}.parquet")


def stream_clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews cleaned as a stream into a checkpointed sink."""
    from castfold import streaming

    sink, ckpt = _stream_dirs(spark, "stream-clean")
    return streaming.stream_clean_reviews(streaming.review_stream(spark, *_arriving(spark, folder, "reviews")), sink, ckpt)


def stream_review_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews appended to the fact table as a stream, continuing review numbers."""
    from castfold import streaming

    sink, ckpt = _stream_dirs(spark, "stream-fact")
    podcasts = StarInputs(spark, folder).clean_podcasts
    return streaming.review_fact_append(streaming.review_stream(spark, *_arriving(spark, folder, "reviews")), podcasts, sink, ckpt)


def stream_rating_by_advisory(spark: SparkSession, folder: str) -> DataFrame:
    """The advisory-rating average kept up to date as reviews stream in."""
    from castfold import streaming

    s = StarInputs(spark, folder)
    sink, ckpt = _stream_dirs(spark, "stream-advisory")
    return streaming.rating_by_advisory_stream(
        streaming.review_stream(spark, *_arriving(spark, folder, "reviews")), s.clean_podcasts, s.dim, sink, ckpt
    )


def stream_daily_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per day of writing, emitted once a day closes after a lateness allowance."""
    from castfold import streaming

    sink, ckpt = _stream_dirs(spark, "stream-daily")
    return streaming.daily_review_counts(streaming.review_stream(spark, *_arriving(spark, folder, "reviews")), sink, ckpt)


def stream_metadata_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata looked up for each key the first time it arrives in the podcast stream."""
    from castfold import streaming
    from castfold.operators.lookup import MetadataLookup

    s = StarInputs(spark, folder)
    base = scratch_path(spark, "stream-lookup")
    lookup = MetadataLookup(f"{base}/store", enrichment.recorded_service(s.responses), s.base_url)
    return streaming.metadata_lookup_stream(streaming.podcast_stream(spark, *_arriving(spark, folder, "podcasts")), lookup, f"{base}/checkpoint")


def lookup_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latency of the recorded service answers per status, to size lookup concurrency."""
    return reports.lookup_latency_report(StarInputs(spark, folder).responses)


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many facts and reviewed podcasts the staged category table describes."""
    s = StarInputs(spark, folder)
    return reports.category_coverage(star.review_totals(s.clean_reviews, s.clean_podcasts), s.clean_categories)
