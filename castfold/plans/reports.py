"""Analytical reports over the cleaned tables, the lookup and the star schema.

All are declarative aggregations: partial aggregates are combined map-side before the
shuffle, so the heavily reviewed podcast or a prolific author is one more group, not one
overloaded task. Exact distinct counts are two-level aggregations on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castfold.functions.documents import is_json_object, result_count
from castfold.functions.text import clean_text
from castfold.plans.cleaning import clean_columns


def weighted_mean_and_count(totals: DataFrame, *group: str | F.Column) -> DataFrame:
    """``reviews`` and ``average_rating`` from per-podcast totals (``_n`` rows, ``_s`` sum)."""
    return totals.groupBy(*group).agg(
        F.sum("_n").cast("bigint").alias("reviews"), (F.sum("_s") / F.sum("_n")).alias("average_rating")
    )


def rating_by_attribute(totals: DataFrame, attribute: str) -> DataFrame:
    """``attribute, reviews, average_rating`` from per-podcast totals joined to the dimension."""
    return weighted_mean_and_count(totals, attribute)


def rating_by_genre(totals: DataFrame) -> DataFrame:
    """Each fact counts once per distinct genre of its podcast (totals carry ``genres``)."""
    exploded = totals.select("_n", "_s", F.explode(F.array_distinct("genres")).alias("genre"))
    return weighted_mean_and_count(exploded, "genre")


def rating_by_release_year(totals: DataFrame) -> DataFrame:
    return weighted_mean_and_count(totals, F.year("release_date").cast("int").alias("release_year"))


def track_count_band(col: F.Column) -> F.Column:
    """Largest power of ten not above the count (1, 10, 100, ...); 0 for counts <= 0."""
    digits = F.length(col.cast("string"))
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col <= 0, F.lit(0))
        .otherwise(F.pow(F.lit(10), digits - 1).cast("int"))
    ).cast("int")


def rating_by_track_count_band(totals: DataFrame) -> DataFrame:
    return totals.groupBy(track_count_band(F.col("track_count")).alias("band_start")).agg(
        F.count_distinct("itunes_id").cast("bigint").alias("podcasts"),
        F.sum("_n").cast("bigint").alias("reviews"),
        (F.sum("_s") / F.sum("_n")).alias("average_rating"),
    )


def rating_by_category(reviews: DataFrame, podcasts: DataFrame, categories: DataFrame) -> DataFrame:
    """Facts joined to distinct (podcast, category) pairs, so repeated rows never double.

    Reviews are reduced to per-podcast totals first; only small tables are joined.
    """
    from castfold.plans.star import review_totals

    pairs = categories.select("podcast_id", "category").distinct()
    totals = review_totals(reviews, podcasts).join(pairs, "podcast_id", "inner")
    return totals.groupBy("category").agg(
        F.count_distinct("podcast_id").cast("bigint").alias("podcasts"),
        F.sum("_n").cast("bigint").alias("reviews"),
        (F.sum("_s") / F.sum("_n")).alias("average_rating"),
    )


WIDE_ATTRIBUTES = ["artist_name", "primary_genre", "explicitness", "advisory_rating", "track_count", "country", "release_date"]


def review_metadata_wide(left_joined: DataFrame) -> DataFrame:
    """Facts left-joined to the dimension (``star.facts_with_dimension(..., how="left")``)."""
    return left_joined.select("itunes_id", "podcast_id", "rating", "author_id", "created_at", *WIDE_ATTRIBUTES)


def monthly_review_volume(fact: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return fact.groupBy(month).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_distinct("author_id").cast("bigint").alias("authors"),
        F.avg("rating").alias("average_rating"),
    )


def rating_dashboard(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Reviews, authors and average rating by month, primary genre and advisory rating, and by every subset.

    Answers from the stored ``f_reviews`` and ``d_podcasts``; facts without a dimension row are left out.
    ``grouped_by`` names the columns a row is grouped by (``''`` for the total), which tells a NULL value from a
    column that is not grouped by. Ratings are first reduced to one row per author and group, so
    the eight groupings repeat those rows, not the facts.
    """
    by = ["month", "primary_genre", "advisory_rating"]
    described = facts.select("itunes_id", "author_id", "rating", F.trunc("created_at", "month").alias("month")).join(
        dimension.select("itunes_id", "primary_genre", "advisory_rating"), "itunes_id"
    )
    per_author = described.groupBy(*by, "author_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rated"), F.sum("rating").alias("_s")
    )
    return per_author.cube(*by).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by]).alias("grouped_by"),
        F.sum("_n").alias("reviews"),
        F.count_distinct("author_id").alias("authors"),
        F.try_divide(F.sum("_s"), F.sum("_rated")).alias("average_rating"),
    ).select("grouped_by", *by, "reviews", "authors", "average_rating")


def podcast_review_summary(reviews: DataFrame, podcasts: DataFrame) -> DataFrame:
    """Per (podcast, itunes_id) of the fact table, from per-podcast aggregates of the reviews.

    The reviews are aggregated per podcast before any join (distinct authors as a two-level
    aggregate on (podcast, author)); a podcast listed k times has k times the fact rows, the
    same authors, average and period.
    """
    per_podcast = reviews.groupBy("podcast_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("author_id").alias("_authors"),
        F.sum("rating").alias("_s"),
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
    )
    keyed = podcasts.select("podcast_id", "itunes_id").where(F.col("itunes_id").isNotNull())
    return per_podcast.join(keyed, "podcast_id", "inner").groupBy("podcast_id", "itunes_id").agg(
        F.sum("_n").cast("bigint").alias("reviews"),
        F.max("_authors").cast("bigint").alias("authors"),
        (F.sum("_s") / F.sum("_n")).alias("average_rating"),
        F.min("_first").alias("first_review_at"),
        F.max("_last").alias("last_review_at"),
    )


def author_activity(fact: DataFrame) -> DataFrame:
    return fact.groupBy("author_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_distinct("podcast_id").cast("bigint").alias("podcasts"),
        F.avg("rating").alias("average_rating"),
        F.min("created_at").alias("first_review_at"),
        F.max("created_at").alias("last_review_at"),
    )


def top_rated_podcasts(summary: DataFrame, min_reviews: int = 20, top: int = 10) -> DataFrame:
    """Best average rating among podcasts with ``min_reviews`` or more; ranks never tie.

    A top-k: each partition keeps its best ``top`` rows before the final merge, and the
    rank window runs over those ``top`` rows only.
    """
    order = [F.desc("average_rating"), F.desc("reviews"), F.asc("podcast_id"), F.asc("itunes_id")]
    best = summary.where(F.col("reviews") >= min_reviews).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "podcast_id", "itunes_id", "reviews", "average_rating",
    )


def metadata_coverage(totals: DataFrame) -> DataFrame:
    """Coverage from per-podcast totals left-joined to a ``described`` flag of the dimension."""
    described = F.col("described").isNotNull()
    return totals.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(described, F.col("_n")).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("described_rows"),
        F.count_distinct("itunes_id").cast("bigint").alias("podcasts"),
        F.count_distinct(F.when(described, F.col("itunes_id"))).cast("bigint").alias("described_podcasts"),
    ).withColumn(
        "row_share", F.when(F.col("fact_rows") > 0, F.col("described_rows") / F.col("fact_rows"))
    )


def cleaning_loss(raw: DataFrame, table: str, timestamp_columns: tuple[str, ...] = ()) -> DataFrame:
    """Missing values per column after text cleaning (and timestamp parsing), plus '*'."""
    cleaned = clean_columns(raw, timestamp_columns)
    missing = {}
    for f in cleaned.schema.fields:
        m = F.col(f.name).isNull()
        if f.dataType.typeName() in ("double", "float"):
            m = m | F.isnan(f.name)
        missing[f.name] = m
    any_missing = F.lit(False)
    for m in missing.values():
        any_missing = any_missing | m
    counts = cleaned.agg(
        *[F.count_if(m).cast("bigint").alias(c) for c, m in missing.items()],
        F.count_if(any_missing).cast("bigint").alias("*"),
    )
    names = list(missing) + ["*"]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("missing_rows")) for n in names]))
    return counts.select(stacked.alias("s")).select(
        F.lit(table).alias("table_name"), F.col("s.column_name"), F.col("s.missing_rows")
    )


def orphan_reviews(clean_reviews: DataFrame, clean_podcasts: DataFrame, raw_podcasts: DataFrame) -> DataFrame:
    """Podcasts whose cleaned reviews match no cleaned podcast, counted before any join."""
    counted = clean_reviews.groupBy("podcast_id").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    orphans = counted.join(clean_podcasts.select("podcast_id").distinct(), "podcast_id", "left_anti")
    raw_ids = raw_podcasts.select(clean_text(F.col("podcast_id")).alias("podcast_id")).distinct().withColumn("_raw", F.lit(True))
    return orphans.join(raw_ids, "podcast_id", "left").select(
        "podcast_id",
        F.when(F.col("_raw").isNotNull(), F.lit("dropped")).otherwise(F.lit("unknown")).alias("reason"),
        "reviews",
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows occurring more than once (NULL equals NULL, NaN equals NaN) with their copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies")).where("copies > 1")


def lookup_outcome(status: str = "status", body: str = "body") -> F.Column:
    return (
        F.when(F.col(status).isNull(), F.lit("no_response"))
        .when(~is_json_object(F.col(body)), F.lit("not_json"))
        .when(result_count(F.col(body)) == 0, F.lit("empty"))
        .otherwise(F.lit("hit"))
    )


def lookup_failure_report(records: DataFrame) -> DataFrame:
    return records.groupBy("status", lookup_outcome().alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_distinct("itunes_id").cast("bigint").alias("keys"),
    )


def shared_itunes_ids(raw_podcasts: DataFrame) -> DataFrame:
    """Keys carried by two or more distinct podcasts (pairs deduplicated before grouping)."""
    pairs = raw_podcasts.where(F.col("itunes_id").isNotNull()).select("itunes_id", "podcast_id").distinct()
    grouped = pairs.groupBy("itunes_id").agg(
        F.count("podcast_id").cast("bigint").alias("podcasts"),
        F.sort_array(F.collect_list("podcast_id")).alias("podcast_ids"),
    )
    return grouped.where(F.col("podcasts") >= 2)


def rating_distribution(totals: DataFrame, attribute: str = "advisory_rating") -> DataFrame:
    """From per-(podcast, rating) totals joined to the dimension."""
    counts = totals.groupBy(attribute, "rating").agg(F.sum("_n").cast("bigint").alias("reviews"))
    # The window runs over the aggregated (group, rating) rows, a handful per group.
    total = F.sum("reviews").over(Window.partitionBy(attribute))
    return counts.withColumn("share", F.col("reviews") / total)


def duplicate_key_report(candidates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    grouped = candidates.groupBy("itunes_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sort_array(F.collect_list("podcast_id")).alias("podcast_ids"),
    )
    if existing is not None:
        stored = existing.select("itunes_id").distinct().withColumn("_stored", F.lit(1))
        grouped = grouped.join(stored, "itunes_id", "left").withColumn(
            "row_count", (F.col("row_count") + F.coalesce("_stored", F.lit(0))).cast("bigint")
        ).drop("_stored")
    return grouped.where(F.col("row_count") >= 2)


def required_nulls(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns]))
    return counts.select(stacked.alias("s")).select(F.lit(table).alias("table_name"), "s.column_name", "s.null_count")


def metadata_gaps(clean_podcasts: DataFrame, results: DataFrame, dim: DataFrame) -> DataFrame:
    from castfold.functions.documents import document_field_texts

    pairs = clean_podcasts.select("podcast_id", "itunes_id").distinct()
    missing = pairs.join(dim.select("itunes_id").distinct(), "itunes_id", "left_anti")
    res = results.select(
        "itunes_id", "ok", "error", document_field_texts("document").getField("collectionId").alias("_cid")
    )
    tagged = missing.join(res, "itunes_id", "left")
    reason = (
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(~F.coalesce(F.col("ok"), F.lit(False)), F.lit("no_result"))
        .when(F.col("_cid").isNull() | (F.col("_cid") != F.col("itunes_id")), F.lit("key_mismatch"))
        .otherwise(F.lit("violation"))
    )
    return tagged.select("podcast_id", "itunes_id", reason.alias("reason"))


def lookup_latency_report(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Request latency of the metadata service per HTTP status (NULL: no response).

    Percentiles are approximate (rank error about ``1/accuracy``), merged from per-task
    sketches, so a status holding most requests is never gathered into one task.
    """
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy)
    return responses.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count("elapsed_ms").cast("bigint").alias("timed"),
        F.avg("elapsed_ms").alias("avg_ms"),
        q.alias("_q"),
        F.max("elapsed_ms").alias("max_ms"),
    ).select("status", "requests", "timed", "avg_ms", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), "max_ms")


def category_coverage(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of fact rows and of podcasts that have at least one staged category.

    ``totals`` are per-podcast review totals (``star.review_totals``); categories count when a
    cleaned category row names the podcast, whatever its text.
    """
    tagged = categories.select("podcast_id").distinct().withColumn("_cat", F.lit(True))
    joined = totals.join(tagged, "podcast_id", "left")
    has = F.col("_cat").isNotNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(has, F.col("_n")).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("categorized_rows"),
        F.count_distinct("podcast_id").cast("bigint").alias("podcasts"),
        F.count_distinct(F.when(has, F.col("podcast_id"))).cast("bigint").alias("categorized_podcasts"),
    ).withColumn("row_share", F.when(F.col("fact_rows") > 0, F.col("categorized_rows") / F.col("fact_rows")))


def podcast_ratings(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Every podcast of the stored dimension with its number of facts and their average rating."""
    totals = facts.groupBy("itunes_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("average_rating"))
    return dimension.select("itunes_id", "podcast_id", "title", "artist_name", "advisory_rating").join(totals, "itunes_id", "left").fillna(0, ["reviews"])
