"""Building and querying the star schema: ``d_podcasts`` and ``f_reviews``.

The dimension comes from stored metadata documents left-joined to cleaned podcasts. Every
candidate row carries its constraint checks as columns, so the same plan serves the strict
build (fail on any violation), the quarantine build (violations to a side table) and the
violation reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castfold.functions.documents import (
    document_field_texts,
    genres_array,
    strict_double_ok,
    strict_int_ok,
    strict_timestamp_ok,
)
from castfold.functions.timestamps import parse_timestamp_ntz
from castfold.operators.aggregates import grouped_average
from castfold.operators.integrity import ConstraintViolation
from castfold.operators.joins import join_fact_dimension, join_on_json_key, join_resolve_key, semi_join_in
from castfold.operators.keys import number_rows
from castfold.operators.skew import split_hot_join
from castfold.workspace import materialize

DIM_COLUMNS = [
    "itunes_id", "podcast_id", "slug", "title", "artist_name", "price", "genres", "primary_genre",
    "explicitness", "advisory_rating", "track_count", "country", "release_date",
]
FACT_COLUMNS = ["itunes_id", "podcast_id", "title", "content", "rating", "author_id", "created_at"]
#: Short columns that tell the reviews of a podcast apart.
REVIEW_IDENTITY = ["author_id", "created_at", "rating"]
REASONS = ["no_podcast", "no_artist", "repeated_key", "bad_cast"]


def document_fields(results: DataFrame) -> DataFrame:
    """The ten fields of each stored document as text, with the key it was requested under."""
    f = document_field_texts("document")
    return results.where(F.col("document").isNotNull()).select(
        "itunes_id",
        "document",
        f.getField("collectionId").alias("collection_id"),
        f.getField("artistName").alias("artist_name"),
        f.getField("collectionPrice").alias("price"),
        f.getField("genres").alias("genres"),
        f.getField("primaryGenreName").alias("primary_genre"),
        f.getField("collectionExplicitness").alias("explicitness"),
        f.getField("contentAdvisoryRating").alias("advisory_rating"),
        f.getField("trackCount").alias("track_count"),
        f.getField("country").alias("country"),
        f.getField("releaseDate").alias("release_date"),
    )


def cast_failures(fields: DataFrame) -> DataFrame:
    """Document values a strict cast to the dimension's types would reject."""
    checks = F.array(
        F.struct(F.lit("price").alias("field"), F.col("price").alias("value"), strict_double_ok("price").alias("ok")),
        F.struct(F.lit("track_count").alias("field"), F.col("track_count").alias("value"), strict_int_ok("track_count").alias("ok")),
        F.struct(F.lit("release_date").alias("field"), F.col("release_date").alias("value"), strict_timestamp_ok("release_date").alias("ok")),
    )
    return (
        fields.select("itunes_id", F.explode(checks).alias("c"))
        .where(~F.col("c.ok"))
        .select("itunes_id", F.col("c.field").alias("field"), F.col("c.value").alias("value"))
    )


def dimension_candidates(results: DataFrame, podcasts: DataFrame) -> DataFrame:
    """All joined rows of the dimension build, typed, with one boolean column per reason.

    Documents without ``collectionId`` are skipped. Keys compare as exact text.
    """
    fields = document_fields(results)
    docs = fields.where(F.col("collection_id").isNotNull()).select(
        F.col("collection_id").alias("itunes_id"),
        "document",
        "artist_name",
        F.when(strict_double_ok("price"), F.col("price").try_cast("double")).alias("price"),
        genres_array("document").alias("genres"),
        "primary_genre",
        "explicitness",
        "advisory_rating",
        F.when(strict_int_ok("track_count"), F.col("track_count").try_cast("int")).alias("track_count"),
        "country",
        parse_timestamp_ntz("release_date").alias("release_date"),
        (~(strict_double_ok("price") & strict_int_ok("track_count") & strict_timestamp_ok("release_date"))).alias("bad_cast"),
    )
    joined = join_on_json_key(docs, podcasts.select("itunes_id", "podcast_id", "slug", "title"), "itunes_id")
    # Rows per key by a partial/final aggregate (combined map-side even for a hot key).
    per_key = joined.groupBy("itunes_id").agg(F.count(F.lit(1)).alias("_rows"))
    return joined.join(per_key, "itunes_id", "left").select(
        *DIM_COLUMNS,
        "document",
        F.col("podcast_id").isNull().alias("no_podcast"),
        F.col("artist_name").isNull().alias("no_artist"),
        (F.col("_rows") > 1).alias("repeated_key"),
        "bad_cast",
    )


def violating(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("no_podcast") | F.col("no_artist") | F.col("repeated_key") | F.col("bad_cast"))


def passing(candidates: DataFrame) -> DataFrame:
    return candidates.where(~(F.col("no_podcast") | F.col("no_artist") | F.col("repeated_key") | F.col("bad_cast"))).select(*DIM_COLUMNS)


def quarantine_rows(violations: DataFrame) -> DataFrame:
    """The side table of a quarantine build: each rejected row, its whole document and the reasons.

    The document keeps the values that failed a cast.
    """
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in REASONS]))
    return violations.select("itunes_id", "podcast_id", "slug", "title", "document", reasons.alias("reasons"))


def build_dimension(candidates: DataFrame, mode: str = "strict") -> tuple[DataFrame, DataFrame]:
    """Split candidates into dimension rows and violations.

    ``strict`` (default) raises ``ConstraintViolation`` when any row violates; ``quarantine``
    returns the violations with their reasons for a side table. Never an inner join in
    disguise: violating rows are reported, not silently dropped.
    """
    if mode not in ("strict", "quarantine"):
        raise ValueError("mode must be 'strict' or 'quarantine'")
    bad = violating(candidates)
    if mode == "strict":
        sample = bad.select("itunes_id", "podcast_id", *REASONS).limit(5).collect()
        if sample:
            raise ConstraintViolation(f"d_podcasts: rows violate constraints, e.g. {[r.asDict() for r in sample]}")
    return passing(candidates), bad


def fact_rows(reviews: DataFrame, podcasts: DataFrame, key_source: DataFrame | None = None) -> DataFrame:
    """Cleaned reviews given their podcast's ``itunes_id`` (no surrogate number yet).

    ``key_source`` optionally gives the raw ``podcast_id`` column, a cheap place to count
    reviews per podcast when looking for heavily reviewed ones. Further columns of ``reviews`` come last.
    """
    further = [c for c in reviews.columns if c not in FACT_COLUMNS]
    return join_resolve_key(reviews, podcasts, "podcast_id", "itunes_id", key_source, REVIEW_IDENTITY).select(*FACT_COLUMNS, *further)


def staged_reviews_and_facts(reviews: DataFrame, podcasts: DataFrame, key_source: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``s_reviews`` and ``f_reviews`` of cleaned ``reviews``, each numbered 1..N, the same on every run.

    The texts are moved once for both: every review meets its podcast's keys, and the result is stored. Each part
    starts with reviews that have no key (``staged`` only), followed by those with one (both tables) and the further
    facts of podcasts listed repeatedly (``facts`` only). So the rows of a kind lie next to each other, and a row's
    place gives its number. Reviews in both tables come first and have the same number in both.
    """
    keys = podcasts.where("itunes_id IS NOT NULL").groupBy("podcast_id").agg(F.sort_array(F.collect_list("itunes_id")).alias("keys"))
    keys = keys.select("podcast_id", F.posexplode("keys").alias("_copy", "itunes_id"))
    joined = split_hot_join(reviews, keys, "podcast_id", "left", key_source=key_source, spread_by=REVIEW_IDENTITY, fixed_parts=True)
    kind = F.when(F.col("_copy").isNull(), 0).when(F.col("_copy") == 0, 1).otherwise(2)
    rows = joined.select(*FACT_COLUMNS, kind.alias("_kind"))
    placed = rows.sortWithinPartitions("_kind", F.xxhash64(*FACT_COLUMNS), *FACT_COLUMNS).withColumn("_tag", F.monotonically_increasing_id())
    stored = materialize(placed.withColumn("_part", F.shiftright("_tag", 33)), "reviews-with-keys")
    runs = stored.groupBy("_kind", "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_tag").alias("_first"))

    def numbered(kinds: tuple[int, int], columns: list[str]) -> DataFrame:
        # One row per kind and part: the window runs over their counts, not the data.
        before = Window.orderBy(F.col("_kind") != 1, "_part").rowsBetween(Window.unboundedPreceding, -1)
        start = (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_start")
        starts = runs.where(F.col("_kind").isin(*kinds)).select("_kind", "_part", start)
        found = stored.where(F.col("_kind").isin(*kinds)).join(F.broadcast(starts), ["_kind", "_part"])
        return found.select((F.col("_tag") + F.col("_start")).alias("review_id"), *columns)

    return numbered((0, 1), reviews.columns), numbered((1, 2), FACT_COLUMNS)


def facts_with_dimension(
    reviews: DataFrame,
    podcasts: DataFrame,
    dim: DataFrame,
    attributes: list[str],
    how: str = "inner",
    review_columns: tuple[str, ...] = ("podcast_id", "rating"),
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Fact rows carrying dimension attributes, with one join over the review table.

    ``(reviews JOIN podcasts) JOIN dim`` equals ``reviews JOIN (podcasts JOIN dim)`` for an
    inner or left dimension join, so the two small sides meet first and the large review
    table is joined once, by broadcast while the podcast side stays under the broadcast
    threshold. ``how="left"`` keeps facts of podcasts without a dimension row.
    """
    keyed = podcasts.select("podcast_id", "itunes_id").where(F.col("itunes_id").isNotNull())
    described = keyed.join(dim.select("itunes_id", *attributes), "itunes_id", how)
    spread_by = [c for c in REVIEW_IDENTITY if c in review_columns]
    return split_hot_join(reviews.select(*review_columns), described, "podcast_id", "inner", key_source=key_source, spread_by=spread_by)


def review_totals(reviews: DataFrame, podcasts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Review count ``_n`` and rating sum ``_s`` per fact-table podcast row (and ``by`` keys).

    Eager aggregation: the review table is reduced map-side to one row per podcast per task
    before anything is shuffled, and is never joined row by row. Joining the totals to the
    podcast rows afterwards repeats them for a podcast listed twice, exactly as its facts
    would be repeated, so sums over the result equal sums over the fact rows.
    """
    per_podcast = reviews.groupBy("podcast_id", *by).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    keyed = podcasts.select("podcast_id", "itunes_id").where(F.col("itunes_id").isNotNull())
    return per_podcast.join(keyed, "podcast_id", "inner")


def build_fact(reviews: DataFrame, podcasts: DataFrame, offset: int = 0, key_source: DataFrame | None = None) -> DataFrame:
    """``f_reviews`` rows numbered ``offset+1..offset+N``, the same numbers on every run."""
    rows = fact_rows(reviews, podcasts, key_source)
    return number_rows(rows, None, "review_id", offset=offset)


def rating_by(reviews: DataFrame, podcasts: DataFrame, dim: DataFrame, attribute: str = "advisory_rating") -> DataFrame:
    """Average fact rating per dimension attribute; facts without metadata are left out.

    Equivalent to joining facts to the dimension (inner) and averaging per ``attribute``, one
    vote per fact row, NULL as its own group. Computed from per-podcast totals, so the review
    table is only aggregated, never joined row by row.
    """
    totals = review_totals(reviews, podcasts).join(dim.select("itunes_id", attribute), "itunes_id", "inner")
    return totals.groupBy(attribute).agg((F.sum("_s") / F.sum("_n")).alias("average_rating"))


def stored_rating_by(facts: DataFrame, dimension: DataFrame, attribute: str = "advisory_rating") -> DataFrame:
    """The same answer as ``rating_by``, from the stored ``f_reviews`` and ``d_podcasts`` alone."""
    known = semi_join_in(facts.select("itunes_id", "rating"), dimension)
    return grouped_average(join_fact_dimension(known, dimension.select("itunes_id", attribute)), attribute)
