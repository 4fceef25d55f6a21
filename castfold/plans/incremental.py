"""Bringing a stored star schema up to date with a new state of its sources.

A full refresh asks the metadata service for every key and writes every table anew. An update

* requests only keys that have no stored answer, and those whose last run ended in error;
* compares the new fact and dimension rows with the stored ones as multisets
  (``castfold.operators.changes``), so that kept facts keep their ``review_id``;
* stores only new facts, behind the old ones, unless facts have gone;
* carries the rating totals and the dashboard's summary along, from the changes alone;
* publishes everything together (``castfold.sources.versions``), or nothing if nothing changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castfold import schemas
from castfold.operators.changes import added_rows, copies_by_row, fingerprint, removed_keys
from castfold.operators.keys import number_rows
from castfold.operators.lookup import MetadataLookup
from castfold.plans import cleaning, enrichment, star
from castfold.sources.tables import StarSchemaStore
from castfold.sources.versions import Version, VersionedTables
from castfold.workspace import materialize

TOTALS, SUMMARY = "rating_totals", "rating_summary"
_TOTALS_BY = ["itunes_id", "month", "rating"]
_TEXTS, _PRINTS = ["title", "content"], ["_texts_a", "_texts_b"]
_SUMMARY_BY = ["month", "primary_genre", "advisory_rating"]


@dataclass
class Change:
    """How a table changed: the entry to publish, row counts, and the rows gained and lost."""

    entry: dict
    kept: int
    added: int
    removed: int
    new: DataFrame | None = None
    gone: DataFrame | None = None


def with_text_prints(rows: DataFrame) -> DataFrame:
    """Reviews or facts with 128 bits that stand for their texts when rows are compared."""
    return rows.withColumn("_texts", fingerprint(rows, _TEXTS)).withColumns({c: F.col(f"_texts.{c[-1]}") for c in _PRINTS}).drop("_texts")


def update_table(store: VersionedTables, before: Version | None, table: str, fresh: DataFrame, key: str, texts: DataFrame | None = None) -> Change:
    """Store what turns ``table`` of version ``before`` into the rows of ``fresh``.

    ``key`` identifies stored rows. If ``fresh`` lacks it, it is a surrogate number: stored rows that
    stay keep theirs, and new ones continue from the highest. Of several copies of a row, those
    with the lowest keys stay. With ``texts``, rows that have the texts
    and text prints of ``fresh``, prints are compared in place of texts, and only new rows get theirs.
    """
    columns = [c for c in fresh.columns if c not in _PRINTS]
    compared = [c for c in fresh.columns if c not in _TEXTS] if texts is not None else columns
    check = StarSchemaStore(store.spark, store.root)
    numbered = key not in fresh.columns
    if before is None or table not in before:
        whole = fresh.select(*columns)
        rows = check.validate(table, number_rows(whole, None, key, in_place=True) if numbered else materialize(whole, table))
        return Change(store.write(table, rows), 0, rows.count(), 0, rows)
    stored = before.read(table)
    told_apart = stored
    if texts is not None:
        # Stored, as they are read once to compare them and again to pick the new ones.
        told_apart, fresh = with_text_prints(stored), materialize(fresh.select(*compared), f"{table}-fresh")
    copies = materialize(copies_by_row(told_apart, fresh, compared), f"{table}-copies")
    sums = copies.agg(
        F.coalesce(F.sum(F.least("stored", "fresh")), F.lit(0)).alias("kept"),
        F.coalesce(F.sum(F.greatest(F.col("fresh") - F.col("stored"), F.lit(0))), F.lit(0)).alias("added"),
        F.coalesce(F.sum(F.greatest(F.col("stored") - F.col("fresh"), F.lit(0))), F.lit(0)).alias("removed"),
    ).first()
    change = Change(before.tables[table], sums.kept, sums.added, sums.removed)
    if sums.added:
        new = added_rows(fresh, copies, compared)
        if texts is not None:
            new = new.join(texts.select(*_PRINTS, *_TEXTS).dropDuplicates(_PRINTS), _PRINTS).select(*columns)
        highest = stored.agg(F.max(key)).first()[0] or 0 if numbered else 0
        new = number_rows(new, None, key, offset=highest, in_place=True) if numbered else materialize(new, f"{table}-added")
        change.new = check.validate(table, new)
    if sums.removed:
        keys = materialize(removed_keys(told_apart, copies, compared, key), f"{table}-removed")
        change.gone = stored.join(keys, key, "left_semi")
        kept = stored.join(keys, key, "left_anti")
        # The kept rows and the new ones hold different keys, so the table's key stays unique.
        change.entry = store.write(table, kept if change.new is None else kept.unionByName(change.new))
    elif sums.added:
        change.entry = store.write(table, change.new, after=before)
    return change


def rating_counts(facts: DataFrame) -> DataFrame:
    """Facts per podcast, month and rating: whole numbers, which can be added and taken away exactly."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return facts.groupBy("itunes_id", month, "rating").agg(F.count(F.lit(1)).alias("reviews"))


def rating_summary(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """``reviews`` and ``average_rating`` by month, primary genre and advisory rating."""
    described = totals.join(dimension.select("itunes_id", "primary_genre", "advisory_rating"), "itunes_id")
    return described.groupBy(*_SUMMARY_BY).agg(
        F.sum("reviews").alias("reviews"), (F.sum(F.col("rating") * F.col("reviews")) / F.sum("reviews")).alias("average_rating")
    )


def _updated_totals(before: Version | None, facts: Change) -> DataFrame:
    """The stored totals, plus those of new facts, less those of facts that are gone."""
    parts = []
    if before is not None:
        parts.append(before.read(TOTALS))
    if facts.new is not None:
        parts.append(rating_counts(facts.new))
    if facts.gone is not None:
        parts.append(rating_counts(facts.gone).withColumn("reviews", -F.col("reviews")))
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy(*_TOTALS_BY).agg(F.sum("reviews").alias("reviews")).where("reviews > 0")


def update_star_schema(
    spark: SparkSession, store: VersionedTables, reviews: DataFrame, podcasts: DataFrame, lookup: MetadataLookup
) -> dict[str, Change]:
    """Make the latest version of ``store`` hold the star schema of the raw ``reviews`` and ``podcasts``.

    Returns how ``f_reviews`` and ``d_podcasts`` changed. The first update builds them. Dimension rows that
    break a constraint are left out, as in a quarantine build; documents of keys that have left the
    source no longer count. An update that changes no row publishes no version.
    """
    before = store.open()
    keys = enrichment.lookup_keys(cleaning.with_declared_types(podcasts, schemas.RAW_PODCASTS))
    results = lookup.run(keys, fail_on_error=False, retry_errors=True)
    listed = materialize(cleaning.clean_podcasts(podcasts), "s_podcasts_kaggle")
    dimension = materialize(star.passing(star.dimension_candidates(results, listed)), "d_podcasts")
    # Texts are reduced before the reviews meet their podcasts, so that comparing facts doesn't move them.
    printed = with_text_prints(cleaning.clean_reviews(reviews))
    facts = star.fact_rows(printed, listed, reviews.select("podcast_id"))
    changes = {
        "f_reviews": update_table(store, before, "f_reviews", facts, "review_id", texts=printed),
        "d_podcasts": update_table(store, before, "d_podcasts", dimension, "itunes_id"),
    }
    if before is None or any(c.added or c.removed for c in changes.values()):
        fact_change = changes["f_reviews"]
        unchanged = before is not None and not (fact_change.added or fact_change.removed)
        totals = before.tables[TOTALS] if unchanged else store.write(TOTALS, _updated_totals(before, fact_change))
        stored_totals = spark.read.schema(totals["schema"]).parquet(*totals["folders"])
        store.publish(
            {name: c.entry for name, c in changes.items()} | {TOTALS: totals, SUMMARY: store.write(SUMMARY, rating_summary(stored_totals, dimension))}
        )
    return changes


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """The groups of two summaries side by side; a group missing from one has no reviews there."""
    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    of = lambda new, column: F.max(F.when(F.col("_new") == new, F.col(column)))
    return both.groupBy(*_SUMMARY_BY).agg(
        F.coalesce(of(True, "reviews"), F.lit(0)).alias("reviews"),
        of(True, "average_rating").alias("average_rating"),
        F.coalesce(of(False, "reviews"), F.lit(0)).alias("reviews_before"),
        of(False, "average_rating").alias("average_before"),
    )
