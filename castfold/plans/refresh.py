"""The whole job as one Spark application: raw tables in, star schema out.

clean sources -> look up metadata for distinct keys -> stage -> build fact and dimension ->
check every constraint -> replace the six tables (and the dimension quarantine table).

All candidate tables are materialized and checked before the first table is written, so a
constraint failure leaves the previous refresh intact. Numbering follows a declared order
and the lookup answers are stored, so a rerun over the same input writes identical tables.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castfold import schemas
from castfold.operators.aggregates import lookup_success_summary
from castfold.operators.keys import number_rows
from castfold.operators.limits import limit_keys
from castfold.operators.lookup import HttpTransport, MetadataLookup
from castfold.plans import cleaning, enrichment, star
from castfold.sources.tables import StarSchemaStore
from castfold.sources.versions import Version, VersionedTables
from castfold.workspace import materialize

log = logging.getLogger(__name__)

SOURCES = ("reviews", "podcasts", "categories")
QUARANTINE = "d_podcasts_quarantine"


def build_star_schema(
    spark: SparkSession,
    inputs: dict[str, str],
    output: str,
    base_url: str = enrichment.DEFAULT_BASE_URL,
    transport=None,
    input_format: str = "parquet",
    fail_on_lookup_error: bool = False,
    input_options: dict[str, dict[str, str]] | None = None,
    n_limit: int | None = None,
) -> Iterator[tuple[str, DataFrame]]:
    """The six tables of a full refresh and the dimension's quarantine by name, checked but not yet written.

    Each is built when it is asked for. The reviews come last: what is wrong with a smaller table shows before
    the largest ones are built.

    ``inputs`` maps ``reviews``, ``podcasts`` and ``categories`` to source paths. ``input_options``
    holds reader options by source, such as the table of a database file. Each refresh looks
    up its keys anew (the ``n_limit`` smallest, for trial runs); only one that stopped part-way
    is resumed from ``{output}/lookup``. ``transport`` defaults to HTTP.
    """
    missing = [s for s in SOURCES if s not in inputs]
    if missing:
        raise ValueError(f"missing inputs: {missing}")
    options = input_options or {}
    raw = {s: spark.read.format(input_format).options(**options.get(s, {})).load(inputs[s]) for s in SOURCES}
    store = StarSchemaStore(spark, f"{output}/tables")

    reviews = cleaning.clean_reviews(raw["reviews"])
    podcasts = cleaning.clean_podcasts(raw["podcasts"])
    categories = cleaning.clean_categories(raw["categories"])

    lookup = MetadataLookup(f"{output}/lookup", transport or HttpTransport(), base_url)
    keys = enrichment.lookup_keys(cleaning.with_declared_types(raw["podcasts"], schemas.RAW_PODCASTS))
    results = lookup.run(limit_keys(keys, n_limit),
                         fail_on_error=fail_on_lookup_error, reuse=False)
    summary = lookup_success_summary(results)
    summary.write.mode("overwrite").parquet(f"{output}/lookup_summary")
    all_ok = spark.read.parquet(f"{output}/lookup_summary").first()["all_ok"]
    log.info("metadata lookup: all keys succeeded = %s", all_ok)

    podcasts_stored = materialize(podcasts, "s_podcasts_kaggle")
    candidates = materialize(star.dimension_candidates(results, podcasts_stored), "d_podcasts_candidates")
    dim, quarantine = star.build_dimension(candidates, mode="quarantine")
    yield QUARANTINE, star.quarantine_rows(quarantine)
    documents = enrichment.hits(results).select(F.col("document").alias("metadata"))
    small = {
        "s_podcasts_kaggle": podcasts_stored,
        "s_categories": materialize(categories, "s_categories"),
        "s_podcasts_itunes": number_rows(documents, None, "metadata_staging_id"),
        "d_podcasts": dim,
    }
    for name, rows in small.items():
        yield name, store.validate(name, rows)
    staged, facts = star.staged_reviews_and_facts(reviews, podcasts_stored, raw["reviews"].select("podcast_id"))
    yield "s_reviews", store.validate("s_reviews", staged)
    yield "f_reviews", store.validate("f_reviews", facts)


def refresh_star_schema(spark: SparkSession, inputs: dict[str, str], output: str, **settings) -> DataFrame:
    """Replace the tables under ``{output}/tables``; returns ``(table_name, row_count)`` of each.

    ``settings`` are those of ``build_star_schema``.
    """
    store = StarSchemaStore(spark, f"{output}/tables")
    store.declare()
    tables = dict(build_star_schema(spark, inputs, output, **settings))
    quarantine = tables.pop(QUARANTINE)
    for name, df in tables.items():
        store.replace(name, df, validated=True)
    quarantine.write.mode("overwrite").parquet(store.path(QUARANTINE))
    return store.row_counts()


def publish_star_schema(spark: SparkSession, inputs: dict[str, str], output: str, store: VersionedTables | None = None, **settings) -> Version:
    """Publish the tables of a full refresh together, as the next version of ``{output}/versions``.

    Readers keep the version before until all tables are stored, also when the refresh stops half-way;
    the next refresh needs no clean-up. ``settings`` are those of ``build_star_schema``.
    """
    store = store or VersionedTables(spark, f"{output}/versions")
    built, entries = {}, {}
    for name, df in build_star_schema(spark, inputs, output, **settings):
        built[name] = df
        if name == "f_reviews":
            entries |= _store_reviews(store, built["s_podcasts_kaggle"], built["s_reviews"], df)
        elif name != "s_reviews":
            entries[name] = store.write(name, df)
    return store.publish(entries)


def _store_reviews(store: VersionedTables, podcasts: DataFrame, staged: DataFrame, facts: DataFrame) -> dict[str, dict]:
    """``s_reviews`` and ``f_reviews`` for ``publish``: what both hold under the same numbers is stored once."""
    with_key = staged.groupBy("podcast_id").count().join(podcasts.where("itunes_id IS NOT NULL"), "podcast_id", "left_semi")
    last = with_key.agg(F.sum("count")).first()[0] or 0
    both = store.write("f_reviews", facts.where(F.col("review_id") <= last))
    shared = Version(store.spark, 0, {"s_reviews": both, "f_reviews": both})
    tables = {"s_reviews": staged, "f_reviews": facts}
    return {name: store.write(name, rows.where(F.col("review_id") > last), after=shared) for name, rows in tables.items()}
