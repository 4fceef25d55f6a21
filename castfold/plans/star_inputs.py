"""Lazily built pieces of the star-schema job over one folder of source tables.

Each piece is built at most once per instance; the metadata lookup is run once and stored
under a fresh scratch folder, so every consumer reads the same stored answers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from castfold.operators.lookup import MetadataLookup
from castfold.plans import cleaning, enrichment, star
from castfold.workspace import scratch_path


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Source table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class StarInputs:
    def __init__(self, spark: SparkSession, folder: str, base_url: str = enrichment.DEFAULT_BASE_URL):
        self.spark = spark
        self.folder = folder
        self.base_url = base_url

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return cleaning.with_declared_types(self.source("reviews"), cleaning.schemas.RAW_REVIEWS)

    @cached_property
    def raw_podcasts(self) -> DataFrame:
        return cleaning.with_declared_types(self.source("podcasts"), cleaning.schemas.RAW_PODCASTS)

    @cached_property
    def raw_categories(self) -> DataFrame:
        return cleaning.with_declared_types(self.source("categories"), cleaning.schemas.RAW_CATEGORIES)

    @cached_property
    def responses(self) -> DataFrame:
        return self.source("lookup_responses")

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw_reviews)

    @cached_property
    def clean_podcasts(self) -> DataFrame:
        return cleaning.clean_podcasts(self.raw_podcasts)

    @cached_property
    def clean_categories(self) -> DataFrame:
        return cleaning.clean_categories(self.raw_categories)

    @cached_property
    def keys(self) -> DataFrame:
        return enrichment.lookup_keys(self.raw_podcasts)

    @cached_property
    def lookup(self) -> MetadataLookup:
        """The lookup over this folder's keys, stored in a folder of this instance."""
        store = scratch_path(self.spark, "lookup")
        return MetadataLookup(store, enrichment.recorded_service(self.responses), self.base_url)

    @cached_property
    def results(self) -> DataFrame:
        return self.lookup.run(self.keys, fail_on_error=False)

    @cached_property
    def records(self) -> DataFrame:
        _ = self.results
        return self.lookup.stored_records(self.spark)

    @cached_property
    def candidates(self) -> DataFrame:
        return star.dimension_candidates(self.results, self.clean_podcasts)

    @cached_property
    def dim(self) -> DataFrame:
        return star.passing(self.candidates)

    def facts_with(self, *attributes: str, how: str = "inner", review_columns=("podcast_id", "rating")) -> DataFrame:
        """Fact rows with dimension attributes, joined once over the reviews."""
        return star.facts_with_dimension(
            self.clean_reviews, self.clean_podcasts, self.dim, list(attributes), how, review_columns,
            key_source=self.raw_reviews.select("podcast_id"),
        )

    def totals_with(self, *attributes: str, by: tuple[str, ...] = (), how: str = "inner") -> DataFrame:
        """Per-podcast review totals (``_n``, ``_s``) with dimension attributes."""
        totals = star.review_totals(self.clean_reviews, self.clean_podcasts, by)
        return totals.join(self.dim.select("itunes_id", *attributes), "itunes_id", how)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_rows(self.clean_reviews, self.clean_podcasts, self.raw_reviews.select("podcast_id"))
