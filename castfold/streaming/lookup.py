"""Metadata lookup driven by arriving podcast rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castfold import schemas
from castfold.operators.lookup import MetadataLookup


def podcast_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RAW_PODCASTS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def metadata_lookup_stream(stream: DataFrame, lookup: MetadataLookup, checkpoint: str) -> DataFrame:
    """Request each key the first time it appears; keys with a stored result are skipped.

    The lookup store remembers requested keys across batches and restarts, and each batch's
    answers are stored once before the batch commits.
    """

    def look_up(batch: DataFrame, epoch_id: int) -> None:
        lookup.run(batch.select("itunes_id"), fail_on_error=False)

    query = stream.select("itunes_id").writeStream.foreachBatch(look_up).option("checkpointLocation", checkpoint)
    q = query.trigger(availableNow=True).start()
    q.awaitTermination()
    results = lookup.stored_results(stream.sparkSession)
    if results is None:
        return stream.sparkSession.createDataFrame([], "itunes_id string, attempts int, ok boolean, document string, error string")
    return results
