"""Streaming jobs over arriving review files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castfold import schemas
from castfold.operators.integrity import check_not_null
from castfold.operators.keys import number_rows
from castfold.plans import cleaning, star
from castfold.sources import fs


def review_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw reviews as a stream of the Parquet files of ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schemas.RAW_REVIEWS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run_available(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_reviews(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Clean every arriving row into a Parquet sink (exactly once through the sink log).

    Processes what is available and stops; returns the sink's rows.
    """
    cleaned = cleaning.clean_reviews(stream)
    _run_available(cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink))
    return stream.sparkSession.read.parquet(sink)


def _stored_end(spark: SparkSession, offsets: str, before_epoch: int) -> int:
    done = [
        n for n in fs.list_names(spark, offsets, dirs=True)
        if n.startswith("epoch=") and int(n[6:]) < before_epoch and fs.is_complete(spark, f"{offsets}/{n}")
    ]
    if not done:
        return 0
    row = spark.read.parquet(*[f"{offsets}/{n}" for n in done]).agg(F.max("end_id")).first()
    return int(row[0] or 0)


def review_fact_append(stream: DataFrame, podcasts: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append cleaned, key-resolved reviews to a fact table, continuing review numbers.

    Each micro-batch is written to its own ``epoch=<id>`` folder with overwrite, and its last
    number is recorded beside it, so a replayed batch rewrites the same rows and numbers.
    ``podcasts`` (cleaned) is a fixed table joined to every batch.
    """
    offsets = f"{table.rstrip('/')}_offsets"

    def append(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = star.fact_rows(cleaning.clean_reviews(batch), podcasts)
        check_not_null(rows, ["itunes_id", "podcast_id"], "f_reviews")
        start = _stored_end(spark, offsets, epoch_id)
        numbered = number_rows(rows, None, "review_id", offset=start)
        numbered.write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")
        end = spark.read.parquet(f"{table}/epoch={epoch_id}").agg(F.max("review_id")).first()[0]
        spark.createDataFrame([(epoch_id, int(end if end is not None else start))], "epoch long, end_id long").write.mode(
            "overwrite"
        ).parquet(f"{offsets}/epoch={epoch_id}")

    _run_available(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))
    spark = stream.sparkSession
    if not fs.list_names(spark, table, dirs=True):
        return spark.createDataFrame([], schemas.F_REVIEWS)
    return spark.read.parquet(table).select("review_id", *star.FACT_COLUMNS)


def rating_by_advisory_stream(stream: DataFrame, podcasts: DataFrame, dim: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Running ``advisory_rating, reviews, average_rating`` kept in checkpointed state.

    Every trigger rewrites the sink with the complete, current aggregate.
    """
    joined = star.facts_with_dimension(cleaning.clean_reviews(stream), podcasts, dim, ["advisory_rating"])
    agg = joined.groupBy("advisory_rating").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg("rating").alias("average_rating")
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    _run_available(agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint))
    return stream.sparkSession.read.parquet(sink)


def wall_time_instant(col: Column) -> Column:
    """The wall-clock time of a ``timestamp_ntz`` as a ``timestamp`` at UTC, zone-independent."""
    seconds = (
        F.unix_date(F.to_date(col)).cast("bigint") * 86400
        + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)
    )
    return F.timestamp_seconds(seconds)


def daily_review_counts(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "2 days") -> DataFrame:
    """Reviews per calendar day of writing, emitted once a day closes.

    The watermark trails the newest review time by ``lateness``; a day's count is final and
    written when the watermark passes the day's end, and later rows for it are dropped.
    Reviews dated over a day ahead of the clock are left out, or they would close all days before.
    """
    events = cleaning.clean_reviews(stream).select(wall_time_instant(F.col("created_at")).alias("event_time")).where(
        F.col("event_time") <= F.current_timestamp() + F.expr("INTERVAL 1 DAY")
    )
    counts = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
        .select(F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("day"), "reviews")
    )
    _run_available(counts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", sink))
    return stream.sparkSession.read.parquet(sink)
