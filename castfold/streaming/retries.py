"""Metadata lookups for arriving podcasts that ask again days later when the service failed.

A run takes the podcast rows that have arrived since the last one, and sends one request for every new key
and for every key that failed some days ago. It is meant to run daily, and does so also when nothing arrives.
Stream progress, new keys and answers are all stored, so waiting keys survive a stop, and a run that
is repeated asks only for what has no stored answer.

Layout under the store folder::

    arrived/batch=<id>/           keys of one micro-batch
    requests/run=<n>/             one row per request, with its day and outcome
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castfold.functions.documents import first_result
from castfold.functions.urls import build_lookup_url
from castfold.operators.lookup import attempt_failed
from castfold.sources import fs


class DelayedLookup:
    """Looks up each arriving key once, and again ``delay_days`` after a failure, ``max_attempts`` times in all."""

    def __init__(self, store: str, transport, base_url: str, delay_days: int = 2, max_attempts: int = 3) -> None:
        self.store, self.transport, self.base_url = store.rstrip("/"), transport, base_url
        self.delay_days, self.max_attempts = delay_days, max_attempts

    def _stored(self, spark: SparkSession, kind: str, schema: str) -> DataFrame:
        folder = f"{self.store}/{kind}"
        whole = [f"{folder}/{n}" for n in fs.list_names(spark, folder, dirs=True) if fs.is_complete(spark, f"{folder}/{n}")]
        return spark.read.schema(schema).parquet(*whole) if whole else spark.createDataFrame([], schema)

    def _requests(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark, "requests", "itunes_id string, attempt int, day date, failed boolean, document string")

    def waiting(self, spark: SparkSession) -> DataFrame:
        """Keys to be asked for again: ``itunes_id``, the number of the next ``attempt`` and the day it is ``due``."""
        last = self._requests(spark).groupBy("itunes_id").agg(F.max_by(F.struct("attempt", "day", "failed"), "attempt").alias("last"))
        open_keys = last.where(F.col("last.failed") & (F.col("last.attempt") < self.max_attempts))
        return open_keys.select("itunes_id", (F.col("last.attempt") + 1).alias("attempt"), F.date_add("last.day", self.delay_days).alias("due"))

    def run(self, arrivals: DataFrame, day: dt.date, checkpoint: str) -> None:
        """Process what ``arrivals``, a stream of rows with ``itunes_id``, holds by now, and send the requests of ``day``."""
        spark = arrivals.sparkSession

        def note(batch: DataFrame, epoch_id: int) -> None:
            keys = batch.select("itunes_id").where("itunes_id IS NOT NULL").distinct()
            keys.write.mode("overwrite").parquet(f"{self.store}/arrived/batch={epoch_id}")

        query = arrivals.select("itunes_id").writeStream.foreachBatch(note).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()

        known = self._requests(spark).select("itunes_id").distinct()
        new = self._stored(spark, "arrived", "itunes_id string").distinct().join(known, "itunes_id", "left_anti")
        due = self.waiting(spark).where(F.col("due") <= F.lit(day)).select("itunes_id", "attempt")
        asked = new.select("itunes_id", F.lit(1).alias("attempt")).unionAll(due)
        if asked.isEmpty():
            return
        answered = self.transport.fetch(asked.withColumn("url", build_lookup_url(self.base_url, "itunes_id")))
        failed = attempt_failed()
        run = len(fs.list_names(spark, f"{self.store}/requests", dirs=True))
        answered.select(
            "itunes_id", F.col("attempt").cast("int").alias("attempt"), F.lit(day).alias("day"), failed.alias("failed"),
            F.when(~failed, first_result("body")).alias("document"),
        ).write.parquet(f"{self.store}/requests/run={run}")

    def results(self, spark: SparkSession) -> DataFrame:
        """One row per requested key: ``first_request``, ``last_request``, ``attempts``, ``ok`` and ``document``."""
        per_key = self._requests(spark).groupBy("itunes_id").agg(
            F.min("day").alias("first_request"), F.max("day").alias("last_request"), F.max("attempt").alias("attempts"), F.max("document").alias("document")
        )
        return per_key.select("itunes_id", "first_request", "last_request", "attempts", F.col("document").isNotNull().alias("ok"), "document")
