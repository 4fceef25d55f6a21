"""Distributed metadata lookup with bounded retries and stored progress.

Requests are side effects inside a lazy plan, so every round is written once and all later
steps read that copy: an action, a second consumer or a task retry downstream never sends a
request again. Layout under the store folder::

    rounds/run=<k>/round=<r>/   one record per request made in round r of run k
    results/run=<k>/            one row per key finished by run k

A run requests only keys with no stored result, so a stopped lookup resumes where it left
off, and a restarted run continues from its last stored round.

Transports turn a DataFrame of requests (key, attempt, url) into answers (status, body):

* ``HttpTransport`` issues GET requests from the executors with ``mapInPandas``, one client
  and a bounded thread pool per task, so requests in flight are at most
  ``max_in_flight`` per running task.
* ``ReplayTransport`` answers from recorded responses (an audit table of an earlier run):
  the k-th request for a key gets the recorded attempt k, by an equi-join.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castfold.functions.documents import first_result, is_json_object, result_count
from castfold.functions.urls import build_lookup_url
from castfold.sources import fs

ANSWER_SCHEMA = "itunes_id string, attempt int, url string, status int, body string"
RESULT_COLUMNS = ["itunes_id", "attempts", "ok", "document", "error"]


class LookupFailed(RuntimeError):
    """Raised after results are stored when at least one key ended in error."""


class UrllibClient:
    """Plain HTTP GET client; a connection error or a cut-off answer is reported as no response."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def get(self, url: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            try:
                return err.code, err.read().decode("utf-8", errors="replace")
            except (http.client.HTTPException, OSError):
                return None, None
        except (http.client.HTTPException, OSError):
            return None, None


class HttpTransport:
    """Sends one GET per request from the executors.

    Requests are dealt to ``partitions`` tasks, whatever the size of the key list.
    ``client_factory`` builds the client inside each task (it must be picklable); the default
    uses ``urllib``. Requests within a task run on at most ``max_in_flight`` threads. An
    overall ``max_requests_per_second`` is split evenly across the request partitions, each
    task pacing its own share.
    """

    def __init__(
        self,
        max_in_flight: int = 8,
        timeout: float = 10.0,
        client_factory: Callable | None = None,
        max_requests_per_second: float | None = None,
        partitions: int = 64,
    ):
        if partitions < 1:
            raise ValueError("partitions must be >= 1")
        if max_in_flight < 1:
            raise ValueError("max_in_flight must be >= 1")
        if max_requests_per_second is not None and max_requests_per_second <= 0:
            raise ValueError("max_requests_per_second must be > 0")
        self.max_in_flight = max_in_flight
        self.timeout = timeout
        self.partitions = partitions
        self.client_factory = client_factory
        self.max_requests_per_second = max_requests_per_second

    def fetch(self, requests: DataFrame) -> DataFrame:
        from castfold.workspace import ship_package

        ship_package(requests.sparkSession)
        max_in_flight, timeout, factory = self.max_in_flight, self.timeout, self.client_factory
        interval = 0.0
        if self.max_requests_per_second:
            interval = self.partitions / self.max_requests_per_second

        def run(batches):
            import threading
            import time

            import pandas as pd

            client = factory() if factory is not None else UrllibClient(timeout)
            lock = threading.Lock()
            next_slot = [time.monotonic()]

            def paced_get(url):
                if interval:
                    with lock:
                        wait = next_slot[0] - time.monotonic()
                        next_slot[0] = max(next_slot[0], time.monotonic()) + interval
                    if wait > 0:
                        time.sleep(wait)
                return client.get(url)

            with ThreadPoolExecutor(max_workers=max_in_flight) as pool:
                for pdf in batches:
                    answers = list(pool.map(paced_get, pdf["url"].tolist()))
                    yield pd.DataFrame(
                        {
                            "itunes_id": pdf["itunes_id"],
                            "attempt": pdf["attempt"].astype("int32"),
                            "url": pdf["url"],
                            "status": pd.array([a[0] for a in answers], dtype="Int32"),
                            "body": pd.array([a[1] for a in answers], dtype="string"),
                        }
                    )

        # A stated number of tasks: the keys are few bytes, and would otherwise end up in one.
        dealt = requests.select("itunes_id", "attempt", "url").repartition(self.partitions, "itunes_id")
        return dealt.mapInPandas(run, ANSWER_SCHEMA)


class ReplayTransport:
    """Answers from recorded responses with columns key, attempt, status, body.

    No recorded row for (key, attempt), or one without a status, means no response (and no
    body). Should a (key, attempt) pair be
    recorded twice, the row with the smallest ``order_by`` value answers.
    """

    def __init__(self, responses: DataFrame, order_by: str = "request_id"):
        self.responses = responses
        self.order_by = order_by

    def fetch(self, requests: DataFrame) -> DataFrame:
        recorded = self.responses.groupBy("itunes_id", "attempt").agg(
            F.min_by(F.struct("status", "body"), self.order_by).alias("_r")
        )
        return requests.select("itunes_id", "attempt", "url").join(
            recorded, ["itunes_id", "attempt"], "left"
        ).select(
            "itunes_id",
            "attempt",
            "url",
            F.col("_r.status").alias("status"),
            # A recorded row without a status is a request that got no response.
            F.when(F.col("_r.status").isNotNull(), F.col("_r.body")).alias("body"),
        )


def attempt_failed(status: str = "status", body: str = "body"):
    """An attempt fails when no response arrived or the body is not a JSON object."""
    return F.col(status).isNull() | ~is_json_object(F.col(body))


class MetadataLookup:
    """Fetch one metadata document per key, retrying failed attempts up to ``max_attempts``."""

    def __init__(self, store: str, transport, base_url: str, max_attempts: int = 3):
        if max_attempts < 1:
            raise ValueError("max_attempts must be >= 1")
        self.store = store.rstrip("/")
        self.transport = transport
        self.base_url = base_url
        self.max_attempts = max_attempts

    # -- stored state ---------------------------------------------------------------
    def _finished_runs(self, spark: SparkSession) -> list[int]:
        runs = []
        for name in fs.list_names(spark, f"{self.store}/results", dirs=True):
            if name.startswith("run=") and fs.is_complete(spark, f"{self.store}/results/{name}"):
                runs.append(int(name[4:]))
        return sorted(runs)

    def _round_path(self, run: int, rnd: int) -> str:
        return f"{self.store}/rounds/run={run}/round={rnd}"

    def stored_results(self, spark: SparkSession, since: int = 0) -> DataFrame | None:
        """The newest result of each key from finished runs numbered ``since`` or higher, or None."""
        runs = [r for r in self._finished_runs(spark) if r >= since]
        if not runs:
            return None
        root = f"{self.store}/results"
        stored = spark.read.option("basePath", root).parquet(*[f"{root}/run={r}" for r in runs])
        if len(runs) == 1:
            return stored.select(*RESULT_COLUMNS)
        return stored.groupBy("itunes_id").agg(F.max_by(F.struct(*RESULT_COLUMNS[1:]), "run").alias("_r")).select("itunes_id", "_r.*")

    def stored_records(self, spark: SparkSession) -> DataFrame | None:
        """Every stored request record, with its run and round."""
        paths = []
        for run_name in fs.list_names(spark, f"{self.store}/rounds", dirs=True):
            for rnd_name in fs.list_names(spark, f"{self.store}/rounds/{run_name}", dirs=True):
                p = f"{self.store}/rounds/{run_name}/{rnd_name}"
                if fs.is_complete(spark, p):
                    paths.append(p)
        if not paths:
            return None
        return spark.read.option("basePath", f"{self.store}/rounds").parquet(*paths)

    # -- the run ----------------------------------------------------------------------
    def run(
        self, keys: DataFrame, fail_on_error: bool = True, key: str = "itunes_id", reuse: bool = True, retry_errors: bool = False
    ) -> DataFrame:
        """Look up the non-NULL keys; returns one result for each key asked for, and no other.

        Keys with a stored result aren't requested again; with ``reuse=False`` every key is, so
        that a new run sees the service as it is now, and with ``retry_errors`` those that ended in error are. Either way a run that stopped part-way is
        finished first and its answers count. With ``fail_on_error`` a ``LookupFailed`` is
        raised after storing when any of the keys ended in error.
        """
        spark = keys.sparkSession
        asked = keys.select(F.col(key).alias("itunes_id")).where(F.col("itunes_id").isNotNull()).distinct()
        run = max(self._finished_runs(spark), default=-1) + 1
        since = 0 if reuse else run
        if fs.is_complete(spark, self._round_path(run, 1)):
            self._finish(spark, run, None)
            run += 1
        done = self.stored_results(spark, since)
        known = done if done is None or not retry_errors else done.where("error IS NULL")
        pending = asked if done is None else asked.join(known.select("itunes_id"), "itunes_id", "left_anti")
        if done is None or not pending.isEmpty():
            self._finish(spark, run, pending)
        return self._checked(self.stored_results(spark, since).join(asked, "itunes_id", "left_semi"), fail_on_error)

    def _finish(self, spark: SparkSession, run: int, pending: DataFrame | None) -> None:
        """Request ``pending`` (None: what the stored rounds left open) in rounds and store the results.

        Each round's records are written before the next round starts.
        """
        rounds: list[str] = []
        for rnd in range(1, self.max_attempts + 1):
            path = self._round_path(run, rnd)
            if not fs.is_complete(spark, path):
                if rounds:
                    pending = spark.read.parquet(rounds[-1]).where("failed").select("itunes_id")
                requests = pending.select(
                    "itunes_id",
                    F.lit(rnd).cast("int").alias("attempt"),
                    build_lookup_url(self.base_url, "itunes_id").alias("url"),
                )
                answered = self.transport.fetch(requests)
                answered.withColumn("failed", attempt_failed()).write.mode("overwrite").parquet(path)
            rounds.append(path)
            if spark.read.parquet(path).where("failed").isEmpty():
                break
        summarize(spark.read.parquet(*rounds)).write.mode("overwrite").parquet(f"{self.store}/results/run={run}")

    @staticmethod
    def _checked(results: DataFrame, fail_on_error: bool) -> DataFrame:
        if fail_on_error and not results.where("error IS NOT NULL").isEmpty():
            raise LookupFailed("metadata lookup: some keys failed every attempt; results are stored")
        return results


def summarize(records: DataFrame) -> DataFrame:
    """One row per key from its request records: attempts, ok, document, error."""
    last = F.max_by(F.struct("failed", "status", "body"), "attempt")
    per_key = records.groupBy("itunes_id").agg(F.max("attempt").cast("int").alias("attempts"), last.alias("_last"))
    document = F.when(~F.col("_last.failed"), first_result(F.col("_last.body")))
    error = F.when(
        F.col("_last.failed"),
        F.concat(
            F.lit("no JSON answer after "),
            F.col("attempts").cast("string"),
            F.lit(" attempt(s); last status "),
            F.coalesce(F.col("_last.status").cast("string"), F.lit("none")),
        ),
    )
    return per_key.select(
        "itunes_id",
        "attempts",
        document.isNotNull().alias("ok"),
        document.alias("document"),
        error.alias("error"),
    )


def round_report(records: DataFrame) -> DataFrame:
    """Per round: keys requested, failed attempts and answers with a non-empty results list."""
    return records.groupBy(F.col("attempt").alias("round")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requested"),
        F.count_if("failed").cast("bigint").alias("failed"),
        F.count_if(~F.col("failed") & (result_count("body") > 0)).cast("bigint").alias("hits"),
    )
