import pytest
from pyspark.sql import functions as F

from castfold.operators.aggregates import lookup_success_summary
from castfold.operators.lookup import HttpTransport, LookupFailed, MetadataLookup, ReplayTransport

# A made-up metadata service for these tests: key -> list of answers per attempt.
ANSWERS = {
    "1": [(200, '{"resultCount": 1, "results": [{"collectionId": 1, "artistName": "A"}]}')],
    "2": [(503, "<html>busy</html>"), (200, '{"results": [{"collectionId": 2}, {"collectionId": 99}]}')],
    "3": [(200, '{"resultCount": 0, "results": []}')],
    "4": [(None, None), (500, "<html>x</html>"), (200, '{"results": [{"a": 1')],
    "007": [(200, '{"results": [{"collectionId": 7}]}')],
}


class FakeClient:
    """In-process stand-in for an HTTP client; counts nothing, answers by key and attempt."""

    def __init__(self, calls_path):
        self.calls_path = calls_path

    def get(self, url):
        key = url.split("?id=")[1]
        with open(self.calls_path, "a") as f:
            f.write(key + "\n")
        with open(self.calls_path) as f:
            attempt = sum(1 for line in f if line.strip() == key)
        answers = ANSWERS.get(key, [])
        return answers[attempt - 1] if attempt <= len(answers) else (None, None)


class FakeClientFactory:
    def __init__(self, calls_path):
        self.calls_path = calls_path

    def __call__(self):
        return FakeClient(self.calls_path)


def _keys(spark, *keys):
    return spark.createDataFrame([(k,) for k in keys], "itunes_id string")


def test_http_transport_retries_and_outcomes(spark, scratch):
    import os

    os.makedirs(scratch)
    calls = os.path.join(scratch, "calls.txt")
    transport = HttpTransport(max_in_flight=2, client_factory=FakeClientFactory(calls))
    lookup = MetadataLookup(f"{scratch}/store", transport, "https://svc.invalid/lookup")
    keys = _keys(spark, "1", "2", "3", "4", "007", None, "1")
    results = {r.itunes_id: r for r in lookup.run(keys.repartition(1), fail_on_error=False).collect()}
    assert set(results) == {"1", "2", "3", "4", "007"}
    assert results["1"].ok and results["1"].attempts == 1
    assert results["2"].ok and results["2"].attempts == 2 and '"collectionId":2' in results["2"].document
    assert not results["3"].ok and results["3"].error is None
    assert not results["4"].ok and results["4"].error is not None and results["4"].attempts == 3
    assert results["007"].ok
    summary = lookup_success_summary(lookup.stored_results(spark)).first()
    assert (summary.keys, summary.hits, summary.misses, summary.errors, summary.all_ok) == (5, 3, 1, 1, False)
    sent = open(calls).read().split()
    assert len(sent) == 1 + 2 + 1 + 3 + 1
    # Reading the stored results again sends nothing.
    lookup.stored_results(spark).count()
    assert len(open(calls).read().split()) == len(sent)
    # A second run finds every key stored and requests nothing.
    lookup.run(keys, fail_on_error=False)
    assert len(open(calls).read().split()) == len(sent)


def test_fail_on_error_after_storing(spark, scratch):
    responses = spark.createDataFrame(
        [(1, "9", 1, None, None)], "request_id long, itunes_id string, attempt int, status int, body string"
    )
    lookup = MetadataLookup(scratch, ReplayTransport(responses), "https://svc.invalid/lookup", max_attempts=2)
    with pytest.raises(LookupFailed):
        lookup.run(_keys(spark, "9"))
    assert lookup.stored_results(spark).first().attempts == 2


def test_no_keys_all_ok(spark, scratch):
    responses = spark.createDataFrame([], "request_id long, itunes_id string, attempt int, status int, body string")
    lookup = MetadataLookup(scratch, ReplayTransport(responses), "https://svc.invalid/lookup")
    results = lookup.run(_keys(spark).where(F.lit(False)), fail_on_error=True)
    assert lookup_success_summary(results).first().all_ok is True


def test_rate_limit_paces_requests(spark, scratch):
    import os
    import time

    os.makedirs(scratch)
    calls = os.path.join(scratch, "calls.txt")
    transport = HttpTransport(max_in_flight=4, client_factory=FakeClientFactory(calls), max_requests_per_second=20)
    keys = _keys(spark, *[str(1000 + i) for i in range(20)]).repartition(2)
    requests = keys.select("itunes_id", F.lit(1).alias("attempt"), F.concat(F.lit("u?id="), "itunes_id").alias("url"))
    start = time.monotonic()
    assert transport.fetch(requests).count() == 20
    assert time.monotonic() - start >= 0.8


def test_run_with_every_key_stored_writes_nothing(spark, scratch):
    from castfold.sources import fs

    responses = spark.createDataFrame(
        [(1, "5", 1, 200, '{"results": [{"collectionId": 5}]}')],
        "request_id long, itunes_id string, attempt int, status int, body string",
    )
    lookup = MetadataLookup(scratch, ReplayTransport(responses), "https://svc.invalid/lookup")
    lookup.run(_keys(spark, "5"))
    runs_before = fs.list_names(spark, f"{scratch}/results")
    again = lookup.run(_keys(spark, "5", "5"))
    assert [r.itunes_id for r in again.collect()] == ["5"]
    assert fs.list_names(spark, f"{scratch}/results") == runs_before


class _RecordingTasks:
    """Made-up service: answers every request with the id of the task that sent it."""

    def get(self, url):
        from pyspark import TaskContext

        return 200, '{"results": [{"task": %d}]}' % TaskContext.get().partitionId()


def test_requests_are_spread_over_the_stated_tasks(spark):
    from castfold.operators.lookup import HttpTransport

    keys = spark.range(400).selectExpr("cast(id as string) as itunes_id", "1 as attempt", "'u' as url")
    answers = HttpTransport(client_factory=_RecordingTasks, partitions=16).fetch(keys)
    assert answers.select("body").distinct().count() == 16


def test_results_follow_the_keys_asked_for(spark, scratch):
    from castfold.operators.lookup import MetadataLookup, ReplayTransport

    schema = "request_id long, itunes_id string, attempt int, status int, body string"
    down = ReplayTransport(spark.createDataFrame([], schema))
    up = ReplayTransport(spark.createDataFrame([(i, k, 1, 200, '{"results": [{"k": 1}]}') for i, k in enumerate("abc")], schema))
    keys = lambda text: spark.createDataFrame([(k,) for k in text], "itunes_id string")
    lookup = lambda transport: MetadataLookup(scratch, transport, "http://lookup.invalid", max_attempts=2)
    ok = lambda df: {r.itunes_id: r.ok for r in df.collect()}
    assert ok(lookup(down).run(keys("ab"), fail_on_error=False)) == {"a": False, "b": False}
    assert ok(lookup(up).run(keys("bc"), fail_on_error=False, reuse=False)) == {"b": True, "c": True}
    # A run that stopped after its first round is finished, and a key added since is asked for.
    stopped = lookup(up)
    requests = keys("a").selectExpr("itunes_id", "1 as attempt", "'u' as url")
    up.fetch(requests).selectExpr("*", "false as failed").write.parquet(f"{scratch}/rounds/run=2/round=1")
    assert ok(stopped.run(keys("ac"), fail_on_error=False, reuse=False)) == {"a": True, "c": True}


def test_cut_off_answers_are_no_response(monkeypatch):
    import http.client
    import urllib.request

    from castfold.operators.lookup import UrllibClient

    def cut_off(*args, **kwargs):
        raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr(urllib.request, "urlopen", cut_off)
    assert UrllibClient().get("http://lookup.invalid") == (None, None)
