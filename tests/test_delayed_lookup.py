"""Delayed lookup retries on made-up podcasts, with a stop before answers are stored."""

import datetime as dt

import pytest

from castfold.operators.lookup import ReplayTransport
from castfold.streaming import DelayedLookup, podcast_stream
from castfold.workspace import scratch_path
from tests.test_jobs import PODCASTS, doc, responses


class Counting:
    def __init__(self, recorded, stops=False):
        self.recorded, self.stops, self.asked = ReplayTransport(recorded), stops, []

    def fetch(self, requests):
        self.asked += [(r.itunes_id, r.attempt) for r in requests.select("itunes_id", "attempt").collect()]
        if self.stops:
            raise RuntimeError("stopped")
        return self.recorded.fetch(requests)


def test_waiting_keys_survive_restarts(spark):
    base = scratch_path(spark, "delayed")
    schema = "podcast_id string, itunes_id string, slug string, itunes_url string, title string"
    answers = responses(spark, [("100", 1, 200, doc(100)), ("200", 1, 503, "<html>"), ("200", 2, 200, doc(200))])
    spark.createDataFrame(PODCASTS[:3], schema).write.parquet(f"{base}/podcasts")

    def run(day, stops=False):
        service = Counting(answers, stops)
        lookup = DelayedLookup(f"{base}/lookup", service, "u")
        lookup.run(podcast_stream(spark, f"{base}/podcasts"), dt.date(2022, 1, day), f"{base}/checkpoint")
        return sorted(service.asked)

    with pytest.raises(RuntimeError):
        run(1, stops=True)
    assert run(1) == [("100", 1), ("200", 1)]
    assert run(1) == run(2) == []
    spark.createDataFrame(PODCASTS[2:4], schema).write.mode("append").parquet(f"{base}/podcasts")
    assert run(3) == [("200", 2), ("300", 1)]
    assert run(4) == [] and run(9) == [("300", 2)] and run(11) == [("300", 3)] and run(20) == []
    rows = {r.itunes_id: (r.first_request.day, r.last_request.day, r.attempts, r.ok) for r in DelayedLookup(f"{base}/lookup", None, "u").results(spark).collect()}
    assert rows == {"100": (1, 1, 1, True), "200": (1, 3, 2, True), "300": (3, 11, 3, False)}
