import os

from castfold import streaming
from castfold.plans.cleaning import clean_podcasts, clean_reviews
from castfold.workspace import scratch_path

# Made-up review rows for these tests.
ROWS = [
    ("p1", "a;b", "c", 5.0, "A", "2021-03-04T22:30:00-07:00"),
    ("p1", "a", "c", 4.0, "A", "2021-03-05"),
    ("p1", "a", "c", 4.0, "A", "2021-03-05"),
    ("p2", "a", "c", 1.0, "B", "2021-03-01"),
    ("p9", None, "c", 1.0, "B", "2021-03-01"),
]
SCHEMA = "podcast_id string, title string, content string, rating double, author_id string, created_at string"


def _drop(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_clean_stream_survives_restart(spark):
    base = scratch_path(spark, "stream")
    src = f"{base}/in"
    _drop(spark, src, ROWS[:2], "b1")
    out = streaming.stream_clean_reviews(streaming.review_stream(spark, f"{src}/*", "*.parquet"), f"{base}/sink", f"{base}/ck")
    assert out.count() == 2
    _drop(spark, src, ROWS[2:], "b2")
    out = streaming.stream_clean_reviews(streaming.review_stream(spark, f"{src}/*", "*.parquet"), f"{base}/sink", f"{base}/ck")
    expected = clean_reviews(spark.createDataFrame(ROWS, SCHEMA))
    assert sorted(map(str, out.collect())) == sorted(map(str, expected.collect()))


def test_fact_stream_numbers_continue_across_batches(spark):
    base = scratch_path(spark, "stream-fact")
    src = f"{base}/in"
    podcasts = clean_podcasts(spark.createDataFrame(
        [("p1", "1", "s", "u", "t"), ("p2", "2", "s", "u", "t")],
        "podcast_id string, itunes_id string, slug string, itunes_url string, title string"))
    _drop(spark, src, ROWS[:2], "b1")
    streaming.review_fact_append(streaming.review_stream(spark, f"{src}/*"), podcasts, f"{base}/fact", f"{base}/ck")
    _drop(spark, src, ROWS[2:], "b2")
    out = streaming.review_fact_append(streaming.review_stream(spark, f"{src}/*"), podcasts, f"{base}/fact", f"{base}/ck")
    assert sorted(r.review_id for r in out.collect()) == [1, 2, 3, 4]


PODCAST_SCHEMA = "podcast_id string, itunes_id string, slug string, itunes_url string, title string"


def test_lookup_stream_requests_each_key_once_across_batches(spark):
    from castfold.operators.lookup import HttpTransport, MetadataLookup
    from tests.test_lookup import FakeClientFactory

    base = scratch_path(spark, "stream-lookup")
    local = base[5:] if base.startswith("file:") else base
    os.makedirs(local)
    calls = os.path.join(local, "calls.txt")
    lookup = MetadataLookup(f"{base}/store", HttpTransport(client_factory=FakeClientFactory(calls)), "https://svc.invalid/lookup")
    src = f"{base}/in"

    def drop(rows, name):
        spark.createDataFrame(rows, PODCAST_SCHEMA).coalesce(1).write.parquet(f"{src}/{name}")

    drop([("a", "1", "s", "u", "t"), ("b", "3", "s", "u", "t"), ("c", None, "s", "u", "t")], "b1")
    streaming.metadata_lookup_stream(streaming.podcast_stream(spark, f"{src}/*"), lookup, f"{base}/ck")
    drop([("a", "1", "s", "u", "t"), ("d", "007", "s", "u", "t")], "b2")
    out = streaming.metadata_lookup_stream(streaming.podcast_stream(spark, f"{src}/*"), lookup, f"{base}/ck")
    assert sorted(r.itunes_id for r in out.collect()) == ["007", "1", "3"]
    assert sorted(open(calls).read().split()) == ["007", "1", "3"]


def test_daily_counts_close_days_after_lateness(spark):
    base = scratch_path(spark, "stream-daily")
    src = f"{base}/in"
    # Made-up review times: two days, then a much later row that closes them.
    rows = [
        ("p1", "t", "c", 5.0, "A", "2021-03-01T10:00:00Z"),
        ("p1", "t", "c", 5.0, "A", "2021-03-01T23:59:59-07:00"),
        ("p1", "t", "c", 5.0, "A", "2021-03-02 08:00:00"),
    ]
    _drop(spark, src, rows, "b1")
    _drop(spark, src, [("p1", "t", "c", 5.0, "A", "2021-03-10")], "b2")
    out = streaming.daily_review_counts(
        streaming.review_stream(spark, f"{src}/*", max_files_per_trigger=1), f"{base}/sink", f"{base}/ck", "2 days"
    )
    got = {str(r.day): r.reviews for r in out.collect()}
    assert got == {"2021-03-01": 2, "2021-03-02": 1}
