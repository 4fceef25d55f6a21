"""Streaming jobs over a whole table end with the same result as their batch versions."""

import pytest

from castfold import schemas
from castfold.plans import queries, job_sql
from tests.compare import diff, duck_run


def test_stream_rating_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    streamed = {r.advisory_rating: (r.reviews, round(r.average_rating, 9)) for r in queries.stream_rating_by_advisory(spark, folder).collect()}
    batch = {r.advisory_rating: round(r.average_rating, 9) for r in queries.rating_by_advisory(spark, folder).collect()}
    assert {k: v[1] for k, v in streamed.items()} == batch


def test_stream_lookup_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    df = queries.stream_metadata_lookup(spark, folder)
    rows, cols = duck_run(job_sql("enrich_itunes_metadata"), folder)
    assert diff(df.collect(), df.columns, rows, cols) is None


# Made-up reviews and podcasts for the tests below.
REVIEWS = [("p1", "t", "c", 5.0, "A", "2021-03-01"), ("p1", "t", "c", 4.0, "B", "2021-03-01"), ("p2", "t", "c", 1.0, "A", "2021-03-09")]
PODCASTS = [("p1", "1", "s", "u", "t"), ("p2", "2", "s", "u", "t")]
ANSWERS = [
    (n, key, 1, 200, '{"results": [{"collectionId": %s, "artistName": "x", "contentAdvisoryRating": "Clean"}]}' % key)
    for n, key in enumerate(["1", "2"])
]


@pytest.fixture()
def tables_of_many_files(spark, scratch):
    for name, rows, schema in (
        ("reviews", REVIEWS, schemas.RAW_REVIEWS),
        ("podcasts", PODCASTS, schemas.RAW_PODCASTS),
        ("lookup_responses", ANSWERS, "request_id long, itunes_id string, attempt int, status int, body string"),
    ):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_stream_clean_reads_a_table_of_many_files(spark, tables_of_many_files):
    assert queries.stream_clean_reviews(spark, tables_of_many_files).count() == 3


def test_stream_fact_and_lookup_read_tables_of_many_files(spark, tables_of_many_files):
    assert queries.stream_review_fact_append(spark, tables_of_many_files).count() == 3
    assert queries.stream_metadata_lookup(spark, tables_of_many_files).count() == 2


def test_stream_daily_counts_read_a_table_of_many_files(spark, tables_of_many_files):
    days = {str(r.day): r.reviews for r in queries.stream_daily_review_counts(spark, tables_of_many_files).collect()}
    assert days == {"2021-03-01": 2}


def test_stream_rating_reads_tables_of_many_files(spark, tables_of_many_files):
    found = [tuple(r) for r in queries.stream_rating_by_advisory(spark, tables_of_many_files).collect()]
    assert found == [("Clean", 3, 10 / 3)]
