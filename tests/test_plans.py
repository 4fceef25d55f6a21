"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

import pytest

from castfold import schemas
from castfold.operators import skew
from castfold.plans import cleaning, queries, star
from castfold.plans.refresh import  refresh_star_schema
from tests.test_jobs import  responses

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_stage(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/reviews.parquet")
    plan = plan_text(cleaning.clean_reviews(raw))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_completeness_filter_reaches_the_scan(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/podcasts.parquet")
    df = cleaning.clean_podcasts(raw)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(podcast_id), IsNotNull(itunes_id)" in text


def test_star_and_report_plans_stay_in_the_jvm(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    for name in ("rating_by_advisory", "podcast_review_summary", "rating_by_genre", "dimension_violations"):
        plan = plan_text(getattr(queries, name)(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_staged_reviews_and_facts_are_numbered_alike_on_every_run(spark):
    row = lambda i: (f"p{i % 7 % 5}", "made up", f"text {i % 90}", 1.0, "a", dt.datetime(2020, 1, 1))
    reviews = spark.createDataFrame([row(i) for i in range(100)], schemas.CLEAN_REVIEWS)
    listed = [("p0", "10"), ("p0", "11"), ("p1", "12"), ("p2", None), ("p9", "13")]  # p0 is listed twice, p3 and p4 never
    podcasts = spark.createDataFrame(listed, "podcast_id string, itunes_id string")
    tables = [star.staged_reviews_and_facts(reviews.repartition(n), podcasts) for n in (1, 5)]
    staged, facts = [[sorted(map(tuple, t.collect())) for t in both] for both in zip(*tables)]
    assert staged[0] == staged[1] and facts[0] == facts[1]
    assert sorted(r[1:] for r in staged[0]) == sorted(map(tuple, reviews.collect()))
    assert sorted(r[1:] for r in facts[0]) == sorted(map(tuple, star.fact_rows(reviews, podcasts).collect()))
    for rows in (staged[0], facts[0]):
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    both = sum(r[1] in ("p0", "p1") for r in staged[0])
    assert [r[:1] + r[2:] for r in facts[0][:both]] == staged[0][:both]


def test_large_tables_are_numbered_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 10)
    small = spark.createDataFrame([(1, "a")], "k long, v string")
    assert skew.split_hot_join(spark.range(95).withColumnRenamed("id", "k"), small, "k", "left", fixed_parts=True).rdd.getNumPartitions() == 10
