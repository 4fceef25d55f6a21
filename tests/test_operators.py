import pytest
from pyspark.sql import functions as F

from castfold.operators import (
    ConstraintViolation,
    check_not_null,
    check_primary_key,
    drop_incomplete_rows,
    duplicate_keys,
    limit_keys,
    number_rows,
)


def test_number_rows_dense_and_partition_independent(spark):
    rows = [("b", 2.0), ("a", float("nan")), ("a", 1.0), (None, 3.0), ("a", 1.0), ("c", None)] * 7
    df = spark.createDataFrame(rows, "k string, v double")
    expected = None
    for parts in (1, 3, 7):
        out = number_rows(df.repartition(parts), ["k", "v"], "row_id", num_partitions=parts + 1)
        got = [(r.row_id, r.k, r.v if r.v == r.v else "nan") for r in out.orderBy("row_id").collect()]
        assert [g[0] for g in got] == list(range(1, len(rows) + 1))
        assert got[0][1] is None
        if expected is None:
            expected = got
        assert got == expected


def test_number_rows_offset_and_ties_consecutive(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",)], "k string")
    out = number_rows(df, ["k"], "id", offset=10).orderBy("id").collect()
    assert [(r.id, r.k) for r in out] == [(11, "x"), (12, "x"), (13, "y")]


def test_number_rows_plan_has_no_single_partition_window_over_rows(spark):
    df = spark.range(1000).withColumn("k", (F.col("id") % 7).cast("string"))
    plan = number_rows(df, ["k", "id"], "rid")._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan.lower()


def test_drop_incomplete_rows_keeps_empty_strings(spark):
    df = spark.createDataFrame([("", 1.0), (None, 1.0), ("a", float("nan")), ("b", 2.0)], "t string, r double")
    assert sorted(r.t for r in drop_incomplete_rows(df).collect()) == ["", "b"]


def test_not_null_and_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "c")], "id long, v string")
    with pytest.raises(ConstraintViolation):
        check_not_null(df, ["v"], "t")
    check_not_null(df, ["id"], "t")
    with pytest.raises(ConstraintViolation):
        check_primary_key(df, "id", "t")
    stored = spark.createDataFrame([(1,)], "id long")
    fresh = spark.createDataFrame([(5, "x")], "id long, v string")
    check_primary_key(fresh, "id", "t", existing=stored)
    assert duplicate_keys(spark.createDataFrame([(1, "z")], "id long, v string"), "id", stored).count() == 1


def test_limit_keys(spark):
    keys = spark.createDataFrame([("1000",), ("00123",), ("999",)], "itunes_id string")
    assert limit_keys(keys, None).count() == 3
    assert limit_keys(keys, 0).count() == 3
    assert [r.itunes_id for r in limit_keys(keys, 2).collect()] == ["00123", "1000"]
    with pytest.raises(ValueError):
        limit_keys(keys, -1)


def test_split_hot_join_matches_plain_join(spark):
    from castfold.operators.skew import split_hot_join

    # Made-up rows: key "hot" holds most of the large side; "p1" is listed twice on the small side.
    large = spark.range(3000).select(
        F.when(F.col("id") % 4 != 0, F.lit("hot")).otherwise(F.concat(F.lit("p"), (F.col("id") % 7).cast("string"))).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([("hot", 1), ("p1", 2), ("p1", 2), ("p3", 3)], "k string, attr int")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, large.join(small, "k", how).collect()), key=str)
        split = split_hot_join(large, small, "k", how, num_partitions=8)
        assert sorted(map(tuple, split.collect()), key=str) == plain
        assert "_salt" not in split.columns


def test_rows_numbered_in_place_stay_where_they_are(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(50)], "v int").repartition(3).localCheckpoint()
    order = [r.v for r in df.collect()]
    rows = sorted(number_rows(df, None, "id", offset=10, in_place=True).collect())
    assert [r.id for r in rows] == list(range(11, 61)) and [r.v for r in rows] == order
