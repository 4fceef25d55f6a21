"""Input that looks right at first sight, and numbers that must not depend on the cluster. All values are made up."""

from pyspark.sql import functions as F

from castfold.functions.documents import is_json_object
from castfold.functions.timestamps import parse_timestamp_ntz
from castfold.operators.keys import number_rows


def test_only_single_json_objects_pass(spark):
    cases = {'{"a":1}': True, ' \n{"a":1,"a":2} \n': True, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, "{'a':1}": False, '{"a":1': False, "[1]": False, '"{"': False, "": False, '{"a":[1,{"b":null}]}': True}
    df = spark.createDataFrame([(k,) for k in [*cases, None]], "body string")
    assert {r.body: r.ok for r in df.select("body", is_json_object("body").alias("ok")).collect()} == cases | {None: False}


def test_year_zero_and_line_feeds_are_no_dates(spark):
    df = spark.createDataFrame([("0000-01-01",), ("2020-01-01\n",), (" 0001-01-01 ",)], "t string")
    assert [r[0] is None for r in df.select(parse_timestamp_ntz(F.col("t"))).collect()] == [True, True, False]


def test_numbers_do_not_depend_on_partitions(spark):
    df = spark.range(500).selectExpr("id", "cast(id % 7 as string) as s")
    numbered = [sorted(map(tuple, number_rows(df, num_partitions=n).collect())) for n in (4, 9)]
    assert numbered[0] == numbered[1] and [r[0] for r in numbered[0]] == list(range(1, 501))
