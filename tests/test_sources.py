import datetime as dt
import os
import sqlite3

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import LessThan
from castfold.sources.keylist import read_key_list, write_key_list
from castfold.sources.sqlite import SQLiteReader, scan_database_table, write_database_table

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType())])


def test_key_list_keeps_text(spark, scratch):
    keys = spark.createDataFrame([("007",), ("123",)], "itunes_id string")
    write_key_list(keys, scratch)
    assert sorted(r.itunes_id for r in read_key_list(spark, scratch).collect()) == ["007", "123"]


def test_sqlite_scan_ranges_gaps_and_bad_values(spark, scratch):
    # A made-up table for this test.
    os.makedirs(scratch)
    db = os.path.join(scratch, "s.db")
    con = sqlite3.connect(db)
    con.execute('CREATE TABLE "my table" (name TEXT, score REAL)')
    con.executemany('INSERT INTO "my table" VALUES (?, ?)', [(f"n{i}", float(i)) for i in range(1, 101)])
    con.execute('INSERT INTO "my table" VALUES (?, ?)', ("text-in-real", "abc"))
    con.execute('INSERT INTO "my table" VALUES (?, ?)', (None, float("nan")))
    con.execute('DELETE FROM "my table" WHERE rowid % 7 = 0')
    con.execute('CREATE TABLE empty (x TEXT)')
    con.commit()
    con.close()
    expected = [r for i, r in enumerate([(f"n{i}", float(i)) for i in range(1, 101)] + [("text-in-real", None), (None, None)], 1) if i % 7]
    for parts in (1, 3, 8):
        got = scan_database_table(spark, db, "my table", num_partitions=parts).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert scan_database_table(spark, db, "empty").count() == 0


def test_sqlite_ranges_hold_equal_shares_and_filters_reach_the_database(spark, scratch):
    # A made-up table for this test: ids with a wide gap, and keys stored as numbers and as text.
    os.makedirs(scratch)
    db = os.path.join(scratch, "gap.db")
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE t (id INTEGER PRIMARY KEY, k, score REAL)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", [(i if i < 90 else i + 10**12, i if i % 2 else f"0{i}", i / 2) for i in range(100)])
    con.execute("INSERT INTO t VALUES (-5, x'ff', 'abc')")
    con.commit()
    con.close()
    reader = SQLiteReader([db], {"table": "t", "numPartitions": "4"}, T.StructType([T.StructField("id", T.LongType())]))
    sizes = [sum(b.num_rows for b in reader.read(p)) for p in reader.partitions()]
    assert sum(sizes) == 101 and max(sizes) <= 26
    table = scan_database_table(spark, db, "t")
    assert [tuple(r) for r in table.where("k = '51'").collect()] == [(51, "51", 25.5)]
    assert [r.k for r in table.where("k > '097' and score >= 49").collect()] == ["098", "99"]
    assert table.where("score < 2").count() == 4 and table.where("k is null").count() == 1 and table.where("score is null").count() == 1
    filtered = SQLiteReader([db], {"table": "t"}, table.schema)
    assert len(list(filtered.pushFilters([LessThan(("score",), 2.0)]))) == 1
    assert sum(b.num_rows for p in filtered.partitions() for b in filtered.read(p)) == 5  # the text passes, to be converted


def test_database_loads_are_whole_or_absent(spark, scratch):
    schema = "id long, name string, tags array<string>, at timestamp_ntz, price double"
    rows = [(1, " a ", ["x", None, 'q"'], dt.datetime(2020, 1, 2, 3, 4, 5, 6), 1.5), (2, "", [], None, None), (3, None, None, None, -0.0)]
    df = spark.createDataFrame(rows, schema)
    write_database_table(df.repartition(2), scratch, "t", required=["id"], key="id")
    back = lambda: sorted(map(tuple, scan_database_table(spark, scratch, "t", schema=df.schema).collect()))
    assert back() == rows
    broken = df.withColumn("name", F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("name")))
    with pytest.raises(Exception):
        write_database_table(broken.repartition(3, "id"), scratch, "t")
    with pytest.raises(Exception):
        write_database_table(df.withColumn("id", F.lit(None).cast("long")), scratch, "t", required=["id"])
    assert back() == rows
    write_database_table(df.where("id = 2").withColumn("id", F.lit(9).cast("long")), scratch, "t")
    assert len(back()) == 4
    write_database_table(df.limit(1), scratch, "t", append=False)
    assert back() == rows[:1]


CLEAN_CHARS = "".join(chr(c) for c in range(32, 127) if chr(c) not in ";\\")
