"""Jobs without a SQL statement of their own, checked against SQL of their parts."""

from pyspark.sql import functions as F

from castfold import schemas
from castfold.operators.keys import number_rows
from castfold.plans import queries
from tests.compare import diff, duck_run


def _count(sql: str, folder: str) -> int:
    rows, _ = duck_run(sql, folder)
    return len(rows)


def test_numbering_windows_only_over_partition_counts(spark):
    df = spark.range(5000).select((F.col("id") % 13).cast("string").alias("k"), F.col("id"))
    plan = number_rows(df, ["k", "id"], "rid")._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    assert len(windows) == 1
    below = "\n".join(lines[windows[0] + 1:])
    assert below.index("Aggregate [") < below.index("Relation [")
