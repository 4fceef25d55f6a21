"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed sort-merge join partition only while no later operator
relies on the join's partitioning; an aggregation grouped by the join key (say, per podcast)
does, and would then run the hot key in a single task. ``split_hot_join`` removes the
dependency on the optimizer:

1. count rows per key on the large side, or on a cheaper source of the same keys (a
   partial/final aggregate, combined map-side);
2. keys above one partition's fair share are hot, each with as many salt values as fair
   shares it holds; there are at most as many hot keys as partitions and about twice as many
   salt values in all, so the table of hot keys has a proven bound and is broadcast;
3. rows of a hot key get a salt from a hash of columns that tell them apart (deterministic on retry) and
   the small side's rows for that key are repeated once per salt value; other keys keep
   salt 0 and are not repeated;
4. join on (key, salt).

Every large row still meets each matching small row exactly once, so inner and left joins
return the same rows as the plain join. The join output is partitioned on (key, salt), so a
later aggregation by key shuffles again, after partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fixed parts hold about this many rows at most, so that a task can sort a part in memory.
ROWS_PER_PART = 250_000


def hot_keys(large: DataFrame, on: str, num_partitions: int) -> DataFrame:
    """Keys holding more rows than one partition's fair share with the
    number of salt values ``_buckets`` each needs: its rows divided by the fair share.

    At most ``num_partitions`` keys can exceed the fair share, and the buckets sum to at most
    about twice the partition count, so the result is small by construction.
    """
    counts = large.groupBy(on).agg(F.count(F.lit(1)).alias("_rows")).cache()
    try:
        total = counts.agg(F.sum("_rows")).first()[0] or 0
        threshold = max(1, total // max(num_partitions, 1))
        hot = counts.where(F.col("_rows") > threshold).where(F.col(on).isNotNull())
        buckets = F.least(F.ceil(F.col("_rows") / F.lit(threshold)), F.lit(num_partitions)).cast("int")
        rows = hot.select(on, buckets.alias("_buckets")).collect()
    finally:
        counts.unpersist()
    schema = large.select(on).schema.add("_buckets", T.IntegerType())
    return large.sparkSession.createDataFrame(rows, schema)


def split_hot_join(
    large: DataFrame,
    small: DataFrame,
    on: str,
    how: str = "inner",
    num_partitions: int | None = None,
    key_source: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    fixed_parts: bool = False,
) -> DataFrame:
    """``large.join(small, on, how)`` with hot keys of ``large`` spread over many tasks.

    ``how`` is ``inner`` or ``left`` (``large`` preserved). A key is hot above one
    partition's fair share. ``key_source`` is a cheaper DataFrame with
    the same key column to count keys on (for example the one raw column behind a cleaned
    table). ``spread_by`` names columns that tell rows of a key apart, such as a writer and a time; they
    alone decide a row's salt, so that long texts aren't read for it (default: all columns). Which keys are salted only affects balance, never the rows returned, so an
    approximate source is safe. Streaming inputs use the plain join, since their keys cannot
    be counted ahead. With ``fixed_parts`` the result always comes in ``num_partitions`` parts, or more for a large
    table (``ROWS_PER_PART``), which hold the same rows on every run, also when ``small`` is broadcast.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if large.isStreaming:
        return large.join(small, on, how)
    spark = large.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (key_source if key_source is not None else large).select(on)
    if fixed_parts:
        n = max(n, -(-counted.count() // ROWS_PER_PART))
    hot = hot_keys(counted, on, n)
    if hot.isEmpty():
        return (large.repartition(n, on) if fixed_parts else large).join(small, on, how)
    # The hot-key table has at most n rows, so broadcasting it is bounded.
    hot = F.broadcast(hot)
    bucket_of = F.coalesce(F.col("_buckets"), F.lit(1))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by or large.columns]), bucket_of).cast("int")
    salted_large = large.join(hot, on, "left").withColumn("_salt", salt).drop("_buckets")
    if fixed_parts:
        salted_large = salted_large.repartition(n, on, "_salt")
    salts = F.explode(F.sequence(F.lit(0), bucket_of - 1))
    salted_small = small.join(hot, on, "left").withColumn("_salt", salts).drop("_buckets")
    return salted_large.join(salted_small, [on, "_salt"], how).drop("_salt")
