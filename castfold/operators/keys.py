"""Dense surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task, and
``monotonically_increasing_id()`` alone leaves gaps. Instead:

1. partition the rows and sort within each partition: by range on a declared order, so the
   numbers follow that order globally; or, when the order is open, by a hash of the whole
   row, which needs no sampling pass over the input and still gives every run over the same
   rows the same numbers, on a cluster of any size;
2. tag each row with ``monotonically_increasing_id()``, whose upper bits are the partition
   index and lower 33 bits the position inside the partition;
3. store the tagged rows once (range bounds are sampled, so a recomputation could move rows
   between partitions);
4. count rows per partition (one row per partition), turn the counts into start offsets and
   add them back through a broadcast join with one row per partition or hash bucket.

Equal rows always land in the same partition, so identical rows get consecutive numbers, and
numbering does not depend on how the input was split. A hot value of one column does not
crowd one partition, because partitioning uses every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castfold.workspace import materialize

_LOCAL_BITS = 33
#: Rows in open order are dealt to this many buckets per shuffle partition, each a range of row hashes.
BUCKETS_PER_PARTITION = 16


def _sort_exprs(order: Sequence[str | Column]) -> list[Column]:
    # Ascending puts NULL first and NaN after every number; strings compare by code point.
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column] | None = None,
    id_col: str = "row_id",
    offset: int = 0,
    num_partitions: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``offset + 1 .. offset + N``.

    With ``order`` the numbers follow it (range partitioning). Without it the assignment is
    open but repeatable: rows are hash-partitioned on all columns and sorted by all columns
    inside each partition. The result is read from a stored copy, so it can be used by
    several actions without renumbering. The new column comes first.

    ``in_place`` numbers the rows where they are, without moving or sorting them. That is for tables whose
    stored numbers are kept: another run over the same rows may number them otherwise.
    """
    if offset < 0:
        raise ValueError("offset must be >= 0")
    spark = df.sparkSession
    cols = df.columns
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.shiftright("_tag", _LOCAL_BITS)
    if in_place:
        tagged = df
    elif order is not None:
        sort = _sort_exprs(order)
        tagged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    else:
        # Sorting on the row hash first keeps equal rows adjacent and the order fixed, while
        # most comparisons stop at one long instead of long text columns.
        row_hash = F.xxhash64(*[F.col(c) for c in cols])
        # Buckets follow the order of the hashes, so their number doesn't change the rows' numbers.
        upper = F.shiftrightunsigned(row_hash, 32)
        part = F.shiftright(upper * F.lit(BUCKETS_PER_PARTITION * n), 32)
        tagged = df.repartition(n, part).sortWithinPartitions(part.asc(), row_hash.asc(), *_sort_exprs(cols))
    stored = materialize(tagged.withColumn("_tag", F.monotonically_increasing_id()).withColumn("_part", part), "dense-key")
    # A part lies in one partition, row after row, so its first tag gives each row's place.
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_tag").alias("_first"))
    # One row per range partition: the window runs over the partition counts, not the data.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = stored.join(F.broadcast(starts), "_part")
    rid = (F.col("_start") + F.col("_tag") - F.col("_first") + F.lit(offset + 1)).cast("bigint").alias(id_col)
    return numbered.select(rid, *[F.col(c) for c in cols])
