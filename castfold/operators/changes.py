"""What changed between two states of a table, compared as multisets.

Rows are compared by a fingerprint of all their columns, so the comparison moves 16 bytes a row and not
its texts. Copies of a row are counted before anything is joined: a row repeated very often is one
entry, and no task has to hold its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castfold.operators.keys import number_rows

_COPIES = 10_000


def fingerprint(rows: DataFrame, columns: Sequence[str]) -> Column:
    """128 bits of the values of ``columns`` of ``rows``; NULL equals NULL and nothing else."""
    # The hash functions skip NULLs, also inside lists, so which columns are NULL is hashed too, and lists as text.
    plain = lambda c: isinstance(rows.schema[c].dataType, T.AtomicType)
    values = [F.col(c) if plain(c) else F.to_json(F.struct(c)) for c in columns] + [F.isnull(c) for c in columns]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("second"), *values).alias("b"))


def copies_by_row(stored: DataFrame, fresh: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per distinct row, its fingerprint ``row``, and how often it is ``stored`` and ``fresh``."""
    both = stored.select(fingerprint(stored, columns).alias("row"), F.lit(1).alias("stored"), F.lit(0).alias("fresh")).unionAll(
        fresh.select(fingerprint(fresh, columns).alias("row"), F.lit(0).alias("stored"), F.lit(1).alias("fresh"))
    )
    return both.groupBy("row").agg(F.sum("stored").alias("stored"), F.sum("fresh").alias("fresh"))


def added_rows(fresh: DataFrame, copies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``fresh`` beyond those stored: ``fresh - stored`` copies of each."""
    new = copies.where("fresh > stored").select("row", (F.col("fresh") - F.col("stored")).alias("n"), (F.col("stored") == 0).alias("unknown"))
    found = fresh.select(*columns, fingerprint(fresh, columns).alias("row")).join(new, "row")
    # Of rows that are stored too, one each, then as many copies as are missing, in short runs.
    once = found.where("NOT unknown").dropDuplicates(["row"])
    runs = once.withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(n - 1) div {_COPIES}"))))
    last = F.least(F.lit(_COPIES), F.col("n") - F.col("run") * _COPIES)
    missing = runs.withColumn("copy", F.explode(F.sequence(F.lit(1), last)))
    return found.where("unknown").select(*columns).unionAll(missing.select(*columns))


def removed_keys(stored: DataFrame, copies: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Keys of the stored rows beyond those in the fresh table; the copies with the lowest keys stay."""
    gone = copies.where("stored > fresh").select("row", "fresh")
    found = stored.select(key, fingerprint(stored, columns).alias("row")).join(gone, "row")
    whole = found.where("fresh = 0").select(key)
    # Copies of which some stay are numbered in order, over many tasks; a window would put them in one.
    part = found.where("fresh > 0").select("row", key, "fresh")
    placed = number_rows(part, [F.col("row.a"), F.col("row.b"), F.col(key)], "place")
    first = placed.groupBy("row").agg(F.min("place").alias("first"))
    return whole.unionAll(placed.join(first, "row").where("place - first >= fresh").select(key))
