"""Trial-run limit on lookup keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def limit_keys(keys: DataFrame, n: int | None, key: str = "itunes_id") -> DataFrame:
    """Keep the ``n`` smallest keys in text order; ``None`` or ``0`` keeps all.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its own ``n`` best
    before a single merge, so only ``n`` rows per partition move.
    """
    if n is None or n == 0:
        return keys
    if n < 0:
        raise ValueError("n must be >= 0 (0 or None means no limit)")
    return keys.orderBy(F.col(key).asc()).limit(n)
