"""Request URLs for the metadata lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_lookup_url(base: str, key: Column | str) -> Column:
    """``base + '?id=' + key`` with the key percent-encoded as a query value.

    Keys made of digits are unchanged by the encoding, leading zeros included.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(base), F.lit("?id="), F.url_encode(k))
