"""Place documents on shards through a lookup table that hardly changes when shards do.

Each shard has its own order of preference over the slots of a table whose size is prime. The
shards take turns claiming their most preferred free slot until the table is full, so each owns
nearly the same number of slots, and a shard that joins or leaves moves few others. A document
is placed by looking up the slot of its hashed key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537
SHARDS = 64


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for each slot. ``slots`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) >= slots:
        raise ValueError("shards must be distinct, at least one and fewer than the slots")
    if slots < 3 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime")
    numbers = [int.from_bytes(hashlib.sha256(s.encode()).digest()[:16], "big") for s in shards]
    at = [x % slots for x in numbers]
    step = [(x >> 64) % (slots - 1) + 1 for x in numbers]
    owner = [-1] * slots
    free = slots
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(docs: DataFrame, shards: list[str] | None = None, key_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``. Existing columns of these names are replaced.

    Rows with equal keys share a shard, null keys included. The table has ``slots`` small rows,
    so it is sent to every executor, and a row is placed without a shuffle.
    """
    shards = shards or [f"shard-{k:05d}" for k in range(SHARDS)]
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_slots(shards, slots))], "slot int, shard string"
    )
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot").select(
        *[c for c in docs.columns if c not in ("slot", "shard")], "slot", "shard"
    )
