"""A dated history of the podcast dimension, which every refresh would otherwise overwrite.

A row of the history is an unbroken run of refreshes that delivered a podcast with the same values. It
is valid from the day of the run's first refresh to the day of the first refresh after it; ``valid_to``
is NULL while the run goes on. So the rows valid on the day of a refresh are the dimension as it was then.

Current rows and ended ones are stored apart: a refresh writes the current rows and adds those that end
on its day, and never reads the older past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castfold.operators.integrity import check_primary_key
from castfold.sources.versions import Version, VersionedTables
from castfold.workspace import materialize

CURRENT, ENDED = "podcast_history_current", "podcast_history_ended"


def read_history(version: Version) -> DataFrame:
    """All rows of the stored history."""
    current = version.read(CURRENT).withColumn("valid_to", F.lit(None).cast("date"))
    return current.unionByName(version.read(ENDED))


def dimension_on(version: Version, day: dt.date) -> DataFrame:
    """The dimension that the latest refresh up to ``day`` delivered."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return read_history(version).where(valid).drop("valid_from", "valid_to")


def _compared(current: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Per key, the current row ``old`` since ``valid_from`` and the delivered row ``new``; NULL equals NULL."""
    columns = delivered.columns
    old = current.select(key, F.struct(*columns).alias("old"), "valid_from")
    both = old.join(delivered.select(key, F.struct(*columns).alias("new")), key, "full")
    return both.withColumn("same", F.col("old").eqNullSafe(F.col("new")))


def apply_refresh(store: VersionedTables, delivered: DataFrame, day: dt.date, key: str = "itunes_id") -> Version:
    """Bring the stored history up to the refresh of ``day``, which delivered this whole dimension.

    Applying the latest refresh again changes nothing; other rows for its day replace what it delivered
    before. A day before the latest one is refused.
    """
    check_primary_key(delivered, key, "podcast history")
    before = store.open()
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in delivered.schema.fields]
    ended = {"schema": ", ".join([*columns, "valid_from date", "valid_to date"]), "folders": [], "days": []}
    if before is None:
        current = delivered.limit(0).withColumn("valid_from", F.lit(day))
    else:
        last = dt.date.fromisoformat(before.tables[CURRENT]["day"])
        if day < last:
            raise ValueError(f"the history already reaches {last}")
        current, ended = before.read(CURRENT), before.tables[ENDED]
        if day == last:
            if _compared(current, delivered, key).where("not same").isEmpty():
                return before
            # Go back to the state before this day: its new rows go, and what it ended goes on.
            current = current.where(F.col("valid_from") < F.lit(day))
            if ended["days"] and ended["days"][-1] == day.isoformat():
                reopened = store.spark.read.schema(ended["schema"]).parquet(ended["folders"][-1])
                current = current.unionByName(reopened.drop("valid_to"))
                ended = ended | {"folders": ended["folders"][:-1], "days": ended["days"][:-1]}
    compared = materialize(_compared(current, delivered, key), "podcast-history")
    since = F.when(F.col("same"), F.col("valid_from")).otherwise(F.lit(day)).alias("valid_from")
    now = store.write(CURRENT, compared.where("new is not null").select("new.*", since)) | {"day": day.isoformat()}
    over = compared.where("old is not null and not same").select("old.*", "valid_from", F.lit(day).alias("valid_to"))
    if not over.isEmpty():
        folder = store.write(ENDED, over)["folders"]
        ended = ended | {"folders": ended["folders"] + folder, "days": [*ended["days"], day.isoformat()]}
    return store.publish({CURRENT: now, ENDED: ended})
