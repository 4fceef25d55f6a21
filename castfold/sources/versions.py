"""Several tables that change together, as numbered versions.

Layout under the root folder::

    data/<name>/<table>/   Parquet files of one write; never changed afterwards
    published/<number>     JSON naming the folders that make up each table of a version

A version exists once its file under ``published`` does. That file is written last and appears
in one step, so readers see all tables of a version or none, and a job that stops before leaves only
folders that nothing refers to. Folders are never written again: a DataFrame opened from one version
keeps reading it while later ones are published. A table that did not change, or only gained rows, shares
its folders with the version before, and tables of one version that hold the same rows can share folders, too.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from castfold.sources import fs
from castfold.workspace import COMPRESSION


class Version:
    """The tables of one published version, for reading."""

    def __init__(self, spark: SparkSession, number: int, tables: dict[str, dict]) -> None:
        self.spark, self.number, self.tables = spark, number, tables

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str) -> DataFrame:
        stored = self.tables[table]
        if not stored["folders"]:
            return self.spark.createDataFrame([], stored["schema"])
        return self.spark.read.schema(stored["schema"]).parquet(*stored["folders"])


class VersionedTables:
    """Tables under ``root`` (any Hadoop-compatible path) that are published together.

    One writer at a time: a second one that publishes the same number fails and changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._made: dict[int, set[str]] = {}
        self._pending: set[str] = set()

    def numbers(self) -> list[int]:
        names = fs.list_names(self.spark, f"{self.root}/published", dirs=False)
        return sorted(int(n) for n in names if n.isdigit())

    def open(self, number: int | None = None) -> Version | None:
        """The latest version, or the one named; None when nothing is published yet."""
        if number is None:
            number = max(self.numbers(), default=None)
            if number is None:
                return None
        return Version(self.spark, number, json.loads(fs.read_text(self.spark, f"{self.root}/published/{number}")))

    def write(self, table: str, rows: DataFrame, after: Version | None = None) -> dict:
        """Store ``rows`` and return the entry of ``table`` for ``publish``.

        With ``after`` the table is that version's followed by ``rows``; only ``rows`` are written.
        """
        folder = f"{self.root}/data/{uuid.uuid4().hex}/{table}"
        rows.write.parquet(folder, compression=COMPRESSION)
        self._pending.add(folder)
        before = after.tables[table]["folders"] if after is not None else []
        return {"schema": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields), "folders": [*before, folder]}

    def publish(self, tables: dict[str, dict]) -> Version:
        """Make ``tables``, as returned by ``write`` or taken from an earlier version, the latest version."""
        number = max(self.numbers(), default=0) + 1
        fs.publish_text(self.spark, f"{self.root}/published/{number}", json.dumps(tables))
        self._made[number], self._pending = self._pending, set()
        return Version(self.spark, number, tables)

    def remove(self, number: int) -> None:
        """Delete a version that this object published, but for folders that others share.

        Versions of earlier runs are left to the retention rules of their store; ``unused_folders``
        lists what those may delete.
        """
        if number not in self._made:
            raise ValueError(f"version {number} was not published by this job")
        if number == max(self.numbers()):
            raise ValueError("the latest version can't be removed")
        fs.delete_folder(self.spark, f"{self.root}/published/{number}")
        unused = set(self.unused_folders())
        for folder in self._made.pop(number):
            if folder in unused:
                fs.delete_folder(self.spark, folder)

    def unused_folders(self, keep: int | None = None) -> list[str]:
        """Folders that none of the latest ``keep`` versions (default: all) refers to.

        Leftovers of stopped jobs are among them, and so is what a running job has stored so far.
        """
        kept = self.numbers()[-keep:] if keep else self.numbers()
        used = {folder for n in kept for table in self.open(n).tables.values() for folder in table["folders"]}
        data = f"{self.root}/data"
        stored = [f"{data}/{name}/{table}" for name in fs.list_names(self.spark, data, True) for table in fs.list_names(self.spark, f"{data}/{name}", True)]
        return [folder for folder in stored if folder not in used]
