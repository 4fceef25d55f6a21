"""The star schema in relational database files, for clients that speak SQL to a database.

Each table has a folder of SQLite files below the export's folder. A load is checked against what is
stored, numbered where the table has a surrogate number, and then appears whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castfold import schemas
from castfold.operators.keys import number_rows
from castfold.sources import fs
from castfold.sources.sqlite import scan_database_table, write_database_table
from castfold.sources.tables import StarSchemaStore
from castfold.workspace import materialize


def read_exported(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The stored rows of ``table``, with its declared types."""
    path = f"{folder}/{table}"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schemas.TABLES[table])
    return scan_database_table(spark, path, table, schema=schemas.TABLES[table])


def export_table(rows: DataFrame, folder: str, table: str, append: bool = True) -> None:
    """Add ``rows`` to ``table`` in the database files below ``folder``, or replace its contents.

    Surrogate numbers continue from the highest stored one, or start at 1 when replacing. NULL in a required
    column or a repeated key fails the load before anything is written. ``folder`` must be
    reachable under the same path from every executor; one load of a table runs at a time.
    """
    spark = rows.sparkSession
    stored = read_exported(spark, folder, table) if append else None
    number = schemas.SURROGATE.get(table)
    if number is not None:
        offset = 0 if stored is None else stored.agg(F.max(number)).first()[0] or 0
        rows = number_rows(rows, None, number, offset=offset, in_place=True)
        stored = None  # all new numbers lie above the stored ones
    else:
        rows = materialize(rows, f"export-{table}")
    checked = StarSchemaStore(spark, folder).validate(table, rows, stored)
    write_database_table(checked, f"{folder}/{table}", table, append, schemas.REQUIRED[table], schemas.KEYS.get(table))
