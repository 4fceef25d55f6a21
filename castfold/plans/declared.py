"""Tables that the caller declares, and loads of staged files into them.

A declaration names a table's columns and says which are required, which is the key and which holds a
row number. It is stored with the table and applies to every load: a load reads all files that match a
pattern, gives columns without a source their default, NULL, continues the row number, and fails as a
whole on a wrong field count, a bad value, NULL in a required column or a repeated key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castfold import schemas
from castfold.operators.integrity import check_not_null, check_primary_key
from castfold.operators.keys import number_rows
from castfold.sources.delimited import load_delimited, matching_files
from castfold.sources.documents import load_json_documents, validate_json_documents
from castfold.sources.versions import Version, VersionedTables
from castfold.workspace import materialize


@dataclass
class Declaration:
    """``schema`` lists the columns as in ``CREATE TABLE``; ``number`` is filled in by loads."""

    schema: str
    required: list[str] = field(default_factory=list)
    key: str | None = None
    number: str | None = None


def star_declarations() -> dict[str, Declaration]:
    """The six staging and star-schema tables."""
    columns = lambda schema: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return {
        name: Declaration(columns(schema), [f.name for f in schema.fields if not f.nullable], schemas.KEYS.get(name), schemas.SURROGATE.get(name))
        for name, schema in schemas.TABLES.items()
    }


def declare_tables(store: VersionedTables, declarations: dict[str, Declaration]) -> Version:
    """Create the tables that are absent, empty; existing ones keep their rows and their declaration."""
    before = store.open()
    tables = before.tables if before is not None else {}
    absent = {name: asdict(d) | {"folders": []} for name, d in declarations.items() if name not in tables}
    return store.publish(tables | absent) if absent or before is None else before


def add_rows(store: VersionedTables, table: str, rows: DataFrame) -> Version:
    """Check ``rows`` against the declaration of ``table`` and add them in one step; columns go by name."""
    before = store.open()
    declared, stored = before.tables[table], before.read(table)
    number, key = declared["number"], declared["key"]
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema.fields if f.name not in rows.columns and f.name != number]
    rows = rows.select("*", *absent)
    if number is not None:
        rows = number_rows(rows.drop(number), None, number, offset=stored.agg(F.max(number)).first()[0] or 0)
    else:
        rows = materialize(rows, f"load-{table}")
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields])
    check_not_null(rows, declared["required"], table)
    if key is not None:
        check_primary_key(rows, key, table, stored if key != number else None)
    return store.publish(before.tables | {table: declared | store.write(table, rows, after=before)})


def load_files(
    store: VersionedTables, table: str, folder: str, pattern: str, columns: Sequence[str] | None = None, file_format: str = "csv"
) -> Version:
    """Load the files of ``folder`` whose names match ``pattern`` into ``table``; returns the new version.

    ``csv`` files are ``;``-delimited and hold ``columns`` in this order, by default all but the row number.
    ``json`` files hold one document per line, for one column. Without a matching file nothing is loaded, whatever the format.
    """
    before = store.open()
    if not matching_files(store.spark, folder, pattern):
        return before
    target = T.StructType([f for f in before.read(table).schema.fields if f.name != before.tables[table]["number"]])
    columns = list(columns or target.fieldNames())
    if file_format == "csv":
        rows = load_delimited(store.spark, folder, target, columns, pattern, store=False)
    elif file_format == "json":
        if len(columns) != 1:
            raise ValueError("JSON documents are loaded into one column")
        rows = validate_json_documents(load_json_documents(store.spark, folder, pattern, columns[0]), columns[0])
    else:
        raise ValueError(f"unsupported staging format {file_format!r}")
    return add_rows(store, table, rows)


def describe_tables(version: Version) -> DataFrame:
    """One row per table and column, with the declared constraints and the table's number of rows."""
    spark, columns, counts = version.spark, [], None
    for name, declared in version.tables.items():
        for position, f in enumerate(version.read(name).schema.fields, 1):
            columns.append((name, position, f.name, f.dataType.simpleString(), f.name in declared["required"], f.name == declared["key"]))
        count = version.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = count if counts is None else counts.unionAll(count)
    schema = "table_name string, position int, column_name string, data_type string, required boolean, primary_key boolean"
    return spark.createDataFrame(columns, schema).join(counts, "table_name")
