"""SQLite database files as a Spark data source (``castfold_sqlite``), for reading and writing.

Reading: each file is split into ranges of about the same number of rows, and every range is read by its
own task as Arrow batches. Spark's filters on plain columns are also applied by the database, so
that rows which don't match never leave it. Files must be reachable under the same path from every
executor; they are opened read-only.

Writing: every task fills a database file of its own in a folder that readers ignore. When all tasks are
done, one rename makes the folder, and so the whole load, visible. A failed or repeated task adds nothing.

Options: ``path`` (a file, several separated by ``,``, or a folder written by this source), ``table``,
``numPartitions`` (default 4 per file) and ``splitColumn``, an integer column to split on for views and
``WITHOUT ROWID`` tables. Without a given schema, the declared column types count; a column declared without a
type is text. A value that cannot be converted to its column's type is NULL; SQLite stores NaN as NULL.
Writing also takes ``required`` and ``key``: columns declared ``NOT NULL`` and ``PRIMARY KEY``. Timestamps are
stored as ISO text and lists as JSON text, and are read back as such into columns of those types.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import sqlite3
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import datasource as ds
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FORMAT = "castfold_sqlite"
_BATCH_ROWS = 8192
_COMPARISONS = {ds.EqualTo: "=", ds.GreaterThan: ">", ds.GreaterThanOrEqual: ">=", ds.LessThan: "<", ds.LessThanOrEqual: "<="}


def _quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _local(path: str) -> str:
    return path.removeprefix("file://").removeprefix("file:")


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _declared_type(decl: str) -> DataType:
    d = (decl or "").upper()
    if "INT" in d:
        return LongType()
    if any(k in d for k in ("REAL", "FLOA", "DOUB")):
        return DoubleType()
    return StringType()


def _text(value: object) -> str | None:
    return value if isinstance(value, str) else str(value) if isinstance(value, (int, float)) else None


def _whole(value: object) -> int | None:
    if isinstance(value, float):
        return int(value) if value.is_integer() else None
    return int(value)


#: Per type: its Arrow type, its SQLite type, how a stored value is read and how one is stored.
_TYPES = {
    StringType: (pa.string(), "TEXT", _text, None),
    DoubleType: (pa.float64(), "REAL", float, None),
    FloatType: (pa.float32(), "REAL", float, None),
    LongType: (pa.int64(), "INTEGER", _whole, None),
    IntegerType: (pa.int32(), "INTEGER", _whole, None),
    BooleanType: (pa.bool_(), "INTEGER", bool, int),
    TimestampNTZType: (pa.timestamp("us"), "TEXT", dt.datetime.fromisoformat, lambda v: v.isoformat(sep=" ")),
    ArrayType: (pa.list_(pa.string()), "TEXT", json.loads, json.dumps),
}


def _type(field: StructField) -> tuple:
    try:
        return _TYPES[type(field.dataType)]
    except KeyError:
        raise ValueError(f"column {field.name}: {field.dataType.simpleString()} can't be kept in SQLite") from None


def _array(values: tuple, field: StructField) -> pa.Array:
    arrow, _, read, store = _type(field)
    if store is None:
        try:
            return pa.array(values, arrow)
        except (pa.ArrowInvalid, pa.ArrowTypeError, OverflowError):
            pass  # some value has another type than the column: convert them one by one
    return pa.array([_converted(v, read, arrow) for v in values], arrow)


def _converted(value: object, read, arrow: pa.DataType):
    try:
        return None if value is None else pa.scalar(read(value), arrow).as_py()
    except (ValueError, TypeError, OverflowError, pa.ArrowException):
        return None


@dataclass
class RowRange(ds.InputPartition):
    path: str
    first: int
    before: int | None


@dataclass
class Written(ds.WriterCommitMessage):
    file: str


class SQLiteDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def _paths(self) -> list[str]:
        return [file for path in self.options["path"].split(",") if path for file in _files(_local(path))]

    def schema(self) -> StructType:
        table = self.options["table"]
        for path in self._paths():
            with _connect(path) as con:
                info = con.execute(f"PRAGMA table_info({_quote(table)})").fetchall()
            if info:
                return StructType([StructField(row[1], _declared_type(row[2]), True) for row in info])
        raise ValueError(f"table {table!r} not found in {self.options['path']}")

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return SQLiteReader(self._paths(), self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceWriter:
        return SQLiteWriter(_local(self.options["path"]), self.options, schema, overwrite)


def _files(path: str) -> list[str]:
    """The database files of ``path``: itself, or those of the loads that count in a written folder."""
    if not os.path.isdir(path):
        return [path]
    loads = _loads(path)
    current = [name for name in loads if _generation(name) == _generation(loads[-1])]
    return [os.path.join(path, load, name) for load in current for name in sorted(os.listdir(os.path.join(path, load))) if name.endswith(".db")]


def _loads(path: str) -> list[str]:
    names = os.listdir(path) if os.path.isdir(path) else []
    return sorted((n for n in names if n.startswith("load-")), key=_generation)


def _generation(load: str) -> int:
    return int(load.split("-")[1])


class SQLiteReader(ds.DataSourceReader):
    def __init__(self, paths: list[str], options: dict, schema: StructType) -> None:
        self.paths, self.schema = paths, schema
        self.name, self.table = options["table"], _quote(options["table"])
        split = options.get("splitColumn", "rowid")
        self.split = split if split == "rowid" else _quote(split)
        self.num_partitions = int(options.get("numPartitions", "4"))
        self.conditions: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Spark applies every filter again, so the database only has to let all matching rows through."""
        for f in filters:
            condition = self._condition(f)
            if condition is not None:
                self.conditions.append(condition)
            yield f

    def _condition(self, f: ds.Filter) -> tuple[str, tuple] | None:
        if not hasattr(f, "attribute") or len(f.attribute) != 1:
            return None
        column, field = _quote(f.attribute[0]), self.schema[f.attribute[0]]
        if isinstance(f, ds.IsNotNull):
            return f"{column} IS NOT NULL", ()
        value = getattr(f, "value", None)
        if type(f) not in _COMPARISONS:
            return None
        # Values of another type than the column's are converted after reading: those rows always pass.
        if isinstance(field.dataType, StringType) and isinstance(value, str):
            return f"(typeof({column}) <> 'text' OR {column} {_COMPARISONS[type(f)]} ?)", (value,)
        if isinstance(field.dataType, (DoubleType, LongType, IntegerType)) and isinstance(value, (int, float)) and value == value and abs(value) < 1 << 63:
            return f"(typeof({column}) = 'text' OR {column} {_COMPARISONS[type(f)]} ?)", (value,)
        return None

    def partitions(self) -> list[RowRange]:
        """Ranges of about equal numbers of rows, whatever the gaps between their ids."""
        parts = []
        for path in self.paths:
            with _connect(path) as con:
                if not con.execute("SELECT 1 FROM sqlite_master WHERE name = ?", (self.name,)).fetchone():
                    continue
                rows, first = con.execute(f"SELECT count(*), min({self.split}) FROM {self.table}").fetchone()
                step = -(-rows // self.num_partitions)
                while first is not None:
                    after = con.execute(
                        f"SELECT {self.split} FROM {self.table} WHERE {self.split} >= ? ORDER BY {self.split} LIMIT 1 OFFSET ?", (first, step)
                    ).fetchone()
                    parts.append(RowRange(path, first, after and after[0]))
                    first = after and after[0]
        return parts or [RowRange("", 0, 0)]

    def read(self, partition: RowRange) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        fields = self.schema.fields
        columns = ", ".join(f"CASE WHEN typeof({c}) <> 'blob' THEN {c} END" for c in (_quote(f.name) for f in fields)) or "NULL"
        where, values = [f"{self.split} >= ?"], [partition.first]
        if partition.before is not None:
            where.append(f"{self.split} < ?")
            values.append(partition.before)
        for condition, compared in self.conditions:
            where.append(condition)
            values.extend(compared)
        con = _connect(partition.path)
        try:
            found = con.execute(f"SELECT {columns} FROM {self.table} WHERE {' AND '.join(where)}", values)
            while rows := found.fetchmany(_BATCH_ROWS):
                yield pa.RecordBatch.from_arrays([_array(c, f) for c, f in zip(zip(*rows), fields)], [f.name for f in fields])
        finally:
            con.close()


class SQLiteWriter(ds.DataSourceArrowWriter):
    def __init__(self, path: str, options: dict, schema: StructType, overwrite: bool) -> None:
        self.table, self.schema = options["table"], schema
        required = set(filter(None, options.get("required", "").split(",")))
        key = options.get("key")
        declared = [
            f"{_quote(f.name)} {_type(f)[1]}{' PRIMARY KEY' if f.name == key else ''}{' NOT NULL' if f.name in required | {key} else ''}"
            for f in schema.fields
        ]
        self.create = f"CREATE TABLE {_quote(self.table)} ({', '.join(declared)})"
        # Readers take the loads of the highest generation; replacing a table starts a new one.
        loads = _loads(path)
        generation = (_generation(loads[-1]) if loads else 0) + (1 if overwrite or not loads else 0)
        name = f"load-{generation}-{uuid.uuid4().hex}"
        self.hidden, self.visible = os.path.join(path, f".{name}"), os.path.join(path, name)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        os.makedirs(self.hidden, exist_ok=True)
        file = f"part-{uuid.uuid4().hex}.db"
        con = sqlite3.connect(os.path.join(self.hidden, file))
        try:
            con.execute("PRAGMA journal_mode = OFF")
            con.execute("PRAGMA synchronous = OFF")
            con.execute(self.create)
            insert = f"INSERT INTO {_quote(self.table)} VALUES ({', '.join('?' * len(self.schema.fields))})"
            stores = [_type(f)[3] for f in self.schema.fields]
            for batch in iterator:
                columns = [c.to_pylist() for c in batch.columns]
                columns = [c if s is None else [None if v is None else s(v) for v in c] for c, s in zip(columns, stores)]
                con.executemany(insert, zip(*columns))
            con.commit()
        finally:
            con.close()
        return Written(file)

    def commit(self, messages: list[Written | None]) -> None:
        os.makedirs(self.hidden, exist_ok=True)
        kept = {m.file for m in messages if m is not None}
        for file in os.listdir(self.hidden):
            if file not in kept:  # of an attempt that was repeated
                os.remove(os.path.join(self.hidden, file))
        os.rename(self.hidden, self.visible)

    def abort(self, messages: list[Written | None]) -> None:
        shutil.rmtree(self.hidden, ignore_errors=True)


def register(spark) -> None:
    """Make the format ``castfold_sqlite`` available in this session."""
    from castfold.workspace import ship_package

    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SQLiteDataSource)


def scan_database_table(spark, path: str, table: str, num_partitions: int = 4, schema: StructType | None = None):
    """Read every row and column of ``table``, in ``num_partitions`` ranges of rows per file."""
    register(spark)
    reader = spark.read.format(FORMAT).option("path", path).option("table", table).option(
        "numPartitions", str(num_partitions)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()


def write_database_table(rows, path: str, table: str, append: bool = True, required: Iterable[str] = (), key: str | None = None) -> None:
    """Add ``rows`` to ``table`` in the database files of folder ``path``, or replace its contents.

    The load is stored whole or not at all. Each file declares the constraints; repeats of a key in
    different files are for the caller to rule out. Files of replaced contents stay, unread.
    """
    register(rows.sparkSession)
    writer = rows.write.format(FORMAT).mode("append" if append else "overwrite").option("table", table).option("required", ",".join(required))
    (writer if key is None else writer.option("key", key)).save(path)
