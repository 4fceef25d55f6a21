"""Tables declared by the caller and loads into them, on made-up rows."""

import os

import pytest

from castfold.operators.integrity import ConstraintViolation
from castfold.plans.declared import Declaration, add_rows, declare_tables, describe_tables, load_files
from castfold.sources.versions import VersionedTables
from castfold.workspace import scratch_path


@pytest.fixture()
def store(spark):
    made = VersionedTables(spark, scratch_path(spark, "declared"))
    declare_tables(made, {
        "people": Declaration("n bigint, name string, age int", ["name"], "n", "n"),
        "notes": Declaration("note string", ["note"], "note"),
    })
    return made


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_loads_follow_the_declaration(store, scratch):
    write(scratch, "a.csv", "5;Ann\n\\N;Bob\n")
    write(scratch, "b.csv", "7;Cy\n")
    write(scratch, "other.txt", "1;2;3\n")
    load_files(store, "people", scratch, "a.csv", ["age", "name"])
    load_files(store, "people", scratch, "b.csv", ["age", "name"])
    rows = sorted(map(tuple, store.open().read("people").collect()))
    assert [r[0] for r in rows] == [1, 2, 3] and sorted(r[1:] for r in rows[:2]) == [("Ann", 5), ("Bob", None)] and rows[2][1:] == ("Cy", 7)
    number = store.open().number
    assert load_files(store, "people", scratch, "*.parquet", file_format="parquet").number == number
    write(scratch, "bad.csv", "x;Dee\n")
    write(scratch, "short.csv", "Dee\n")
    write(scratch, "null.csv", "3;\\N\n")
    for pattern, file_format in (("bad.csv", "csv"), ("short.csv", "csv"), ("null.csv", "csv"), ("*.txt", "parquet")):
        with pytest.raises(Exception):
            load_files(store, "people", scratch, pattern, ["age", "name"], file_format)
    assert store.open().number == number


def test_documents_load_into_one_column_and_keys_stay_unique(store, scratch):
    write(scratch, "1.json", '{"a": 1}\n\n{"a": 2}\n')
    load_files(store, "notes", scratch, "*.json", file_format="json")
    assert sorted(r.note for r in store.open().read("notes").collect()) == ['{"a": 1}', '{"a": 2}']
    with pytest.raises(ConstraintViolation):
        load_files(store, "notes", scratch, "*.json", file_format="json")
    with pytest.raises(ValueError):
        load_files(store, "people", scratch, "*.json", file_format="json")


def test_declaring_again_changes_nothing(spark, store):
    add_rows(store, "notes", spark.createDataFrame([("x",)], "note string"))
    number = store.open().number
    assert declare_tables(store, {"notes": Declaration("other int")}).number == number
    rows = {(r.table_name, r.column_name): (r.position, r.data_type, r.required, r.primary_key, r.row_count) for r in describe_tables(store.open()).collect()}
    assert rows == {
        ("people", "n"): (1, "bigint", False, True, 0), ("people", "name"): (2, "string", True, False, 0), ("people", "age"): (3, "int", False, False, 0),
        ("notes", "note"): (1, "string", True, True, 1),
    }
