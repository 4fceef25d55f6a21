"""Versioned tables, updates of a stored star schema and the dimension's history, on made-up rows."""

import collections
import datetime as dt
import random

import pytest

from castfold.operators.changes import added_rows, copies_by_row, removed_keys
from castfold.operators.lookup import MetadataLookup, ReplayTransport
from castfold.plans import history
from castfold.plans.incremental import SUMMARY, compare_summaries, rating_counts, rating_summary, update_star_schema, update_table, with_text_prints
from castfold.sources.versions import VersionedTables
from castfold.workspace import scratch_path
from tests.test_jobs import PODCASTS, REVIEWS, doc, responses

PODCAST = "podcast_id string, itunes_id string, slug string, itunes_url string, title string"
REVIEW = "podcast_id string, title string, content string, rating double, author_id string, created_at string"

FACT = "itunes_id string, podcast_id string, title string, content string, rating double, author_id string, created_at timestamp_ntz"


def test_readers_see_whole_versions(spark):
    store = VersionedTables(spark, scratch_path(spark, "versions"))
    assert store.open() is None
    first = store.publish({t: store.write(t, spark.range(3)) for t in ("a", "b")})
    held = store.open().read("a")
    store.write("a", spark.range(100))  # stored, but never published
    assert store.open().number == first.number == 1
    second = store.publish({"a": store.write("a", spark.range(2), after=first), "b": first.tables["b"]})
    assert (held.count(), second.read("a").count(), second.read("b").count()) == (3, 5, 3)
    third = store.publish({"a": store.write("a", spark.range(1))})
    assert len(store.unused_folders()) == 1 and len(store.unused_folders(keep=1)) == 4
    store.remove(2)
    assert store.numbers() == [1, 3] and store.open(1).read("a").count() == 3
    with pytest.raises(ValueError):
        store.remove(third.number)
    with pytest.raises(ValueError):
        VersionedTables(spark, store.root).remove(1)


def test_a_second_writer_cannot_take_a_number(spark, monkeypatch):
    store = VersionedTables(spark, scratch_path(spark, "versions"))
    store.publish({"a": store.write("a", spark.range(3))})
    monkeypatch.setattr(VersionedTables, "numbers", lambda self: [])
    with pytest.raises(FileExistsError):
        store.publish({"a": store.write("a", spark.range(4))})
    assert store.open(1).read("a").count() == 3


def test_changes_equal_multiset_differences(spark):
    rng = random.Random(1)
    row = lambda: (rng.choice(["x", "y", None]), rng.choice(["x", "y", None]), rng.choice([1.0, None]))
    stored, fresh = [(i, *row()) for i in range(120)], [row() for _ in range(100)] + [("new", None, 1.0)] * 3
    old = spark.createDataFrame(stored, "id long, a string, b string, c double")
    new = spark.createDataFrame(fresh, "a string, b string, c double")
    copies = copies_by_row(old, new, new.columns)
    before, after = collections.Counter(r[1:] for r in stored), collections.Counter(fresh)
    assert collections.Counter(map(tuple, added_rows(new, copies, new.columns).collect())) == after - before
    gone = [r.id for r in removed_keys(old, copies, new.columns, "id").collect()]
    assert len(gone) == len(set(gone))
    assert collections.Counter(stored[i][1:] for i in gone) == before - after
    for values in after & before:
        ids = [r[0] for r in stored if r[1:] == values]
        assert set(ids) - set(gone) == set(ids[: after[values]])  # the lowest stay


def test_facts_are_built_once_to_be_compared(spark):
    store = VersionedTables(spark, scratch_path(spark, "once"))
    made = lambda n: spark.createDataFrame([("1", "p1", "made up", f"text {i}", 1.0, "a", dt.datetime(2020, 1, 1)) for i in range(n)], FACT)
    first = update_table(store, None, "f_reviews", with_text_prints(made(3)), "review_id", texts=with_text_prints(made(3)))
    built = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    fresh = with_text_prints(made(5))
    before = store.publish({"f_reviews": first.entry})
    change = update_table(store, before, "f_reviews", fresh.mapInArrow(counted, fresh.schema), "review_id", texts=fresh)
    assert (change.kept, change.added, change.removed, built.value) == (3, 2, 0, 5)
    assert sorted(r.content for r in change.new.collect()) == ["text 3", "text 4"]


class Counting:
    """A recorded service that notes which keys are asked for."""

    def __init__(self, recorded):
        self.recorded, self.asked = ReplayTransport(recorded), []

    def fetch(self, requests):
        self.asked += [r.itunes_id for r in requests.select("itunes_id").collect()]
        return self.recorded.fetch(requests)


def test_update_keeps_numbers_and_asks_only_for_what_is_unknown(spark):
    base = scratch_path(spark, "update")
    store = VersionedTables(spark, f"{base}/versions")
    podcasts = lambda rows: spark.createDataFrame(rows, PODCAST)
    reviews = lambda rows: spark.createDataFrame(rows, REVIEW)
    answers = [("100", 1, 200, doc(100)), ("200", 1, 200, doc(200)), ("500", 1, 200, doc(500))]
    first = Counting(responses(spark, answers[:1] + answers[2:]))
    old = [p for p in PODCASTS if p[0] != "p1"] + [PODCASTS[0], ("p6", "500", "s", "u", "Gone")]
    lookup = lambda service: MetadataLookup(f"{base}/lookup", service, "u")
    update_star_schema(spark, store, reviews(REVIEWS + REVIEWS[:1]), podcasts(old), lookup(first))
    before = {r.review_id: r[1:] for r in store.open().read("f_reviews").collect()}
    assert {r.itunes_id for r in store.open().read("d_podcasts").collect()} == {"100", "500"}

    # Podcast 200 answers now, 500 has left the source, one of two equal reviews is gone, and one is new.
    second = Counting(responses(spark, answers))
    now = reviews(REVIEWS + [("p2", "t", "new", 1.0, "Z", "2022-05-05")])
    listed = podcasts(old[:-1])
    changes = update_star_schema(spark, store, now, listed, lookup(second))
    assert "100" not in second.asked and "500" not in second.asked and "200" in second.asked
    after = {r.review_id: r[1:] for r in store.open().read("f_reviews").collect()}
    kept = {i: row for i, row in after.items() if i in before}
    assert (changes["f_reviews"].kept, changes["f_reviews"].added, changes["f_reviews"].removed) == (3, 1, 1)
    assert len(kept) == 3 and all(before[i] == row for i, row in kept.items())
    assert set(after) - set(before) == {max(before) + 1}
    assert {r.itunes_id for r in store.open().read("d_podcasts").collect()} == {"100", "200"}

    version = store.open()
    full = rating_summary(rating_counts(version.read("f_reviews")), version.read("d_podcasts"))
    assert sorted(map(str, version.read(SUMMARY).collect())) == sorted(map(str, full.collect()))
    compared = compare_summaries(store.open(1).read(SUMMARY), version.read(SUMMARY)).collect()
    assert sum(r.reviews for r in compared) == 4 and sum(r.reviews_before for r in compared) == 2

    again = update_star_schema(spark, store, now, listed, lookup(Counting(responses(spark, answers))))
    assert store.open().number == version.number
    assert all((c.added, c.removed) == (0, 0) for c in again.values())


def test_history_gives_back_every_refresh(spark):
    schema = "itunes_id string, title string, genres array<string>"
    table = lambda rows: spark.createDataFrame(rows, schema)
    days = [dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 3, 1), dt.date(2022, 4, 1)]
    a, b, c = ("1", "A", ["x", None]), ("2", None, None), ("3", "C", [])
    delivered = [[a, b], [a, b, c], [("1", "A", ["x"]), c], [a, b, c]]
    store = VersionedTables(spark, scratch_path(spark, "history"))
    for day, rows in zip(days, delivered):
        history.apply_refresh(store, table(rows), day)
        number = store.open().number
        history.apply_refresh(store, table(rows), day)
        assert store.open().number == number
    dated = lambda: {day: sorted(map(tuple, history.dimension_on(store.open(), day).collect()), key=str) for day in days}
    assert dated() == {day: sorted(rows, key=str) for day, rows in zip(days, delivered)}
    runs = collections.Counter(r.itunes_id for r in history.read_history(store.open()).collect())
    assert runs == {"1": 3, "2": 2, "3": 1}
    # A corrected delivery for the last day takes the place of the first one.
    history.apply_refresh(store, table([c]), days[-1])
    assert dated()[days[-1]] == [c] and dated()[days[-2]] == sorted(delivered[2], key=str)
    assert not [r for r in history.read_history(store.open()).collect() if r.valid_from == r.valid_to]
    with pytest.raises(ValueError):
        history.apply_refresh(store, table([c]), days[0])
