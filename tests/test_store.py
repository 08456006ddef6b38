"""The keyed store: commit visibility, replay, per-key resolution by seq, compaction, and several
writers at once."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from docweave.plans.records import RecordLog
from docweave.plans.store import Change, KeyedStore

SCHEMA = "id string, v string, seq long, op string"


def rows(store):
    return sorted((r["id"], r["v"]) for r in store.read().collect())


def test_resolution_replay_and_compaction(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write_snapshot(spark.createDataFrame([("a", "a0"), ("b", "b0")], "id string, v string"),
                         {"cursor": 1})
    store.write_batch(spark.createDataFrame([("a", "a5", 5, "index"), ("c", "c5", 5, "index")],
                                            SCHEMA), 1, {"cursor": 2})
    # A replay of batch 1 with other content supersedes the first attempt.
    store.write_batch(spark.createDataFrame([("a", "a6", 6, "index"), ("c", "c6", 6, "index")],
                                            SCHEMA), 1, {"cursor": 2})
    store.write_batch(spark.createDataFrame([("b", None, 7, "delete")], SCHEMA), 2, {"cursor": 3})
    assert rows(store) == [("a", "a6"), ("c", "c6")]
    assert store.cursors() == {"cursor": 3}
    store.compact()
    assert rows(store) == [("a", "a6"), ("c", "c6")]
    # A late change with a lower seq than the one already applied stays behind it.
    store.write_batch(spark.createDataFrame([("a", "late", 4, "index")], SCHEMA), 3)
    assert rows(store) == [("a", "a6"), ("c", "c6")]
    assert store.compact_if_longer(5) is None
    assert store.read(keep_seq=True).where(F.col("id") == "a").first()["seq"] == 6


def test_deletes_outlive_compaction(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write_snapshot(spark.createDataFrame([("a", "a0")], "id string, v string"))
    store.write_batch(spark.createDataFrame([("a", None, 10, "delete")], SCHEMA), 0, writer="w")
    store.compact()
    store.write_batch(spark.createDataFrame([("a", "late", 5, "index")], SCHEMA), 1, writer="w")
    assert rows(store) == []


def test_writers_number_their_batches_apart_and_later_commits_win_ties(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write_snapshot(spark.createDataFrame([("a", "a0")], "id string, v string"))
    for writer, key in (("first", "b"), ("second", "c")):
        store.write_batch(spark.createDataFrame([(key, writer, 3, "index")], SCHEMA), 0,
                          writer=writer)
    store.write_batch(spark.createDataFrame([("c", "edited", 3, "index")], SCHEMA))
    store.write_batch(spark.createDataFrame([("b", "edited", 3, "index")], SCHEMA))
    assert rows(store) == [("a", "a0"), ("b", "edited"), ("c", "edited")]
    store.compact()
    assert rows(store) == [("a", "a0"), ("b", "edited"), ("c", "edited")]


def test_one_of_many_writers_gets_a_number(spark, tmp_path):
    def race(log, number):
        with ThreadPoolExecutor(8) as pool:
            return list(pool.map(lambda i: log.create(number, {"writer": i}), range(8)))

    local, remote = (RecordLog(spark, str(tmp_path / name)) for name in ("local", "remote"))
    for number in range(1, 6):
        won = race(local, number)
        assert won.count(True) == 1
        assert local.read(number) == {"writer": won.index(True)}
    remote._local = None  # as on a file system without links
    assert remote.create(1, {"first": 1}) and not remote.create(1, {"first": 0})
    assert remote.read(1) == {"first": 1}
    assert local.numbers() == [1, 2, 3, 4, 5] and os.listdir(tmp_path / "local") == [
        n for n in os.listdir(tmp_path / "local") if n.endswith(".json")]


def test_updates_are_derived_again_when_their_ground_changed(spark, tmp_path):
    ours, theirs = KeyedStore(spark, str(tmp_path)), KeyedStore(spark, str(tmp_path))
    ours.write_snapshot(spark.createDataFrame([("a", "0"), ("b", "0")], "id string, v string"))
    attempts = []

    def append(key, mark, meanwhile=None):
        """Add a mark to the value of a key, after another writer did something."""
        def derive():
            row = ours.read(spark.createDataFrame([(key,)], "id string")).first()
            attempts.append(key)
            if meanwhile and attempts.count(key) == 1:
                meanwhile()
            rows = spark.createDataFrame([(key, row["v"] + mark, 1, "index")], SCHEMA)
            return Change(rows, {key: mark}, rows.select("id"), ("table",))
        return ours.update(derive)

    def write(key, **cursors):
        theirs.write_batch(spark.createDataFrame([(key, "theirs", 1, "index")], SCHEMA),
                           cursors=cursors)

    append("a", "+", lambda: write("a"))
    assert attempts == ["a", "a"] and rows(ours) == [("a", "theirs+"), ("b", "0")]
    attempts.clear()
    append("b", "+", lambda: write("c"))  # another key: nothing to do again
    assert attempts == ["b"]
    attempts.clear()
    append("b", "-", lambda: write("d", table=1))  # a table that the rows were built from
    assert attempts == ["b", "b"]
    attempts.clear()
    append("c", "!", lambda: (write("c"), theirs.compact()))  # a compaction hides no commit
    assert attempts == ["c", "c"]
    assert rows(theirs) == rows(ours) == [("a", "theirs+"), ("b", "0+-"), ("c", "theirs!"),
                                          ("d", "theirs")]
    assert ours.cursors() == {"a": "+", "b": "-", "c": "!", "table": 1}


def test_commits_during_a_compaction_stay_in_force(spark, tmp_path, monkeypatch):
    ours, theirs = KeyedStore(spark, str(tmp_path)), KeyedStore(spark, str(tmp_path))
    ours.write_snapshot(spark.createDataFrame([("a", "0"), ("b", "0")], "id string, v string"))
    write = ours._write_data

    def slow(df):
        name = write(df)
        theirs.write_batch(spark.createDataFrame([("a", "new", 1, "index")], SCHEMA),
                           cursors={"x": 1})
        return name
    monkeypatch.setattr(ours, "_write_data", slow)
    ours.compact()
    assert rows(ours) == rows(KeyedStore(spark, str(tmp_path))) == [("a", "new"), ("b", "0")]
    assert ours.cursors() == {"x": 1}
    assert ours.write_snapshot(spark.createDataFrame([("z", "z")], "id string, v string"),
                               after=ours.version()) is None
