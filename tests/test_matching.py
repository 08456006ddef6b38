"""Filters that leave rows out before a join, and what relies on them."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from docweave.operators import matching
from docweave.plans import catalogue
from docweave.plans.store import KeyedStore
from docweave.schemas import TABLES


def test_filter_keeps_all_matches_and_few_others(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("id"))
    keys = rows.where("id % 1000 = 7")
    kept = {r["id"] for r in matching.maybe_among(rows, ["id"], keys).collect()}
    left = {r["id"] for r in matching.maybe_among(rows, ["id"], keys, "left_anti").collect()}
    assert {str(i) for i in range(7, 20_000, 1000)} <= kept and len(kept) < 40
    assert not kept & left and len(kept | left) == 20_000


@pytest.mark.parametrize("bits", [1, 8, matching.BITS])
def test_newest_rows_whatever_the_filter_lets_through(spark, monkeypatch, bits):
    monkeypatch.setattr(matching, "BITS", bits)
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="newest-"))
    start = [(k, f"{k}0") for k in "abcdefgh"] + [("h", "h0"), (None, "none0")]
    store.write_snapshot(spark.createDataFrame(start, "id string, v string"))
    for changes in ([("a", "a1", 5, "index"), ("b", None, 2, "delete"), (None, "none1", 1, "index")],
                    [("a", "late", 4, "index"), ("b", "late", 1, "index"), ("c", "c1", 1, "index"),
                     ("n", "n1", 1, "index")]):
        store.write_batch(spark.createDataFrame(changes, "id string, v string, seq long, op string"))
    want = {None: "none1", "a": "a1", "c": "c1", "n": "n1", **{k: f"{k}0" for k in "defgh"}}
    rows = store.read().collect()
    assert {r["id"]: r["v"] for r in rows} == want and len(rows) == len(want)
    wanted = spark.createDataFrame([("a",), ("b",), ("h",), ("x",)], "id string")
    assert sorted(map(tuple, store.read(wanted).collect())) == [("a", "a1"), ("h", "h0")]


def test_stream_reads_a_change_log_of_several_files(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    day = datetime(2026, 1, 1, tzinfo=timezone.utc)
    ids = [f"00000000-0000-4000-8000-00000000000{i}" for i in range(3)]

    def save(name, rows, files=1):
        full = [tuple(r.get(c) for c in TABLES[name].fieldNames()) for r in rows]
        (spark.createDataFrame(full, TABLES[name]).repartition(files)
         .write.parquet(f"{root}/{name}.parquet"))
    film = {"type": "movie", "created": day, "modified": day, "creation_date": day}
    save("film_work", [{**film, "id": i, "title": "old"} for i in ids])
    for name in ("genre", "person", "genre_film_work", "person_film_work"):
        save(name, [])
    change = {**film, "committed_at": day}
    save("film_work_changes", [
        {**change, "seq": 1, "op": "update", "id": ids[0], "title": "new"},
        {**change, "seq": 2, "op": "delete", "id": ids[1]}], files=2)
    found = {r["id"]: r["title"] for r in catalogue.sync_stream(spark, root).collect()}
    assert found == {ids[0]: "new", ids[2]: "old"}
