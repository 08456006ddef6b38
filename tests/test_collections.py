"""Collection jobs: load, cursor syncs, the change stream, postings and dumps, each compared
with a full rebuild from the tables."""

import os
import tempfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from docweave.operators import documents as docs
from docweave.operators import search
from docweave.operators.changes import after, latest_per_id
from docweave.plans import bulk, loading
from docweave.plans.store import BASE_SEQ, KeyedStore
from docweave.sources.tables import Catalogue, read_table, scan_tables
from tests.conftest import rows_of

C = datetime(2026, 11, 1, tzinfo=timezone.utc)


def rebuilt(cat):
    return loading.collection_rows(docs.index_actions(docs.film_documents(cat)))


def start(spark, documents, table):
    path = tempfile.mkdtemp(prefix="collection-")
    KeyedStore(spark, path).write_snapshot(
        loading.collection_rows(docs.index_actions(documents)),
        {table: loading.cursor_value(C, "")})
    return path


def test_initial_load_once(spark, odd):
    cat = scan_tables(spark, odd)
    path = tempfile.mkdtemp(prefix="load-")
    first, rejects = loading.initial_load(spark, cat, path)
    assert rows_of(first) == rows_of(rebuilt(cat))
    assert rejects.count() == 0
    commits = len(KeyedStore(spark, path).commits())
    again, none = loading.initial_load(spark, cat, path)
    assert none is None and len(KeyedStore(spark, path).commits()) == commits
    assert set(KeyedStore(spark, path).cursors()) >= {"film_work", "genre", "person"}


def test_sync_films_equals_rebuild_for_any_batch_size(spark, odd):
    cat = scan_tables(spark, odd)
    early = Catalogue(cat.film_work.where(~after(C)), cat.genre, cat.person,
                      cat.genre_film_work, cat.person_film_work)
    want = rows_of(rebuilt(cat))
    for size in (7, 1000):
        path = start(spark, docs.film_documents(early), "film_work")
        assert rows_of(loading.sync_films(spark, cat, path, size)) == want


def test_sync_genres_and_persons_equal_rebuild(spark, odd):
    cat = scan_tables(spark, odd)
    want = rows_of(rebuilt(cat))
    early = Catalogue(cat.film_work, cat.genre.where(~after(C)), cat.person,
                      cat.genre_film_work, cat.person_film_work)
    path = start(spark, docs.film_documents(early), "genre")
    assert rows_of(loading.sync_genres(spark, cat, path, 1)) == want
    early = Catalogue(cat.film_work, cat.genre, cat.person.where(~after(C)),
                      cat.genre_film_work, cat.person_film_work)
    path = start(spark, docs.film_documents(early), "person")
    assert rows_of(loading.sync_persons(spark, cat, path, 1000)) == want


def expected_after_changes(spark, cat, changes):
    """The catalogue with every id's newest valid change applied, rebuilt as documents."""
    valid = changes.where(F.col("op").isin("insert", "update", "delete")
                          & F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-"
                                              "[0-9a-f]{4}-[0-9a-f]{12}$"))
    latest = valid.groupBy("id").agg(F.max_by(F.struct("op", "title", "description", "rating"),
                                              "seq").alias("c")).select("id", "c.*")
    kept = cat.film_work.join(latest, "id", "left_anti")
    changed = (latest.where(F.col("op") != "delete")
               .select("id", "title", "description", "rating"))
    cols = ["id", "title", "description", "rating"]
    films = kept.select(*cols).unionByName(changed.select(*cols)).withColumn(
        "modified", F.current_timestamp())
    return rebuilt(Catalogue(films, cat.genre, cat.person, cat.genre_film_work,
                             cat.person_film_work))


def split_changes(folder, parts):
    table = pq.read_table(os.path.join(folder, "film_work_changes.parquet"))
    out = tempfile.mkdtemp(prefix="changes-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return out, paths


def test_bulk_index_writes_the_collection_and_counts(spark, odd):
    cat, changes = scan_tables(spark, odd), read_table(spark, odd, "film_work_changes")
    path = f"{tempfile.mkdtemp(prefix='bulk-')}/collection"
    loading.initial_load(spark, cat, path)
    want = rows_of(expected_after_changes(spark, cat, changes))
    for _ in range(2):  # the second time changes nothing
        report, failed = bulk.bulk_index(spark, cat, changes, path)
        assert rows_of(KeyedStore(spark, path).read()) == want
    newest = latest_per_id(changes).select("op").toPandas()["op"]
    bad = {r: n for r, n in failed.groupBy("reason").count().collect()}
    assert {(r["outcome"], r["reason"]): r["changes"] for r in report.collect()} == {
        ("indexed", None): (newest != "delete").sum(), ("deleted", None): (newest == "delete").sum(),
        ("failed", "op"): bad.get("op", 0), ("failed", "id"): bad.get("id", 0)}
    assert sum(bad.values()) > 0


def test_deleted_films_go_once_and_may_return(spark, odd):
    cat, changes = scan_tables(spark, odd), read_table(spark, odd, "film_work_changes")
    path = f"{tempfile.mkdtemp(prefix='deletes-')}/collection"
    before, _ = loading.initial_load(spark, cat, path)
    gone = latest_per_id(changes).where("op = 'delete'")
    want = rows_of(before.join(gone, "id", "left_anti"))
    known = before.join(gone, "id", "left_semi").count()
    assert known > 0 and bulk.sync_deletes(spark, changes, path) == known
    store = KeyedStore(spark, path)
    assert rows_of(store.read()) == want
    assert store.cursors()[bulk.DELETES_CURSOR] == changes.agg(F.max("seq")).first()[0]
    # A film that the table sync brings back is not removed by the deletion already handled.
    back = before.join(gone, "id", "left_semi").limit(1).withColumns(
        {"seq": F.lit(BASE_SEQ), "op": F.lit("index")})
    store.write_batch(back)
    assert bulk.sync_deletes(spark, changes, path) == 0
    assert len(rows_of(store.read())) == len(want) + 1


def test_uncommitted_batch_is_invisible(spark, odd):
    cat = scan_tables(spark, odd)
    path = tempfile.mkdtemp(prefix="orphan-")
    collection, _ = loading.initial_load(spark, cat, path)
    before = rows_of(collection)
    # A batch whose data was written but whose commit never happened.
    orphan = collection.limit(3).withColumn("title", F.lit("made up for the test"))
    orphan.withColumn("seq", F.lit(1).cast("long")).withColumn("op", F.lit("index")).write.parquet(
        f"{path}/data/orphan")
    assert rows_of(KeyedStore(spark, path).read()) == before
