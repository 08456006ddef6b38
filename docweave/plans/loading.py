"""Batch jobs that build and maintain a film collection in a :class:`KeyedStore`.

- :func:`initial_load`: validate and load every film document, recording one
  ``(modified, id)`` cursor per source table read *before* the load; a committed load is
  never repeated.
- :func:`sync_films`, :func:`sync_genres`, :func:`sync_persons`, :func:`sync_links` (all of
  them in :func:`sync_tables`): read rows after their cursor
  oldest first in batches, rewrite only the affected documents and move the cursor in the
  same commit as the batch. A batch cut never splits rows that share a ``modified`` value,
  because the cursor is the pair ``(modified, id)``.

Other writers, such as the change-log stream, may update the collection at the same time: a batch
that another commit has made stale is derived again before it is committed.

Cursors are stored as ``[microseconds since the epoch, id]``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.columns import canonical_uuid, empty_to_null, null_to_empty
from docweave.operators import changes as chg
from docweave.operators import documents as docs
from docweave.operators.collection import merge_patches
from docweave.operators.ordering import first_n
from docweave.plans.store import BASE_SEQ, Change, KeyedStore
from docweave.schemas import FIELD_NAMES, S
from docweave.session import written
from docweave.sources.tables import Catalogue

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# A sync loop folds its batches into a new snapshot once this many follow the last one.
COMPACT_AFTER = 16
# The tables, and so the cursors, that genres and person fields of a document come from.
LINKED_TABLES = ("genre", "person", "genre_film_work", "person_film_work")


def to_datetime(micros: int | None) -> datetime | None:
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def cursor_of(value) -> tuple[datetime | None, str | None]:
    """A stored cursor ``[micros, id]`` as ``(datetime, id)``; ``(None, None)`` if unset."""
    if not value:
        return None, None
    return to_datetime(value[0]), value[1]


def cursor_value(modified: datetime, key: str) -> list:
    delta = modified.astimezone(timezone.utc) - EPOCH
    return [(delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds, key]


def table_cursors(tables: dict[str, DataFrame]) -> dict:
    """Greatest ``(modified, id)`` of each table as stored cursors (null for an empty table)."""
    marks = chg.high_water_mark(tables).select(
        "table_name", F.unix_micros("modified").alias("m"), "id").collect()
    return {r["table_name"]: ([r["m"], r["id"]] if r["m"] is not None else None)
            for r in marks}


def collection_rows(actions: DataFrame) -> DataFrame:
    """The stored columns of a collection: id and the ten document fields."""
    return actions.select("id", *FIELD_NAMES)


def document_errors(collection: DataFrame) -> DataFrame:
    """Built documents that fail the document checks, with sorted error codes:
    ``id`` (not a canonical UUID), ``title`` (null), ``list`` (a name list holding null),
    ``person`` (an entry without a UUID id or with a null name)."""
    def bad_list(c: str):
        return F.coalesce(F.exists(c, lambda x: x.isNull()), F.lit(False))

    def bad_person(c: str):
        return F.coalesce(F.exists(c, lambda p: p.isNull() | canonical_uuid(p["id"]).isNull()
                                   | p["name"].isNull()), F.lit(False))
    rules = [("id", canonical_uuid("id").isNull()), ("title", F.col("title").isNull()),
             ("list", bad_list("genres") | bad_list("directors_names")
              | bad_list("actors_names") | bad_list("writers_names")),
             ("person", bad_person("directors") | bad_person("actors") | bad_person("writers"))]
    return collection.withColumn("errors", chg.error_codes(rules))


def _as_edits(links: DataFrame) -> DataFrame:
    """Links with their creation as the time of edit; links are never changed afterwards."""
    return links.withColumnRenamed("created", "modified")


def initial_load(spark: SparkSession, cat: Catalogue, path: str,
                 index_name: str = "movies") -> tuple[DataFrame, DataFrame | None]:
    """Load every film document into the collection at ``path`` once.

    Returns ``(collection, rejected documents)``; when a committed load already exists the
    collection is returned unchanged and no rejects are produced.
    """
    store = KeyedStore(spark, path)
    version = store.version()
    if store.has_snapshot():
        return store.read(), None
    cursors = table_cursors({
        "film_work": cat.film_work, "genre": cat.genre, "person": cat.person,
        "genre_film_work": _as_edits(cat.genre_film_work),
        "person_film_work": _as_edits(cat.person_film_work)})
    built = collection_rows(docs.index_actions(docs.film_documents(cat), index_name))
    checked = written(document_errors(built), "checked-documents")
    rejects_path = f"{path}/rejects/{uuid.uuid4().hex}"
    checked.where(F.size("errors") > 0).write.parquet(rejects_path)
    valid = checked.where(F.size("errors") == 0).drop("errors")
    if not store.write_snapshot(valid, {**cursors, "rejects": rejects_path}, after=version):
        return initial_load(spark, cat, path, index_name)  # another writer got ahead
    return store.read(), spark.read.parquet(rejects_path)


def _next_cut(rows: DataFrame, cursor, batch_size: int | None):
    """The cursor after the next ``batch_size`` rows past ``cursor`` (all of them if None), or
    None when caught up."""
    modified, key = cursor_of(cursor)
    pending = rows.where(chg.after_pair(modified, key)).select("id", "modified")
    if batch_size:
        pending = first_n(pending, [F.col("modified"), F.col("id")], batch_size)
    r = (pending.agg(F.max(F.struct("modified", "id")).alias("m"))
         .select(F.unix_micros("m.modified").alias("m"), F.col("m.id").alias("id")).first())
    return None if r is None or r["m"] is None else [r["m"], r["id"]]


def _between(rows: DataFrame, lo, hi) -> DataFrame:
    """Rows with ``(modified, id)`` in ``(lo, hi]``."""
    lo_m, lo_k = cursor_of(lo)
    hi_m, hi_k = cursor_of(hi)
    return rows.where(chg.after_pair(lo_m, lo_k) & ~chg.after_pair(hi_m, hi_k))


def sync_films(spark: SparkSession, cat: Catalogue, path: str, batch_size: int | None = None,
               index_name: str = "movies") -> DataFrame:
    """Carry film edits after the film cursor into the collection until caught up.

    Documents present get title, description and imdb_rating replaced (a null clears the
    field); films the collection lacks are built whole and inserted. The rows sort before
    every change of the log, which is the newer source: a film that the log has changed or
    deleted stays as the log left it, whichever job runs first. Batches (all pending rows at
    once by default) don't change the result.
    """
    store = KeyedStore(spark, path)

    def next_batch() -> Change | None:
        tables = cat.again()
        cursor = store.cursors().get("film_work")
        cut = _next_cut(tables.film_work, cursor, batch_size)
        if cut is None:
            return None
        films = written(_between(tables.film_work, cursor, cut), "edited-films")
        current = written(store.read(films), "edited-documents")
        patches = chg.film_patches(films, None).withColumn("seq", F.lit(0))
        merged, _ = merge_patches(current, patches, chg.FILM_PATCH_FIELDS)
        fresh = collection_rows(docs.index_actions(
            docs.documents_for(films.join(current.select("id"), "id", "left_anti"), tables),
            index_name))
        actions = (merged.unionByName(fresh).withColumn("seq", F.lit(BASE_SEQ))
                   .withColumn("op", F.lit("index")))
        return Change(actions, {"film_work": cut}, films.select("id"), LINKED_TABLES)

    while store.update(next_batch):
        store.compact_if_longer(COMPACT_AFTER)
    return store.read()


def _refresh(store: KeyedStore, cat: Catalogue, table: str, affected_of, new_fields,
             fields: list[str], batch_size: int | None) -> DataFrame:
    """Shared loop of genre, person and link sync: changed rows of ``table`` after the cursor,
    affected documents of the collection, fields rebuilt from all links, one commit per batch. A
    row keeps the ``seq`` of the one it replaces, so the change log still resolves against it."""
    def next_batch() -> Change | None:
        tables = cat.again()
        rows = getattr(tables, table)
        if "modified" not in rows.columns:
            rows = _as_edits(rows)
        cursor = store.cursors().get(table)
        cut = _next_cut(rows, cursor, batch_size)
        if cut is None:
            return None
        affected = written(affected_of(tables, _between(rows, cursor, cut)), "affected-films")
        current = store.read(affected, keep_seq=True, without=fields)
        actions = (current.join(new_fields(tables, affected), "id", "left")
                   .select("id", *FIELD_NAMES, "seq", F.lit("index").alias("op")))
        return Change(actions, {table: cut}, affected, LINKED_TABLES)

    while store.update(next_batch):
        store.compact_if_longer(COMPACT_AFTER)
    return store.read()


def _genre_fields(cat: Catalogue, affected: DataFrame) -> DataFrame:
    """The genres of given films, rebuilt from all of their links."""
    links = docs.links_of(cat.genre_film_work, affected)
    names = docs.genre_names(links, cat.genre).withColumnRenamed("film_work_id", "id")
    return affected.join(names, "id", "left").select(
        "id", null_to_empty("genres", S).alias("genres"))


def _person_fields(cat: Catalogue, affected: DataFrame) -> DataFrame:
    """The six person fields of given films, rebuilt from all of their credits."""
    links = docs.links_of(cat.person_film_work, affected)
    lists = docs.person_lists(links, cat.person).withColumnRenamed("film_work_id", "id")
    return affected.join(lists, "id", "left").select(
        "id", *[null_to_empty(f"{r}s_names", S).alias(f"{r}s_names") for r in docs.ROLES],
        *[empty_to_null(f"{r}s").alias(f"{r}s") for r in docs.ROLES])


def sync_genres(spark: SparkSession, cat: Catalogue, path: str, batch_size: int | None = None
                ) -> DataFrame:
    """Rebuild the genres of every collection document linked to a genre edited after the
    genre cursor, from all of the film's links."""
    def affected_of(tables: Catalogue, changed: DataFrame) -> DataFrame:
        return (chg.films_for_changed(tables.genre_film_work, changed, "genre_id", None)
                .withColumnRenamed("film_work_id", "id"))
    return _refresh(KeyedStore(spark, path), cat, "genre", affected_of, _genre_fields, ["genres"],
                    batch_size)


def sync_persons(spark: SparkSession, cat: Catalogue, path: str, batch_size: int | None = None
                 ) -> DataFrame:
    """Rebuild the six person fields of every collection document crediting a person edited
    after the person cursor, in any role, from all of the film's credits."""
    def affected_of(tables: Catalogue, changed: DataFrame) -> DataFrame:
        return (chg.films_for_changed(tables.person_film_work, changed, "person_id", None)
                .withColumnRenamed("film_work_id", "id"))
    return _refresh(KeyedStore(spark, path), cat, "person", affected_of, _person_fields,
                    docs.PERSON_FIELDS, batch_size)


def sync_links(spark: SparkSession, cat: Catalogue, path: str, batch_size: int | None = None
               ) -> DataFrame:
    """Rebuild the genres and person fields of every collection document that gained a genre
    link or a credit after the cursor of its link table."""
    def films_of(tables: Catalogue, links: DataFrame) -> DataFrame:
        return links.select(F.col("film_work_id").alias("id")).distinct()

    store = KeyedStore(spark, path)
    _refresh(store, cat, "genre_film_work", films_of, _genre_fields, ["genres"], batch_size)
    return _refresh(store, cat, "person_film_work", films_of, _person_fields, docs.PERSON_FIELDS,
                    batch_size)


def sync_tables(spark: SparkSession, cat: Catalogue, path: str, batch_size: int | None = None
                ) -> DataFrame:
    """Load the collection at ``path`` if that was never done, then carry every edit and new
    link of the five tables after its cursor into it."""
    initial_load(spark, cat, path)
    for sync in (sync_films, sync_genres, sync_persons, sync_links):
        sync(spark, cat, path, batch_size)
    return KeyedStore(spark, path).read()
