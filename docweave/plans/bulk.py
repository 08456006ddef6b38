"""Bulk writes into a collection, from the film change log or from a dump.

:func:`bulk_index` writes whole documents by id and :func:`sync_deletes` only removes them. What
was written and what failed is counted by the writes themselves, without reading anything again.
:func:`restore_hits` fills a collection from the hits of a dump.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docweave.operators import changes as chg, dumps
from docweave.plans.loading import LINKED_TABLES
from docweave.plans.store import Change, KeyedStore
from docweave.schemas import DOCUMENT_FIELDS, FIELD_NAMES
from docweave.sources.tables import Catalogue
from docweave.streaming.sync import change_actions, quarantine_reasons

# The last change that the removal of deleted films has handled.
DELETES_CURSOR = "deleted_films"


def bulk_index(spark: SparkSession, cat: Catalogue, changes: DataFrame, path: str,
               index_name: str = "movies") -> tuple[DataFrame, DataFrame]:
    """Write the newest valid change of every film into the collection at ``path``: a whole new
    document for an insert or update, whether the film was there or not, and none for a delete.

    Returns ``(report, failed)``: how many documents were ``indexed`` and ``deleted`` and how many
    changes ``failed`` for which reason, and the failed changes themselves. Both are kept below
    ``path``. Writing the same changes again changes no document.
    """
    run = uuid.uuid4().hex
    refused = Observation()
    (quarantine_reasons(chg.distinct_changes(changes))
     .observe(refused, *[F.count_if(F.col("reason") == r).alias(r) for r in ("op", "id")])
     .write.parquet(f"{path}/failed/{run}"))
    counts = []

    def derive() -> Change:
        counts.append(Observation())
        rows = change_actions(changes, cat.again(), index_name).observe(
            counts[-1], *[F.count_if(F.col("op") == o).alias(o) for o in ("index", "delete")])
        return Change(rows, sources=LINKED_TABLES)

    KeyedStore(spark, path).update(derive)
    written = counts[-1].get
    report = [("indexed", None, written["index"]), ("deleted", None, written["delete"]),
              *[("failed", reason, refused.get[reason]) for reason in ("op", "id")]]
    (spark.createDataFrame(report, "outcome string, reason string, changes bigint").coalesce(1)
     .write.parquet(f"{path}/reports/{run}"))
    return spark.read.parquet(f"{path}/reports/{run}"), spark.read.parquet(f"{path}/failed/{run}")


def sync_deletes(spark: SparkSession, changes: DataFrame, path: str) -> int:
    """Remove the documents of films whose newest valid change deletes them, and nothing else.

    Only changes after the last one handled are read; its number moves with the commit, so a film
    that later returns by way of the film table is not removed again. ``changes`` must hold all
    changes up to its last. Returns how many documents were removed.
    """
    store = KeyedStore(spark, path)
    removed = Observation()

    def derive() -> Change | None:
        nonlocal removed
        handled = store.cursors().get(DELETES_CURSOR)
        fresh = changes if handled is None else changes.where(F.col("seq") > handled)
        last = fresh.agg(F.max("seq")).first()[0]
        if last is None:
            return None
        gone = chg.latest_per_id(fresh).where("op = 'delete'").select("id")
        removed = Observation()
        # A removal ranks with the row that it replaces, so newer changes still outrank it.
        rows = store.read(gone, keep_seq=True).select(
            "id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in DOCUMENT_FIELDS.fields],
            "seq", F.lit("delete").alias("op")).observe(removed, F.count("*").alias("n"))
        return Change(rows, {DELETES_CURSOR: last}, gone)

    return removed.get["n"] if store.update(derive) else 0


def restore_hits(spark: SparkSession, hits: DataFrame, collection: str, rejects: str) -> DataFrame:
    """Restore the usable ones of ``hits(doc_id, index_name, source)`` into ``collection``, keyed by
    ``doc_id`` as given, and write the others with their reason to the new folder ``rejects``."""
    dumps.restore_rejects(hits).write.parquet(rejects)
    store = KeyedStore(spark, collection, key="doc_id")
    store.write_snapshot(dumps.restore_documents(hits))
    return store.read().select("doc_id", *FIELD_NAMES)
