"""The whole catalogue as a stream: every table's new and edited rows keep a collection current.

The six tables are read as file streams of their own, joined into one query, so that Spark keeps
one position per table and a micro-batch may hold rows of any of them. Rows may arrive in any
order. What has arrived so far is kept per table in a :class:`KeyedStore`. A micro-batch

1. sets invalid changes of the log aside, with reasons, and adds the other rows to their tables;
2. finds the films that they bear on: their own, those of new links, and those linked to new or
   edited genres and persons;
3. builds these films' documents from all that is known of them, and commits them.

Each document is built from the whole state, so the last one built is right whatever came first.
Every write carries the micro-batch's id, and a repeated micro-batch replaces its first attempt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import documents as docs
from docweave.plans.store import BASE_SEQ, KeyedStore
from docweave.schemas import DOCUMENT_FIELDS, FIELD_NAMES, TABLES
from docweave.session import written
from docweave.sources.tables import Catalogue, table_pattern
from docweave.streaming.sync import COMPACT_AFTER, checkpoint_id, quarantine_reasons

ENTITIES = {"genre": "genre_film_work", "person": "person_film_work"}
LOG = "film_work_changes"
SOURCES = ("film_work", *ENTITIES, *ENTITIES.values(), LOG)


def read_table_streams(spark: SparkSession, root: str, files_per_trigger: int | None = None
                       ) -> DataFrame:
    """All tables below ``root`` as one stream, each with its fixed schema and its own position.

    ``source`` names the table of a row; columns that it lacks are null.
    """
    def read(name: str) -> DataFrame:
        reader = spark.readStream.schema(TABLES[name])
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(table_pattern(root, name)).withColumn("source", F.lit(name))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(read, SOURCES))


class CatalogueState:
    """What has arrived of every table, below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.stores = {name: KeyedStore(spark, f"{path}/{name}") for name in SOURCES}
        self.spark = spark

    def add(self, name: str, rows: DataFrame, batch_id: int, writer: str) -> None:
        """Add a micro-batch of one table. Later versions of a row rank by the log's ``seq`` or by
        their stamp; links have only the time of their creation."""
        rows = rows.select(*TABLES[name].fieldNames())
        if name != LOG:
            stamp = "modified" if "modified" in rows.columns else "created"
            rows = rows.withColumns({"seq": F.coalesce(F.unix_micros(stamp), F.lit(BASE_SEQ)),
                                     "op": F.lit("index")})
        self.stores[name].write_batch(rows, batch_id, writer=writer)
        self.stores[name].compact_if_longer(COMPACT_AFTER)

    def rows(self, name: str, keys: DataFrame, column: str = "id") -> DataFrame:
        """The newest version of the rows of a table whose ``column`` is one of ``keys``."""
        if not self.stores[name].commits():
            return self.spark.createDataFrame([], TABLES[name]).withColumn("op", F.lit("index"))
        return self.stores[name].latest(keys.withColumnRenamed("id", column), column)

    def linked(self, links: str, column: str, entities: DataFrame) -> DataFrame:
        """Ids of the films that any version of a link has joined to ``entities``."""
        if not self.stores[links].commits():
            return entities.select("id").limit(0)
        return (self.stores[links].changes().select(F.col("film_work_id").alias("id"), column)
                .join(entities.select(F.col("id").alias(column)), column, "left_semi").select("id"))

    def affected(self, batch: DataFrame, names: set[str]) -> DataFrame:
        """Distinct ids of the films that a micro-batch with rows of the tables ``names`` bears
        on. One edited genre may touch most films, so ids are joined, never collected."""
        def rows_of(name: str) -> DataFrame:
            return batch.where(F.col("source") == name)
        found = [rows_of(n).select("id") for n in ("film_work", LOG) if n in names]
        for entity, links in ENTITIES.items():
            if links in names:
                found.append(rows_of(links).select(F.col("film_work_id").alias("id")))
            if entity in names:
                found.append(self.linked(links, f"{entity}_id", rows_of(entity)))
        return reduce(DataFrame.union, found).distinct()

    def documents(self, ids: DataFrame, index_name: str) -> DataFrame:
        """Collection rows of the films ``ids``: documents, or deletions by the log. A film that
        no row tells of has none. Any change of the log is newer than the film table's row."""
        logged = self.rows(LOG, ids).select("id", "op", "title", "description", "rating", "modified")
        plain = self.rows("film_work", ids).join(logged, "id", "left_anti")
        films = written(logged.where("op <> 'delete'").unionByName(plain.select(*logged.columns)),
                        "films")
        tables = {}
        for entity, links in ENTITIES.items():
            tables[links] = self.rows(links, ids, "film_work_id")
            named = tables[links].select(F.col(f"{entity}_id").alias("id")).distinct()
            tables[entity] = self.rows(entity, written(named, "linked-ids"))
        built = docs.index_actions(docs.documents_for(films, Catalogue(films, **tables)), index_name)
        gone = logged.where("op = 'delete'").select(
            F.lit("delete").alias("op"), "id",
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in DOCUMENT_FIELDS.fields])
        return (built.select("op", "id", *FIELD_NAMES).unionByName(gone)
                .withColumn("seq", F.lit(BASE_SEQ)))


def sync_tables_stream(spark: SparkSession, rows: DataFrame, collection: str, state: str,
                       checkpoint: str, quarantine: str, index_name: str = "movies",
                       processing_time: str | None = None):
    """Run (or resume) the sync of a collection from ``rows``, a stream of
    :func:`read_table_streams`. Returns the streaming query, after it has handled all there is, or
    once started if ``processing_time`` says how often to look for more.

    The collection starts empty and has no other writer.
    """
    arrived = CatalogueState(spark, state)
    documents, refused = KeyedStore(spark, collection), KeyedStore(spark, quarantine, key="seq")

    def apply(batch: DataFrame, batch_id: int) -> None:
        writer = checkpoint_id(spark, checkpoint)
        bad = quarantine_reasons(batch.where(F.col("source") == LOG))
        good = batch.where(F.col("source") != LOG).unionByName(
            batch.where(F.col("source") == LOG).join(bad.select("seq"), "seq", "left_anti"))
        names = {r["source"] for r in batch.select("source").distinct().collect()}
        for name in names:
            arrived.add(name, good.where(F.col("source") == name), batch_id, writer)
        if LOG in names:
            refused.write_batch(bad.select(*TABLES[LOG].fieldNames(), "reason"), batch_id,
                                writer=writer)
        films = written(arrived.affected(good, names), "affected-films")
        documents.write_batch(arrived.documents(films, index_name), batch_id, writer=writer)
        documents.compact_if_longer(COMPACT_AFTER)

    stream = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if processing_time:
        return stream.trigger(processingTime=processing_time).start()
    query = stream.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
