"""Catalogue tables rebuilt from a collection dump, for when the relational store is lost.

Documents hold no ids of genres and links and no stamps. Such ids are derived from what the row
says, so that rebuilding again gives the same tables; stamps take the time of the rebuild, from
which cursors can go on. The type and creation date of films are not in the documents and stay null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.columns import canonical_uuid, derived_uuid
from docweave.operators.dumps import PERSON_LISTS, document_values, with_errors
from docweave.schemas import FIELD_NAMES, TABLES
from docweave.sources.tables import Catalogue, scan_tables, table_path


def rebuild_tables(spark: SparkSession, dump: DataFrame, folder: str, now: datetime,
                   index_name: str = "movies") -> Catalogue:
    """Write the five catalogue tables below the new ``folder`` from the hits of ``index_name``.

    Hits that break the document schema or have no title go to ``<folder>/rejects`` with their
    error codes. If a film has several documents, that with the smallest source text counts.
    """
    hits = with_errors(dump.where(F.col("index_name") == index_name))
    values = F.struct(*document_values(F.col("_v")))
    untitled = F.when((F.size("errors") == 0) & values["title"].isNull(), F.array(F.lit("title")))
    (hits.select("doc_id", "source", "id", values.alias("d"),
                 F.coalesce(untitled, "errors").alias("errors"))
     .write.parquet(f"{folder}/checked"))
    checked = spark.read.parquet(f"{folder}/checked")
    (checked.where(F.size("errors") > 0).select("doc_id", "source", "errors")
     .write.parquet(f"{folder}/rejects"))
    films = (checked.where(F.size("errors") == 0).groupBy("id").agg(F.min_by("d", "source").alias("d"))
             .select("id", *[F.col(f"d.{f}").alias(f) for f in FIELD_NAMES]))
    films.write.parquet(f"{folder}/documents")
    films = spark.read.parquet(f"{folder}/documents")

    genres = films.select(F.col("id").alias("film_work_id"),
                          F.explode(F.array_distinct("genres")).alias("name"))
    credits = films.select(F.col("id").alias("film_work_id"), F.explode(F.concat(*[
        F.transform(F.coalesce(people, F.array()), _credit(people.removesuffix("s")))
        for people in PERSON_LISTS])).alias("c")).select("film_work_id", "c.*")
    tables = {
        "film_work": films.withColumn("rating", F.col("imdb_rating")),
        "genre": genres.select("name").distinct().withColumn("id", derived_uuid("name")),
        "person": credits.groupBy(F.col("person_id").alias("id")).agg(
            F.min("name").alias("full_name")),
        "genre_film_work": genres.withColumns({
            "genre_id": derived_uuid("name"), "id": derived_uuid("film_work_id", "name")}),
        "person_film_work": credits.select("film_work_id", "person_id", "role").distinct().withColumn(
            "id", derived_uuid("film_work_id", "person_id", "role")),
    }
    for name, rows in tables.items():
        stamped = rows.withColumns({"created": F.lit(now), "modified": F.lit(now)})
        stamped.select(*[
            (F.col(f.name) if f.name in stamped.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in TABLES[name].fields]).write.parquet(table_path(folder, name))
    return scan_tables(spark, folder)


def _credit(role: str):
    return lambda p: F.struct(canonical_uuid(p["id"]).alias("person_id"),
                              p["name"].alias("name"), F.lit(role).alias("role"))


def table_rows(cat: Catalogue) -> DataFrame:
    """The rows of all five tables in one: ``table_name``, then what identifies a row
    (``film_work_id``, ``genre`` by name, ``person_id``, ``role``), then its values."""
    names = cat.genre.select(F.col("id").alias("genre_id"), F.col("name").alias("genre"))
    parts = {
        "film_work": cat.film_work.select(F.col("id").alias("film_work_id"), "title",
                                          "description", "rating"),
        "genre": names.select("genre"),
        "person": cat.person.select(F.col("id").alias("person_id"), "full_name"),
        "genre_film_work": cat.genre_film_work.join(names, "genre_id").select("film_work_id",
                                                                             "genre"),
        "person_film_work": cat.person_film_work.select("film_work_id", "person_id", "role"),
    }
    columns = {"film_work_id": "string", "genre": "string", "person_id": "string", "role": "string",
               "title": "string", "description": "string", "rating": "double", "full_name": "string"}
    rows = None
    for name, part in parts.items():
        part = part.select(F.lit(name).alias("table_name"), *[
            (F.col(c) if c in part.columns else F.lit(None)).cast(t).alias(c)
            for c, t in columns.items()])
        rows = part if rows is None else rows.unionByName(part)
    return rows
