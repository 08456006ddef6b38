"""Tables rebuilt from dumped documents."""

import json
import tempfile

from docweave.operators import documents
from docweave.plans import catalogue, rebuilding
from docweave.schemas import MOVIE_DUMP
from docweave.sources.tables import scan_tables
from tests.conftest import rows_of

FILM = "0b6a4c1e-0000-4000-8000-00000000000{}"
PERSON = "0b6a4c1e-0000-4000-8000-0000000000a{}"


def test_rebuilt_tables_give_the_dumped_documents(spark, sf0001):
    fields = ["id", "title", "description", "imdb_rating", "genres", "directors", "actors", "writers"]
    before = documents.film_documents(scan_tables(spark, sf0001))
    dump = documents.document_json(before).selectExpr("id AS doc_id", "'movies' AS index_name",
                                                      "source")
    run = tempfile.mkdtemp(prefix="rebuilt-")
    cat = rebuilding.rebuild_tables(spark, dump, f"{run}/tables", catalogue.NOW)
    assert spark.read.parquet(f"{run}/tables/rejects").isEmpty()
    assert rows_of(documents.film_documents(cat).select(fields)) == rows_of(before.select(fields))
    for table in (cat.film_work, cat.genre, cat.person, cat.genre_film_work, cat.person_film_work):
        assert table.count() == table.select("id").distinct().count()


def test_rows_and_rejects_of_odd_documents(spark):
    # Documents made up for this test.
    ann = {"id": PERSON.format(1).upper(), "name": "Ann Lee"}
    hits = [
        (FILM.format(1).upper(), "movies", json.dumps({
            "title": "One", "imdb_rating": "7.5", "genres": ["Drama", "Drama", ""],
            "actors": [ann, ann, {"id": PERSON.format(2)}], "writers": [ann], "directors": None})),
        (FILM.format(2), "movies", json.dumps({"title": "Two", "actors_names": ["Nobody"]})),
        (FILM.format(2), "movies", json.dumps({"title": "Two", "actors_names": ["Nobody"]})),
        (FILM.format(3), "movies", json.dumps({"genres": ["Lost"]})),
        (FILM.format(4), "movies", "{"),
        (FILM.format(5), "other", json.dumps({"title": "Elsewhere"})),
    ]
    run = tempfile.mkdtemp(prefix="rebuilt-")
    cat = rebuilding.rebuild_tables(spark, spark.createDataFrame(hits, MOVIE_DUMP), f"{run}/t",
                                    catalogue.NOW)
    one, two, a, b = FILM.format(1), FILM.format(2), PERSON.format(1), PERSON.format(2)
    assert rows_of(rebuilding.table_rows(cat)) == sorted([
        ("film_work", one, None, None, None, "One", None, 7.5, None),
        ("film_work", two, None, None, None, "Two", None, None, None),
        ("genre", None, "Drama", None, None, None, None, None, None),
        ("genre", None, "", None, None, None, None, None, None),
        ("person", None, None, a, None, None, None, None, "Ann Lee"),
        ("person", None, None, b, None, None, None, None, None),
        ("genre_film_work", one, "Drama", None, None, None, None, None, None),
        ("genre_film_work", one, "", None, None, None, None, None, None),
        ("person_film_work", one, None, a, "actor", None, None, None, None),
        ("person_film_work", one, None, a, "writer", None, None, None, None),
        ("person_film_work", one, None, b, "actor", None, None, None, None)], key=repr)
    assert rows_of(spark.read.parquet(f"{run}/t/rejects").select("doc_id", "errors")) == sorted([
        (FILM.format(3), ("title",)), (FILM.format(4), ("json",))], key=repr)
