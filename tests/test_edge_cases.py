"""Hand-written edge cases: three films, two homonyms and a Cyrillic name, one shared stamp.

Every row here is made up for the tests. Genres g1 Drama and g2 Comedy; persons p1 and p2
are both "Ann Lee", p3 is "Иван Петров"; f1, f2, f3 share one ``modified`` value.
"""

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from docweave.operators import changes as chg
from docweave.operators import collection as coll
from docweave.operators import documents as docs
from docweave.operators import listing
from docweave.plans import loading
from docweave.plans.store import KeyedStore
from docweave.schemas import FILM_WORK, GENRE, GENRE_FILM_WORK, PERSON, PERSON_FILM_WORK
from docweave.sources.tables import Catalogue

T = datetime(2024, 5, 1, 12, 0, tzinfo=timezone.utc)
LATER = datetime(2026, 12, 1, tzinfo=timezone.utc)
F1, F2, F3, F4 = (f"f0000000-0000-4000-8000-00000000000{i}" for i in range(1, 5))
G1, G2 = "a0000000-0000-4000-8000-000000000001", "a0000000-0000-4000-8000-000000000002"
P1, P2, P3 = (f"b0000000-0000-4000-8000-00000000000{i}" for i in range(1, 4))


@pytest.fixture()
def cat(spark):
    films = spark.createDataFrame([
        (F1, "The Pilot's Stars", None, T, 8.6, "movie", T, T),
        (F2, "Звёздные войны", None, T, None, "movie", T, T),
        (F3, "100% Fun", None, T, 0.0, "movie", T, T)], FILM_WORK)
    genres = spark.createDataFrame([(G1, "Drama", "", T, T), (G2, "Comedy", "", T, T)], GENRE)
    persons = spark.createDataFrame([(P1, "Ann Lee", T, T), (P2, "Ann Lee", T, T),
                                     (P3, "Иван Петров", T, T)], PERSON)
    gfw = spark.createDataFrame([("l1", F1, G1, T), ("l2", F1, G2, T), ("l3", F3, G2, T)],
                                GENRE_FILM_WORK)
    pfw = spark.createDataFrame([
        ("c1", F1, P1, "actor", T), ("c2", F1, P1, "actor", T), ("c3", F1, P2, "actor", T),
        ("c4", F1, P3, "director", T), ("c5", F1, P3, "writer", T),
        ("c6", F3, P1, "producer", T), ("c7", F3, P2, None, T)], PERSON_FILM_WORK)
    return Catalogue(films, genres, persons, gfw, pfw)


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_build_documents(cat):
    d = by_id(docs.film_documents(cat))
    assert d[F1]["genres"] == ["Comedy", "Drama"]
    assert d[F1]["actors_names"] == ["Ann Lee"]
    assert [p["id"] for p in d[F1]["actors"]] == [P1, P2]
    assert d[F1]["directors"][0]["id"] == P3 and d[F1]["writers"][0]["id"] == P3
    for f in ("genres", "directors_names", "actors_names", "writers_names", "directors",
              "actors", "writers"):
        assert d[F2][f] == []
    for f in docs.PERSON_FIELDS:
        assert d[F3][f] == []
    assert d[F3]["imdb_rating"] == 0.0
    actions = by_id(docs.index_actions(docs.film_documents(cat)))
    assert actions[F2]["actors"] is None and actions[F2]["actors_names"] == []


def test_listing_keeps_repeats(cat):
    rows = by_id(docs.film_listing(cat))
    assert rows[F1]["actors"] == ["Ann Lee", "Ann Lee", "Ann Lee"]
    assert rows[F3]["actors"] == [] and rows[F3]["genres"] == ["Comedy"]


def test_search_rules(cat):
    def ids(search):
        return {r["id"] for r in listing.search_films(cat.film_work, cat.genre_film_work,
                                                      cat.genre, search).collect()}
    assert ids("%") == {F3}
    assert ids("pilot drama") == {F1}
    assert ids("") == {F1, F2, F3}
    assert ids('"pilot\'s stars"') == {F1}
    assert ids("звёздные") == {F2}


def test_ordering_and_pages(cat):
    asc = [r["id"] for r in listing.order_films(cat.film_work, "rating").orderBy("position")
           .collect()]
    desc = [r["id"] for r in listing.order_films(cat.film_work, "-rating").orderBy("position")
            .collect()]
    assert asc == [F3, F1, F2] and desc == [F2, F1, F3]
    page = listing.page_summary(cat.film_work, 2, size=2).first()
    assert (page["count"], page["total_pages"], page["prev"], page["next"]) == (3, 2, 1, None)
    empty = listing.page_summary(cat.film_work.limit(0), 1, size=2).first()
    assert (empty["count"], empty["total_pages"], empty["prev"], empty["next"]) == (0, 1, None,
                                                                                   None)
    assert listing.page_summary(cat.film_work, 3, size=2).first()["status"] == "not_found"


def test_refresh_scopes(spark, cat):
    renamed = cat.genre.withColumn("name", F.when(F.col("id") == G1, "Noir")
                                   .otherwise(F.col("name"))).withColumn(
        "modified", F.when(F.col("id") == G1, F.lit(LATER)).otherwise(F.col("modified")))
    all_links = by_id(chg.genre_patches(renamed, cat.genre_film_work, cat.film_work, T))
    assert all_links[F1]["genres"] == ["Comedy", "Noir"]
    changed = by_id(chg.genre_patches(renamed, cat.genre_film_work, cat.film_work, T, "changed"))
    assert changed[F1]["genres"] == ["Noir"]
    people = cat.person.withColumn("modified", F.when(F.col("id") == P3, F.lit(LATER))
                                   .otherwise(F.col("modified")))
    kept = by_id(chg.person_patches(people, cat.person_film_work, cat.film_work, T))
    assert [p["id"] for p in kept[F1]["actors"]] == [P1, P2]
    lost = by_id(chg.person_patches(people, cat.person_film_work, cat.film_work, T, "changed"))
    assert lost[F1]["actors"] is None and lost[F1]["directors"][0]["id"] == P3


def test_tied_stamps_batch_of_two(spark, cat):
    path = tempfile.mkdtemp(prefix="edge-")
    empty = Catalogue(cat.film_work.limit(0), cat.genre, cat.person, cat.genre_film_work,
                      cat.person_film_work)
    KeyedStore(spark, path).write_snapshot(
        loading.collection_rows(docs.index_actions(docs.film_documents(empty))),
        {"film_work": loading.cursor_value(datetime(2000, 1, 1, tzinfo=timezone.utc), "")})
    out = loading.sync_films(spark, cat, path, batch_size=2)
    assert {r["id"] for r in out.collect()} == {F1, F2, F3}
    assert len([c for c in KeyedStore(spark, path).commits() if c.kind == "batch"]) == 2


def test_patches_clear_and_reject(spark, cat):
    base = docs.index_actions(docs.film_documents(cat)).drop("op", "index_name")
    patches = spark.createDataFrame(
        [(F1, 1, ["imdb_rating"], None), (F4, 2, ["imdb_rating"], 5.0)],
        "id string, seq long, set_fields array<string>, imdb_rating double")
    merged, rejected = coll.merge_patches(base, patches, ["imdb_rating"])
    rows = by_id(merged)
    assert rows[F1]["imdb_rating"] is None and rows[F1]["genres"] == ["Comedy", "Drama"]
    assert rows[F3]["imdb_rating"] == 0.0
    assert [r["id"] for r in rejected.collect()] == [F4]


def test_api_terms_keep_quoted_phrases_next_to_commas(spark):
    from docweave.functions.columns import search_terms
    cases = {'"a b",c': ["a b", "c"], '"a, b",c': ["a, b", "c"], 'x,,y z': ["x", "y", "z"],
             ',"one two" three,': ["one two", "three"], "": []}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r["t"]: r["terms"] for r in df.select("t", search_terms("t", True).alias("terms")).collect()}
    assert got == cases


def test_timestamp_text_in_a_daylight_saving_gap(spark):
    from docweave.functions.columns import timestamp_text
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        made = spark.sql("SELECT timestamp_micros(unix_micros(TIMESTAMP '2026-03-08 02:30:00.25 UTC')) AS t")
        assert made.select(timestamp_text("t")).first()[0] == "2026-03-08 02:30:00.25+00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tokens_of_a_very_long_joined_text(spark):
    from docweave.functions.analyzer import TOKEN_PATTERN
    df = spark.createDataFrame([("1." * 20_000 + "1",)], "t string")
    from pyspark.sql import functions as F
    sizes = df.select(F.size(F.regexp_extract_all("t", F.lit(TOKEN_PATTERN), F.lit(0)))).first()
    assert sizes[0] == 1
