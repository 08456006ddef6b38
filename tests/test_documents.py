from docweave.operators import documents as docs
from docweave.plans import catalogue as jobs
from tests.conftest import assert_same


def test_film_documents_match_sql(spark, sf001):
    assert_same(jobs.film_documents(spark, sf001), sf001, docs.FILM_DOCUMENTS_SQL)


def test_film_documents_odd_rows(spark, odd):
    assert_same(jobs.film_documents(spark, odd), odd, docs.FILM_DOCUMENTS_SQL)


def test_index_actions_match_sql(spark, odd):
    assert_same(jobs.index_actions(spark, odd), odd, docs.INDEX_ACTIONS_SQL)


def test_people_and_filmography(spark, odd):
    assert_same(jobs.people_by_role(spark, odd), odd, docs.PEOPLE_BY_ROLE_SQL)
    assert_same(jobs.person_filmography(spark, odd), odd, docs.PERSON_FILMOGRAPHY_SQL)


def test_film_listing_match_sql(spark, odd):
    assert_same(jobs.film_listing(spark, odd), odd, docs.FILM_LISTING_SQL)


def test_film_genre_links_match_sql(spark, odd):
    assert_same(jobs.film_genre_links(spark, odd), odd, docs.FILM_GENRE_LINKS_SQL)


def test_document_json_round_trip(spark, odd):
    from pyspark.sql import functions as F
    from docweave.schemas import DOCUMENT_FIELDS, FIELD_NAMES
    from tests.conftest import rows_of
    text = jobs.document_json(spark, odd)
    back = text.select("id", F.from_json("source", DOCUMENT_FIELDS).alias("d")).select(
        "id", *[F.col(f"d.{f}").alias(f) for f in FIELD_NAMES])
    assert rows_of(back) == rows_of(jobs.index_actions(spark, odd).drop("op", "index_name"))
    sample = text.where(F.col("source").contains('"directors":null')).count()
    assert sample > 0
