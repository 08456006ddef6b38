"""Denormalize films, genres and credits into one nested document per film.

Each link branch (genres, credits) is aggregated per film *before* it meets the films, so the
credits-times-genres fan-out of a naive multi-join never exists. Both aggregates come out
hash-partitioned by film id, which the two left joins to the films reuse. Every distinct list
is cut from one ``collect_set`` per film: one hash aggregate, no ``Expand`` node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.columns import empty_to_null, null_to_empty
from docweave.operators.matching import maybe_among
from docweave.schemas import FILM_REF, PERSON_REF, S
from docweave.sources.tables import Catalogue

# Credit roles that feed a document, matched exactly (case and spaces count).
ROLES = ("director", "actor", "writer")
PERSON_FIELDS = [f"{r}s_names" for r in ROLES] + [f"{r}s" for r in ROLES]


def _person_ref() -> Column:
    return F.struct(F.col("person_id").alias("id"), F.col("name").alias("name"))


def genre_names(genre_film_work: DataFrame, genre: DataFrame) -> DataFrame:
    """Distinct genre names per film, sorted by code point: ``(film_work_id, genres)``.

    Links to missing genres drop out in the inner join; repeated links add nothing.
    """
    names = genre.select(F.col("id").alias("genre_id"), F.col("name"))
    return (genre_film_work.select("film_work_id", "genre_id")
            .join(names, "genre_id")
            .groupBy("film_work_id")
            .agg(F.array_sort(F.collect_set("name")).alias("genres")))


def credited_people(person_film_work: DataFrame, person: DataFrame,
                    roles: tuple[str, ...] = ROLES) -> DataFrame:
    """Credits in ``roles`` joined to the credited person: link id, film, role, person, name.

    The join is on person id, where one busy person may hold a large share of all credits;
    adaptive execution splits that partition (or broadcasts the person side when it is small).
    """
    people = person.select(F.col("id").alias("person_id"), F.col("full_name").alias("name"))
    return (person_film_work.where(F.col("role").isin(*roles))
            .select(F.col("id").alias("link_id"), "film_work_id", "role", "person_id")
            .join(people, "person_id"))


def person_lists(person_film_work: DataFrame, person: DataFrame,
                 roles: tuple[str, ...] = ROLES) -> DataFrame:
    """Per film, for each role: distinct names (``<role>s_names``) and distinct ``{id, name}``
    entries (``<role>s``). Homonyms give one name but one entry per person.

    Only one set per film is gathered, so that each credit moves once with one copy of its name."""
    credits = credited_people(person_film_work, person, roles)
    gathered = credits.groupBy("film_work_id").agg(
        F.collect_set(F.struct("role", _person_ref().alias("person"))).alias("credits"))

    def people(r: str) -> Column:
        return F.transform(F.filter("credits", lambda c: c["role"] == r), lambda c: c["person"])
    return gathered.select(
        "film_work_id",
        *[F.array_sort(F.array_distinct(F.array_compact(F.transform(people(r), lambda p: p["name"]))))
          .alias(f"{r}s_names") for r in roles],
        *[F.array_sort(people(r)).alias(f"{r}s") for r in roles])


def person_entries(cat: Catalogue, role: str) -> DataFrame:
    """The ``{id, name}`` entries of one role's person list in every film document, a row each:
    ``(id, person_id, name)``. Repeated credits go before the persons are joined."""
    credits = (cat.person_film_work.where(F.col("role") == role)
               .join(cat.film_work.select(F.col("id").alias("film_work_id")), "film_work_id",
                     "left_semi")
               .dropDuplicates(["film_work_id", "person_id"]))
    return (credited_people(credits, cat.person, (role,))
            .select(F.col("film_work_id").alias("id"), "person_id", "name"))


def _documents(films: DataFrame, genres: DataFrame, persons: DataFrame,
               roles: tuple[str, ...] = ROLES) -> DataFrame:
    docs = (films.select("id", "title", "description", F.col("rating").alias("imdb_rating"),
                         "modified")
            .join(genres.withColumnRenamed("film_work_id", "id"), "id", "left")
            .join(persons.withColumnRenamed("film_work_id", "id"), "id", "left"))
    return docs.select(
        "id", "title", "description", "imdb_rating",
        null_to_empty("genres", S).alias("genres"),
        *[null_to_empty(f"{r}s_names", S).alias(f"{r}s_names") for r in roles],
        *[null_to_empty(f"{r}s", PERSON_REF).alias(f"{r}s") for r in roles],
        "modified",
    )


def film_documents(cat: Catalogue, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """One document per film: id, title, description, imdb_rating, genres, the name lists and
    person lists of each role, and modified. All seven lists are ``[]`` when empty."""
    return _documents(cat.film_work,
                      genre_names(cat.genre_film_work, cat.genre),
                      person_lists(cat.person_film_work, cat.person, roles), roles)


def links_of(links: DataFrame, films: DataFrame) -> DataFrame:
    """The rows of a link table that name one of ``films``, which should be cheap to read."""
    ids = films.select(F.col("id").alias("film_work_id"))
    return maybe_among(links, ["film_work_id"], ids).join(ids, "film_work_id", "left_semi")


def documents_for(films: DataFrame, cat: Catalogue, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """Documents for the given film rows only (any frame with the film_work columns).

    The link tables are semi-joined to the wanted ids before aggregating, so a small set of
    changed films never moves or aggregates the whole credit table. ``films`` is read several
    times and should be cheap to read.
    """
    gfw, pfw = links_of(cat.genre_film_work, films), links_of(cat.person_film_work, films)
    return _documents(films, genre_names(gfw, cat.genre), person_lists(pfw, cat.person, roles),
                      roles)


def index_actions(documents: DataFrame, index_name: str = "movies") -> DataFrame:
    """Shape documents into ``index`` actions: empty person lists become null, the name
    lists and genres stay ``[]``, ``modified`` is dropped."""
    return documents.select(
        F.lit("index").alias("op"), F.lit(index_name).alias("index_name"), "id",
        "title", "description", "imdb_rating", "genres",
        *[f"{r}s_names" for r in ROLES],
        *[empty_to_null(f"{r}s").alias(f"{r}s") for r in ROLES],
    )


def people_by_role(person_film_work: DataFrame, person: DataFrame,
                   roles: tuple[str, ...] = ROLES) -> DataFrame:
    """Every credit in ``roles`` whose person exists, with the person's name; one row per
    link, so repeated credits stay separate."""
    return credited_people(person_film_work, person, roles).select(
        "link_id", "film_work_id", "role", "person_id", F.col("name").alias("full_name"))


def person_filmography(person: DataFrame, person_film_work: DataFrame,
                       film_work: DataFrame) -> DataFrame:
    """Each person's credited films with the role as stored (any text or null); links to a
    missing person or film are left out."""
    people = person.select(F.col("id").alias("person_id"), "full_name")
    films = film_work.select(F.col("id").alias("film_work_id"), "title")
    return (person_film_work.select(F.col("id").alias("link_id"), "person_id", "film_work_id",
                                    "role")
            .join(people, "person_id").join(films, "film_work_id")
            .select("link_id", "person_id", "full_name", "film_work_id", "title", "role"))


def person_documents(cat: Catalogue, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """One document per person: ``id``, ``full_name`` and ``films``, an entry ``{id, title, roles}``
    per film that credits the person in one of ``roles``, by film id; ``[]`` without any.

    The credits meet the films first, so that the roles of a film are gathered where the join left
    them, and only whole entries move to their person.
    """
    films = cat.film_work.select(F.col("id").alias("film_work_id"), "title")
    entries = (cat.person_film_work.where(F.col("role").isin(*roles))
               .select("person_id", "film_work_id", "role").join(films, "film_work_id")
               .groupBy("person_id", "film_work_id", "title")
               .agg(F.array_sort(F.collect_set("role")).alias("roles")))
    entry = F.struct(F.col("film_work_id").alias("id"), "title", "roles")
    gathered = (entries.groupBy(F.col("person_id").alias("id"))
                .agg(F.array_sort(F.collect_list(entry)).alias("films")))
    return (cat.person.select("id", "full_name").join(gathered, "id", "left")
            .select("id", "full_name", null_to_empty("films", FILM_REF).alias("films")))


def listing_names(cat: Catalogue, roles: tuple[str, ...] = ("actor", "director", "writer")
                  ) -> tuple[DataFrame, DataFrame]:
    """Name lists as the API serializer gives them: one entry per link, repeats kept, sorted.

    Returns ``(genres per film, person names per film and role)``.
    """
    names = cat.genre.select(F.col("id").alias("genre_id"), "name")
    genres = (cat.genre_film_work.select("film_work_id", "genre_id").join(names, "genre_id")
              .groupBy("film_work_id").agg(F.array_sort(F.collect_list("name")).alias("genres")))
    credits = credited_people(cat.person_film_work, cat.person, roles)
    persons = credits.groupBy("film_work_id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("role") == r, F.col("name")))).alias(f"{r}s")
        for r in roles])
    return genres, persons


def film_listing(cat: Catalogue, films: DataFrame | None = None) -> DataFrame:
    """The API listing row per film: scalar columns, genre names and the actor, director and
    writer names, each list with one entry per link. ``films`` restricts the rows; the link
    tables are then semi-joined to those films before anything is aggregated."""
    roles = ("actor", "director", "writer")
    if films is None:
        films = cat.film_work
    else:
        ids = films.select(F.col("id").alias("film_work_id"))
        cat = Catalogue(cat.film_work, cat.genre, cat.person,
                        cat.genre_film_work.join(ids, "film_work_id", "left_semi"),
                        cat.person_film_work.join(ids, "film_work_id", "left_semi"))
    genres, persons = listing_names(cat, roles)
    rows = (films.select("id", "title", "description", "creation_date", "rating", "type")
            .join(genres.withColumnRenamed("film_work_id", "id"), "id", "left")
            .join(persons.withColumnRenamed("film_work_id", "id"), "id", "left"))
    return rows.select("id", "title", "description", "creation_date", "rating", "type",
                       null_to_empty("genres", S).alias("genres"),
                       *[null_to_empty(f"{r}s", S).alias(f"{r}s") for r in roles])


# Reference SQL (DuckDB dialect) over the tables registered as views under their names;
# tests compare the operators above with it.
FILM_DOCUMENTS_SQL = """
WITH g AS (
  SELECT l.film_work_id, list_sort(list(DISTINCT g.name)) AS genres
  FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
  GROUP BY l.film_work_id
), p AS (
  SELECT c.film_work_id,
    list_sort(list(DISTINCT p.full_name) FILTER (WHERE c.role = 'director')) AS directors_names,
    list_sort(list(DISTINCT p.full_name) FILTER (WHERE c.role = 'actor')) AS actors_names,
    list_sort(list(DISTINCT p.full_name) FILTER (WHERE c.role = 'writer')) AS writers_names,
    list_sort(list(DISTINCT {'id': p.id, 'name': p.full_name})
              FILTER (WHERE c.role = 'director')) AS directors,
    list_sort(list(DISTINCT {'id': p.id, 'name': p.full_name})
              FILTER (WHERE c.role = 'actor')) AS actors,
    list_sort(list(DISTINCT {'id': p.id, 'name': p.full_name})
              FILTER (WHERE c.role = 'writer')) AS writers
  FROM person_film_work c JOIN person p ON p.id = c.person_id
  WHERE c.role IN ('director', 'actor', 'writer')
  GROUP BY c.film_work_id
)
SELECT f.id, f.title, f.description, f.rating AS imdb_rating,
  coalesce(g.genres, []) AS genres,
  coalesce(p.directors_names, []) AS directors_names,
  coalesce(p.actors_names, []) AS actors_names,
  coalesce(p.writers_names, []) AS writers_names,
  coalesce(p.directors, []) AS directors,
  coalesce(p.actors, []) AS actors,
  coalesce(p.writers, []) AS writers,
  f.modified
FROM film_work f
LEFT JOIN g ON g.film_work_id = f.id
LEFT JOIN p ON p.film_work_id = f.id
"""

PEOPLE_BY_ROLE_SQL = """
SELECT c.id AS link_id, c.film_work_id, c.role, c.person_id, p.full_name
FROM person_film_work c JOIN person p ON p.id = c.person_id
WHERE c.role IN ('director', 'actor', 'writer')
"""

PERSON_FILMOGRAPHY_SQL = """
SELECT c.id AS link_id, c.person_id, p.full_name, c.film_work_id, f.title, c.role
FROM person_film_work c
JOIN person p ON p.id = c.person_id
JOIN film_work f ON f.id = c.film_work_id
"""

PERSON_DOCUMENTS_SQL = """
WITH e AS (
  SELECT c.person_id, f.id, f.title, list_sort(list(DISTINCT c.role)) AS roles
  FROM person_film_work c JOIN film_work f ON f.id = c.film_work_id
  WHERE c.role IN ('director', 'actor', 'writer')
  GROUP BY c.person_id, f.id, f.title
), p AS (
  SELECT person_id, list({'id': id, 'title': title, 'roles': roles} ORDER BY id) AS films
  FROM e GROUP BY person_id
)
SELECT person.id, person.full_name, coalesce(p.films, []) AS films
FROM person LEFT JOIN p ON p.person_id = person.id
"""

FILM_LISTING_SQL = """
WITH g AS (
  SELECT l.film_work_id, list_sort(list(g.name)) AS genres
  FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
  GROUP BY l.film_work_id
), p AS (
  SELECT c.film_work_id,
    list_sort(list(p.full_name) FILTER (WHERE c.role = 'actor')) AS actors,
    list_sort(list(p.full_name) FILTER (WHERE c.role = 'director')) AS directors,
    list_sort(list(p.full_name) FILTER (WHERE c.role = 'writer')) AS writers
  FROM person_film_work c JOIN person p ON p.id = c.person_id
  GROUP BY c.film_work_id
)
SELECT f.id, f.title, f.description, f.creation_date, f.rating, f.type,
  coalesce(g.genres, []) AS genres,
  coalesce(p.actors, []) AS actors,
  coalesce(p.directors, []) AS directors,
  coalesce(p.writers, []) AS writers
FROM film_work f
LEFT JOIN g ON g.film_work_id = f.id
LEFT JOIN p ON p.film_work_id = f.id
"""

INDEX_ACTIONS_SQL = f"""
WITH d AS ({FILM_DOCUMENTS_SQL})
SELECT 'index' AS op, 'movies' AS index_name, id, title, description, imdb_rating, genres,
  directors_names, actors_names, writers_names,
  CASE WHEN len(directors) > 0 THEN directors END AS directors,
  CASE WHEN len(actors) > 0 THEN actors END AS actors,
  CASE WHEN len(writers) > 0 THEN writers END AS writers
FROM d
"""


def film_genre_links(genre_film_work: DataFrame, genre: DataFrame,
                     film_work: DataFrame) -> DataFrame:
    """Each film's genre links with the genre name, as the admin film page lists them: one
    row per link whose film and genre both exist (repeated links stay separate)."""
    names = genre.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
    films = film_work.select(F.col("id").alias("film_work_id"), "title")
    return (genre_film_work.select(F.col("id").alias("link_id"), "film_work_id", "genre_id")
            .join(films, "film_work_id").join(names, "genre_id")
            .select("link_id", "film_work_id", "title", "genre_id", "genre_name"))


def document_json(collection: DataFrame) -> DataFrame:
    """Each stored document as the JSON text of its ten fields (id kept out), nulls and empty
    lists written explicitly: ``(id, source)``. ``from_json`` with the document schema reads
    it back unchanged."""
    from docweave.schemas import FIELD_NAMES
    return collection.select("id", F.to_json(F.struct(*FIELD_NAMES),
                                             {"ignoreNullFields": "false"}).alias("source"))


FILM_GENRE_LINKS_SQL = """
SELECT l.id AS link_id, l.film_work_id, f.title, l.genre_id, g.name AS genre_name
FROM genre_film_work l JOIN film_work f ON f.id = l.film_work_id JOIN genre g ON g.id = l.genre_id
"""
