"""Change detection: rows after a cursor, cursors themselves, affected films, patches,
load batches and the change-log checks.

A cursor is a ``(modified, id)`` pair compared as a pair, so rows that share a ``modified``
value at a batch boundary are never skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.columns import empty_to_null, is_canonical_uuid
from docweave.operators import documents as docs
from docweave.operators.matching import maybe_among
from docweave.operators.ordering import first_n, running_max_before, with_global_position

FILM_PATCH_FIELDS = ["title", "description", "imdb_rating"]
VALID_OPS = ("insert", "update", "delete")


def after(c: datetime | None) -> Column:
    """``modified`` strictly after ``c``; every row when ``c`` is None."""
    return F.lit(True) if c is None else F.col("modified") > F.lit(c)


def after_pair(c: datetime | None, key: str | None) -> Column:
    """``(modified, id)`` strictly after ``(c, key)`` as a pair; every row when ``c`` is None."""
    if c is None:
        return F.lit(True)
    return (F.col("modified") > F.lit(c)) | (
        (F.col("modified") == F.lit(c)) & (F.col("id") > F.lit(key or "")))


def scan_changed_ids(person: DataFrame, genre: DataFrame, cursor: datetime | None) -> DataFrame:
    """``(source, id, modified)`` of persons and genres modified strictly after ``cursor``."""
    def pick(df: DataFrame, source: str) -> DataFrame:
        return df.where(after(cursor)).select(F.lit(source).alias("source"), "id", "modified")
    return pick(person, "person").unionByName(pick(genre, "genre"))


def scan_changed_films(film_work: DataFrame, cursor: datetime | None) -> DataFrame:
    """Films modified strictly after ``cursor`` with the fields a film patch carries."""
    return film_work.where(after(cursor)).select(
        "id", "title", "description", F.col("rating").alias("imdb_rating"), "modified")


def high_water_mark(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, the greatest ``(modified, id)``; ties on modified resolve to the largest id.

    ``max(struct(modified, id))`` is one partial-then-final aggregate per table.
    """
    parts = []
    for name, df in tables.items():
        top = df.agg(F.max(F.struct("modified", "id")).alias("m"))
        parts.append(top.select(F.lit(name).alias("table_name"),
                                F.col("m.modified").alias("modified"), F.col("m.id").alias("id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pair_order() -> list[Column]:
    return [F.col("modified").asc(), F.col("id").asc()]


def next_change_batch(film_work: DataFrame, cursor: datetime | None, key: str | None,
                      batch_size: int) -> DataFrame:
    """The oldest ``batch_size`` films after the ``(modified, id)`` cursor, numbered."""
    rows = film_work.where(after_pair(cursor, key)).select("id", "modified")
    out = first_n(rows, _pair_order(), batch_size)
    return out.select(F.col("position").cast("int").alias("position"), "id", "modified")


def ordered_batches(film_work: DataFrame, batch_size: int) -> DataFrame:
    """Every film numbered by ``(modified, id)`` and cut into batches of ``batch_size``."""
    pos = with_global_position(film_work.select("id", "modified"), _pair_order())
    return pos.select("id", "modified", F.col("position").cast("long").alias("position"),
                      F.floor((F.col("position") - 1) / batch_size).cast("long").alias("batch"))


def marker_at(film_work: DataFrame, n: int) -> tuple[datetime | None, str | None]:
    """The ``(modified, id)`` of the ``n``-th film in ``(modified, id)`` order, or of the last
    film when there are fewer. A distributed top-``n`` feeds a one-row aggregate; only that
    cursor value reaches the driver."""
    top = first_n(film_work.select("id", "modified"), _pair_order(), n)
    row = top.agg(F.max(F.struct("modified", "id")).alias("m")).first()
    if row is None or row["m"] is None:
        return None, None
    return row["m"]["modified"], row["m"]["id"]


def resume_load(film_work: DataFrame, marker: tuple[datetime | None, str | None]) -> DataFrame:
    """Films after the last committed ``(modified, id)`` marker (the marker's own film is
    excluded, films tied with it on modified but with a greater id are included)."""
    modified, key = marker
    return film_work.where(after_pair(modified, key)).select("id", "modified")


def films_for_changed(links: DataFrame, entity: DataFrame, entity_key: str,
                      cursor: datetime | None) -> DataFrame:
    """Distinct ``film_work_id`` of links naming an entity modified after ``cursor``.

    A semi-join, never a collected id list: one edited genre may touch most films.
    """
    changed = entity.where(after(cursor)).select(F.col("id").alias(entity_key))
    return (maybe_among(links, [entity_key], changed).join(changed, entity_key, "left_semi")
            .select("film_work_id").distinct())


def film_patches(film_work: DataFrame, cursor: datetime | None) -> DataFrame:
    """``update`` actions with title, description and imdb_rating for films edited after the
    cursor; ``set_fields`` names them, so a null clears the field."""
    return scan_changed_films(film_work, cursor).select(
        F.lit("update").alias("op"), "id",
        F.array(*[F.lit(f) for f in FILM_PATCH_FIELDS]).alias("set_fields"),
        "title", "description", "imdb_rating", "modified")


def _existing(ids: DataFrame, film_work: DataFrame) -> DataFrame:
    return (ids.withColumnRenamed("film_work_id", "id")
            .join(film_work.select("id"), "id", "left_semi"))


def genre_patches(genre: DataFrame, genre_film_work: DataFrame, film_work: DataFrame,
                  cursor: datetime | None, scope: str = "all") -> DataFrame:
    """``update`` actions re-deriving ``genres`` for films linked to a changed genre.

    ``scope="all"`` rebuilds from all of a film's links; ``"changed"`` only from the changed
    genres (which truncates lists and exists for comparison).
    """
    affected = _existing(films_for_changed(genre_film_work, genre, "genre_id", cursor),
                         film_work)
    links = genre_film_work.join(affected.withColumnRenamed("id", "film_work_id"),
                                 "film_work_id", "left_semi")
    source = genre if scope == "all" else genre.where(after(cursor))
    names = docs.genre_names(links, source).withColumnRenamed("film_work_id", "id")
    return (affected.join(names, "id", "left").select(
        F.lit("update").alias("op"), "id", F.array(F.lit("genres")).alias("set_fields"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres")))


def person_patches(person: DataFrame, person_film_work: DataFrame, film_work: DataFrame,
                   cursor: datetime | None, scope: str = "all") -> DataFrame:
    """``update`` actions re-deriving the six person fields for films crediting a changed
    person in any role; person lists are null when empty, name lists ``[]``."""
    affected = _existing(films_for_changed(person_film_work, person, "person_id", cursor),
                         film_work)
    links = person_film_work.join(affected.withColumnRenamed("id", "film_work_id"),
                                  "film_work_id", "left_semi")
    source = person if scope == "all" else person.where(after(cursor))
    lists = docs.person_lists(links, source).withColumnRenamed("film_work_id", "id")
    out = affected.join(lists, "id", "left")
    return out.select(
        F.lit("update").alias("op"), "id",
        F.array(*[F.lit(f) for f in docs.PERSON_FIELDS]).alias("set_fields"),
        *[F.coalesce(f"{r}s_names", F.array().cast("array<string>")).alias(f"{r}s_names")
          for r in docs.ROLES],
        *[empty_to_null(f"{r}s").alias(f"{r}s") for r in docs.ROLES])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: replays repeat a whole row, so any copy stands for all."""
    return changes.dropDuplicates(["seq"])


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes whose stamp is below the greatest stamp of an earlier commit: a strict
    ``modified`` cursor would skip them. ``behind_us`` is the gap in microseconds."""
    once = distinct_changes(changes).select("seq", "id", "modified", "committed_at")
    prior = running_max_before(once, "seq", "modified", "prior_max")
    return prior.where(F.col("modified") < F.col("prior_max")).select(
        "seq", "id", "modified", "committed_at",
        (F.unix_micros("prior_max") - F.unix_micros("modified")).alias("behind_us"))


def film_value_errors(prefix: str = "") -> list[tuple[str, Column]]:
    """Film field rules of the admin form as ``(code, broken)`` pairs.

    Rating in 0..10 (null allowed); title and type neither blank nor too long (255 and 100
    code points, untrimmed; blank means only Unicode white space).
    """
    def blank(c: str) -> Column:
        return F.col(c).isNull() | F.col(c).rlike("(?U)^\\s*\\z")
    return [
        ("rating", ~F.col(f"{prefix}rating").between(0, 10)),
        ("title_blank", blank(f"{prefix}title")),
        ("title_length", F.length(f"{prefix}title") > 255),
        ("type_blank", blank(f"{prefix}type")),
        ("type_length", F.length(f"{prefix}type") > 100),
    ]


def error_codes(rules: list[tuple[str, Column]]) -> Column:
    """Sorted distinct codes of the broken rules (``[]`` when none)."""
    return F.array_sort(F.array_distinct(F.filter(
        F.array(*[F.when(broken, F.lit(code)) for code, broken in rules]),
        lambda x: x.isNotNull())))


def validate_changes(changes: DataFrame) -> DataFrame:
    """Classify every change-log entry once per ``seq``: copies delivered and error codes
    ``op``, ``id``, and for insert/update ``rating``, ``title``, ``type``."""
    grouped = changes.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.struct("op", "id", "title", "rating", "type")).alias("c"))
    c = grouped.select("seq", "copies", "c.*")
    carries = F.col("op").isin("insert", "update")
    rules = [
        ("op", ~F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False))),
        ("id", ~F.coalesce(is_canonical_uuid("id"), F.lit(False))),
    ]
    for code, broken in film_value_errors():
        rules.append((code.split("_")[0], carries & F.coalesce(broken, F.lit(False))))
    return c.select("seq", "op", "id", "copies", error_codes(rules).alias("errors"))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes with a known op and a canonical id, once per ``seq``."""
    return distinct_changes(changes).where(
        F.col("op").isin(*VALID_OPS) & is_canonical_uuid("id"))


def latest_per_id(changes: DataFrame, ops: tuple[str, ...] | None = None) -> DataFrame:
    """Per id, the change with the highest ``seq`` (optionally among ``ops`` only)."""
    rows = valid_changes(changes)
    if ops:
        rows = rows.where(F.col("op").isin(*ops))
    cols = [c for c in rows.columns if c != "id"]
    best = rows.groupBy("id").agg(F.max_by(F.struct(*cols), "seq").alias("c"))
    return best.select("id", "c.*")


# Reference SQL (DuckDB dialect) over the tables registered as views under their names, for
# the catalogue's cursor 2026-11-01T00:00:00Z; tests compare the operators above with it.
_C = "TIMESTAMPTZ '2026-11-01 00:00:00+00'"

SCAN_CHANGED_IDS_SQL = f"""
SELECT 'person' AS source, id, modified FROM person WHERE modified > {_C}
UNION ALL
SELECT 'genre' AS source, id, modified FROM genre WHERE modified > {_C}
"""

SCAN_CHANGED_FILMS_SQL = f"""
SELECT id, title, description, rating AS imdb_rating, modified
FROM film_work WHERE modified > {_C}
"""

HIGH_WATER_MARK_SQL = """
SELECT 'film_work' AS table_name, max(modified) AS modified,
       (SELECT max(id) FROM film_work WHERE modified = (SELECT max(modified) FROM film_work)) AS id
FROM film_work
UNION ALL
SELECT 'genre', max(modified),
       (SELECT max(id) FROM genre WHERE modified = (SELECT max(modified) FROM genre))
FROM genre
UNION ALL
SELECT 'person', max(modified),
       (SELECT max(id) FROM person WHERE modified = (SELECT max(modified) FROM person))
FROM person
"""

NEXT_CHANGE_BATCH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY modified, id) AS INTEGER) AS position, id, modified
FROM (SELECT id, modified FROM film_work
      WHERE modified > {_C} OR (modified = {_C} AND id > '')
      ORDER BY modified, id LIMIT 1000)
"""

ORDERED_BATCHES_SQL = """
SELECT id, modified, position, (position - 1) // 500 AS batch
FROM (SELECT id, modified, row_number() OVER (ORDER BY modified, id) AS position
      FROM film_work)
"""

RESUME_LOAD_SQL = """
WITH ranked AS (SELECT id, modified, row_number() OVER (ORDER BY modified, id) AS pos
                FROM film_work),
marker AS (SELECT modified AS mm, id AS mi FROM ranked
           WHERE pos = (SELECT least(1000, count(*)) FROM film_work))
SELECT id, modified FROM film_work, marker
WHERE modified > mm OR (modified = mm AND id > mi)
"""

FILMS_FOR_CHANGED_GENRES_SQL = f"""
SELECT DISTINCT film_work_id FROM genre_film_work
WHERE genre_id IN (SELECT id FROM genre WHERE modified > {_C})
"""

FILMS_FOR_CHANGED_PERSONS_SQL = f"""
SELECT DISTINCT film_work_id FROM person_film_work
WHERE person_id IN (SELECT id FROM person WHERE modified > {_C})
"""

FILM_PATCHES_SQL = f"""
SELECT 'update' AS op, id, ['title', 'description', 'imdb_rating'] AS set_fields,
       title, description, rating AS imdb_rating, modified
FROM film_work WHERE modified > {_C}
"""

GENRE_PATCHES_SQL = f"""
WITH affected AS (
  SELECT DISTINCT l.film_work_id AS id FROM genre_film_work l
  WHERE l.genre_id IN (SELECT id FROM genre WHERE modified > {_C})
    AND l.film_work_id IN (SELECT id FROM film_work)
), names AS (
  SELECT l.film_work_id AS id, list_sort(list(DISTINCT g.name)) AS genres
  FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
  WHERE l.film_work_id IN (SELECT id FROM affected)
  GROUP BY l.film_work_id
)
SELECT 'update' AS op, a.id, ['genres'] AS set_fields, coalesce(n.genres, []) AS genres
FROM affected a LEFT JOIN names n ON n.id = a.id
"""

PERSON_PATCHES_SQL = f"""
WITH affected AS (
  SELECT DISTINCT c.film_work_id AS id FROM person_film_work c
  WHERE c.person_id IN (SELECT id FROM person WHERE modified > {_C})
    AND c.film_work_id IN (SELECT id FROM film_work)
), p AS (
  SELECT c.film_work_id AS id,
    list_sort(list(DISTINCT p.full_name) FILTER (WHERE c.role = 'director')) AS dn,
    list_sort(list(DISTINCT p.full_name) FILTER (WHERE c.role = 'actor')) AS an,
    list_sort(list(DISTINCT p.full_name) FILTER (WHERE c.role = 'writer')) AS wn,
    list_sort(list(DISTINCT {{'id': p.id, 'name': p.full_name}})
              FILTER (WHERE c.role = 'director')) AS d,
    list_sort(list(DISTINCT {{'id': p.id, 'name': p.full_name}})
              FILTER (WHERE c.role = 'actor')) AS a,
    list_sort(list(DISTINCT {{'id': p.id, 'name': p.full_name}})
              FILTER (WHERE c.role = 'writer')) AS w
  FROM person_film_work c JOIN person p ON p.id = c.person_id
  WHERE c.film_work_id IN (SELECT id FROM affected)
  GROUP BY c.film_work_id
)
SELECT 'update' AS op, f.id,
  ['directors_names', 'actors_names', 'writers_names', 'directors', 'actors', 'writers']
    AS set_fields,
  coalesce(p.dn, []) AS directors_names, coalesce(p.an, []) AS actors_names,
  coalesce(p.wn, []) AS writers_names,
  CASE WHEN len(p.d) > 0 THEN p.d END AS directors,
  CASE WHEN len(p.a) > 0 THEN p.a END AS actors,
  CASE WHEN len(p.w) > 0 THEN p.w END AS writers
FROM affected f LEFT JOIN p ON p.id = f.id
"""

LATE_CHANGES_SQL = """
WITH once AS (SELECT DISTINCT ON (seq) seq, id, modified, committed_at FROM film_work_changes),
prior AS (
  SELECT *, max(modified) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS prior_max
  FROM once
)
SELECT seq, id, modified, committed_at,
       epoch_us(prior_max) - epoch_us(modified) AS behind_us
FROM prior WHERE modified < prior_max
"""
