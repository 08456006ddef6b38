"""Row rules, key checks, orphaned links, facet counts, id and e-mail normalization, genre
name resolution and the document mapping.

Each check is one aggregate or join over whole tables; violations come back as rows with
reasons instead of stopping a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.columns import canonical_uuid, normalize_email
from docweave.operators.changes import error_codes, film_value_errors


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _blank(c: str) -> Column:
    return F.col(c).rlike("(?U)^\\s*\\z")


def name_errors(c: str) -> list[tuple[str, Column]]:
    """Rules of a person or genre name: not blank, at most 255 code points."""
    return [("name_blank", _blank(c)), ("name_length", F.length(c) > 255)]


def validate_rows(film_work: DataFrame, person: DataFrame, genre: DataFrame) -> DataFrame:
    """Rows the admin forms would reject: ``(table_name, id, errors)``."""
    def check(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
        safe = [(code, F.coalesce(broken, F.lit(False))) for code, broken in rules]
        return (df.select(F.lit(table).alias("table_name"), "id",
                          error_codes(safe).alias("errors"))
                .where(F.size("errors") > 0))
    return _union_all([check(film_work, "film_work", film_value_errors()),
                       check(person, "person", name_errors("full_name")),
                       check(genre, "genre", name_errors("name"))])


def orphan_links(film_work: DataFrame, genre: DataFrame, person: DataFrame,
                 genre_film_work: DataFrame, person_film_work: DataFrame) -> DataFrame:
    """Link rows whose film or other side is missing; ``missing`` names which."""
    films = film_work.select(F.col("id").alias("film_work_id"), F.lit(True).alias("_f"))

    def check(links: DataFrame, table: str, key: str, parent: DataFrame, side: str):
        others = parent.select(F.col("id").alias(key), F.lit(True).alias("_o"))
        j = (links.select(F.col("id").alias("link_id"), "film_work_id", key)
             .join(films, "film_work_id", "left").join(others, key, "left"))
        no_f, no_o = F.col("_f").isNull(), F.col("_o").isNull()
        missing = (F.when(no_f & no_o, "both").when(no_f, "film").when(no_o, side))
        return (j.where(no_f | no_o)
                .select(F.lit(table).alias("table_name"), "link_id", "film_work_id",
                        F.col(key).alias("other_id"), missing.alias("missing")))
    return _union_all([check(genre_film_work, "genre_film_work", "genre_id", genre, "genre"),
                       check(person_film_work, "person_film_work", "person_id", person,
                             "person")])


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values of ``column`` held by two or more rows, with the row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "n"))


def duplicate_keys(checks: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Primary and unique key violations for ``(frame, table, column)`` checks."""
    return _union_all([duplicate_values(df, t, c) for df, t, c in checks])


def duplicate_links(genre_film_work: DataFrame, person_film_work: DataFrame) -> DataFrame:
    """Repeated genre links per (film, genre) and repeated credits per (film, person, role);
    a null role groups with null."""
    g = (genre_film_work.groupBy("film_work_id", F.col("genre_id").alias("other_id"))
         .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
         .select(F.lit("genre_film_work").alias("table_name"), "film_work_id", "other_id",
                 F.lit(None).cast("string").alias("role"), "n"))
    p = (person_film_work.groupBy("film_work_id", F.col("person_id").alias("other_id"), "role")
         .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
         .select(F.lit("person_film_work").alias("table_name"), "film_work_id", "other_id",
                 "role", "n"))
    return g.unionByName(p)


def facet_values(facets: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Distinct values with row counts for ``(frame, facet name, column)`` filters; values
    are exact text, so case and spaces make different values."""
    return _union_all([
        df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("facet"), "value", "n")
        for df, name, c in facets])


def canonical_ids(raw_ids: DataFrame) -> DataFrame:
    """``(raw, canonical)`` for every distinct raw id text in column ``raw``."""
    return raw_ids.distinct().select("raw", canonical_uuid("raw").alias("canonical"))


def normalized_emails(raw_emails: DataFrame) -> DataFrame:
    """``(raw, email)`` for every distinct non-null raw e-mail in column ``raw``."""
    return (raw_emails.where(F.col("raw").isNotNull()).distinct()
            .select("raw", normalize_email("raw").alias("email")))


def resolve_genre_names(names: DataFrame, genre: DataFrame) -> DataFrame:
    """Resolve each ``name`` to the id of the single genre with exactly that name.

    ``status`` is ``ok``, ``unknown`` or ``ambiguous``; only ``ok`` carries an id. Genres are
    first reduced to one row per name, so the join cannot fan out.
    """
    by_name = genre.groupBy("name").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("id").alias("_id"))
    j = names.join(by_name, "name", "left")
    status = (F.when(F.col("_n").isNull(), "unknown").when(F.col("_n") > 1, "ambiguous")
              .otherwise("ok"))
    return j.select("name", F.when(F.col("_n") == 1, F.col("_id")).alias("genre_id"),
                    status.alias("status"))


# Roles given explicitly by the collection mapping; they win over derived roles.
EXPLICIT_MAPPING = {
    "id": "keyword", "title": "text", "description": "text", "imdb_rating": "float",
    "genres": "keyword", "directors_names": "text", "actors_names": "text",
    "writers_names": "text", "directors": "nested", "directors.id": "keyword",
    "directors.name": "text", "actors": "nested", "actors.id": "keyword",
    "actors.name": "text", "writers": "nested", "writers.id": "keyword", "writers.name": "text",
}
# Fields with an unanalyzed keyword sub-field for sorting and exact match.
RAW_SUBFIELDS = {"title"}


def derived_role(dtype: T.DataType, is_uuid: bool) -> str:
    """Search role from a Spark type: strings are text, doubles float, UUIDs and string lists
    keyword, lists of structs (and structs) nested, anything else keyword."""
    if isinstance(dtype, T.StringType):
        return "keyword" if is_uuid else "text"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "float"
    if isinstance(dtype, T.ArrayType):
        e = dtype.elementType
        if isinstance(e, (T.DoubleType, T.FloatType)):
            return "float"
        if isinstance(e, T.StructType):
            return "nested"
        return "keyword"
    if isinstance(dtype, T.StructType):
        return "nested"
    return "keyword"


def field_paths(schema: T.StructType, uuid_fields: set[str], prefix: str = ""):
    """``(path, type, is_uuid)`` for every field, descending into structs and struct lists."""
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        yield path, f.dataType, path in uuid_fields or f.metadata.get("uuid", False)
        inner = f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else f.dataType
        if isinstance(inner, T.StructType):
            yield from field_paths(inner, uuid_fields, f"{path}.")


def conform_to_mapping(spark: SparkSession, document: DataFrame,
                       explicit: dict[str, str] | None = None,
                       uuid_fields: set[str] | None = None) -> DataFrame:
    """The search role of every field path of ``document``'s schema; explicit roles win.

    Rows: ``(field, role, analyzed, raw_subfield)``. The schema is metadata, so the table is
    built on the driver from it; no data row is read.
    """
    explicit = EXPLICIT_MAPPING if explicit is None else explicit
    uuids = uuid_fields or {"id", "directors.id", "actors.id", "writers.id"}
    rows = []
    for path, dtype, is_uuid in field_paths(document.schema, uuids):
        role = explicit.get(path) or derived_role(dtype, is_uuid)
        rows.append((path, role, role == "text", path in RAW_SUBFIELDS))
    schema = "field string, role string, analyzed boolean, raw_subfield boolean"
    return spark.createDataFrame(rows, schema)


def conform(df: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Cast top-level columns to the type their role stores, null where a value does not
    convert (``try_cast``; text and keyword stay strings)."""
    target = {"float": "double", "text": "string", "keyword": "string"}
    out = []
    for f in df.schema.fields:
        t = target.get(roles.get(f.name, ""))
        if t and not isinstance(f.dataType, T.ArrayType):
            out.append(F.col(f.name).try_cast(t).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


# Reference SQL (DuckDB dialect) over the tables registered as views under their names;
# tests compare the operators above with it.
_WHITE = "[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

VALIDATE_ROWS_SQL = f"""
WITH checks AS (
  SELECT 'film_work' AS table_name, id, [
    CASE WHEN rating < 0 OR rating > 10 THEN 'rating' END,
    CASE WHEN regexp_full_match(title, '{_WHITE}*') THEN 'title_blank' END,
    CASE WHEN length(title) > 255 THEN 'title_length' END,
    CASE WHEN regexp_full_match(type, '{_WHITE}*') THEN 'type_blank' END,
    CASE WHEN length(type) > 100 THEN 'type_length' END] AS e
  FROM film_work
  UNION ALL
  SELECT 'person', id, [
    CASE WHEN regexp_full_match(full_name, '{_WHITE}*') THEN 'name_blank' END,
    CASE WHEN length(full_name) > 255 THEN 'name_length' END]
  FROM person
  UNION ALL
  SELECT 'genre', id, [
    CASE WHEN regexp_full_match(name, '{_WHITE}*') THEN 'name_blank' END,
    CASE WHEN length(name) > 255 THEN 'name_length' END]
  FROM genre
)
SELECT table_name, id, list_sort(list_filter(e, lambda x: x IS NOT NULL)) AS errors
FROM checks WHERE len(list_filter(e, lambda x: x IS NOT NULL)) > 0
"""

ORPHAN_LINKS_SQL = """
SELECT 'genre_film_work' AS table_name, l.id AS link_id, l.film_work_id, l.genre_id AS other_id,
  CASE WHEN f.id IS NULL AND g.id IS NULL THEN 'both' WHEN f.id IS NULL THEN 'film'
       ELSE 'genre' END AS missing
FROM genre_film_work l LEFT JOIN film_work f ON f.id = l.film_work_id
LEFT JOIN genre g ON g.id = l.genre_id
WHERE f.id IS NULL OR g.id IS NULL
UNION ALL
SELECT 'person_film_work', l.id, l.film_work_id, l.person_id,
  CASE WHEN f.id IS NULL AND p.id IS NULL THEN 'both' WHEN f.id IS NULL THEN 'film'
       ELSE 'person' END
FROM person_film_work l LEFT JOIN film_work f ON f.id = l.film_work_id
LEFT JOIN person p ON p.id = l.person_id
WHERE f.id IS NULL OR p.id IS NULL
"""

DUPLICATE_KEYS_SQL = """
SELECT table_name, column_name, value, n FROM (
  SELECT 'film_work' AS table_name, 'id' AS column_name, id AS value, count(*) AS n
  FROM film_work GROUP BY id
  UNION ALL SELECT 'genre', 'id', id, count(*) FROM genre GROUP BY id
  UNION ALL SELECT 'person', 'id', id, count(*) FROM person GROUP BY id
  UNION ALL SELECT 'genre_film_work', 'id', id, count(*) FROM genre_film_work GROUP BY id
  UNION ALL SELECT 'person_film_work', 'id', id, count(*) FROM person_film_work GROUP BY id
  UNION ALL SELECT 'app_user', 'id', id, count(*) FROM app_user GROUP BY id
  UNION ALL SELECT 'app_user', 'email', email, count(*) FROM app_user GROUP BY email
  UNION ALL SELECT 'api_requests', 'request_id', CAST(request_id AS VARCHAR), count(*)
  FROM api_requests GROUP BY request_id
) WHERE value IS NOT NULL AND n > 1
"""

DUPLICATE_LINKS_SQL = """
SELECT 'genre_film_work' AS table_name, film_work_id, genre_id AS other_id,
       CAST(NULL AS VARCHAR) AS role, count(*) AS n
FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(*) > 1
UNION ALL
SELECT 'person_film_work', film_work_id, person_id, role, count(*)
FROM person_film_work GROUP BY film_work_id, person_id, role HAVING count(*) > 1
"""

FACET_VALUES_SQL = """
SELECT 'type' AS facet, type AS value, count(*) AS n FROM film_work GROUP BY type
UNION ALL
SELECT 'full_name', full_name, count(*) FROM person GROUP BY full_name
"""

CANONICAL_UUID_SQL = """
WITH raw AS (SELECT doc_id AS raw FROM movie_dump UNION SELECT id FROM film_work_changes),
h AS (
  SELECT raw, lower(replace(replace(replace(regexp_replace(raw, '^urn:uuid:', ''), '{', ''),
                                    '}', ''), '-', '')) AS x,
    regexp_full_match(raw,
      '([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})'
      || '|\\{([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\\}'
      || '|urn:uuid:([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})'
    ) AS ok
  FROM raw
)
SELECT raw, CASE WHEN ok THEN substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4)
                 || '-' || substr(x, 17, 4) || '-' || substr(x, 21, 12) END AS canonical
FROM h
"""


def incomplete_films(film_work: DataFrame, genre_film_work: DataFrame, genre: DataFrame,
                     person_film_work: DataFrame, person: DataFrame,
                     roles: tuple[str, ...] = ("director", "actor", "writer")) -> DataFrame:
    """Films whose document would have no genres or no person in any known role:
    ``(id, missing)`` with ``missing`` a sorted subset of ``['credits', 'genres']``. Only
    links to existing genres and persons count."""
    with_genre = (genre_film_work.select(F.col("film_work_id").alias("id"), "genre_id")
                  .join(genre.select(F.col("id").alias("genre_id")), "genre_id")
                  .select("id").distinct().withColumn("_g", F.lit(True)))
    with_credit = (person_film_work.where(F.col("role").isin(*roles))
                   .select(F.col("film_work_id").alias("id"), "person_id")
                   .join(person.select(F.col("id").alias("person_id")), "person_id")
                   .select("id").distinct().withColumn("_c", F.lit(True)))
    j = film_work.select("id").join(with_genre, "id", "left").join(with_credit, "id", "left")
    missing = error_codes([("genres", F.col("_g").isNull()), ("credits", F.col("_c").isNull())])
    return j.select("id", missing.alias("missing")).where(F.size("missing") > 0)


INCOMPLETE_FILMS_SQL = """
WITH g AS (SELECT DISTINCT l.film_work_id AS id FROM genre_film_work l
           JOIN genre x ON x.id = l.genre_id),
c AS (SELECT DISTINCT l.film_work_id AS id FROM person_film_work l
      JOIN person p ON p.id = l.person_id WHERE l.role IN ('director', 'actor', 'writer')),
m AS (SELECT f.id, list_sort(list_filter([CASE WHEN c.id IS NULL THEN 'credits' END,
                                          CASE WHEN g.id IS NULL THEN 'genres' END],
                                         lambda x: x IS NOT NULL)) AS missing
      FROM film_work f LEFT JOIN g ON g.id = f.id LEFT JOIN c ON c.id = f.id)
SELECT id, missing FROM m WHERE len(missing) > 0
"""
