"""Catalogue listing: substring search, ordering, paging and facets.

Search follows the catalogue API and admin rules: terms split from the raw text, every term
must occur case-insensitively (Unicode upper case) in one of the searched fields, ``%`` and
``_`` are literal. A literal search is one filter over the films. Many searches at once (a
request log) are looked up in blocks of films instead of pairing every search with every film.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.columns import contains_ci, search_terms, timestamp_text
from docweave.operators.ordering import first_n, with_global_position
from docweave.operators.requests import ResultLists, film_tags
from docweave.session import written

ORDER_FIELDS = ("title", "rating", "created")
PAGE_SIZE = 50


# --- literal searches -------------------------------------------------------------------

def literal_terms(search: str | None, split_commas: bool) -> list[str]:
    """Terms of a literal search text, computed with the same expression as for columns."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    row = spark.range(1).select(search_terms(F.lit(search), split_commas).alias("t")).first()
    return list(row["t"])


def matches_all(terms: list[str], scalars: list[Column], lists: list[Column] = ()) -> Column:
    """Every term occurs in one of the scalar fields or in an element of a list field."""
    cond = F.lit(True)
    for t in terms:
        term = F.lit(t)
        hit = F.lit(False)
        for c in scalars:
            hit = hit | F.coalesce(contains_ci(c, term), F.lit(False))
        for arr in lists:
            hit = hit | F.coalesce(F.exists(arr, lambda g: contains_ci(g, term)), F.lit(False))
        cond = cond & hit
    return cond


def film_genre_names(genre_film_work: DataFrame, genre: DataFrame) -> DataFrame:
    """Names of the existing genres linked to each film (one entry per link):
    ``(id, genre_names)``."""
    names = genre.select(F.col("id").alias("genre_id"), "name")
    return (genre_film_work.select("film_work_id", "genre_id").join(names, "genre_id")
            .groupBy(F.col("film_work_id").alias("id"))
            .agg(F.collect_list("name").alias("genre_names")))


def searchable_films(film_work: DataFrame, genre_film_work: DataFrame,
                     genre: DataFrame) -> DataFrame:
    """Films with the fields the API searches: title, created as text, genre names."""
    genres = film_genre_names(genre_film_work, genre)
    return (film_work.join(genres, "id", "left")
            .withColumn("created_text", timestamp_text("created"))
            .withColumn("genre_names", F.coalesce("genre_names", F.array().cast("array<string>"))))


def search_films(film_work: DataFrame, genre_film_work: DataFrame, genre: DataFrame,
                 search: str | None) -> DataFrame:
    """API search: films whose title, created text or genre names contain every term."""
    terms = literal_terms(search, split_commas=True)
    films = searchable_films(film_work, genre_film_work, genre) if terms else film_work
    if not terms:
        return films
    return films.where(matches_all(terms, [F.col("title"), F.col("created_text")],
                                   [F.col("genre_names")]))


def admin_search_films(film_work: DataFrame, search: str | None) -> DataFrame:
    """Admin film search over title, description and id (commas stay inside terms)."""
    terms = literal_terms(search, split_commas=False)
    return film_work.where(matches_all(terms, [F.col("title"), F.col("description"),
                                               F.col("id")]))


def admin_search_persons(person: DataFrame, search: str | None) -> DataFrame:
    """Admin person search over full name, created text and id."""
    terms = literal_terms(search, split_commas=False)
    return person.where(matches_all(terms, [F.col("full_name"), timestamp_text("created"),
                                            F.col("id")]))


def entity_list(df: DataFrame, entity: str, name: str, stamps: bool) -> DataFrame:
    """The admin list of ``entity``: every row, newest id first, with the columns it shows."""
    def shown(c: str) -> Column:
        return (F.col(c) if stamps else F.lit(None)).cast("timestamp").alias(c)

    ranked = with_global_position(df.select("id", F.col(name).alias("name"), "created", "modified"),
                                  [F.col("id").desc()])
    return ranked.select(F.lit(entity).alias("entity"), F.col("position").cast("long")
                         .alias("position"), "id", "name", shown("created"), shown("modified"))


def persons_by_name(person: DataFrame, search: str | None) -> DataFrame:
    """Persons that match ``search``, numbered within each exact full name, highest id first.

    Positions come from one global order, so a name that many persons share is no single
    task's work.
    """
    found = admin_search_persons(person, search).where(F.col("full_name").isNotNull())
    ranked = with_global_position(found.select("full_name", "id", "created", "modified"),
                                  [F.col("full_name").asc(), F.col("id").desc()])
    first = ranked.groupBy("full_name").agg(F.min("position").alias("first"))
    return ranked.join(first, "full_name").select(
        "full_name", (F.col("position") - F.col("first") + 1).cast("long").alias("position"), "id",
        "created", "modified")


def filter_by_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Exact filter on a column value (case-sensitive, untrimmed)."""
    return df.where(F.col(column) == F.lit(value))


# --- ordering and paging ----------------------------------------------------------------

def parse_ordering(text: str | None) -> list[tuple[str, bool]]:
    """``(field, descending)`` pairs of an ordering parameter: comma list, ``-`` for
    descending, unknown names ignored, a repeated field decided by its first use."""
    out, seen = [], set()
    for part in (text or "").split(","):
        p = part.strip()
        desc = p.startswith("-")
        name = p[1:] if desc else p
        if name in ORDER_FIELDS and name not in seen:
            seen.add(name)
            out.append((name, desc))
    return out


def order_columns(spec: list[tuple[str, bool]]) -> list[Column]:
    """Sort columns: ascending puts nulls last, descending first; ties end in ascending id."""
    cols = [F.col(f).desc_nulls_first() if d else F.col(f).asc_nulls_last() for f, d in spec]
    return cols + [F.col("id").asc()]


def order_films(film_work: DataFrame, ordering: str | None) -> DataFrame:
    """Every film with its 1-based position under the ordering parameter."""
    spec = parse_ordering(ordering)
    pos = with_global_position(film_work.select("id", *[f for f, _ in spec]),
                               order_columns(spec))
    return pos.select(F.col("position").cast("long").alias("position"), "id")


def page_rows(df: DataFrame, order: list[Column], page: int, size: int = PAGE_SIZE) -> DataFrame:
    """Rows of the 1-based ``page`` with ``position_on_page``, by exact global positions, so
    that no task holds the rows before the page."""
    start = (page - 1) * size
    ranked = with_global_position(df, order)
    return (ranked.where(F.col("position") > start).where(F.col("position") <= start + size)
            .withColumn("position_on_page", (F.col("position") - start).cast("int")))


def paginate(film_work: DataFrame, ordering: str | None, page: int,
             size: int = PAGE_SIZE) -> DataFrame:
    """One page of the ordered catalogue: ``(position_on_page, id)``."""
    spec = parse_ordering(ordering)
    rows = page_rows(film_work.select("id", *[f for f, _ in spec]), order_columns(spec), page,
                     size)
    return rows.select("position_on_page", "id")


def page_summary(matches: DataFrame, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """The paging envelope of a result: count, total pages, previous and next page."""
    n = matches.agg(F.count(F.lit(1)).alias("count"))
    total = F.greatest(F.lit(1), F.ceil(F.col("count") / size)).cast("long")
    ok = F.lit(page) <= F.col("total_pages")
    return (n.withColumn("total_pages", total).select(
        F.when(ok, "ok").otherwise("not_found").alias("status"),
        F.col("count").cast("long").alias("count"), "total_pages",
        F.when(ok & (F.lit(page) > 1), F.lit(page - 1)).cast("long").alias("prev"),
        F.when(ok & (F.lit(page) < F.col("total_pages")), F.lit(page + 1)).cast("long")
        .alias("next")))


def admin_film_list(film_work: DataFrame, rows: int = 100) -> DataFrame:
    """First page of the admin film list: display columns, newest (largest) id first."""
    top = first_n(film_work, [F.col("id").desc()], rows)
    return top.select(F.col("position").cast("int").alias("position"), "id", "title", "type",
                      "creation_date", "rating", "created", "modified")


def search_facets(matches: DataFrame, genre_film_work: DataFrame, genre: DataFrame) -> DataFrame:
    """Distinct matching films per genre name (genres sharing a name count together)."""
    ids = matches.select(F.col("id").alias("film_work_id"))
    names = genre.select(F.col("id").alias("genre_id"), "name")
    return (genre_film_work.select("film_work_id", "genre_id")
            .join(ids, "film_work_id", "left_semi").join(names, "genre_id")
            .groupBy("name").agg(F.countDistinct("film_work_id").alias("n")))


# --- many searches at once --------------------------------------------------------------

def normalized_terms(terms: Column) -> Column:
    """Terms as an AND-set: empty terms match everything and go, repeats go, sorted."""
    return F.array_sort(F.array_distinct(F.filter(terms, lambda t: t != "")))


def ordering_spec(raw: Column) -> Column:
    """The ordering parameter as an array of ``struct(field, desc)`` in effect order."""
    parts = F.transform(F.split(F.coalesce(raw, F.lit("")), ","),
                        lambda p: F.regexp_replace(p, "(?U)^\\s+|\\s+\\z", ""))
    valid = F.filter(parts, lambda p: p.rlike("^-?(title|rating|created)\\z"))
    names = F.transform(valid, lambda p: F.regexp_replace(p, "^-", ""))
    firsts = []
    for f in ORDER_FIELDS:
        idx = F.array_position(names, F.lit(f))
        firsts.append(F.when(idx > 0, F.struct(idx.alias("i"), F.lit(f).alias("field"),
                                               F.try_element_at(valid, idx.cast("int"))
                                               .startswith("-").alias("desc"))))
    present = F.filter(F.array(*firsts), lambda s: s.isNotNull())
    return F.transform(F.array_sort(present), lambda s: F.struct(s["field"].alias("field"),
                                                                  s["desc"].alias("desc")))


def _desc_text(c: Column) -> Column:
    """Text whose ascending order is the descending code-point order of ``c``."""
    inverted = F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.concat(inverted, F.lit("Z"))


def ordering_sort_keys(spec: Column, slots: int = len(ORDER_FIELDS)) -> list[Column]:
    """Typed sort columns that realize a per-row ordering spec under one ascending sort.

    Rows of one ordering share a spec, so unused slots are constant; a descending number is
    negated, a descending title inverted, and a flag puts nulls last (ascending) or first
    (descending).
    """
    keys = []
    micros = F.unix_micros("created").cast("double")
    for k in range(1, slots + 1):
        s = F.try_element_at(spec, F.lit(k))
        f, desc = s["field"], s["desc"]
        value = F.when(f == "rating", F.col("rating")).when(f == "created", micros)
        isnull = F.when(f == "title", F.col("title").isNull()).otherwise(value.isNull())
        keys.append(F.when(s.isNotNull(), F.when(desc, (~isnull).cast("int"))
                           .otherwise(isnull.cast("int"))))
        keys.append(F.when(desc, -value).otherwise(value))
        keys.append(F.when((f == "title") & ~desc, F.col("title")))
        keys.append(F.when((f == "title") & desc, _desc_text(F.col("title"))))
    return keys


def page_number(raw: Column, total_pages: Column) -> Column:
    """Requested page: null means 1, ``last`` the last page, an integer in range itself;
    anything else null (not found)."""
    digits = F.regexp_extract(raw, "(?U)^\\s*\\+?([0-9]{1,18})\\s*\\z", 1)
    n = F.when(digits != "", digits.cast("long"))
    return (F.when(raw.isNull(), F.lit(1).cast("long"))
            .when(raw == "last", total_pages)
            .when((n >= 1) & (n <= total_pages), n))


def answer_list_requests(requests: DataFrame, films: DataFrame, texts: DataFrame,
                         size: int = PAGE_SIZE) -> DataFrame:
    """Answer list requests ``(request_id, search, ordering, page)`` over ``films`` (id,
    title, rating, created) whose searchable values are ``texts(id, values)``.

    Every film is tagged with the terms it contains and placed in each ordering asked for (there
    are 79 at most). The lists of distinct searches are then counted, and cut into pages, in blocks
    of films; each request picks its page by an equi-join.
    """
    reqs = requests.select(
        "request_id", "page",
        normalized_terms(search_terms("search", True)).alias("terms"),
        ordering_spec(F.col("ordering")).alias("spec"))
    reqs = (reqs.withColumn("search_key", F.to_json("terms"))
            .withColumn("order_key", F.to_json("spec")))
    lists = written(reqs.select("search_key", "order_key", "terms", "spec").distinct()
                    .withColumn("list", F.monotonically_increasing_id()), "lists")
    in_lists = lists.select("list", "order_key", F.explode_outer("terms").alias("term")).withColumn(
        "term", F.upper("term"))
    terms = written(in_lists.where("term IS NOT NULL").select("term").distinct()
                    .withColumn("number", F.monotonically_increasing_id()), "terms")
    tagged = in_lists.join(terms, "term", "left").groupBy("list", "order_key").agg(
        F.collect_set("number").alias("tags"))
    orders = lists.select("order_key", "spec").distinct()
    n = films.count()
    keys = ordering_sort_keys(F.col("spec"))
    names = [f"_k{i}" for i in range(len(keys))]
    placed = (films.select("id", "title", "rating", "created")
              .join(written(film_tags(texts, terms, n), "film-tags"), "id")
              .crossJoin(F.broadcast(orders))
              .select("order_key", "id", "tags", *[k.alias(c) for k, c in zip(keys, names)]))
    order = [F.col("order_key"), *[F.col(c).asc_nulls_first() for c in names], F.col("id")]
    results = ResultLists(placed, order, n * orders.count(), written(tagged, "tagged-lists"))
    counts = written(results.counts(), "list-counts")
    totals = counts.groupBy("list").agg(F.sum("count").alias("count"))
    answered = (reqs.drop("terms", "spec")
                .join(lists.select("search_key", "order_key", "list"), ["search_key", "order_key"])
                .join(totals, "list", "left")
                .select("request_id", "page", "list", F.coalesce("count", F.lit(0)).alias("count"))
                .withColumn("total_pages", F.greatest(F.lit(1), F.ceil(F.col("count") / size))
                            .cast("long"))
                .withColumn("page_no", page_number(F.col("page"), F.col("total_pages"))))
    ok = F.col("page_no").isNotNull()
    pages = results.pages(counts, answered.where(ok).select("list", "page_no").distinct(), size)
    return answered.join(pages, ["list", "page_no"], "left").select(
        "request_id", F.when(ok, "ok").otherwise("not_found").alias("status"),
        F.when(ok, F.col("count")).alias("count"),
        F.when(ok, F.col("total_pages")).alias("total_pages"),
        F.when(ok, F.coalesce("film_ids", F.array().cast("array<string>"))).alias("film_ids"))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names, for
# the catalogue's parameters; tests compare the operators above with it. Terms are written
# upper-cased, as the search compares them.
_CREATED_TEXT = ("regexp_replace(strftime(timezone('UTC', created), '%Y-%m-%d %H:%M:%S.%f'),"
                 " '\\.?0+$', '') || '+00'")
_API_FILMS = f"""
  g AS (SELECT l.film_work_id AS id, list(g.name) AS names
        FROM genre_film_work l JOIN genre g ON g.id = l.genre_id GROUP BY l.film_work_id),
  f AS (SELECT f.id, upper(f.title) AS a, upper({_CREATED_TEXT}) AS b,
               upper(array_to_string(coalesce(g.names, []), chr(1))) AS c
        FROM film_work f LEFT JOIN g ON g.id = f.id)"""


def _api_search_sql(*terms: str) -> str:
    conds = " AND ".join(f"(contains(a, '{t}') OR contains(b, '{t}') OR contains(c, '{t}'))"
                         for t in terms)
    return f"WITH {_API_FILMS}\nSELECT id FROM f WHERE {conds}"


SEARCH_FILMS_SQL = _api_search_sql("PILOT", "DRAMA")

ADMIN_SEARCH_FILMS_SQL = """
SELECT id FROM film_work
WHERE (contains(upper(title), '%') OR coalesce(contains(upper(description), '%'), false)
       OR contains(upper(id), '%'))
  AND (contains(upper(title), 'THE') OR coalesce(contains(upper(description), 'THE'), false)
       OR contains(upper(id), 'THE'))
"""

ADMIN_SEARCH_PERSONS_SQL = f"""
SELECT id FROM person
WHERE (contains(upper(full_name), 'KA') OR contains(upper({_CREATED_TEXT}), 'KA')
       OR contains(upper(id), 'KA'))
  AND (contains(upper(full_name), '2024') OR contains(upper({_CREATED_TEXT}), '2024')
       OR contains(upper(id), '2024'))
"""

FILTER_BY_VALUE_SQL = """
SELECT id FROM film_work
WHERE type = 'movie'
  AND (contains(upper(title), 'NIGHT') OR coalesce(contains(upper(description), 'NIGHT'), false)
       OR contains(upper(id), 'NIGHT'))
"""

ADMIN_FILM_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position, id, title, type,
       creation_date, rating, created, modified
FROM film_work ORDER BY id DESC LIMIT 100
"""

ORDER_FILMS_SQL = """
SELECT row_number() OVER (ORDER BY rating DESC NULLS FIRST, title ASC NULLS LAST, id)
       AS position, id
FROM film_work
"""

PAGINATE_SQL = """
SELECT CAST(pos - 100 AS INTEGER) AS position_on_page, id FROM (
  SELECT id, row_number() OVER (ORDER BY title ASC NULLS LAST, id) AS pos FROM film_work)
WHERE pos > 100 AND pos <= 150
"""

PAGE_SUMMARY_SQL = f"""
WITH {_API_FILMS},
n AS (SELECT count(*) AS count FROM f
      WHERE contains(a, 'AN') OR contains(b, 'AN') OR contains(c, 'AN')),
p AS (SELECT count, greatest(1, CAST(ceil(count / 50.0) AS BIGINT)) AS total_pages FROM n)
SELECT CASE WHEN 2 <= total_pages THEN 'ok' ELSE 'not_found' END AS status, count,
       total_pages,
       CASE WHEN 2 <= total_pages THEN CAST(1 AS BIGINT) END AS prev,
       CASE WHEN 2 < total_pages THEN CAST(3 AS BIGINT) END AS next
FROM p
"""

SEARCH_FACETS_SQL = f"""
WITH {_API_FILMS},
m AS (SELECT id FROM f WHERE contains(a, 'NIGHT') OR contains(b, 'NIGHT')
      OR contains(c, 'NIGHT'))
SELECT g.name, count(DISTINCT l.film_work_id) AS n
FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
WHERE l.film_work_id IN (SELECT id FROM m)
GROUP BY g.name
"""
