"""Term postings and document search over analyzed fields.

Postings are ``(field, term, id, tf)``. Ranking gives each posting its BM25 weight once, for all
queries, and then looks for the best documents of each query in blocks of postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions import analyzer
from docweave.operators.ranking import top_documents
from docweave.session import written
from docweave.sources.tables import Catalogue

K1 = 1.2
B = 0.75


def document_texts(documents: DataFrame) -> DataFrame:
    """``(id, field, text)`` for every analyzed field of film documents: title, description,
    the three name lists (one value per element) and the person names inside the three
    person lists (one value per person entry)."""
    scalars = analyzer.unpivot_text(documents, ["title", "description"])
    parts = [scalars]
    for f in ("directors_names", "actors_names", "writers_names"):
        parts.append(documents.select("id", F.lit(f).alias("field"),
                                      F.explode(f).alias("text")))
    for f in ("directors", "actors", "writers"):
        parts.append(documents.select("id", F.lit(f"{f}.name").alias("field"),
                                      F.explode(f).alias("p"))
                     .select("id", "field", F.col("p.name").alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("text").isNotNull())


def postings(texts: DataFrame) -> DataFrame:
    """``(field, term, id, tf)``: occurrences of each analyzed term per document field."""
    terms = analyzer.analyze(texts)
    return (terms.groupBy("field", "term", "id")
            .agg(F.count(F.lit(1)).cast("int").alias("tf")))


def document_postings(documents: DataFrame) -> DataFrame:
    """``(id, postings)``: per document an array of ``(field, terms)``, with the occurrences of each
    term in a map. It holds what :func:`postings` gives for :func:`document_texts`, but nothing
    moves between tasks."""
    texts = {"title": F.array("title"), "description": F.array("description")}
    for f in ("directors", "actors", "writers"):
        texts[f"{f}_names"] = F.col(f"{f}_names")
        texts[f"{f}.name"] = F.transform(f, lambda p: p["name"])
    return documents.select("id", F.array(*[
        F.struct(F.lit(field).alias("field"), analyzer.term_counts(values).alias("terms"))
        for field, values in texts.items()]).alias("postings"))


def bm25_weights(posts: DataFrame, k1: float = K1, b: float = B) -> DataFrame:
    """Per-posting BM25 contribution, summed over fields: ``(term, id, w)``.

    Per field: N = documents with a term in the field, n = documents with the term, len =
    the document's term count in the field, avg = mean len. The weight of a posting does
    not depend on the query, so it is computed once for all queries. Field statistics have
    one row per field, so they broadcast.
    """
    lens = posts.groupBy("field", "id").agg(F.sum("tf").alias("len"))
    stats = lens.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"),
                                      F.avg("len").alias("avg_len"))
    dfs = posts.groupBy("field", "term").agg(F.count(F.lit(1)).alias("n_with"))
    rows = (posts.join(dfs, ["field", "term"]).join(lens, ["field", "id"])
            .join(F.broadcast(stats), "field"))
    idf = F.log(1 + (F.col("n_docs") - F.col("n_with") + 0.5) / (F.col("n_with") + 0.5))
    norm = F.col("tf") + k1 * (1 - b + b * F.col("len") / F.col("avg_len"))
    w = F.col("tf") * (k1 + 1) / norm * idf
    return rows.groupBy("term", "id").agg(F.sum(w).alias("w"))


def bm25_top(query_terms: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` documents per query by BM25 summed over its distinct terms and the fields;
    ties rank by ascending id.

    Queries with the same set of analyzed terms rank alike, so each distinct term set is
    ranked once and the ranking joined back to its raw queries.
    """
    queries = written(query_terms.groupBy("query").agg(
        F.array_sort(F.collect_set("term")).alias("terms")), "query-terms")
    sets = written(queries.select("terms").distinct()
                   .withColumn("set", F.monotonically_increasing_id()), "term-sets")
    return (top_documents(sets, weights, k).join(sets, "set").join(queries, "terms")
            .select("query", F.col("rank").cast("int").alias("rank"), "id", "score"))


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct ``(query, term)`` of raw query texts in column ``query``."""
    texts = queries.select(F.col("query").alias("id"), F.lit("query").alias("field"),
                           F.col("query").alias("text"))
    return (analyzer.analyze(texts).select(F.col("id").alias("query"), "term").distinct())


def analyzed_term_lists(texts: DataFrame) -> DataFrame:
    """``(text, terms)``: the analyzed terms of each distinct text, in token order."""
    distinct = texts.select("text").where(F.col("text").isNotNull()).distinct()
    terms = analyzer.analyze(distinct.select(F.col("text").alias("id"),
                                             F.lit("name").alias("field"), "text"))
    lists = (terms.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("position", "term")))
                                     .alias("_t"))
             .select(F.col("id").alias("text"), F.transform("_t", lambda s: s["term"])
                     .alias("terms")))
    return (distinct.join(lists, "text", "left")
            .select("text", F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))


def match_nested(entries: DataFrame, person: DataFrame) -> DataFrame:
    """``(person_id, id)`` where one of the nested ``entries(id, person_id, name)`` of document
    ``id`` carries both the person's id and a name analyzing to the same terms as the person's
    full name."""
    entries = written(entries, "entries")
    people = person.select(F.col("id").alias("person_id"), "full_name")
    # Names are compared once for each that a person goes by, not for every entry.
    pairs = written(entries.select("person_id", "name").distinct().join(people, "person_id"),
                    "entry-names")
    names = analyzed_term_lists(pairs.select(F.col("name").alias("text")).unionByName(
        pairs.select(F.col("full_name").alias("text"))))
    names = written(names, "name-terms")
    a = names.select(F.col("text").alias("name"), F.col("terms").alias("t_entry"))
    c = names.select(F.col("text").alias("full_name"), F.col("terms").alias("t_person"))
    same = (pairs.join(a, "name").join(c, "full_name").where(F.col("t_entry") == F.col("t_person"))
            .groupBy("person_id").agg(F.collect_set("name").alias("names")))
    return (entries.join(same, "person_id").where(F.array_contains("names", F.col("name")))
            .select("person_id", "id").distinct())


def top_terms(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms of highest document frequency per field: ``(field, term, df)``.

    Postings hold one row per (field, term, id), so df is a plain count with map-side
    partial aggregation; the ranked window is limited per partition before its shuffle.
    """
    dfs = posts.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    w = Window.partitionBy("field").orderBy(F.col("df").desc(), F.col("term").asc())
    return (dfs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("field", "term", F.col("df").cast("long").alias("df")))


def approx_distinct_films_per_name(links: DataFrame, entity: DataFrame, key: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct films per entity name (HyperLogLog++, relative error ``rsd``)."""
    names = entity.select(F.col("id").alias(key), "name")
    return (links.select("film_work_id", key).join(names, key).groupBy("name")
            .agg(F.approx_count_distinct("film_work_id", rsd).cast("long").alias("n")))


def filter_documents(cat: Catalogue, genre: str, low: float, high: float) -> DataFrame:
    """``id`` of films with exactly ``genre`` among their genres and a rating in [low, high].

    Only the links of that genre meet the films; no document is built.
    """
    named = cat.genre.where(F.col("name") == genre).select(F.col("id").alias("genre_id"))
    linked = (cat.genre_film_work.join(named, "genre_id", "left_semi")
              .select(F.col("film_work_id").alias("id")))
    return (cat.film_work.where(F.col("rating").between(low, high)).select("id")
            .join(linked, "id", "left_semi"))


def sort_documents(documents: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` documents by rating descending, missing ratings last, ties by id."""
    order = [F.col("imdb_rating").desc_nulls_last(), F.col("id").asc()]
    top = documents.select("id", "imdb_rating", "title").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "imdb_rating", "title")


# Reference SQL (DuckDB dialect) over the tables registered as views under their names;
# tests compare the operators above with it.
FILTER_DOCUMENTS_SQL = """
SELECT f.id FROM film_work f
WHERE f.rating BETWEEN 7.0 AND 9.0
  AND EXISTS (SELECT 1 FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
              WHERE l.film_work_id = f.id AND g.name = 'Drama')
"""

SORT_DOCUMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, id) AS INTEGER) AS rank, id,
       rating AS imdb_rating, title
FROM film_work ORDER BY rating DESC NULLS LAST, id LIMIT 100
"""
