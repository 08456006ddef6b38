"""The film catalogue as one configuration of the operators.

Every function here takes ``(spark, root)``: it reads the tables below ``root`` with their
fixed schemas, applies the operators with the catalogue's parameters and returns a lazy
DataFrame. Parameters a caller may want to change are keyword arguments.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import changes as chg
from docweave.operators import documents as docs
from docweave.functions import analyzer
from docweave.operators import collection as coll
from docweave.operators import dumps, edits, listing, quality, search, similarity
from docweave.operators.ordering import with_global_position
from docweave.plans import accounts, bulk, loading, polling, rebuilding, statistics
from docweave.plans.store import KeyedStore
from docweave.session import new_run_dir, written
from docweave.streaming import sync as streams, tables as table_streams
from docweave.functions.columns import canonical_uuid as canonical_uuid_of, timestamp_text
from docweave.schemas import FIELD_NAMES
from docweave.sources.tables import read_table, scan_tables, table_pattern

DEFAULT_INDEX = "movies"


def film_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested search document per film (flagship denormalization)."""
    return docs.film_documents(scan_tables(spark, root))


def index_actions(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """Every film document shaped as the ``index`` action stored in the collection."""
    return docs.index_actions(docs.film_documents(scan_tables(spark, root)), index_name)


def people_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Every credit in the three known roles with the credited person's name."""
    return docs.people_by_role(read_table(spark, root, "person_film_work"),
                               read_table(spark, root, "person"))


def person_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Each person's films with the roles held."""
    return docs.person_filmography(read_table(spark, root, "person"),
                                   read_table(spark, root, "person_film_work"),
                                   read_table(spark, root, "film_work"))


def person_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested search document per person with their films and roles."""
    return docs.person_documents(scan_tables(spark, root))


def similar_films(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every film, the ``k`` films most like it by shared genres and people."""
    cat = scan_tables(spark, root)
    return similarity.similar_documents(written(similarity.film_features(cat), "film-features"),
                                        cat.film_work.count(), k)


def film_listing(spark: SparkSession, root: str) -> DataFrame:
    """The API listing row of every film."""
    return docs.film_listing(scan_tables(spark, root))


def film_genre_links(spark: SparkSession, root: str) -> DataFrame:
    """Each film's genre links with genre names, as the admin film page lists them."""
    return docs.film_genre_links(read_table(spark, root, "genre_film_work"),
                                 read_table(spark, root, "genre"),
                                 read_table(spark, root, "film_work"))


def document_json(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """Every indexed document as JSON text with explicit nulls."""
    return docs.document_json(index_actions(spark, root, index_name))


# --- change detection and cursors -------------------------------------------------------

# The cursor the catalogue's change scans start from.
CURSOR = datetime(2026, 11, 1, tzinfo=timezone.utc)


def scan_changed_ids(spark: SparkSession, root: str, cursor: datetime | None = CURSOR):
    """Ids and stamps of persons and genres modified strictly after the cursor."""
    return chg.scan_changed_ids(read_table(spark, root, "person"),
                                read_table(spark, root, "genre"), cursor)


def scan_changed_films(spark: SparkSession, root: str, cursor: datetime | None = CURSOR):
    """Films modified strictly after the cursor, with the fields a film patch carries."""
    return chg.scan_changed_films(read_table(spark, root, "film_work"), cursor)


def high_water_mark(spark: SparkSession, root: str):
    """The greatest (modified, id) of the film, genre and person tables."""
    return chg.high_water_mark({n: read_table(spark, root, n)
                                for n in ("film_work", "genre", "person")})


def next_change_batch(spark: SparkSession, root: str, cursor: datetime | None = CURSOR,
                      key: str = "", batch_size: int = 1000):
    """The oldest batch of films after a (modified, id) cursor."""
    return chg.next_change_batch(read_table(spark, root, "film_work"), cursor, key, batch_size)


def ordered_batches(spark: SparkSession, root: str, batch_size: int = 500):
    """All films numbered by (modified, id) and cut into load batches."""
    return chg.ordered_batches(read_table(spark, root, "film_work"), batch_size)


def resume_load(spark: SparkSession, root: str, committed: int = 1000):
    """Films still to load after the ``committed``-th film was the last one loaded."""
    films = read_table(spark, root, "film_work")
    return chg.resume_load(films, chg.marker_at(films, committed))


def films_for_changed_genres(spark: SparkSession, root: str, cursor: datetime | None = CURSOR):
    """Ids of films linked to any genre edited after the cursor."""
    return chg.films_for_changed(read_table(spark, root, "genre_film_work"),
                                 read_table(spark, root, "genre"), "genre_id", cursor)


def films_for_changed_persons(spark: SparkSession, root: str, cursor: datetime | None = CURSOR):
    """Ids of films crediting any person edited after the cursor."""
    return chg.films_for_changed(read_table(spark, root, "person_film_work"),
                                 read_table(spark, root, "person"), "person_id", cursor)


def film_patches(spark: SparkSession, root: str, cursor: datetime | None = CURSOR):
    """Partial update actions for films edited after the cursor."""
    return chg.film_patches(read_table(spark, root, "film_work"), cursor)


def genre_patches(spark: SparkSession, root: str, cursor: datetime | None = CURSOR):
    """Rebuilt genre lists of every film linked to a genre edited after the cursor."""
    return chg.genre_patches(read_table(spark, root, "genre"),
                             read_table(spark, root, "genre_film_work"),
                             read_table(spark, root, "film_work"), cursor)


def person_patches(spark: SparkSession, root: str, cursor: datetime | None = CURSOR):
    """Rebuilt person fields of every film crediting a person edited after the cursor."""
    return chg.person_patches(read_table(spark, root, "person"),
                              read_table(spark, root, "person_film_work"),
                              read_table(spark, root, "film_work"), cursor)


def late_changes(spark: SparkSession, root: str):
    """Change-log rows a strict modified cursor would miss."""
    return chg.late_changes(read_table(spark, root, "film_work_changes"))


def validate_changes(spark: SparkSession, root: str):
    """Every change-log entry classified: copies and error codes."""
    return chg.validate_changes(read_table(spark, root, "film_work_changes"))


# --- data quality -----------------------------------------------------------------------

def validate_rows(spark: SparkSession, root: str):
    """Field-rule violations of films, persons and genres."""
    return quality.validate_rows(read_table(spark, root, "film_work"),
                                 read_table(spark, root, "person"),
                                 read_table(spark, root, "genre"))


def orphan_links(spark: SparkSession, root: str):
    """Link rows whose film, genre or person no longer exists."""
    cat = scan_tables(spark, root)
    return quality.orphan_links(cat.film_work, cat.genre, cat.person, cat.genre_film_work,
                                cat.person_film_work)


def incomplete_films(spark: SparkSession, root: str):
    """Films whose document would lack genres or credits in the known roles."""
    cat = scan_tables(spark, root)
    return quality.incomplete_films(cat.film_work, cat.genre_film_work, cat.genre,
                                    cat.person_film_work, cat.person)


def duplicate_keys(spark: SparkSession, root: str):
    """Primary and unique key violations across catalogue and account tables."""
    checks = [(read_table(spark, root, t), t, "id") for t in
              ("film_work", "genre", "person", "genre_film_work", "person_film_work",
               "app_user")]
    checks.append((read_table(spark, root, "app_user"), "app_user", "email"))
    checks.append((read_table(spark, root, "api_requests"), "api_requests", "request_id"))
    return quality.duplicate_keys(checks)


def duplicate_links(spark: SparkSession, root: str):
    """Repeated credits and genre links that make listing names repeat."""
    return quality.duplicate_links(read_table(spark, root, "genre_film_work"),
                                   read_table(spark, root, "person_film_work"))


def facet_values(spark: SparkSession, root: str):
    """Values with counts of the admin list filters: film type and person name."""
    return quality.facet_values([(read_table(spark, root, "film_work"), "type", "type"),
                                 (read_table(spark, root, "person"), "full_name", "full_name")])


def canonical_uuid(spark: SparkSession, root: str):
    """Canonical UUID form of every distinct incoming id text of the dump and change log."""
    raw = (read_table(spark, root, "movie_dump").select(F.col("doc_id").alias("raw"))
           .unionByName(read_table(spark, root, "film_work_changes")
                        .select(F.col("id").alias("raw"))))
    return quality.canonical_ids(raw)


def normalize_email(spark: SparkSession, root: str):
    """Normalized form of every distinct incoming account e-mail."""
    return quality.normalized_emails(
        read_table(spark, root, "account_logins").select(F.col("email").alias("raw")))


def resolve_genre_names(spark: SparkSession, root: str):
    """Genre names found in dumped documents resolved to genre ids."""
    return quality.resolve_genre_names(
        dumps.dump_genre_names(read_table(spark, root, "movie_dump")),
        read_table(spark, root, "genre"))


def conform_to_mapping(spark: SparkSession, root: str):
    """The search role of every field of the index action document."""
    actions = index_actions(spark, root).drop("op", "index_name")
    return quality.conform_to_mapping(spark, actions)


# --- dumped documents -------------------------------------------------------------------

def strict_mapping(spark: SparkSession, root: str):
    """Dumped documents carrying undeclared fields."""
    return dumps.strict_mapping(read_table(spark, root, "movie_dump"))


def validate_documents(spark: SparkSession, root: str):
    """Dumped documents checked against the document schema."""
    return dumps.validate_documents(read_table(spark, root, "movie_dump"))


def load_report(spark: SparkSession, root: str):
    """Accepted and rejected dump hits by reason."""
    return dumps.load_report(read_table(spark, root, "movie_dump"))


# --- catalogue listing ------------------------------------------------------------------

def search_films(spark: SparkSession, root: str, search: str | None = "pilot, Drama"):
    """API search over title, created text and genre names: matching film ids."""
    return listing.search_films(read_table(spark, root, "film_work"),
                                read_table(spark, root, "genre_film_work"),
                                read_table(spark, root, "genre"), search).select("id")


def admin_search_films(spark: SparkSession, root: str, search: str | None = "% the"):
    """Admin film search over title, description and id: matching film ids."""
    return listing.admin_search_films(read_table(spark, root, "film_work"), search).select("id")


def admin_search_persons(spark: SparkSession, root: str, search: str | None = "ka 2024"):
    """Admin person search over name, created text and id: matching person ids."""
    return listing.admin_search_persons(read_table(spark, root, "person"), search).select("id")


def filter_by_value(spark: SparkSession, root: str, column: str = "type", value: str = "movie",
                    search: str | None = "night"):
    """Admin list filter on an exact value combined with the admin film search."""
    films = listing.filter_by_value(read_table(spark, root, "film_work"), column, value)
    return listing.admin_search_films(films, search).select("id")


def admin_film_list(spark: SparkSession, root: str, rows: int = 100):
    """First page of the admin film list, newest id first."""
    return listing.admin_film_list(read_table(spark, root, "film_work"), rows)


def entity_lists(spark: SparkSession, root: str):
    """The admin lists of persons and genres in full."""
    people = listing.entity_list(read_table(spark, root, "person"), "person", "full_name", True)
    return people.unionByName(
        listing.entity_list(read_table(spark, root, "genre"), "genre", "name", False))


def filter_persons(spark: SparkSession, root: str, search: str | None = "2024"):
    """The admin person list under every value of its name filter, with the person search."""
    return listing.persons_by_name(read_table(spark, root, "person"), search)


def order_films(spark: SparkSession, root: str, ordering: str | None = "-rating,title"):
    """The whole catalogue ordered by an API ordering parameter."""
    return listing.order_films(read_table(spark, root, "film_work"), ordering)


def paginate(spark: SparkSession, root: str, ordering: str | None = "title", page: int = 3):
    """One page of the ordered catalogue."""
    return listing.paginate(read_table(spark, root, "film_work"), ordering, page)


def page_summary(spark: SparkSession, root: str, search: str | None = "an", page: int = 2):
    """The paging envelope of an API search."""
    matches = listing.search_films(read_table(spark, root, "film_work"),
                                   read_table(spark, root, "genre_film_work"),
                                   read_table(spark, root, "genre"), search)
    return listing.page_summary(matches, page)


def search_facets(spark: SparkSession, root: str, search: str | None = "night"):
    """Genre counts over the films matching an API search."""
    gfw, genre = read_table(spark, root, "genre_film_work"), read_table(spark, root, "genre")
    matches = listing.search_films(read_table(spark, root, "film_work"), gfw, genre, search)
    return listing.search_facets(matches, gfw, genre)


def film_by_id(spark: SparkSession, root: str):
    """Every logged detail request answered with the film's listing row or not found."""
    cat = scan_tables(spark, root)
    reqs = (read_table(spark, root, "api_requests").where(F.col("endpoint") == "detail")
            .select("request_id", canonical_uuid_of("film_id").alias("id")))
    wanted = cat.film_work.join(reqs.select("id").distinct(), "id", "left_semi")
    rows = docs.film_listing(cat, wanted).withColumn("_found", F.lit(True))
    out = reqs.join(rows, "id", "left")
    found = F.col("_found").isNotNull()
    cols = ["id", "title", "description", "creation_date", "rating", "type", "genres",
            "actors", "directors", "writers"]
    return out.select("request_id", F.when(found, "ok").otherwise("not_found").alias("status"),
                      *[F.when(found, F.col(c)).alias(c) for c in cols])


def answer_listing_requests(spark: SparkSession, root: str):
    """Every logged list request answered: status, count, total pages and the page's ids."""
    films = read_table(spark, root, "film_work")
    genres = listing.film_genre_names(read_table(spark, root, "genre_film_work"),
                                      read_table(spark, root, "genre"))
    texts = (films.join(genres, "id", "left").select(
        "id", F.concat(F.array("title", timestamp_text("created")),
                       F.coalesce("genre_names", F.array().cast("array<string>"))).alias("values")))
    reqs = read_table(spark, root, "api_requests").where(F.col("endpoint") == "list")
    return listing.answer_list_requests(reqs, films, texts)


# --- text analysis and document search --------------------------------------------------

def _film_texts(spark: SparkSession, root: str):
    return analyzer.unpivot_text(read_table(spark, root, "film_work"), ["title", "description"])


def tokenize(spark: SparkSession, root: str):
    """Film titles and descriptions split into lower-case tokens with positions."""
    return analyzer.tokenize(_film_texts(spark, root))


def remove_stop_words(spark: SparkSession, root: str):
    """Title and description tokens without English and Russian stop words."""
    return analyzer.remove_stop_words(analyzer.tokenize(_film_texts(spark, root)))


def stem_terms(spark: SparkSession, root: str):
    """Every distinct non-stop-word token with its stemmed term."""
    tokens = analyzer.tokenize(_film_texts(spark, root)).select("token")
    distinct = tokens.where(~F.col("token").isin(*analyzer.ENGLISH_STOP_WORDS)).distinct()
    return analyzer.stem(distinct).select("token", "term")


def analyze_text(spark: SparkSession, root: str):
    """Film titles and descriptions analyzed into positioned search terms."""
    return analyzer.analyze(_film_texts(spark, root))


def build_postings(spark: SparkSession, root: str):
    """Term postings of every analyzed field of the film documents."""
    documents = docs.film_documents(scan_tables(spark, root))
    return search.postings(search.document_texts(documents))


def match_text(spark: SparkSession, root: str, k: int = 10):
    """Top films by BM25 over titles and descriptions for every logged search text."""
    posts = written(search.postings(_film_texts(spark, root)), "postings")
    weights = written(search.bm25_weights(posts), "weights")
    logged = (read_table(spark, root, "api_requests").where(F.col("endpoint") == "list")
              .select(F.col("search").alias("query"))
              .where(F.col("query").isNotNull() & ~F.col("query").rlike("(?U)^\\s*\\z"))
              .distinct())
    return search.bm25_top(search.query_terms(logged), weights, k)


def filter_documents(spark: SparkSession, root: str, genre: str = "Drama", low: float = 7.0,
                     high: float = 9.0):
    """Documents of one genre within a rating band."""
    return search.filter_documents(scan_tables(spark, root), genre, low, high)


def match_nested(spark: SparkSession, root: str):
    """Per person, the documents with one actor entry matching both id and name."""
    cat = scan_tables(spark, root)
    return search.match_nested(docs.person_entries(cat, "actor"), cat.person)


def sort_documents(spark: SparkSession, root: str, k: int = 100):
    """Top documents by rating, missing ratings last."""
    return search.sort_documents(docs.film_documents(scan_tables(spark, root)), k)


def approx_top_terms(spark: SparkSession, root: str, k: int = 100):
    """The most frequent terms of titles and descriptions by document frequency."""
    return search.top_terms(search.postings(_film_texts(spark, root)), k)


def approx_facet_counts(spark: SparkSession, root: str):
    """Estimated distinct films per genre name."""
    return search.approx_distinct_films_per_name(read_table(spark, root, "genre_film_work"),
                                                 read_table(spark, root, "genre"), "genre_id")


# --- collection writes: load, dump, restore, merge --------------------------------------
# Jobs that write take a fresh folder below the session's shared work folder
# (spark.checkpoint.dir) and return what they wrote, read back.

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def initial_load(spark: SparkSession, root: str, path: str | None = None):
    """Full load of the collection with its cursors; a second run skips."""
    path = path or new_run_dir(spark, "initial_load")
    cat = scan_tables(spark, root)
    loading.initial_load(spark, cat, path)
    collection, _ = loading.initial_load(spark, cat, path)
    return collection


def dump_collection(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX):
    """Export the loaded collection as a JSON Lines dump and read it back."""
    run = new_run_dir(spark, "dump_collection")
    collection, _ = loading.initial_load(spark, scan_tables(spark, root), f"{run}/collection")
    coll.write_dump(collection, f"{run}/dump", index_name)
    return coll.read_dump(spark, f"{run}/dump")


def restore_collection(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX):
    """Restore the dump's usable hits into a collection keyed by doc_id."""
    run = new_run_dir(spark, "restore_collection")
    return bulk.restore_hits(spark, read_table(spark, root, "movie_dump"), f"{run}/{index_name}",
                             f"{run}/rejects")


def restore_array_dump(spark: SparkSession, path: str, index_name: str = DEFAULT_INDEX):
    """Restore a collection from dump files, each one JSON array of hits; here ``path`` names the
    files, not a folder of tables."""
    run = new_run_dir(spark, "restore_array_dump")
    return bulk.restore_hits(spark, coll.read_array_dump_hits(spark, path), f"{run}/{index_name}",
                             f"{run}/rejects")


def sort_by_title(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX):
    """The restored collection by its title as stored, documents without a title last."""
    titles = restore_collection(spark, root, index_name).select("doc_id", "title")
    ranked = with_global_position(titles, [F.col("title").asc_nulls_last(), F.col("doc_id").asc()])
    return ranked.select(F.col("position").cast("long").alias("position"), "doc_id", "title")


def reconcile_collection(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX):
    """Documents of the dumped collection missing, extra or stale against the tables."""
    dumped = dumps.restore_documents(read_table(spark, root, "movie_dump"), index_name)
    left = dumped.withColumnRenamed("doc_id", "id")
    right = index_actions(spark, root, index_name)
    return coll.reconcile(left, right)


def rebuild_tables(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX):
    """The rows of the film, genre, person and link tables rebuilt from a collection dump."""
    run = new_run_dir(spark, "rebuild_tables")
    return rebuilding.table_rows(rebuilding.rebuild_tables(
        spark, read_table(spark, root, "movie_dump"), run, NOW, index_name))


def bulk_update(spark: SparkSession, root: str):
    """Film patches from the change log merged into the indexed collection."""
    run = new_run_dir(spark, "bulk_update")
    base = index_actions(spark, root).drop("op", "index_name")
    updates = chg.valid_changes(read_table(spark, root, "film_work_changes")).where(
        F.col("op") == "update")
    patches = updates.select(
        "id", "seq", F.array(*[F.lit(f) for f in chg.FILM_PATCH_FIELDS]).alias("set_fields"),
        "title", "description", F.col("rating").alias("imdb_rating"))
    merged, rejected = coll.merge_patches(base, patches, chg.FILM_PATCH_FIELDS)
    rejected.write.parquet(f"{run}/rejects")
    merged.write.parquet(f"{run}/collection")
    return spark.read.parquet(f"{run}/collection")


# --- table edits ------------------------------------------------------------------------

def insert_rows(spark: SparkSession, root: str, now: datetime = NOW):
    """New films from insert changes added to the film table, invalid ones rejected."""
    run = new_run_dir(spark, "insert_rows")
    table, rejected = edits.insert_rows(read_table(spark, root, "film_work"),
                                        read_table(spark, root, "film_work_changes"), now)
    rejected.write.parquet(f"{run}/rejects")
    table.write.parquet(f"{run}/film_work")
    return spark.read.parquet(f"{run}/film_work")


def update_rows(spark: SparkSession, root: str, now: datetime = NOW):
    """Full film updates from update changes applied to the film table."""
    run = new_run_dir(spark, "update_rows")
    table, rejected = edits.update_rows(read_table(spark, root, "film_work"),
                                        read_table(spark, root, "film_work_changes"), now)
    rejected.write.parquet(f"{run}/rejects")
    table.write.parquet(f"{run}/film_work")
    return spark.read.parquet(f"{run}/film_work")


def cascade_delete(spark: SparkSession, root: str):
    """Films named by delete changes removed with all their links; the removed rows."""
    run = new_run_dir(spark, "cascade_delete")
    cat = scan_tables(spark, root)
    ids = edits.deleted_film_ids(read_table(spark, root, "film_work_changes"))
    removed, films, gfw, pfw = edits.cascade_delete(cat.film_work, cat.genre_film_work,
                                                    cat.person_film_work, ids)
    films.write.parquet(f"{run}/film_work")
    gfw.write.parquet(f"{run}/genre_film_work")
    pfw.write.parquet(f"{run}/person_film_work")
    removed.write.parquet(f"{run}/removed")
    return spark.read.parquet(f"{run}/removed")


def replace_links(spark: SparkSession, root: str, now: datetime = NOW,
                  index_name: str = DEFAULT_INDEX):
    """Each film's genre links set from the genre list of its dumped document."""
    run = new_run_dir(spark, "replace_links")
    films = read_table(spark, root, "film_work").select(F.col("id").alias("film_work_id"))
    reqs = (dumps.requested_genre_lists(read_table(spark, root, "movie_dump"))
            .where(F.col("index_name") == index_name)
            .withColumnRenamed("doc_id", "film_work_id")
            .join(films, "film_work_id", "left_semi")
            .groupBy("film_work_id").agg(F.min("names").alias("names")))
    links, refused = edits.replace_links(read_table(spark, root, "genre_film_work"),
                                         read_table(spark, root, "genre"), reqs, now)
    refused.write.parquet(f"{run}/refused")
    links.write.parquet(f"{run}/genre_film_work")
    return spark.read.parquet(f"{run}/genre_film_work")


def replace_credits(spark: SparkSession, root: str, now: datetime = NOW,
                    index_name: str = DEFAULT_INDEX):
    """Each film's credits set from the persons of its dumped document."""
    run = new_run_dir(spark, "replace_credits")
    films = read_table(spark, root, "film_work").select(F.col("id").alias("film_work_id"))
    reqs = (dumps.requested_credits(read_table(spark, root, "movie_dump"), index_name)
            .join(films, "film_work_id", "left_semi"))
    links, refused = edits.replace_credits(read_table(spark, root, "person_film_work"),
                                           read_table(spark, root, "person"), reqs, now)
    refused.write.parquet(f"{run}/refused")
    links.write.parquet(f"{run}/person_film_work")
    return spark.read.parquet(f"{run}/person_film_work")


def patch_films(spark: SparkSession, root: str, now: datetime = NOW,
                index_name: str = DEFAULT_INDEX):
    """Partial film updates: each film takes the fields that its dumped document holds."""
    run = new_run_dir(spark, "patch_films")
    films = read_table(spark, root, "film_work")
    reqs = (dumps.requested_film_values(read_table(spark, root, "movie_dump"), index_name)
            .join(films, "id", "left_semi"))
    table, refused = edits.patch_films(films, reqs, now)
    refused.write.parquet(f"{run}/refused")
    table.write.parquet(f"{run}/film_work")
    return spark.read.parquet(f"{run}/film_work")


def provision_users(spark: SparkSession, root: str):
    """Accounts created for logins with a new email; existing accounts unchanged."""
    run = new_run_dir(spark, "provision_users")
    result, collisions = accounts.provision_users(spark, read_table(spark, root, "app_user"),
                                                  read_table(spark, root, "account_logins"))
    collisions.write.parquet(f"{run}/id_collisions")
    result.write.parquet(f"{run}/app_user")
    return spark.read.parquet(f"{run}/app_user")


# --- streams ----------------------------------------------------------------------------

def _stream_sync(spark: SparkSession, root: str, run: str, postings: bool = False,
                 checkpoint: str | None = None, counts: str | None = None):
    cat = scan_tables(spark, root)
    collection, _ = loading.initial_load(spark, cat, f"{run}/collection")
    if postings:
        streams.start_postings(spark, collection, f"{run}/postings")
    changes = streams.read_change_stream(spark, table_pattern(root, "film_work_changes"))
    streams.sync_collection_stream(spark, changes, cat, f"{run}/collection",
                                   checkpoint or f"{run}/checkpoint", f"{run}/quarantine",
                                   f"{run}/postings" if postings else None,
                                   statistics=counts)
    return KeyedStore(spark, f"{run}/collection")


def bulk_index(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX):
    """The collection after the change log's documents are written by id, last write wins."""
    path = f"{new_run_dir(spark, 'bulk_index')}/{index_name}"
    cat = scan_tables(spark, root)
    loading.initial_load(spark, cat, path, index_name)
    bulk.bulk_index(spark, cat, read_table(spark, root, "film_work_changes"), path, index_name)
    return KeyedStore(spark, path).read()


def sync_deletes(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX):
    """The collection without the films whose newest valid change deletes them."""
    path = f"{new_run_dir(spark, 'sync_deletes')}/{index_name}"
    loading.initial_load(spark, scan_tables(spark, root), path, index_name)
    bulk.sync_deletes(spark, read_table(spark, root, "film_work_changes"), path)
    return KeyedStore(spark, path).read()


def sync_late_films(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX):
    """The films that hourly polls of the film table carry, late commits included."""
    run = new_run_dir(spark, "sync_late_films")
    return polling.poll_films(spark, scan_tables(spark, root),
                              read_table(spark, root, "film_work_changes"), f"{run}/{index_name}",
                              f"{run}/carried", index_name=index_name)


def sync_stream(spark: SparkSession, root: str):
    """The collection kept current from the film change log read as a stream."""
    store = _stream_sync(spark, root, new_run_dir(spark, "sync_stream"))
    return store.read()


def stream_catalogue(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX):
    """The collection kept current from all six tables, every one of them read as a stream."""
    run = new_run_dir(spark, "stream_catalogue")
    table_streams.sync_tables_stream(
        spark, table_streams.read_table_streams(spark, root), f"{run}/{index_name}",
        f"{run}/state", f"{run}/checkpoint", f"{run}/quarantine", index_name)
    return KeyedStore(spark, f"{run}/{index_name}").read()


def replay_safe_load(spark: SparkSession, root: str):
    """Load and stream sync run twice over one collection, the second time replaying every
    change from a fresh checkpoint: the collection equals one clean run."""
    run = new_run_dir(spark, "replay_safe_load")
    _stream_sync(spark, root, run)
    store = _stream_sync(spark, root, run, checkpoint=f"{run}/checkpoint-replay")
    return store.read()


def incremental_postings(spark: SparkSession, root: str):
    """Postings kept current from the film change log read as a stream."""
    run = new_run_dir(spark, "incremental_postings")
    _stream_sync(spark, root, run, postings=True)
    return streams.read_postings(KeyedStore(spark, f"{run}/postings"))


def term_statistics(spark: SparkSession, root: str):
    """The counts that ranking needs per field and term, carried forward from the change log."""
    counts = f"{new_run_dir(spark, 'term_statistics')}/counts"
    store = KeyedStore(spark, counts)
    run = new_run_dir(spark, "counted_films")
    loading.initial_load(spark, scan_tables(spark, root), f"{run}/collection")
    statistics.carry_statistics(KeyedStore(spark, f"{run}/collection"), store)
    _stream_sync(spark, root, run, counts=counts)
    return statistics.read_statistics(store)


def provision_users_stream(spark: SparkSession, root: str):
    """Accounts provisioned continuously from the login feed read as a stream."""
    from docweave.schemas import ACCOUNT_LOGINS
    run = new_run_dir(spark, "provision_users_stream")
    logins = (spark.readStream.schema(ACCOUNT_LOGINS)
              .option("pathGlobFilter", "account_logins.parquet").parquet(root))
    streams.provision_users_stream(spark, read_table(spark, root, "app_user"), logins,
                                   f"{run}/logins", f"{run}/accounts", f"{run}/checkpoint")
    return KeyedStore(spark, f"{run}/accounts").read()
