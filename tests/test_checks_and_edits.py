"""Dump checks, change-log checks, normalization and table edits on small hand-built rows.

All ids, names, e-mails and documents below are made up for the tests.
"""

from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.columns import canonical_uuid, normalize_email
from docweave.operators import changes as chg
from docweave.operators import collection as coll
from docweave.operators import  quality, search
from docweave.plans import catalogue as jobs
from docweave.schemas import FILM_WORK, FILM_WORK_CHANGES, MOVIE_DUMP

U1 = "11111111-1111-4111-8111-111111111111"
U2 = "22222222-2222-4222-8222-222222222222"
U3 = "33333333-3333-4333-8333-333333333333"
G1, G2, G3 = ("aaaaaaaa-0000-4000-8000-00000000000" + c for c in "123")
T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def test_canonical_uuid_forms(spark):
    raws = [U1, U1.upper(), U1.replace("-", ""), "{" + U1 + "}", "urn:uuid:" + U1,
            " " + U1, U1[:-1], "{" + U1, "not-a-uuid", U1.replace("-", "", 1)]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = {r["raw"]: r["c"] for r in df.select("raw", canonical_uuid("raw").alias("c")).collect()}
    for r in raws[:5]:
        assert got[r] == U1
    for r in raws[5:]:
        assert got[r] is None


def test_normalize_email_rules(spark):
    cases = {"  Ann.Lee@Example.COM ": "Ann.Lee@example.com", "a@b@C.D": "a@b@c.d",
             "no-at-sign ": "no-at-sign ", "": None, "x@y.z": "x@y.z"}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r["raw"]: r["e"] for r in df.select("raw", normalize_email("raw").alias("e")).collect()}
    assert got == cases
    again = spark.createDataFrame([(v,) for v in cases.values() if v], "raw string")
    assert all(r["raw"] == r["e"] for r in
               again.select("raw", normalize_email("raw").alias("e")).collect())


DUMP = [
    ("d1", "movies", '{"title": "A", "description": null, "imdb_rating": 7.5, "genres": ["Drama"],'
                     ' "directors_names": [], "actors_names": ["Ann"], "writers_names": [],'
                     ' "directors": null, "actors": [{"id": "%s", "name": "Ann"}], "writers": null}' % U1),
    ("d2", "movies", '{"title": "B", "imdb_rating": "7.25"}'),
    ("d3", "movies", '{"title": "C", "imdb_rating": "n/a"}'),
    ("d4", "movies", '{"title": "D", "poster_url": "x"}'),
    ("d5", "movies", '{"title": "E", "actors": [{"id": "%s", "name": "Bo", "role": "lead"}]}' % U2),
    ("d6", "movies", '{"title": "F", "genres": ["Dra'),
    ("d7", "movies", '{"title": null, "genres": ["Drama", null]}'),
    ("d8", "movies", '{"title": "H", "genres": ["Drama", 3]}'),
    ("d9", "movies", '{"title": 5}'),
    ("d10", "movies", '{"title": "J", "writers": [{"id": "bad", "name": "Cy"}]}'),
]


def dump_frame(spark):
    return spark.createDataFrame(DUMP, MOVIE_DUMP)


def changes_frame(spark, rows):
    full = []
    for seq, op, fid, title, rating, typ in rows:
        full.append((seq, op, fid, title, None, T0, rating, typ, T0, T0, T0))
    return spark.createDataFrame(full, FILM_WORK_CHANGES)


def test_validate_changes_codes(spark):
    ch = changes_frame(spark, [
        (1, "insert", U1, "Fine", 5.0, "movie"), (1, "insert", U1, "Fine", 5.0, "movie"),
        (2, "truncate", U1, None, None, None), (3, "update", G1.upper(), "T", 1.0, "movie"),
        (4, "update", U2, "  ", 10.5, "x" * 101), (5, "delete", U3, None, None, None)])
    got = {r["seq"]: (r["copies"], r["errors"]) for r in chg.validate_changes(ch).collect()}
    assert got == {1: (2, []), 2: (1, ["op"]), 3: (1, ["id"]),
                   4: (1, ["rating", "title", "type"]), 5: (1, [])}


def films_frame(spark):
    return spark.createDataFrame([
        (U1, "One", "d", T0, 5.0, "movie", T0, T0),
        (U2, "Two", None, T0, None, "tv_show", T0, T0)], FILM_WORK)


def test_bulk_update_merge(spark):
    base = spark.createDataFrame([(U1, "One", "d", 5.0), (U2, "Two", "e", 6.0)],
                                 "id string, title string, description string, imdb_rating double")
    patches = spark.createDataFrame([
        (U1, 1, ["title", "description", "imdb_rating"], "Old", "x", 1.0),
        (U1, 2, ["title", "description", "imdb_rating"], "New", None, 2.0),
        (U3, 3, ["title"], "Ghost", None, None)],
        "id string, seq long, set_fields array<string>, title string, description string, "
        "imdb_rating double")
    merged, rejected = coll.merge_patches(base, patches, ["title", "description", "imdb_rating"])
    rows = {r["id"]: tuple(r) for r in merged.collect()}
    assert rows == {U1: (U1, "New", None, 2.0), U2: (U2, "Two", "e", 6.0)}
    assert [(r["id"], r["reason"]) for r in rejected.collect()] == [(U3, "unknown_id")]


def test_approximate_stats_within_bounds(spark, odd):
    top = {(r["field"], r["term"]): r["df"] for r in jobs.approx_top_terms(spark, odd).collect()}
    posts = search.postings(jobs._film_texts(spark, odd))
    exact = {(r["field"], r["term"]): r["n"] for r in
             posts.groupBy("field", "term").agg(F.count("*").alias("n")).collect()}
    n_films = spark.read.parquet(f"{odd}/film_work.parquet").count()
    for key, df in top.items():
        assert abs(df - exact[key]) <= 0.01 * n_films
    for field in ("title", "description"):
        ranked = sorted((v for (f, _), v in exact.items() if f == field), reverse=True)
        cut = ranked[min(99, len(ranked) - 1)]
        must = {k for k, v in exact.items() if k[0] == field and v > cut + 0.02 * n_films}
        assert must <= set(top)
    approx = {r["name"]: r["n"] for r in jobs.approx_facet_counts(spark, odd).collect()}
    links = spark.read.parquet(f"{odd}/genre_film_work.parquet")
    genre = spark.read.parquet(f"{odd}/genre.parquet").select(F.col("id").alias("genre_id"),
                                                               "name")
    truth = {r["name"]: r["n"] for r in links.join(genre, "genre_id").groupBy("name")
             .agg(F.countDistinct("film_work_id").alias("n")).collect()}
    assert approx.keys() == truth.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in truth.items())


def test_match_nested_equals_actor_credits(spark, odd):
    got = sorted(tuple(r) for r in jobs.match_nested(spark, odd).collect())
    credits = spark.read.parquet(f"{odd}/person_film_work.parquet").where("role = 'actor'")
    person = spark.read.parquet(f"{odd}/person.parquet").select(F.col("id").alias("person_id"))
    films = spark.read.parquet(f"{odd}/film_work.parquet").select(F.col("id").alias("film_work_id"))
    want = sorted(tuple(r) for r in credits.join(person, "person_id").join(films, "film_work_id")
                  .select("person_id", F.col("film_work_id").alias("id")).distinct().collect())
    assert got == want


def test_conform_to_mapping_roles(spark, odd):
    rows = {r["field"]: (r["role"], r["analyzed"], r["raw_subfield"])
            for r in jobs.conform_to_mapping(spark, odd).collect()}
    assert rows["title"] == ("text", True, True)
    assert rows["imdb_rating"] == ("float", False, False)
    assert rows["actors"] == ("nested", False, False)
    assert rows["actors.id"] == ("keyword", False, False)
    assert rows["genres"] == ("keyword", False, False)
    assert len(rows) == 17
    assert quality.derived_role(T.StringType(), False) == "text"
    assert quality.derived_role(T.ArrayType(T.DoubleType()), False) == "float"
    assert quality.derived_role(T.StringType(), True) == "keyword"


def test_bulk_index_last_write_wins(spark):
    target = spark.createDataFrame([("a", "a0"), ("b", "b0")], "id string, v string")
    new = spark.createDataFrame([("a", "a1", 1), ("a", "a2", 2), ("c", "c1", 1)],
                                "id string, v string, seq long")
    got = sorted(tuple(r) for r in coll.bulk_index(target, new).collect())
    assert got == [("a", "a2"), ("b", "b0"), ("c", "c1")]


def test_conform_casts_by_role(spark):
    df = spark.createDataFrame([("1", "7.5", "x"), ("2", "n/a", "y")],
                               "id string, imdb_rating string, title string")
    out = quality.conform(df, {"imdb_rating": "float", "title": "text", "id": "keyword"})
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "double", "string"]
    assert [r["imdb_rating"] for r in out.orderBy("id").collect()] == [7.5, None]


def test_validate_changes_whole_odd_table(spark, odd):
    import os
    import re
    import pyarrow.parquet as pq
    rows = pq.read_table(os.path.join(odd, "film_work_changes.parquet")).to_pylist()
    canonical = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r["seq"], []).append(r)

    def blank(v):
        return v is None or v.strip() == "" or all(c.isspace() for c in v)
    want = {}
    for seq, group in by_seq.items():
        r = group[0]
        errors = set()
        if r["op"] not in ("insert", "update", "delete"):
            errors.add("op")
        if r["id"] is None or not canonical.fullmatch(r["id"]):
            errors.add("id")
        if r["op"] in ("insert", "update"):
            if r["rating"] is not None and not 0 <= r["rating"] <= 10:
                errors.add("rating")
            if blank(r["title"]) or len(r["title"]) > 255:
                errors.add("title")
            if blank(r["type"]) or len(r["type"]) > 100:
                errors.add("type")
        want[seq] = (r["op"], r["id"], len(group), sorted(errors))
    got = {r["seq"]: (r["op"], r["id"], r["copies"], list(r["errors"]))
           for r in jobs.validate_changes(spark, odd).collect()}
    assert got == want


def test_normalize_email_whole_odd_table(spark, odd):
    import os
    import pyarrow.parquet as pq
    raws = {r["email"] for r in pq.read_table(os.path.join(odd, "account_logins.parquet"))
            .to_pylist() if r["email"] is not None}

    def normalize(raw):
        if raw == "":
            return None
        if "@" not in raw:
            return raw
        name, domain = raw.strip().rsplit("@", 1)
        return name + "@" + domain.lower()
    got = {r["raw"]: r["email"] for r in jobs.normalize_email(spark, odd).collect()}
    assert got == {r: normalize(r) for r in raws}


def test_dump_checks_whole_odd_table(spark, odd):
    import json
    import os
    import pyarrow.parquet as pq
    rows = pq.read_table(os.path.join(odd, "movie_dump.parquet")).to_pylist()
    declared = {"id", "title", "description", "imdb_rating", "genres", "directors_names",
                "actors_names", "writers_names", "directors", "actors", "writers"}
    want_unknown = []
    for r in rows:
        try:
            doc = json.loads(r["source"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        paths = {k for k in doc if k not in declared}
        for f in ("directors", "actors", "writers"):
            if isinstance(doc.get(f), list):
                paths |= {f"{f}.{k}" for p in doc[f] if isinstance(p, dict) for k in p
                          if k not in ("id", "name")}
        if paths:
            want_unknown.append((r["doc_id"], tuple(sorted(paths))))
    got_unknown = [(r["doc_id"], tuple(r["unknown"])) for r in jobs.strict_mapping(spark, odd)
                   .collect()]
    assert sorted(got_unknown) == sorted(want_unknown)


def test_load_report_whole_odd_table(spark, odd):
    import json
    import os
    import re
    from collections import Counter
    import pyarrow.parquet as pq
    rows = pq.read_table(os.path.join(odd, "movie_dump.parquet")).to_pylist()
    fields = {"title", "description", "imdb_rating", "genres", "directors_names",
              "actors_names", "writers_names", "directors", "actors", "writers"}
    decimal = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")

    def reason(source):
        try:
            doc = json.loads(source)
        except ValueError:
            return "json"
        if not isinstance(doc, dict):
            return "json"
        if set(doc) - fields or any(
                set(p) - {"id", "name"} for f in ("directors", "actors", "writers")
                if isinstance(doc.get(f), list) for p in doc[f] if isinstance(p, dict)):
            return "unknown_field"
        rating = doc.get("imdb_rating")
        if not (rating is None or (isinstance(rating, (int, float)) and not isinstance(
                rating, bool)) or (isinstance(rating, str) and decimal.fullmatch(rating))):
            return "rating"
        for f in ("genres", "directors_names", "actors_names", "writers_names"):
            v = doc.get(f)
            if v is not None and not (isinstance(v, list)
                                      and all(x is None or isinstance(x, str) for x in v)):
                return "list"
        for f in ("directors", "actors", "writers"):
            v = doc.get(f)
            if v is not None and not (isinstance(v, list)
                                      and all(x is None or isinstance(x, dict) for x in v)):
                return "list"
        for f in ("title", "description"):
            if doc.get(f) is not None and not isinstance(doc[f], str):
                return "type"
        return None
    want = Counter(("accepted" if reason(r["source"]) is None else "rejected",
                    reason(r["source"])) for r in rows)
    got = {(r["status"], r["reason"]): r["n"] for r in jobs.load_report(spark, odd).collect()}
    assert got == dict(want)


def _odd_dump(odd):
    import os
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(odd, "movie_dump.parquet")).to_pylist()


def _py_uuid(raw):
    import re
    if raw is None:
        return None
    body = "(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})"
    if re.fullmatch(f"{body}|\\{{{body}\\}}|urn:uuid:{body}", raw):
        h = re.sub("[{}-]", "", raw.replace("urn:uuid:", "", 1)).lower()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    return None


def test_validate_documents_whole_odd_table(spark, odd):
    import json
    import re
    decimal = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")

    def errors(r):
        try:
            doc = json.loads(r["source"])
        except ValueError:
            return ["json"]
        if not isinstance(doc, dict):
            return ["json"]
        out = set()
        if _py_uuid(r["doc_id"]) is None:
            out.add("id")
        if "title" in doc and not isinstance(doc["title"], str):
            out.add("title")
        if doc.get("description") is not None and not isinstance(doc["description"], str):
            out.add("description")
        rating = doc.get("imdb_rating")
        if not (rating is None or (isinstance(rating, (int, float)) and not isinstance(
                rating, bool)) or (isinstance(rating, str) and decimal.fullmatch(rating))):
            out.add("rating")
        for f in ("genres", "directors_names", "actors_names", "writers_names"):
            if f in doc and not (isinstance(doc[f], list) and all(isinstance(x, str)
                                                                  for x in doc[f])):
                out.add("list")
        for f in ("directors", "actors", "writers"):
            v = doc.get(f)
            if v is not None and not (isinstance(v, list) and all(
                    isinstance(p, dict) and isinstance(p.get("id"), str)
                    and _py_uuid(p["id"]) is not None
                    and ("name" not in p or isinstance(p["name"], str)) for p in v)):
                out.add("person")
        return sorted(out)
    rows = _odd_dump(odd)
    want = sorted((r["doc_id"], _py_uuid(r["doc_id"]), tuple(errors(r))) for r in rows)
    got = sorted((r["doc_id"], r["id"], tuple(r["errors"])) for r in
                 jobs.validate_documents(spark, odd).collect())
    assert got == want


def test_resolve_genre_names_whole_odd_table(spark, odd):
    import json
    import os
    import pyarrow.parquet as pq
    names = set()
    for r in _odd_dump(odd):
        try:
            doc = json.loads(r["source"])
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("genres"), list):
            names |= {g for g in doc["genres"] if isinstance(g, str)}
    genres = pq.read_table(os.path.join(odd, "genre.parquet")).to_pylist()
    want = {}
    for n in names:
        hits = [g["id"] for g in genres if g["name"] == n]
        want[n] = (hits[0] if len(hits) == 1 else None,
                   "ok" if len(hits) == 1 else ("unknown" if not hits else "ambiguous"))
    got = {r["name"]: (r["genre_id"], r["status"]) for r in
           jobs.resolve_genre_names(spark, odd).collect()}
    assert got == want


def _py_restore(odd, index_filter=None):
    """Accepted hits as plain documents, per doc_id the one with the smallest source."""
    import json
    fields = ["title", "description", "imdb_rating", "genres", "directors_names",
              "actors_names", "writers_names", "directors", "actors", "writers"]
    accepted = {}
    for r in _odd_dump(odd):
        if index_filter and r["index_name"] != index_filter:
            continue
        try:
            doc = json.loads(r["source"])
        except ValueError:
            continue
        rep = spark_free_reason(doc)
        if rep is not None:
            continue
        best = accepted.get(r["doc_id"])
        if best is None or r["source"] < best[0]:
            rating = doc.get("imdb_rating")
            values = dict(doc, imdb_rating=float(rating) if rating is not None else None)
            for f in ("directors", "actors", "writers"):
                if values.get(f) is not None:
                    values[f] = [None if p is None else (p.get("id"), p.get("name"))
                                 for p in values[f]]
            accepted[r["doc_id"]] = (r["source"], tuple(
                tuple(v) if isinstance(v, list) else v for v in (values.get(f) for f in fields)))
    return {k: v[1] for k, v in accepted.items()}


def spark_free_reason(doc):
    import re
    if not isinstance(doc, dict):
        return "json"
    fields = {"title", "description", "imdb_rating", "genres", "directors_names",
              "actors_names", "writers_names", "directors", "actors", "writers"}
    if set(doc) - fields or any(set(p) - {"id", "name"} for f in ("directors", "actors",
                                                                  "writers")
                                if isinstance(doc.get(f), list) for p in doc[f]
                                if isinstance(p, dict)):
        return "unknown_field"
    rating = doc.get("imdb_rating")
    if not (rating is None or (isinstance(rating, (int, float)) and not isinstance(rating, bool))
            or (isinstance(rating, str) and re.fullmatch(
                r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", rating))):
        return "rating"
    for f in ("genres", "directors_names", "actors_names", "writers_names"):
        v = doc.get(f)
        if v is not None and not (isinstance(v, list) and all(x is None or isinstance(x, str)
                                                              for x in v)):
            return "list"
    for f in ("directors", "actors", "writers"):
        v = doc.get(f)
        if v is not None and not (isinstance(v, list) and all(x is None or isinstance(x, dict)
                                                              for x in v)):
            return "list"
    if any(doc.get(f) is not None and not isinstance(doc[f], str)
           for f in ("title", "description")):
        return "type"
    return None


def test_restore_collection_whole_odd_table(spark, odd):
    from tests.conftest import norm
    want = {k: norm(v) for k, v in _py_restore(odd).items()}
    got = {r["doc_id"]: norm(tuple(r)[1:]) for r in jobs.restore_collection(spark, odd).collect()}
    assert got == want


def test_reconcile_collection_whole_odd_table(spark, odd):
    from tests.conftest import norm
    fields = ["title", "description", "imdb_rating", "genres", "directors_names",
              "actors_names", "writers_names", "directors", "actors", "writers"]
    left = {k: norm(v) for k, v in _py_restore(odd, "movies").items()}
    right = {r["id"]: norm(tuple(r[f] for f in fields)) for r in
             jobs.index_actions(spark, odd).collect()}
    want = {}
    for i in set(left) | set(right):
        if i not in left:
            want[i] = ("missing", ())
        elif i not in right:
            want[i] = ("extra", ())
        else:
            diff = tuple(sorted(f for f, a, b in zip(fields, left[i], right[i]) if a != b))
            if diff:
                want[i] = ("differs", diff)
    got = {r["id"]: (r["status"], tuple(r["fields"])) for r in
           jobs.reconcile_collection(spark, odd).collect()}
    assert got == want


def _odd_table(odd, name):
    import os
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pylist()


def _latest_valid(odd, op):
    import re
    canonical = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
    best = {}
    for r in _odd_table(odd, "film_work_changes"):
        if r["op"] == op and r["id"] is not None and canonical.fullmatch(r["id"]):
            if r["id"] not in best or r["seq"] > best[r["id"]]["seq"]:
                best[r["id"]] = r
    return best


def _breaks_rules(r):
    def blank(v):
        return v is None or all(c.isspace() for c in v)
    return ((r["rating"] is not None and not 0 <= r["rating"] <= 10) or blank(r["title"])
            or len(r["title"]) > 255 or blank(r["type"]) or len(r["type"]) > 100)


def test_insert_update_delete_whole_odd_tables(spark, odd):
    films = {f["id"]: f for f in _odd_table(odd, "film_work")}
    added = {i for i, r in _latest_valid(odd, "insert").items()
             if i not in films and not _breaks_rules(r)}
    got = {r["id"] for r in jobs.insert_rows(spark, odd).collect()}
    assert got == set(films) | added
    updates = {i: r for i, r in _latest_valid(odd, "update").items()
               if i in films and not _breaks_rules(r)}
    rows = {r["id"]: r for r in jobs.update_rows(spark, odd).collect()}
    assert set(rows) == set(films)
    for i, f in films.items():
        if i in updates:
            u = updates[i]
            assert (rows[i]["title"], rows[i]["description"], rows[i]["rating"],
                    rows[i]["type"]) == (u["title"], u["description"], u["rating"], u["type"])
        else:
            from tests.conftest import norm
            assert rows[i]["title"] == f["title"] and norm(rows[i]["modified"]) == norm(
                f["modified"])
    gone = set(_latest_valid(odd, "delete"))   # every id with a valid delete change
    want = ({("film_work", i) for i in films if i in gone}
            | {("genre_film_work", l["id"]) for l in _odd_table(odd, "genre_film_work")
               if l["film_work_id"] in gone}
            | {("person_film_work", l["id"]) for l in _odd_table(odd, "person_film_work")
               if l["film_work_id"] in gone})
    assert {tuple(r) for r in jobs.cascade_delete(spark, odd).collect()} == want


def test_bulk_update_whole_odd_tables(spark, odd):
    from tests.conftest import norm
    base = {r["id"]: r.asDict() for r in jobs.index_actions(spark, odd).drop(
        "op", "index_name").collect()}
    for i, u in _latest_valid(odd, "update").items():
        if i in base:
            base[i].update(title=u["title"], description=u["description"],
                           imdb_rating=u["rating"])
    want = {i: norm(tuple(d.values())) for i, d in base.items()}
    got = {r["id"]: norm(tuple(r)) for r in jobs.bulk_update(spark, odd).collect()}
    assert got == want


def test_replace_links_whole_odd_tables(spark, odd):
    import json
    films = {f["id"] for f in _odd_table(odd, "film_work")}
    genres = _odd_table(odd, "genre")
    by_name = {}
    for g in genres:
        by_name.setdefault(g["name"], []).append(g["id"])
    requests = {}
    for r in _odd_dump(odd):
        if r["index_name"] != "movies" or r["doc_id"] not in films:
            continue
        try:
            doc = json.loads(r["source"])
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("genres"), list):
            names = sorted({g for g in doc["genres"] if isinstance(g, str)})
            requests.setdefault(r["doc_id"], []).append(names)
    requests = {k: min(v) for k, v in requests.items()}
    want = []
    links = _odd_table(odd, "genre_film_work")
    for l in links:
        req = requests.get(l["film_work_id"])
        ok = req is not None and all(len(by_name.get(n, [])) == 1 for n in req)
        if not ok or l["genre_id"] in {by_name[n][0] for n in req}:
            want.append((l["film_work_id"], l["genre_id"], l["id"]))
    for fid, req in requests.items():
        if all(len(by_name.get(n, [])) == 1 for n in req):
            have = {l["genre_id"] for l in links if l["film_work_id"] == fid}
            want += [(fid, by_name[n][0], None) for n in req if by_name[n][0] not in have]
    original = {l["id"] for l in links}
    got = [(r["film_work_id"], r["genre_id"], r["id"] if r["id"] in original else None)
           for r in jobs.replace_links(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _odd_requests(odd):
    """Each film's accepted document in the movies index, as parsed JSON."""
    import json
    films = {f["id"] for f in _odd_table(odd, "film_work")}
    best = {}
    for r in _odd_dump(odd):
        if r["index_name"] != "movies" or r["doc_id"] not in films:
            continue
        try:
            doc = json.loads(r["source"])
        except ValueError:
            continue
        if spark_free_reason(doc) is None:
            best[r["doc_id"]] = min(best.get(r["doc_id"], r["source"]), r["source"])
    return {k: json.loads(v) for k, v in best.items()}


def test_replace_credits_whole_odd_tables(spark, odd):
    persons = {p["id"] for p in _odd_table(odd, "person")}
    links = _odd_table(odd, "person_film_work")
    wanted = {}
    for film, doc in _odd_requests(odd).items():
        pairs = {(p.get("id"), role) for role in ("director", "actor", "writer")
                 for p in doc.get(role + "s") or [] if p is not None}
        if all(p in persons for p, _ in pairs):
            wanted[film] = pairs
    assert wanted
    want = [(r["film_work_id"], r["person_id"], r["role"], r["id"]) for r in links
            if r["film_work_id"] not in wanted or r["role"] not in ("director", "actor", "writer")
            or (r["person_id"], r["role"]) in wanted[r["film_work_id"]]]
    have = {(r["film_work_id"], r["person_id"], r["role"]) for r in links}
    want += [(film, *pair, None) for film, pairs in wanted.items() for pair in pairs
             if (film, *pair) not in have]
    original = {r["id"] for r in links}
    got = [(r["film_work_id"], r["person_id"], r["role"], r["id"] if r["id"] in original else None)
           for r in jobs.replace_credits(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_patch_films_whole_odd_tables(spark, odd):
    requests = _odd_requests(odd)
    want = []
    for film in _odd_table(odd, "film_work"):
        doc = requests.get(film["id"])
        values = (film["title"], film["description"], film["rating"], False)
        if doc is not None:
            title = doc.get("title", "kept")
            rating = doc.get("imdb_rating")
            rating = None if rating is None else float(rating)
            if title and title.strip() and len(title) <= 255 and (
                    rating is None or 0 <= rating <= 10):
                values = (doc.get("title", film["title"]),
                          doc.get("description", film["description"]),
                          rating if "imdb_rating" in doc else film["rating"], True)
        want.append((film["id"], *values))
    got = [(r["id"], r["title"], r["description"], r["rating"], r["now"]) for r in
           jobs.patch_films(spark, odd).withColumn(
               "now", F.coalesce(F.col("modified") == F.lit(jobs.NOW), F.lit(False))).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
