"""Text analysis and ranking checked against a direct Python evaluation of the same rules."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex
from pyspark.sql import functions as F

from docweave.functions import analyzer
from docweave.functions.stemmers import porter_stem, russian_stem
from docweave.operators import search
from docweave.plans import catalogue as jobs
from tests.conftest import data_dir

TOKEN = regex.compile(
    r"[\p{L}\p{Nd}\p{M}_]+(?:(?:(?<=\p{L})['’.](?=\p{L})|(?<=\p{Nd})[.,](?=\p{Nd}))"
    r"[\p{L}\p{Nd}\p{M}_]+)*")
STOP = set(analyzer.STOP_WORDS)


def py_tokens(text):
    out = []
    for t in TOKEN.findall(text.lower()):
        out.extend(t[i:i + 255] for i in range(0, len(t), 255))
    return out


def py_terms(text):
    out = []
    for pos, tok in enumerate(py_tokens(text)):
        if tok in STOP:
            continue
        term = analyzer.stem_token(tok)
        if term is not None:
            out.append((pos, term))
    return out


def films(folder):
    return pq.read_table(os.path.join(data_dir(folder), "film_work.parquet")).to_pylist()


def test_stemmers_on_published_examples():
    pairs = {"caresses": "caress", "ponies": "poni", "relational": "relat",
             "generalizations": "gener", "hopping": "hop", "filing": "file", "sky": "sky"}
    for word, stem in pairs.items():
        assert porter_stem(word) == stem
    assert russian_stem("фильмы") == "фильм"
    assert russian_stem("звёзды") == "звезд"
    assert russian_stem("красивейший") == "красив"


def test_analyzer_examples(spark):
    df = spark.createDataFrame(
        [("a", "The stars"), ("b", "и фильмы"), ("c", "THE STARS"), ("d", "The Pilot's 3.14")],
        "id string, text string")
    texts = df.selectExpr("id", "'title' AS field", "text")
    got = defaultdict(list)
    for r in analyzer.analyze(texts).orderBy("id", "position").collect():
        got[r["id"]].append(r["term"])
    assert got["a"] == ["star"] and got["c"] == ["star"]
    assert got["b"] == ["фильм"]
    assert got["d"] == ["pilot'", "3.14"]


def test_tokenize_matches_python(spark, odd):
    rows = jobs.tokenize(spark, odd).collect()
    got = sorted((r["id"], r["field"], r["position"], r["token"]) for r in rows)
    want = []
    for f in films("odd"):
        for field in ("title", "description"):
            if f[field] is not None:
                want += [(f["id"], field, i, t) for i, t in enumerate(py_tokens(f[field]))]
    assert got == sorted(want)


def test_analyze_text_matches_python(spark, odd):
    got = sorted(tuple(r) for r in jobs.analyze_text(spark, odd).collect())
    want = []
    for f in films("odd"):
        for field in ("title", "description"):
            if f[field] is not None:
                want += [(f["id"], field, p, t) for p, t in py_terms(f[field])]
    assert got == sorted(want)


def test_match_text_matches_brute_force(spark, sf0001):
    got = {(r["query"], r["rank"]): (r["id"], r["score"])
           for r in jobs.match_text(spark, sf0001).collect()}
    posts = {f: defaultdict(Counter) for f in ("title", "description")}
    for f in films("sf0.001"):
        for field in posts:
            if f[field] is not None:
                for _, t in py_terms(f[field]):
                    posts[field][f["id"]][t] += 1
    reqs = pq.read_table(os.path.join(data_dir("sf0.001"), "api_requests.parquet")).to_pylist()
    queries = {r["search"] for r in reqs if r["endpoint"] == "list" and r["search"] is not None
               and r["search"].strip() != ""}
    stats = {}
    for field, docs in posts.items():
        lens = {d: sum(c.values()) for d, c in docs.items() if c}
        df = Counter(t for c in docs.values() for t in c)
        stats[field] = (len(lens), sum(lens.values()) / max(len(lens), 1), lens, df)
    want = {}
    for q in queries:
        terms = {t for _, t in py_terms(q)}
        scores = defaultdict(float)
        for field, docs in posts.items():
            n_docs, avg, lens, df = stats[field]
            for d, c in docs.items():
                for t in terms:
                    tf = c.get(t, 0)
                    if tf:
                        idf = math.log(1 + (n_docs - df[t] + 0.5) / (df[t] + 0.5))
                        scores[d] += tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lens[d] / avg)) * idf
        ranked = sorted(((-s, d) for d, s in scores.items() if s > 0))[:10]
        for i, (s, d) in enumerate(ranked, 1):
            want[(q, i)] = (d, -s)
    assert got.keys() == want.keys()
    for k, (d, s) in want.items():
        assert got[k][0] == d and abs(got[k][1] - s) < 1e-9 * max(1.0, s)


def test_stop_words_and_stems_whole_odd_table(spark, odd):
    kept = sorted((r["id"], r["field"], r["position"], r["token"])
                  for r in jobs.remove_stop_words(spark, odd).collect())
    want, vocab = [], set()
    for f in films("odd"):
        for field in ("title", "description"):
            if f[field] is not None:
                for i, t in enumerate(py_tokens(f[field])):
                    if t not in STOP:
                        want.append((f["id"], field, i, t))
                    if t not in analyzer.ENGLISH_STOP_WORDS:
                        vocab.add(t)
    assert kept == sorted(want)
    stems = {r["token"]: r["term"] for r in jobs.stem_terms(spark, odd).collect()}
    assert stems == {t: analyzer.stem_token(t) for t in vocab}
    assert any(v is None for v in stems.values())   # Russian stop words have no term


def test_build_postings_whole_odd_table(spark, odd):
    got = sorted(tuple(r) for r in jobs.build_postings(spark, odd).collect())
    counts = Counter()
    for d in jobs.film_documents(spark, odd).collect():
        values = [("title", d["title"]), ("description", d["description"])]
        for f in ("directors_names", "actors_names", "writers_names"):
            values += [(f, v) for v in d[f]]
        for f in ("directors", "actors", "writers"):
            values += [(f"{f}.name", p["name"]) for p in d[f]]
        for field, text in values:
            if text is not None:
                for _, t in py_terms(text):
                    counts[(field, t, d["id"])] += 1
    assert got == sorted((f, t, i, n) for (f, t, i), n in counts.items())


def test_names_are_compared_once_for_all_entries_of_a_person(spark, monkeypatch):
    compared = []

    def counted(texts):
        compared.append(texts.count())
        return term_lists(texts)

    term_lists = search.analyzed_term_lists
    monkeypatch.setattr(search, "analyzed_term_lists", counted)
    rows = [(f"f{i}", "p", "running fox") for i in range(50)] + [("g", "p", "wolf"), ("g", "q", "x")]
    person = spark.createDataFrame([("p", "The Fox runs"), ("p", "Fox, run!"), ("r", "x")],
                                   "id string, full_name string")
    entries = spark.createDataFrame(rows, "id string, person_id string, name string")
    got = search.match_nested(entries, person).collect()
    assert sorted(map(tuple, got)) == []
    named = entries.withColumn("name", F.regexp_replace("name", "^running fox$", "fox runs"))
    got = search.match_nested(named, person).collect()
    assert sorted(map(tuple, got)) == sorted(("p", f"f{i}") for i in range(50))
    assert max(compared) <= 8
