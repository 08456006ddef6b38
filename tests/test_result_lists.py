"""Many searches over the same films: what is found, and how much is kept on disk for it."""

import os
from datetime import datetime, timezone
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from docweave import session
from docweave.operators.listing import answer_list_requests
from docweave.operators.requests import TextIndex

FILMS = 400
LETTERS = "abcdefghijklmnopqrstuvwxyz123456"


def bytes_below(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)


def test_disk_use_does_not_follow_pairs_of_searches_and_films(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "work_dir", lambda _: str(tmp_path))
    usual = os.path.dirname(spark.sparkContext.getCheckpointDir())
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    day = datetime(2024, 5, 6, tzinfo=timezone.utc)
    films = spark.createDataFrame(
        [(f"{i:036d}", f"{LETTERS} {i}", float(i % 10), day) for i in range(FILMS)],
        "id string, title string, rating double, created timestamp")
    searches = [f"{a} {b}" for a, b in combinations(LETTERS, 2)]
    requests = spark.createDataFrame([(i, s, "-rating", "2") for i, s in enumerate(searches)],
                                     "request_id long, search string, ordering string, page string")
    texts = films.select("id", F.array("title").alias("values"))
    sizes = [0]
    for some in (requests.where("request_id < 5"), requests):
        rows = answer_list_requests(some, films, texts).collect()
        sizes.append(bytes_below(tmp_path))
    spark.sparkContext.setCheckpointDir(usual)
    few, many = np.diff(sizes)
    assert many - few < FILMS * len(searches), (few, many)
    ranked = sorted(range(FILMS), key=lambda i: (-(i % 10), i))[50:100]
    want = [f"{i:036d}" for i in ranked]
    assert len(rows) == len(searches)
    assert all((r["status"], r["count"], r["total_pages"]) == ("ok", FILMS, 8) and r["film_ids"] == want
               for r in rows)


def test_text_index_finds_every_text_that_contains_a_term():
    texts = ["", "a", "ab", "aab aab", "\0", "ЁЖ и Ё", "x" * 9, "abcabd", "abd", "\U0001f600 abd"]
    index = TextIndex(texts, np.arange(len(texts)))
    terms = {t[i:j] for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    for term in sorted(terms | {"abda", "bdx", "q", "xxxxxxxxxx", "a\0"}):
        assert index.owners(term).tolist() == [i for i, t in enumerate(texts) if term in t], term
