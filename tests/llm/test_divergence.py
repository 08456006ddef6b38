"""The source audit against its SQL and against exact arithmetic."""

import duckdb
import numpy as np

from docweave.llm import divergence, queries
from tests.conftest import data_dir


def by_sql(table):
    con = duckdb.connect()
    con.register("documents", table)
    return sorted(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def test_audit_of_the_corpus_equals_sql(spark):
    for name in ("odd", "sf0.01"):
        want = by_sql(queries.table(spark, data_dir(name), "documents").toArrow())
        assert sorted(map(tuple, queries.source_divergence(spark, data_dir(name)).collect())) == want


def test_odd_groups_ties_and_clashing_columns(spark):
    rng = np.random.default_rng(4)
    words = ["Alpha", "beta", "É", "é", "日本", "ab1cd", "ALPHA"]
    rows = [(i, " ".join(rng.choice(words, 12)), ["en", None, ""][i % 3], f"s{i % 7}", 1)
            for i in range(400)]
    # Made-up odd rows: groups without terms, a language below the document limit, repeats.
    rows += [(1000, None, "en", "quiet", 1), (1001, "1 2 3", "en", None, 1)]
    rows += [(1002, "alone here", "xx", "a", 1), (1003, "", "xx", "b", 1), *rows[:50]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term int")
    found = sorted(map(tuple, divergence.audit_sources(docs).collect()))
    assert found == by_sql(docs.toArrow())
    assert ("xx", "a", "pair", "b", 0, 1) in found
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_a_vocabulary_of_many_blocks_gives_the_same(spark, monkeypatch):
    docs = queries.table(spark, data_dir("odd"), "documents")
    want = by_sql(docs.toArrow())
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 40)
    assert sorted(map(tuple, divergence.audit_sources(docs).collect())) == want


def test_prices_are_exact_for_large_counts():
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 10**15, 500)
    total, vocabulary = int(counts.sum()) % 10**15 + 10**15, 10**6
    want = [1 + 10**9 * (int(c) + 5) // (total + 5 * vocabulary) for c in counts]
    assert divergence.prices(counts, total, vocabulary).tolist() == want


def test_sorted_search_finds_all_and_only_shared_numbers():
    rng = np.random.default_rng(6)
    for few, many in [(0, 0), (0, 9), (5, 0), (1, 5000), (700, 5000), (3000, 4000), (9, 9)]:
        a, b = (np.unique(rng.integers(0, 9000, n)) for n in (few, many))
        places = divergence.find_sorted(a, b)
        index = {x: i for i, x in enumerate(b.tolist())}
        assert places.tolist() == [index.get(x, len(b)) for x in a.tolist()]
