"""Every stage of the corpus pipeline on small tables with odd rows."""

import pytest

import corpus_pipeline
from docweave.llm import queries
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"
# Made-up credentials in made-up texts.
SECRET = "the password = hunter2hunter2 is not for print " * 3
CLEAN = "all words of this text are as ordinary as they come " * 3


def documents(spark):
    rows = [(1, SECRET, "en", "a", len(SECRET), "x"), (1, SECRET, "en", "a", len(SECRET), "x"),
            (2, CLEAN, None, None, None, None), (None, SECRET, "en", "b", 1, "y"),
            (3, None, "en", "a", None, None), (4, "", "en", "a", 0, None),
            (1, CLEAN, "en", "a", len(CLEAN), "other text, same id")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_secrets_are_replaced_in_place(spark, root):
    docs = documents(spark)
    found = corpus_pipeline.redact_secrets(spark, docs, root)
    assert found.columns == docs.columns
    clean = SECRET.replace("password = hunter2hunter2", "[SECRET]")
    want = [(i, clean if t == SECRET else t, la, s, len(clean) if t == SECRET else n, x)
            for i, t, la, s, n, x in docs.collect()]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_toxic_rows_go_whatever_their_id(spark, root):
    labels = queries.table(spark, root, "labels").where("toxic = 1")
    toxic = queries.table(spark, root, "documents").join(labels, "doc_id", "left_semi").select(
        "text").limit(5)
    docs = documents(spark)
    more = toxic.selectExpr("null AS doc_id", "text", "null AS lang", "null AS source",
                            "1L AS n_chars", "'toxic' AS spans")
    kept = corpus_pipeline.drop_toxic(spark, docs.union(more), root)
    assert kept.columns == docs.columns
    assert kept.where("spans = 'toxic'").count() <= 1 and kept.where(
        "spans IS NULL OR spans <> 'toxic'").count() == docs.count()


def test_one_text_of_each_group_of_copies_stays(spark, root):
    docs = documents(spark).where("doc_id <> 1").union(spark.createDataFrame(
        [(9, CLEAN, "en", "b", 1, "copy"), (8, CLEAN + "end", "en", "b", 1, None)], SCHEMA))
    kept = sorted(r["doc_id"] for r in corpus_pipeline.drop_copies(spark, docs, root).collect())
    assert kept[:2] == [2, 3] and 9 not in kept and 4 not in kept


def test_mixing_and_encoding_take_odd_rows(spark, root):
    docs = documents(spark)
    mixed = corpus_pipeline.mix_sources(spark, docs, root)
    assert mixed.columns == docs.columns and mixed.count() > 0
    tokens = corpus_pipeline.encode_texts(spark, docs, root).collect()
    assert len(tokens) == docs.count() and all(r["intact"] for r in tokens)


def test_encoding_needs_one_python_worker_per_task(spark, root):
    tokens = corpus_pipeline.encode_texts(spark, documents(spark), root)
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_empty_tables_stay_empty(spark, root):
    empty = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0
