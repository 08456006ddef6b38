"""The quality score on held-out documents, its curve and its handling of odd input."""

import numpy as np
import pytest

from docweave.llm import quality_score, queries
from tests.conftest import data_dir


def test_held_out_documents_are_told_apart(spark):
    scores = queries.quality_scores(spark, data_dir("sf0.1")).toPandas()
    docs = queries.table(spark, data_dir("sf0.1"), "documents")
    assert len(scores) == docs.count()
    assert scores["score"].between(0, 1).all()
    labels = queries.table(spark, data_dir("sf0.1"), "labels").toPandas()
    seen = scores[scores["held_out"]].merge(labels, on="doc_id")
    right = seen["predicted"] == seen["quality"]
    assert right[seen["quality"] == 1].mean() > 0.99
    assert right[seen["quality"] == 0].mean() > 0.95
    # Calibrated: the scores add up to about as many good documents as there are.
    assert abs(seen["score"].mean() - seen["quality"].mean()) < 0.02


def test_features_approximate_a_gaussian_kernel():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, quality_score.N_STATISTICS))
    waves = rng.normal(size=(x.shape[1], 20_000)) / 4
    z = quality_score.fourier_features(x, 0.0, 1.0, waves, rng.uniform(0, 2 * np.pi, 20_000))
    apart = ((x[:, None] - x[None]) ** 2).sum(-1)
    assert np.abs(z[:, :-1] @ z[:, :-1].T - np.exp(-apart / 32)).max() < 0.05


def test_isotonic_curve_equals_its_definition():
    rng = np.random.default_rng(8)
    counts = rng.integers(1, 9, 60)
    hits = rng.binomial(counts, np.linspace(0.1, 0.9, 60))
    at, height = quality_score.isotonic(np.arange(60.0), hits, counts)

    def level(i):
        return max(min(hits[j:k + 1].sum() / counts[j:k + 1].sum() for k in range(i, 60))
                   for j in range(i + 1))
    assert height.tolist() == pytest.approx(sorted({round(level(i), 12) for i in range(60)}))
    assert (np.diff(at) > 0).all()


def test_odd_texts_labels_and_tables(spark):
    # Made-up texts: running words against rows of symbols.
    rng = np.random.default_rng(9)
    good = [" ".join(rng.choice(["ein", "zwei", "drei", "vier", "fünf", "Haus."], 60))
            for _ in range(80)]
    bad = ["### " * 50 + str(i) for i in range(80)]
    texts = [*good, *bad, None, "", "x" * 300_000, good[0]]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)] + [(None, "a b", 0.5)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame(
        [(i, int(i < 80)) for i in range(160)] + [(0, 1), (3, None), (None, 1), (9999, 0)],
        "doc_id long, quality int")
    found = quality_score.score_quality(docs, labels).collect()
    assert len(found) == len(texts) + 1 and all(0 <= r["score"] <= 1 for r in found)
    got = {r["id"]: r["score"] for r in found}
    assert min(got[i] for i in range(80)) > 0.5 > max(got[i] for i in range(80, 160))
    assert got[len(texts) - 1] == got[0] and got[160] == got[161]
    assert quality_score.score_quality(docs.limit(0), labels).count() == 0
    unlearned = quality_score.score_quality(docs, labels.limit(0)).collect()
    assert {r["score"] for r in unlearned} == {0.5}
