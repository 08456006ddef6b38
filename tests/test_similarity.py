"""Similar films against a comparison of all pairs."""

import math
from collections import Counter

import pytest
from docweave.plans import catalogue
from tests.conftest import data_dir


def all_scores(features, documents):
    """Each document's scores with all others, by a plain comparison of their feature sets."""
    held = Counter(f for fs in features.values() for f in fs)
    weight = {f: math.log(documents / n) for f, n in held.items()}
    total = {d: math.fsum(weight[f] for f in fs) for d, fs in features.items()}
    scores = {d: {} for d in features}
    ids = sorted(features)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = math.fsum(weight[f] for f in features[a] & features[b])
            if shared > 0:
                scores[a][b] = scores[b][a] = shared / (total[a] + total[b] - shared)
    return scores


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_films_most_alike(spark, folder):
    root = data_dir(folder)
    docs = catalogue.film_documents(spark, root).collect()
    scores = all_scores({d["id"]: {("g", g) for g in d["genres"]} | {
        ("p", p["id"]) for role in ("directors", "actors", "writers") for p in d[role]}
        for d in docs}, len(docs))
    got = {}
    for r in catalogue.similar_films(spark, root).collect():
        got.setdefault(r["id"], {})[r["rank"]] = (r["other_id"], r["score"])
    found = wanted = 0
    for film, theirs in scores.items():
        best = sorted(theirs.values(), reverse=True)[:10]
        wanted += len(best)
        rows = [got[film][i + 1] for i in range(len(got.get(film, {})))]
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0])) and len(rows) <= 10
        for other, score in rows:
            assert math.isclose(score, theirs[other], rel_tol=1e-9)
            found += score >= best[-1] - 1e-12
    assert found >= 0.99 * wanted > 0
