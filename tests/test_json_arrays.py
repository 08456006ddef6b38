"""Large JSON arrays read in splits, and collections restored from them."""

import json

import numpy as np
import pytest
from docweave.sources.json_arrays import read_array
from docweave.sources.tables import read_table

STRINGS = ["a}b", '{"', "\\", '\\"}', "é日\n", "[]]", ", {", ""]


def value(rng, depth=0):
    kind = rng.integers(6 if depth < 3 else 3)
    if kind < 3:
        return [STRINGS[rng.integers(len(STRINGS))], 0.5, None][kind]
    if kind == 3:
        return [value(rng, depth + 1) for _ in range(rng.integers(4))]
    return {STRINGS[i]: value(rng, depth + 1) for i in range(rng.integers(4))}


@pytest.fixture
def small_splits(spark):
    """Files are read in splits of 900 bytes, which cut records and strings anywhere."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                             "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_arrays_of_any_layout_in_small_splits(spark, tmp_path, small_splits):
    rng = np.random.default_rng(1)
    records = [{"n": i, "v": value(rng), "w": {"x": value(rng)}} for i in range(150)]
    layouts = [{"indent": 4}, {}, {"indent": 1, "ensure_ascii": False}]
    for i, layout in enumerate(layouts):
        (tmp_path / f"{i}.json").write_text(json.dumps(records, **layout))
    found = {}
    for r in read_array(spark, str(tmp_path)).orderBy("number").collect():
        found.setdefault(r["file"][-6:], []).append(json.loads(r["text"]))
    assert found == {f"{i}.json": records for i in range(3)}


def test_empty_and_broken_files(spark, tmp_path):
    # Made-up files: empty arrays, one that was cut off, JSON Lines, numbers.
    texts = {"[]": [], "[ \n]\n": [], "": [], '[{"a":1},{"b":': ['{"a":1}', '{"b":'],
             '{"a":1}\n{"b":2}': ['{"a":1}\n{"b":2'], "[1,2]": ["1,2]"]}
    for i, (text, want) in enumerate(texts.items()):
        (tmp_path / f"{i}.json").write_text(text)
        got = read_array(spark, str(tmp_path / f"{i}.json")).orderBy("number").collect()
        assert [r["text"] for r in got] == want
