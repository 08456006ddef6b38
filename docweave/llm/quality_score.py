"""Text quality learned from labelled documents by a kernel method on their statistics.

Each text becomes a few statistics of its characters, words and lines. Random Fourier features
turn them into a space where a linear score comes close to one with a Gaussian kernel. The
score is a ridge regression, whose normal equations are sums over rows: every partition adds
its own, and only matrices of a fixed size are gathered. The sums are kept by fold, so that
every labelled row can be scored by a model that has not seen it; an isotonic curve through
those scores turns them into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from docweave.llm.links import written

SYMBOLS = "#*$%&|<>!"
ENDINGS = ".,;:?"
FEATURES = 384
FOLDS = 4
RIDGE = 1e-4
# Scores are gathered in steps of one thousandth before the curve is fitted.
STEPS = 1000
# Standard deviations beyond which a statistic no longer counts as more unusual.
FAR = 6.0


def statistics(text: str | None) -> list[float]:
    """What the score knows of a text: counts as logarithms and shares, no words."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, chars = max(1, len(words)), max(1, len(text))
    by_word, by_char = Counter(words), Counter(text)
    size = sum(map(len, words)) / n
    letters = sum(k for c, k in by_char.items() if c.isalpha())
    entropy = -sum(k / chars * math.log(k / chars) for k in by_char.values())

    def share(kept) -> float:
        return sum(k for c, k in by_char.items() if kept(c)) / chars

    return [
        math.log1p(len(words)), math.log1p(len(words) / max(1, len(lines))),
        size, math.log1p(max(map(len, words), default=0)), entropy, letters / chars,
        sum(k for c, k in by_char.items() if c.isupper()) / max(1, letters),
        share(str.isdigit), share(str.isspace), share(ENDINGS.__contains__),
        math.sqrt(share(SYMBOLS.__contains__)),
        # Of a text of n words, about n ** 0.8 differ.
        math.log(max(1, len(by_word)) / n ** 0.8),
        max(by_word.values(), default=0) / n,
        math.sqrt(sum(a == b for a, b in zip(words, words[1:])) / n),
        math.sqrt(1 - len(set(lines)) / max(1, len(lines))),
        # The twenty most frequent words: running text repeats its short words.
        sum(k for _, k in by_word.most_common(20)) / n,
    ]


N_STATISTICS = len(statistics(""))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, stats)`` of every row; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            found = np.array([statistics(t.as_py()) for t in batch.column(1)], np.float32)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * N_STATISTICS
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, found.reshape(-1))],
                ["id", "stats"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, "
                                "stats array<float>")


@dataclass
class KernelScore:
    """A fitted score: statistics are centred and scaled, mapped by ``waves`` and ``shifts``,
    weighed, and read off the curve ``(steps, chances)``."""
    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = fourier_features(stats, self.centre, self.scale, self.waves, self.shifts)
        # Rounded, as the last digits depend on how many rows are multiplied at once.
        return np.interp(raw @ self.weights, self.steps, self.chances).round(9)


def fourier_features(stats: np.ndarray, centre, scale, waves, shifts) -> np.ndarray:
    """Features whose inner products approximate a Gaussian kernel, and a constant one."""
    x = np.clip((stats - centre) / scale, -FAR, FAR)
    z = np.cos(x @ waves + shifts) * math.sqrt(2 / len(shifts))
    return np.concatenate([z, np.ones((len(x), 1))], axis=1)


def isotonic(x: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to ``hits / counts`` at the rising places ``x``: the middle of
    each level stretch and its height."""
    blocks: list[list[float]] = []
    for place, hit, count in zip(x, hits, counts):
        blocks.append([place * count, hit, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    at = np.array(blocks)
    return at[:, 0] / at[:, 2], at[:, 1] / at[:, 2]


def _arrays(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)


def _normal_equations(rows: DataFrame, features) -> np.ndarray:
    """Per fold, the sum of ``[z, y]`` times ``z`` over the rows ``(fold, label, stats)``."""
    size = FEATURES + 1

    def add_up(batches):
        sums = np.zeros((FOLDS, size + 1, size))
        for batch in batches:
            z = features(_arrays(batch, "stats"))
            both = np.concatenate([z, batch.column("label").to_numpy()[:, None]], axis=1)
            folds = batch.column("fold").to_numpy()
            for fold in range(FOLDS):
                sums[fold] += both[folds == fold].T @ z[folds == fold]
        ends = np.arange(FOLDS * (size + 1) + 1, dtype=np.int32) * size
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(FOLDS * (size + 1), dtype=np.int32)),
             pa.ListArray.from_arrays(ends, sums.reshape(-1))], ["line", "total"])

    def join_up(key, table):
        lists = table.column("total").combine_chunks().flatten().to_numpy().reshape(-1, size)
        # Exact sums, so that the order in which partitions arrive doesn't matter.
        total = [math.fsum(column) for column in lists.T]
        return pa.table({"line": pa.array([key[0].as_py()], pa.int32()),
                         "total": pa.array([total], pa.list_(pa.float64()))})

    schema = "line int, total array<double>"
    lines = (rows.mapInArrow(add_up, schema).groupBy("line").applyInArrow(join_up, schema)
             .toArrow().sort_by("line"))
    if not lines.num_rows:
        return np.zeros((FOLDS, size + 1, size))
    return lines.column("total").combine_chunks().flatten().to_numpy().reshape(FOLDS, size + 1, size)


def _solve(sums: np.ndarray) -> np.ndarray:
    """Ridge weights from the summed equations; the constant feature is not held back."""
    matrix, target = sums[:-1], sums[-1]
    hold = np.full(len(target), RIDGE * max(1.0, matrix[-1, -1]))
    hold[-1] = 1e-9
    return np.linalg.solve(matrix + np.diag(hold), target)


def fit_score(stats: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
              seed: int = 5) -> KernelScore:
    """Learn from all rows of ``stats`` that have a label of 0 to 1 in ``labels``.

    Rows without a label are no examples; an id with several labels has their mean. Without any
    example every text scores one half.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.avg(label_col).alias("label"))
    rows = written(stats.join(known.where("label IS NOT NULL"), "id").select(
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(FOLDS)).cast("int").alias("fold"), "label",
        "stats"), "examples")
    moments = rows.agg(*[f(F.col("stats")[i].cast("double")) for f in (F.avg, F.stddev_pop)
                         for i in range(N_STATISTICS)]).first()
    if moments[0] is None:
        nothing = np.zeros(N_STATISTICS)
        return KernelScore(nothing, nothing + 1, np.zeros((N_STATISTICS, 1)), np.zeros(1),
                           np.zeros(2), np.zeros(1), np.full(1, 0.5))
    centre = np.array(moments[:N_STATISTICS])
    scale = np.maximum(np.array(moments[N_STATISTICS:]), 1e-6)
    draw = np.random.default_rng(seed)
    # The kernel falls off over the distance of two ordinary rows.
    waves = draw.normal(size=(N_STATISTICS, FEATURES)) / math.sqrt(N_STATISTICS)
    shifts = draw.uniform(0, 2 * math.pi, FEATURES)

    def features(x: np.ndarray) -> np.ndarray:
        return fourier_features(x, centre, scale, waves, shifts)

    sums = _normal_equations(rows, features)
    others = np.stack([_solve(sums.sum(0) - sums[fold]) for fold in range(FOLDS)])

    def unseen(batches):
        for batch in batches:
            raw = (features(_arrays(batch, "stats")) * others[batch.column("fold").to_numpy()]).sum(1)
            steps = np.round(np.clip(raw, -1, 2) * STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("label")],
                                             ["step", "label"])

    curve = (rows.mapInArrow(unseen, "step int, label double").groupBy("step")
             .agg(F.count("*").alias("n"), F.sum("label").alias("hits")).toArrow().sort_by("step"))
    step, n, hits = (curve.column(c).to_numpy() for c in ("step", "n", "hits"))
    return KernelScore(centre, scale, waves, shifts, _solve(sums.sum(0)),
                       *isotonic(step / STEPS, hits, n))


def score_statistics(stats: DataFrame, model: KernelScore) -> DataFrame:
    """``(id, score)`` of every row of ``stats``: 0 to 1, the higher the likelier label 1."""
    score = model.score

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(score(_arrays(batch, "stats")))], ["id", "score"])

    return stats.mapInArrow(run, f"id {stats.schema['id'].dataType.simpleString()}, score double")


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` of every row of ``docs``, learned from the documents in ``labels``.

    The score is the chance of label 1, from the text alone. Texts are read whole, once; null
    and empty ones have the statistics of an empty text. Repeated rows score alike, an empty
    table gives no rows, and other columns are ignored.
    """
    stats = written(text_statistics(docs, id_col, text_col), "statistics")
    return score_statistics(stats, fit_score(stats, labels, label_col, id_col))
