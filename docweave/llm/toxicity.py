"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are overlapping pieces of words, so that inflected forms and compounds meet and every
character counts, also in scripts without spaces between words. Terms whose presence among
the examples depends on the label make up the vocabulary. The examples are held as inverted
lists in blocks, with each term's largest weight per block; blocks whose bound can't reach
the best matches so far are skipped, which leaves the nearest neighbours exact.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

MAX_EXAMPLES = 4000
# Letters and digits, with the vowel signs and accents that some scripts write as marks.
RUN = re.compile(r"[\w\u0300-\u036f\u0591-\u05c7\u064b-\u065f\u0900-\u109f\u1780-\u17ff]+")
# Chinese characters and kana, whose words are mostly one or two characters long.
SHORT_WORDS = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
BLOCK = 64
PRIOR_WEIGHT = 0.1


def stems(text: str | None) -> Counter:
    """How often each piece of a word occurs: every five characters in a row, two in Chinese and
    Japanese, or the whole word if it is shorter."""
    found = Counter()
    for run, count in Counter(RUN.findall((text or "").lower())).items():
        size = 5 if run.isascii() or not SHORT_WORDS.search(run) else 2
        for i in range(max(1, len(run) - size + 1)):
            found[run[i:i + size]] += count
    return found


@dataclass
class ExampleIndex:
    """Labelled examples as inverted lists.

    Term ``t`` has the examples ``posting[start[t, b]:start[t, b + 1]]`` of block ``b`` with
    their ``weight``, none above ``block_max[t, b]``.
    """
    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    start: np.ndarray
    posting: np.ndarray
    weight: np.ndarray
    block_max: np.ndarray
    rate: float

    @classmethod
    def fit(cls, ids, labels, counts: list[Counter], min_examples: int = 3,
            min_association: float = 20.0) -> ExampleIndex:
        """Keep terms in ``min_examples`` examples or more whose chi-square with the label
        reaches ``min_association``."""
        labels = np.asarray(labels, np.float64)
        n, positive = len(labels), labels.sum()
        seen, seen_positive = Counter(), Counter()
        for label, count in zip(labels, counts):
            seen.update(count.keys())
            if label:
                seen_positive.update(count.keys())
        names = sorted(t for t, k in seen.items() if k >= min_examples)
        k = np.array([seen[t] for t in names], float)
        hit = np.array([seen_positive[t] for t in names], float)
        spread = k * (n - k) * positive * (n - positive)
        chi = n * (hit * n - k * positive) ** 2 / np.maximum(spread, 1e-9)
        keep = (chi >= min_association) & (spread > 0)
        terms = {t: i for i, t in enumerate(np.array(names, object)[keep])}
        idf = np.log1p(n / k[keep])
        rows = [cls._vector(c, terms, idf) for c in counts]
        # Examples with the same leading term share blocks, which keeps the bounds tight.
        lead = [int(t[np.argmax(w)]) if len(t) else len(terms) for t, w in rows]
        order = sorted(range(n), key=lambda i: (lead[i], int(ids[i])))
        blocks = max(1, -(-n // BLOCK))
        found = [(t, i, w) for i, r in enumerate(order) for t, w in zip(*rows[r])]
        found.sort(key=lambda x: x[:2])
        term, posting, weight = ([x[j] for x in found] for j in range(3))
        term, posting, weight = (np.array(term, np.int64), np.array(posting, np.int64),
                                 np.array(weight, float))
        start = np.searchsorted(term * blocks + posting // BLOCK,
                                np.arange(len(terms))[:, None] * blocks + np.arange(blocks + 1))
        block_max = np.zeros((len(terms), blocks))
        np.maximum.at(block_max, (term, posting // BLOCK), weight)
        return cls(terms, idf, np.asarray(ids)[order], labels[order], start, posting, weight,
                   block_max, float(positive / n) if n else 0.0)

    @staticmethod
    def _vector(count: Counter, terms: dict[str, int], idf: np.ndarray):
        hits = [(terms[t], count[t]) for t in count.keys() & terms.keys()]
        at = np.array(sorted(hits), np.int64).reshape(-1, 2)
        weight = (1 + np.log(at[:, 1])) * idf[at[:, 0]]
        return at[:, 0], weight / (np.linalg.norm(weight) or 1.0)

    def nearest(self, count: Counter, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine above 0 (first of equals) and their cosines."""
        terms, weight = self._vector(count, self.terms, self.idf)
        best, cosine = np.zeros(0, np.int64), np.zeros(0)
        if not len(terms):
            return best, cosine
        bound = weight @ self.block_max[terms]
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(best) == k and bound[block] < cosine[-1] - 1e-12:
                break
            score = np.zeros(BLOCK)
            for t, w in zip(terms, weight):
                span = slice(self.start[t, block], self.start[t, block + 1])
                score[self.posting[span] - block * BLOCK] += w * self.weight[span]
            hit = np.flatnonzero(score > 0)
            best = np.concatenate([best, hit + block * BLOCK])
            cosine = np.concatenate([cosine, score[hit]])
            top = np.lexsort((best, -cosine))[:k]
            best, cosine = best[top], cosine[top]
        return best, cosine

    def score(self, count: Counter, k: int) -> tuple[float, np.ndarray]:
        """Share of positive votes, weighted by squared cosine, and the voters' ids.

        The examples' overall rate votes with a small weight, so that a text without known
        terms scores that rate.
        """
        best, cosine = self.nearest(count, k)
        votes = cosine ** 2
        total = float(votes @ self.labels[best]) + PRIOR_WEIGHT * self.rate
        return total / (float(votes.sum()) + PRIOR_WEIGHT), self.ids[best]


def fit_examples(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """An index of the ``max_examples`` labelled documents whose ids hash lowest.

    Rows without a label or a document are no examples; of repeated rows of an id one counts.
    """
    chosen = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
              .agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_examples))

    def run(batches):
        for batch in batches:
            counts = [stems(t) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([list(c) for c in counts],
                                                            pa.list_(pa.string())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))],
                ["id", "label", "terms", "counts"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
            .mapInArrow(run, "id bigint, label int, terms array<string>, counts array<int>")
            .toArrow().to_pylist())
    rows = sorted({r["id"]: r for r in rows}.values(), key=lambda r: r["id"])
    return ExampleIndex.fit([r["id"] for r in rows], [r["label"] for r in rows],
                            [Counter(dict(zip(r["terms"], r["counts"]))) for r in rows])


def score_texts(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id",
                text_col: str = "text", neighbours: int = 25) -> DataFrame:
    """``(id, score, evidence)`` of every row: 0 to 1, and the ids of the examples behind it.

    Null and empty texts score the examples' overall rate. Texts are read whole; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        for batch in batches:
            found = [shared.value.score(stems(t), neighbours) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e.tolist() for _, e in found], pa.list_(pa.int64()))],
                ["id", "score", "evidence"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id bigint, score double, evidence array<bigint>"))


def drop_toxic(docs: DataFrame, index: ExampleIndex, text_col: str = "text",
               min_score: float = 0.5, neighbours: int = 25) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``min_score``, as they are.

    Each row is judged by its text alone, so ids may be null or repeated. Null and empty texts
    score the examples' overall rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        for batch in batches:
            # One text at a time becomes a string: a batch may hold thousands of long ones.
            yield batch.filter(pa.array(
                [shared.value.score(stems(t.as_py()), neighbours)[0] < min_score
                 for t in batch.column(text_col)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
