"""Near-duplicate vectors by an inverted file with product quantisation.

A coarse k-means splits the space into lists. Each vector is stored in its nearest list with
a short code of its residual, and is looked up in the ``probes`` nearest lists. There, table
look-ups give the inner product with every stored vector's reconstruction; a bound that no
vector within the threshold can miss discards most, and the exact cosine in double precision
decides the rest. Only the choice of lists is approximate: a pair is found if either vector
probes the other's list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from docweave.llm.links import connected_components, lay_out, spanning_forest, written

SAMPLE_ROWS = 20_000
MAX_LISTS = 1024
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 256
CODE_VALUES = 256


@dataclass
class Index:
    """Coarse centroids ``(lists, d)`` and per-subspace codebooks ``(parts, values, width)``."""
    centroids: np.ndarray
    codebooks: np.ndarray

    def nearest(self, unit: np.ndarray, probes: int) -> np.ndarray:
        near = unit @ self.centroids.T - 0.5 * (self.centroids ** 2).sum(axis=1)
        return np.argsort(-near, axis=1, kind="stable")[:, :probes].astype(np.int32)

    def parts(self, x: np.ndarray) -> np.ndarray:
        """``x`` padded with zeros and cut into subspaces: ``(n, parts, width)``."""
        count, _, width = self.codebooks.shape
        return np.pad(x, ((0, 0), (0, count * width - x.shape[1]))).reshape(len(x), count, width)

    def encode(self, residual: np.ndarray) -> np.ndarray:
        cut = self.parts(residual)
        return np.stack([_assign(cut[:, s], book) for s, book in enumerate(self.codebooks)],
                        axis=1).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        flat = np.stack([book[codes[:, s]] for s, book in enumerate(self.codebooks)], axis=1)
        return flat.reshape(len(codes), -1)[:, :self.centroids.shape[1]]


def _assign(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centroids.T - 0.5 * (centroids ** 2).sum(axis=1), axis=1)


def _kmeans(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centroids = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = _assign(x, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, x)
        count = np.bincount(near, minlength=len(centroids))
        used = count > 0
        centroids[used] = sums[used] / count[used, None]
    return centroids


def train_index(sample: np.ndarray, rows: int, part_width: int = 8, seed: int = 7) -> Index:
    """An index for ``rows`` vectors, fitted on unit vectors ``sample``.

    The number of lists follows the square root of ``rows``, up to :data:`MAX_LISTS`.
    """
    rng = np.random.default_rng(seed)
    lists = int(min(MAX_LISTS, max(1, round(rows ** 0.5)), max(1, len(sample) // 16)))
    centroids = _kmeans(sample, lists, rng)
    width = min(part_width, sample.shape[1])
    count = -(-sample.shape[1] // width)
    index = Index(centroids, np.zeros((count, 1, width), np.float32))
    cut = index.parts(sample - centroids[_assign(sample, centroids)])
    books = [_kmeans(cut[:, s], CODE_VALUES, rng) for s in range(count)]
    return Index(centroids, np.stack(books).astype(np.float32))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1,
                              keepdims=True) / np.abs(x).max(axis=1, keepdims=True)


def _place(vectors: DataFrame, index: Index, probes: int) -> DataFrame:
    """Each vector with its lists, nearest first, its code, and what bounds its products."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch.column("vector"))).astype(np.float32)
            lists = index.nearest(unit, probes)
            home = index.centroids[lists[:, 0]]
            codes = index.encode(unit - home)
            rebuilt = home + index.decode(codes)
            along = (unit * rebuilt).sum(axis=1)
            across = np.sqrt(np.maximum(0, (rebuilt ** 2).sum(axis=1) - along ** 2))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), batch.column("vector"),
                 pa.array(list(lists), pa.list_(pa.int32())),
                 pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(along, pa.float32()), pa.array(across, pa.float32())],
                ["id", "copies", "vector", "lists", "code", "along", "across"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "copies", "vector").mapInArrow(run, (
        f"id bigint, copies bigint, vector {kind}, lists array<int>, code binary, "
        "along float, across float"))


class _Block:
    """The stored vectors of one block of a list, and the search among them."""

    def __init__(self, index: Index, min_cosine: float):
        self.index, self.cosine, self.parts = index, min_cosine, []

    def add(self, batch: pa.RecordBatch) -> None:
        self.parts.append(batch)
        self.ready = False

    def _prepare(self) -> None:
        rows = pa.Table.from_batches(self.parts).combine_chunks().to_batches()[0]
        self.parts = [rows]
        self.id, self.copies = (rows.column(c).to_numpy() for c in ("id", "copies"))
        self.unit, self.lists = _unit(_matrix(rows.column("vector"))), _matrix(rows.column("lists"))
        codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8)
        self.codes = codes.reshape(len(self.id), -1).T
        along, across = (rows.column(c).to_numpy() for c in ("along", "across"))
        # The least product that a vector within the threshold can have with a reconstruction.
        self.least = self.cosine * along - (1 - self.cosine ** 2) ** 0.5 * across - 1e-4
        self.ready = True

    def search(self, batch: pa.RecordBatch):
        """Counts ``(id, n)`` and joining links ``(a, b)`` of the queries in ``batch``."""
        if not self.ready:
            self._prepare()
        unit = _unit(_matrix(batch.column("vector")))
        home = _matrix(batch.column("lists"))[:, 0]
        ids, copies = (batch.column(c).to_numpy() for c in ("id", "copies"))
        cut = self.index.parts(unit.astype(np.float32))
        centre = self.index.centroids[self.lists[0, 0]]
        for at in range(0, len(ids), QUERIES_AT_ONCE):
            q = slice(at, at + QUERIES_AT_ONCE)
            score = np.repeat((unit[q].astype(np.float32) @ centre)[:, None], len(self.id), 1)
            for s, book in enumerate(self.index.codebooks):
                score += (cut[q, s] @ book.T)[:, self.codes[s]]
            i, j = np.nonzero(score >= self.least)
            for part in range(0, len(i), 1 << 17):
                k, m = i[part:part + (1 << 17)] + at, j[part:part + (1 << 17)]
                near = np.einsum("nd,nd->n", unit[k], self.unit[m]) >= self.cosine
                near &= ids[k] != self.id[m]
                k, m = k[near], m[near]
                # A stored vector that doesn't look into the query's list learns of the link here.
                blind = ~(self.lists[m] == home[k][:, None]).any(axis=1)
                yield (np.concatenate([ids[k], self.id[m[blind]]]),
                       np.concatenate([self.copies[m], copies[k[blind]]]),
                       *spanning_forest(ids[k], self.id[m]))


def vector_links(placed: DataFrame, index: Index, min_cosine: float) -> DataFrame:
    """Rows ``(id, n_links, other)``: shares of link counts, and links that join the groups."""
    columns = ["id", "copies", "vector", "lists", "code", "along", "across"]
    members = placed.select(F.col("lists")[0].alias("list"), *columns)
    none = {"code": "binary", "along": "float", "across": "float"}
    queries = placed.select(F.explode("lists").alias("list"), *[
        F.lit(None).cast(none[c]).alias(c) if c in none else F.col(c) for c in columns])

    def run(batches):
        held, block = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("list", "block", "is_query")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                key, rows = tuple(keys[:2, a]), batch.slice(a, b - a)
                if key != held:
                    held, block = key, _Block(index, min_cosine)
                if not keys[2, a]:
                    block.add(rows)
                elif block.parts:
                    yield from map(_totals, block.search(rows))

    return lay_out(members, queries, ["list"], "id", BLOCK_ROWS).mapInArrow(
        run, "id bigint, n_links bigint, other bigint")


def _totals(found) -> pa.RecordBatch:
    ids, counts, a, b = found
    each, at = np.unique(ids, return_inverse=True)
    total = np.bincount(at, weights=counts, minlength=len(each)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([each, a])),
         pa.array(np.concatenate([total, np.zeros(len(a), np.int64)])),
         pa.array([None] * len(each) + b.tolist(), pa.int64())], ["id", "n_links", "other"])


def _search(vectors: DataFrame, count: int, min_cosine: float, probes: int,
            sample_rows: int) -> tuple[DataFrame, DataFrame]:
    """The distinct ones of ``count`` vectors of one length, placed in an index, and their links."""
    classes = vectors.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    sample = (vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector")
              .toArrow().combine_chunks().column("vector").combine_chunks())
    index = train_index(_unit(_matrix(sample)).astype(np.float32), count)
    placed = written(_place(classes, index, probes), "vectors")
    return placed, written(vector_links(placed, index, min_cosine), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id",
                           vector_col: str = "embedding", min_cosine: float = 0.9,
                           probes: int = 8, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(id, n_links, component_id)`` of every row of ``vectors``.

    ``n_links`` counts the other vectors at ``min_cosine`` or more, ``component_id`` is the
    smallest id reachable over links. Equal vectors are searched once and counted as often as
    they occur. Vectors of each length have an index of their own, fitted on the ``sample_rows``
    of them whose ids hash lowest, and link with each other only. Vectors that are null, empty,
    zero, or hold null or non-finite components link with nothing. Ids are expected to be
    unique; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                                & (F.abs(x) != float("inf"))), F.lit(False))
    usable = rows.where(sound & F.exists("vector", lambda x: x != 0))
    lengths = usable.groupBy(F.size("vector").alias("d")).count().orderBy("d").collect()
    alone = rows.select("id", F.lit(0).cast("bigint").alias("n_links"),
                        F.col("id").alias("component_id"))
    if not lengths:
        return alone
    searched = [_search(usable.where(F.size("vector") == r["d"]), r["count"], min_cosine, probes,
                        sample_rows) for r in lengths]
    placed, found = (reduce(DataFrame.union, x) for x in zip(*searched))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.where("other IS NOT NULL")
                                  .select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = (placed.select("id", "copies", "vector").join(counts, "id", "left")
             .join(groups, "id", "left")
             .select("vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
                     .alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    return (rows.join(named, "vector", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
