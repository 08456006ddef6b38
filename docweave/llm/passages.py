"""Passages that repeat across documents, found by hashes of every window of words.

Each window of ``min_words`` words belongs to one content-selected position: the word group in
it whose hash is lowest, the same one in every document. The neighbouring windows of a position
make up its context. Positions whose word group occurs in one document alone are dropped, and a
context that several documents have is shared as a whole. Only what is left is compared window
by window, once per distinct context, so that copies add no work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from docweave.llm.links import written

GROUP_WORDS = 8


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 ``text``, A-Z lower-cased."""
    return np.array([xxhash.xxh64_intdigest(w) for w in text.lower().split()], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    found = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        found = found * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(found)]
    return _mixed(found)


def contexts_of(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """``(start, count, mark, context, windows)`` of the selected positions of a text.

    ``windows`` has a hash of every window of ``min_words`` words. Those from ``start``, as many
    as ``count``, have the same lowest word group, whose hash is ``mark``; ``context`` is a hash
    of them all.
    """
    if len(hashes) < min_words:
        none = np.zeros(0, np.uint64)
        return none.astype(np.int64), none.astype(np.int64), none, none, none
    groups, windows = window_hashes(hashes, GROUP_WORDS), window_hashes(hashes, min_words)
    near = np.lib.stride_tricks.sliding_window_view(groups, min_words - GROUP_WORDS + 1)
    at, start, count = np.unique(np.argmin(near, axis=1) + np.arange(len(near)),
                                 return_index=True, return_counts=True)
    # The first and the last window of a position overlap, so they hold all its words.
    context = _mixed(_mixed(windows[start] + count.astype(np.uint64)) + windows[start + count - 1])
    return start, count, groups[at], context, windows


def _raw(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def _positions(texts: DataFrame, min_words: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = [contexts_of(word_hashes(_raw(t)), min_words)[:4] for t in batch.column(1)]
            size = np.array([len(x[0]) for x in found], np.int64)
            if size.sum():
                start, count, mark, context = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(size)), size))),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(mark.view(np.int64)), pa.array(context.view(np.int64))],
                    ["id", "start", "count", "mark", "context"])

    return texts.mapInArrow(run, "id bigint, start int, count int, mark bigint, context bigint")


def _windows(texts: DataFrame, min_words: int) -> DataFrame:
    """For rows ``(id, text, contexts, shared)``: every window of the contexts listed.

    ``place`` counts the windows of a context from 0; ``shared`` says that several documents
    have the context.
    """
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                start, count, _, context, windows = contexts_of(
                    word_hashes(_raw(batch.column(1)[row])), min_words)
                wanted, shared = (np.array(batch.column(c)[row].as_py(), np.int64).view(np.uint64)
                                  for c in (2, 3))
                context, first = np.unique(context, return_index=True)
                keep = np.isin(context, wanted)
                context, start, count = context[keep], start[first[keep]], count[first[keep]]
                if not len(context):
                    continue
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows[np.repeat(start, count) + place].view(np.int64)),
                     pa.array(np.repeat(context, count).view(np.int64)),
                     pa.array(place.astype(np.int32)),
                     pa.array([batch.column(0)[row].as_py()] * len(place), pa.int64()),
                     pa.array(np.repeat(np.isin(context, shared), count))],
                    ["window", "context", "place", "id", "shared"])

    return texts.mapInArrow(run, "window bigint, context bigint, place int, id bigint, "
                                 "shared boolean")


def _shared_parts(texts: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """``(context, low, high)``: the first and last window that several documents have.

    ``high`` is null where that is the whole context.
    """
    contexts = written(found.groupBy("mark", "context").agg(
        F.min("id").alias("low"), F.max("id").alias("high")), "contexts")
    several = F.col("low") != F.col("high")
    open_marks = written(
        contexts.groupBy("mark").agg(F.min("low").alias("low"), F.max("high").alias("high"),
                                     F.bool_or(~several).alias("open"))
        .where(several & F.col("open")).select("mark"), "marks")
    listed = contexts.join(open_marks, "mark").groupBy(F.col("low").alias("id")).agg(
        F.collect_list("context").alias("contexts"),
        F.collect_list(F.when(several, F.col("context"))).alias("shared"))
    windows = written(_windows(texts.join(listed, "id"), min_words), "windows")
    common = written(
        windows.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                      F.bool_or("shared").alias("shared"))
        .where(several | F.col("shared")).select("window"), "common-windows")
    parts = (windows.where("NOT shared").join(common, "window").groupBy("context")
             .agg(F.min("place").alias("low"), F.max("place").alias("high")))
    whole = contexts.where(several).select("context", F.lit(0).alias("low"),
                                           F.lit(None).cast("int").alias("high"))
    return written(whole.union(parts), "shared-parts")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50) -> DataFrame:
    """``(id, first_word, end_word)``: runs of ``min_words`` words or more that other documents
    have too.

    Words are split at ASCII white space and compared without the case of A-Z; ``end_word``
    is exclusive, and overlapping runs are joined. Every document with such a passage is
    listed, the one that had it first included. A document that repeats only itself, a null or
    a short text gives no row. Rows that repeat an id are parts of one document. Every window of
    ``min_words`` words counts, however many documents share it or parts of it; windows are
    told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"),
                        F.col(text_col).cast("binary").alias("text")).where("id IS NOT NULL")
    found = written(_positions(texts, min_words), "positions")
    # Two windows of one position overlap, so the shared ones of a position are one span.
    spans = found.join(_shared_parts(texts, found, min_words), "context").select(
        "id", (F.col("start") + F.col("low")).cast("bigint").alias("first"),
        (F.col("start") + F.coalesce("high", F.col("count") - 1) + min_words).cast("bigint")
        .alias("last"))
    before = (Window.partitionBy("id").orderBy("first", "last")
              .rowsBetween(Window.unboundedPreceding, -1))
    so_far = Window.partitionBy("id").orderBy("first", "last")
    return (spans.withColumn("reach", F.max("last").over(before))
            .withColumn("run", F.sum(F.when(F.col("first") <= F.col("reach"), 0).otherwise(1))
                        .over(so_far))
            .groupBy("id", "run").agg(F.min("first").alias("first_word"),
                                      F.max("last").alias("end_word")).drop("run"))
