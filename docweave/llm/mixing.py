"""Mixing sources to target weights, by whole documents.

Each source gets a share of the total by weight, up to a multiple of its own size. The
documents are counted by exact length; every length gives its proportional number of copies,
and a bounded knapsack over the remaining counts fits what is left of the budget. Which
documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from docweave.llm.links import written

WORD = r"[^\x20\x09-\x0D]+"
# The knapsack fits the last words of a budget, up to so many longest documents. It may keep a bit
# per word and length: fewer words are left to it where lengths are many and fit each other easily.
KNAPSACK_DOCUMENTS = 16
KNAPSACK_BITS = 2 ** 30
KNAPSACK_WORDS = 16_384
# Documents of one length are ranked in so many parts, as one length may hold most of them.
RANK_PARTS = 64


def source_targets(sizes: DataFrame, weights: list[float], total_ratio: float,
                   max_repeat: float) -> DataFrame:
    """``(source_key, source_size, target)`` for rows ``(source, source_key, size)``.

    Weights go to the sources in code-point order, null last, and repeat. The single-task
    windows hold one row per source.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", "source_key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(everything) - 1) % len(weights) + 1).cast("int"))
    # Sources fill up in order of ``limit``; the level is what the open ones get per weight.
    level = ((total_ratio * F.sum("source_size").over(whole)
              - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    return (sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("most", max_repeat * F.col("source_size"))
            .withColumn("limit", F.col("most") / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit") + 1e-9,
                                              F.col("level"))).over(whole))
            .select("source_key", "source_size",
                    F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most")
                    .alias("target")))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest ``budget``
    from below."""
    total = int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    take = np.array([int(c) * budget // total for c in counts], np.int64)
    left, spare = budget - int(sizes @ take), counts - take
    fitted = max(KNAPSACK_WORDS, min(KNAPSACK_DOCUMENTS * int(sizes.max()),
                                     KNAPSACK_BITS // len(sizes)))
    for i in np.argsort(-sizes, kind="stable"):
        if left <= fitted:
            break
        if sizes[i]:
            more = int(min(spare[i], 1, left // sizes[i]))
            take[i], spare[i], left = take[i] + more, spare[i] - more, left - more * int(sizes[i])
    for i in np.argsort(-sizes, kind="stable"):
        more = int(min(spare[i], max(0, left - fitted) // max(1, sizes[i])))
        take[i], spare[i], left = take[i] + more, spare[i] - more, left - more * int(sizes[i])
    return take + _knapsack(sizes, spare, left)


def _knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack over sums up to ``budget``: bit ``s`` of ``sums`` is set if ``s`` is met.

    Long documents come first, so that few steps reach the budget, and a step that meets no new sum
    is not kept: each one holds all earlier sums.
    """
    sums, steps, full = 1, [], (1 << (budget + 1)) - 1
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, count = int(sizes[i]), int(counts[i])
        if not size or size > budget:
            continue
        count, lot = min(count, budget // size), 1
        while count and not sums >> budget & 1:
            lot = min(lot, count)
            more = sums | sums << lot * size & full
            if more != sums:
                steps.append((i, lot, sums))
            sums = more
            count, lot = count - lot, lot * 2
    take, at = np.zeros(len(sizes), np.int64), sums.bit_length() - 1
    for i, lot, earlier in reversed(steps):
        if not earlier >> at & 1:
            take[i] += lot
            at -= lot * int(sizes[i])
    return take


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    source_size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    whole = int(target // source_size) if source_size else 0
    rows = rows.sort_values("size")
    extra = fit_budget(rows["size"].to_numpy(), rows["count"].to_numpy(),
                       round(target) - whole * source_size)
    return pd.DataFrame({"source_key": rows["source_key"], "size": rows["size"],
                         "whole": whole, "extra": extra})


def plan_mix(docs: DataFrame, weights: list[float], total_ratio: float = 1.0,
             max_repeat: int = 2, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", seed: int = 11) -> DataFrame:
    """``(id, size, source_size, target, copies)`` of every row of ``docs``.

    ``size`` counts words; ``copies`` is how often the mix takes the document, at most
    ``max_repeat`` times. Together the sources give ``total_ratio`` of all words. A null text
    has size 0, null is a source of its own, and equal inputs give equal mixes. Repeated rows
    are documents of their own.
    """
    sizes = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
        .alias("size"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
        .withColumn("part", F.pmod("draw", F.lit(RANK_PARTS))), "sizes")
    targets = written(source_targets(sizes, weights, total_ratio, max_repeat), "targets")
    parts = sizes.groupBy("source_key", "size", "part").count()
    lengths = parts.groupBy("source_key", "size").agg(F.sum("count").alias("count"))
    fitted = lengths.join(targets, "source_key").groupBy("source_key").applyInPandas(
        _fit_source, "source_key string, size bigint, whole int, extra bigint")
    earlier = (Window.partitionBy("source_key", "size").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    plan = written(parts.withColumn("skipped", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
                   .join(fitted, ["source_key", "size"]).drop("count"), "mix")
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "part")
                               .orderBy("draw", "id"))
    return (sizes.withColumn("rank", rank).join(plan, ["source_key", "size", "part"])
            .join(targets, "source_key")
            .select("id", "size", "source_size", "target",
                    (F.col("whole") + (F.col("skipped") + F.col("rank") <= F.col("extra"))
                     .cast("int")).alias("copies")))


def mix(docs: DataFrame, weights: list[float], total_ratio: float = 1.0, max_repeat: int = 2,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 11) -> DataFrame:
    """The rows of ``docs`` as often as :func:`plan_mix` takes them.

    Rows that share an id are taken equally often, as the most taken of them.
    """
    copies = (plan_mix(docs, weights, total_ratio, max_repeat, id_col, text_col, source_col, seed)
              .groupBy(F.col("id").alias(id_col)).agg(F.max("copies").alias("mix copies"))
              .where("`mix copies` > 0"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return (docs.join(copies, id_col)
            .withColumn("mix copies", F.explode(F.sequence(F.lit(1), F.col("mix copies"))))
            .select(*columns))
