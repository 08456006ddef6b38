"""Turning links between rows into groups, without ever listing all pairs of a group.

Rows that may match share a key. :func:`lay_out` puts the rows of a key side by side in
blocks of bounded size, so that no task holds a whole popular key;
:func:`spanning_forest` keeps only as many links as join the rows of a slice; and
:func:`connected_components` names each group by its smallest id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from docweave.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the session's shared checkpoint folder and read back.

    Cuts the lineage with files that outlive any executor.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lay_out(members: DataFrame, queries: DataFrame, keys: list[str], id_col: str,
            block_rows: int) -> DataFrame:
    """Members and queries of each key together, members first, in bounded blocks.

    Both inputs have the same columns. A key with more than ``block_rows`` members is split
    into blocks by a hash of ``id_col``, and its queries are copied to every block. The
    broadcast table holds only such keys: at most one row per ``block_rows`` members.
    """
    big = (members.groupBy(*keys).count().where(F.col("count") > block_rows)
           .select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    members = (members.join(F.broadcast(big), keys, "left")
               .withColumn("block", F.pmod(F.xxhash64(id_col), blocks).cast("int"))
               .withColumn("is_query", F.lit(0)))
    queries = (queries.join(F.broadcast(big), keys, "left")
               .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .withColumn("is_query", F.lit(1)))
    order = [*keys, "block", "is_query"]
    # A fixed number of tasks: comparing rows takes far longer than their size suggests.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (members.unionByName(queries).drop("blocks")
            .repartition(tasks, *keys, "block").sortWithinPartitions(*order))


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ids as the links ``a[i]``-``b[i]``, fewer than there are ids."""
    if not len(a):
        return a, b
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    child = np.flatnonzero(root != np.arange(len(ids)))
    return ids[child], ids[root[child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every id of the links ``(a, b)``.

    ``component_id`` is the smallest id that the links reach. Links are contracted to stars
    in rounds (every node hands its neighbours to the smallest one), each a few joins whose
    result is written to the shared checkpoint folder; the number of rounds grows with the
    logarithm of the longest chain.
    """
    stars = written(_oriented(edges.select("a", "b")), "components")
    while True:
        # Neighbours above a node move to the smallest node it knows.
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        low = low.select("a", F.least("a", "low").alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"),
                                                           F.col("low").alias("b")))
        large = written(_oriented(large), "components")
        # Neighbours below a node move to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low))
        small = written(_oriented(small), "components")
        if _fingerprint(small) == _fingerprint(stars):
            break
        stars = small
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


