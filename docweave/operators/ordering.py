"""Exact global order positions and ordered prefixes without a single-partition window.

An unpartitioned ``row_number()`` moves every row into one task. Here the rows are
range-partitioned on the ordering instead, numbered inside each partition in sorted order,
and shifted by the row counts of the partitions before them. The offsets table has one row
per partition, so broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based position column for a total order given by ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to be stable.
    The range-partitioned, locally numbered rows are checkpointed (reliably, to the
    session's checkpoint folder) before the row counts are taken, so both branches see one
    partitioning even if the range bounds were sampled again.
    """
    ranged = (df.repartitionByRange(_partitions(df, partitions), *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
              .checkpoint())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))


def with_range_bucket(df: DataFrame, order: list[Column], name: str = "_bucket",
                      partitions: int | None = None) -> DataFrame:
    """Tag rows with the index of the contiguous range of ``order`` they fall in.

    Buckets are balanced by the range partitioner's sample, so a window partitioned by the
    bucket and ordered by ``order`` handles bounded groups even when the whole table is one
    logical sequence.
    """
    return (df.repartitionByRange(_partitions(df, partitions), *order)
            .withColumn(name, F.spark_partition_id()))


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value_col`` among rows earlier in ``order_col`` order
    (null for the first row). ``order_col`` must be unique.

    Inside each range bucket a window gives the running maximum; the maximum of all earlier
    buckets comes from a one-row-per-bucket table. The bucketed rows are checkpointed so
    both use one bucket assignment.
    """
    tagged = with_range_bucket(df, [F.col(order_col)], "_bucket", partitions).checkpoint()
    inner = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local_max", F.max(value_col).over(inner))
    per_bucket = tagged.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    before = per_bucket.select("_bucket", F.max("_bucket_max").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    return (local.join(F.broadcast(before), "_bucket")
            .withColumn(name, F.greatest("_local_max", "_prior"))
            .drop("_bucket", "_local_max", "_prior"))


def first_n(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with 1-based positions.

    ``orderBy().limit()`` plans as a distributed top-k; numbering happens on at most ``n``
    rows after the limit.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
