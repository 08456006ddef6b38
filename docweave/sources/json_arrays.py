"""Reading a large JSON array of objects with several tasks per file.

A file that is one array has no line that ends a record for certain: it may be indented or all on
one line, and strings may hold brackets. The text is read in pieces that end at closing braces,
and each piece is summed up by its quotation marks and by how far its brackets open, for both
cases, that it begins inside a string or outside. Running sums of these, first within each split of
the file and then over the few splits, tell for every piece where it begins, and so which braces
end a record. The pieces of a record are then put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.session import written


def _opened(text: Column) -> Column:
    """Opening less closing brackets outside strings, for text that begins outside one."""
    code = F.regexp_replace(text, '"[^"]*(?:"|$)', "")
    return F.length(F.regexp_replace(code, r"[^\[{]", "")) - F.length(
        F.regexp_replace(code, r"[^\]]", ""))


def _read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """``(file, split, at, text, quotes, opened)`` of every piece, in its order ``at``; ``opened``
    has one value for each beginning, outside a string and inside."""
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("text"))
    # No escape can reach over the border of two pieces, as a brace is never escaped.
    plain = F.regexp_replace("text", r"(?s)\\.", "")
    return pieces.select("*", (F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit(""))))
                         .alias("quotes"),
                         F.array(_opened(plain), _opened(F.regexp_replace(
                             plain, '^[^"]*(?:"|$)', ""))).alias("opened"))


def _before(total: Column, *order: str) -> Column:
    """The sum of ``total`` over the earlier rows of the file, or of the split."""
    window = (Window.partitionBy(*order[:-1]).orderBy(order[-1])
              .rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(F.sum(total).over(window), F.lit(0))


def read_array(spark: SparkSession, path: str) -> DataFrame:
    """``(file, number, text)``: the JSON text of every object in the arrays of the files in
    ``path``, numbered from 0 within its file.

    Text that belongs to no record, such as the rest of a file that was cut off or is no array,
    comes as a record too, which then doesn't parse. An empty array gives none.
    """
    split, at = ("file", "split"), ("file", "split", "at")
    pieces = written(_read_pieces(spark, path), "json-pieces")

    def depth_change(starts_inside: Column) -> Column:
        """Brackets opened by a piece and the brace after it, which counts outside strings."""
        ends_inside = (F.col("quotes") + starts_inside) % 2
        return F.get("opened", starts_inside) - 1 + ends_inside

    odd = (_before(F.col("quotes"), *at) % 2).cast("int")
    pieces = pieces.withColumn("odd", odd)
    splits = pieces.groupBy(*split).agg(
        F.sum("quotes").alias("quotes"), F.max("at").alias("last_at"),
        F.sum(depth_change(F.col("odd"))).alias("outside"),
        F.sum(depth_change(1 - F.col("odd"))).alias("inside"))
    begins = (splits.withColumn("starts_inside", (_before(F.col("quotes"), *split) % 2).cast("int"))
              .withColumn("opened_before", _before(F.when(F.col("starts_inside") == 0, F.col("outside"))
                                                   .otherwise(F.col("inside")), *split))
              .withColumn("last_at", F.when(F.col("split") == F.max("split").over(
                  Window.partitionBy("file")), F.col("last_at")))
              .select(*split, "starts_inside", "opened_before", "last_at"))
    inside = (F.col("odd") + F.col("starts_inside")) % 2
    change = depth_change(inside)
    depth = F.col("opened_before") + _before(change, *at) + change
    # After the last piece of a file there is no brace.
    ends = (depth == 1) & ((F.col("quotes") + inside) % 2 == 0) & ~F.col("at").eqNullSafe(
        F.col("last_at"))
    pieces = written(pieces.join(F.broadcast(begins), [*split]).select(
        *at, "text", ends.cast("int").alias("ends"),
        F.col("at").eqNullSafe(F.col("last_at")).alias("last")), "json-records")
    ended = pieces.groupBy(*split).agg(F.sum("ends").alias("ends")).select(
        *split, _before(F.col("ends"), *split).alias("earlier"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("split", "at", "text"))),
                        lambda piece: piece["text"])
    return (pieces.join(F.broadcast(ended), [*split])
            .withColumn("number", F.col("earlier") + _before(F.col("ends"), *at))
            .groupBy("file", "number").agg(F.array_join(texts, "}").alias("text"),
                                           F.max("last").alias("last"))
            .withColumn("text", F.when(F.col("last"), F.col("text")).otherwise(F.concat("text", F.lit("}"))))
            # What stands before a record: the array's beginning or a comma.
            .withColumn("text", F.regexp_replace("text", F.when(F.col("number") == 0, r"^\s*\[\s*")
                                                 .otherwise(r"^\s*,\s*"), F.lit("")))
            .where(~(F.col("last") & F.col("text").rlike(r"^\s*\]\s*$")))
            .select("file", "number", "text"))
