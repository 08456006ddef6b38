"""Leave rows out before a join or a grouping moves them between executors.

A join of a large table with the keys of a few rows moves the whole table, unless the keys are few
enough to copy to every executor. :func:`maybe_among` copies a bitmap of the hashed keys instead,
whose size is bounded however many keys there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the bitmap: up to 8 MB of bits and their positions. With three million keys one
# row in ten is kept without need; far more keys only make the filter less useful.
BITS = 2 ** 25


def maybe_among(rows: DataFrame, columns: list[str], keys: DataFrame, how: str = "left_semi"
                ) -> DataFrame:
    """The ``rows`` whose ``columns`` occur in ``keys``, and a few others; an exact join or
    grouping must follow. With ``how="left_anti"``, the rows that this leaves out.

    ``keys`` is read here and again by what follows, so it should be cheap to read.
    """
    place = f"pmod(xxhash64({', '.join(f'`{c}`' for c in columns)}), {BITS}L)"
    bit = "shiftleft(1L, cast({} % 64 AS int))"
    marks = (keys.select(F.expr(place).alias("_place"))
             .groupBy(F.expr("shiftright(_place, 6)").alias("_word"))
             .agg(F.bit_or(F.expr(bit.format("_place"))).alias("_bits")))
    return rows.join(F.broadcast(marks), F.expr(
        f"shiftright({place}, 6) = _word AND ({bit.format(place)} & _bits) <> 0"), how)
