"""Collection-level merges and the JSON dump format.

- :func:`bulk_index`: insert or wholly replace documents by id, the last write winning.
- :func:`merge_patches`: partial updates; named fields are replaced (arrays whole, an
  explicit null clears), other fields kept; patches for unknown ids come back as rejects.
- :func:`write_dump` / :func:`read_dump_hits`: JSON Lines hits with ``_index``, ``_id`` and
  ``_source``, nulls written explicitly and the id kept out of ``_source``.
- :func:`reconcile`: documents missing, extra or different between two collections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.schemas import DOCUMENT_FIELDS, FIELD_NAMES
from docweave.sources.json_arrays import read_array


def bulk_index(target: DataFrame, new: DataFrame, key: str = "id", order: str = "seq"
               ) -> DataFrame:
    """Upsert whole documents: the newest ``new`` row per key (by ``order``) replaces the
    target row, other target rows stay."""
    value_cols = [c for c in new.columns if c not in (key, order)]
    latest = (new.groupBy(key).agg(F.max_by(F.struct(*value_cols), order).alias("_r"))
              .select(key, *[F.col(f"_r.{c}").alias(c) for c in value_cols]))
    return target.join(latest.select(key), key, "left_anti").unionByName(
        latest.select(*target.columns))


def collapse_patches(patches: DataFrame, fields: list[str], key: str = "id",
                     order: str = "seq") -> DataFrame:
    """Per key, each field's value from the newest patch that sets it, and whether any does.

    ``max_by(value, when(is_set, seq))`` keeps a null value, so an explicit null clears.
    """
    aggs = []
    for f in fields:
        is_set = F.array_contains("set_fields", f)
        aggs.append(F.max_by(F.col(f), F.when(is_set, F.col(order))).alias(f))
        aggs.append(F.max(is_set.cast("int")).alias(f"_set_{f}"))
    return patches.groupBy(key).agg(*aggs)


def merge_patches(base: DataFrame, patches: DataFrame, fields: list[str], key: str = "id",
                  order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Apply partial updates to ``base``; returns ``(merged base, rejected patches)``.

    ``patches`` has the key, ``order``, ``set_fields`` and one column per field in
    ``fields``. A patch for a key missing from ``base`` is rejected, never inserted.
    """
    collapsed = collapse_patches(patches, fields, key, order)
    known = base.select(key)
    rejected = (patches.join(known, key, "left_anti")
                .select(key, order, F.lit("unknown_id").alias("reason")))
    c = collapsed.alias("c")
    b = base.alias("b")
    merged = b.join(c, F.col(f"b.{key}") == F.col(f"c.{key}"), "left")
    out = []
    for col in base.columns:
        if col in fields:
            out.append(F.when(F.coalesce(F.col(f"c._set_{col}"), F.lit(0)) == 1,
                              F.col(f"c.{col}")).otherwise(F.col(f"b.{col}")).alias(col))
        else:
            out.append(F.col(f"b.{col}"))
    return merged.select(*out), rejected


def hits(collection: DataFrame, index_name: str) -> DataFrame:
    """Dump hits of a collection: ``_index``, ``_id`` and ``_source`` (fields without id)."""
    return collection.select(F.lit(index_name).alias("_index"), F.col("id").alias("_id"),
                             F.struct(*FIELD_NAMES).alias("_source"))


def write_dump(collection: DataFrame, path: str, index_name: str) -> None:
    """Write the collection as JSON Lines hits, nulls written explicitly."""
    hits(collection, index_name).write.option("ignoreNullFields", "false").json(path)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines dump under the document schema: ``index_name, doc_id`` and fields.

    Text in any other form is an error, not a document of nulls; :func:`read_array_dump_hits`
    reads a dump that is one JSON array.
    """
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("_index", T.StringType()),
                           T.StructField("_id", T.StringType()),
                           T.StructField("_source", DOCUMENT_FIELDS)])
    raw = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return raw.select(F.col("_index").alias("index_name"), F.col("_id").alias("doc_id"),
                      *[F.col(f"_source.{f}").alias(f) for f in FIELD_NAMES])


def _hits(records: DataFrame, text: str) -> DataFrame:
    v = F.try_parse_json(text)
    return records.select(F.try_variant_get(v, "$._id", "string").alias("doc_id"),
                          F.try_variant_get(v, "$._index", "string").alias("index_name"),
                          F.to_json(F.try_variant_get(v, "$._source", "variant")).alias("source"))


def read_dump_hits(spark: SparkSession, path: str) -> DataFrame:
    """A JSON Lines dump as raw hits ``(doc_id, index_name, source)``, ``source`` being the
    ``_source`` object as JSON text, for the restore checks."""
    return _hits(spark.read.text(path), "value")


def read_array_dump_hits(spark: SparkSession, path: str) -> DataFrame:
    """The same hits from files that hold one JSON array each, however it is laid out. Text that
    is no hit gives a row of nulls, which the restore checks reject."""
    return _hits(read_array(spark, path), "text")


def _equal(a: Column, b: Column) -> Column:
    return F.coalesce(a.eqNullSafe(b), F.lit(False))


def reconcile(left: DataFrame, right: DataFrame, fields: list[str] = FIELD_NAMES,
              key: str = "id") -> DataFrame:
    """Keys where two collections disagree: ``missing`` (only right), ``extra`` (only
    left) or ``differs`` with the unequal field names in code-point order."""
    lf = left.select(key, F.lit(True).alias("_l"), *[F.col(f).alias(f"l_{f}") for f in fields])
    rf = right.select(key, F.lit(True).alias("_r"), *[F.col(f).alias(f"r_{f}") for f in fields])
    j = lf.join(rf, key, "full")
    unequal = F.array_sort(F.filter(F.array(*[
        F.when(~_equal(F.col(f"l_{f}"), F.col(f"r_{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull()))
    status = (F.when(F.col("_l").isNull(), "missing").when(F.col("_r").isNull(), "extra")
              .when(F.size(unequal) > 0, "differs"))
    both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    return (j.select(key, status.alias("status"),
                     F.when(both, unequal).otherwise(F.array().cast("array<string>"))
                     .alias("fields"))
            .where(F.col("status").isNotNull()))
