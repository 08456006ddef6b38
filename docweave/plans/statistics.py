"""Term counts of a collection, carried forward instead of counted again.

Ranking needs to know in how many documents a term occurs and how long the fields are. The counts
are kept in a store of their own with the version of the collection that they describe. To bring
them up to date, only documents written since that version are analyzed, as they were and as they
are, and the differences are added to the counts of their terms. Counts and version move in one
commit, so that a job stopped in between neither loses a change nor counts it twice, whoever
wrote to the collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.operators import search
from docweave.plans.store import Change, Commit, KeyedStore
from docweave.session import written

# The version of the collection that the counts describe.
COUNTED = "counted_version"
COMPACT_AFTER = 64


def _term_counts(documents: DataFrame, sign: int) -> DataFrame:
    """Documents and occurrences of each term, and the documents of which it is the first term in
    the field, so that those of a field's terms add up to the documents with any."""
    posts = (search.document_postings(documents).select(F.explode("postings").alias("p"))
             .select("p.field", F.posexplode("p.terms").alias("place", "term", "tf")))
    return posts.groupBy("field", "term").agg(
        (F.count(F.lit(1)) * sign).alias("documents"), (F.sum("tf") * sign).alias("occurrences"),
        (F.count_if(F.col("place") == 0) * sign).alias("holders"))


def count_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """``(id, field, term, documents, occurrences)``: what changes in the counts when the documents
    ``before`` give way to those ``after``. Rows without a term hold the totals of their field:
    documents with any term in it, and all its terms. Only counts leave the documents' tasks."""
    counts = _term_counts(after, 1)
    if before is not None:
        counts = counts.unionByName(_term_counts(before, -1))
    counts = written(counts, "changed-terms")
    terms = counts.groupBy("field", "term").agg(F.sum("documents").alias("documents"),
                                                F.sum("occurrences").alias("occurrences"))
    fields = counts.groupBy("field", F.lit(None).cast("string").alias("term")).agg(
        F.sum("holders").alias("documents"), F.sum("occurrences").alias("occurrences"))
    return (terms.unionByName(fields).where("documents <> 0 OR occurrences <> 0")
            .select(F.concat_ws(":", "field", "term").alias("id"), "*"))


def carry_statistics(collection: KeyedStore, statistics: KeyedStore) -> Commit | None:
    """Bring the counts in ``statistics`` up to the newest version of ``collection``; the first time
    they are taken from all its documents."""
    def derive() -> Change | None:
        counted, newest = statistics.cursors().get(COUNTED, 0), collection.version()
        if counted == newest:
            return None
        keys = collection.keys_changed(counted, newest)
        before = collection.at(counted).read(keys) if counted else None
        changes = count_changes(before, collection.at(newest).read(keys))
        counts = changes
        if statistics.version():
            changes = written(changes, "changed-counts")
            counts = changes.unionByName(statistics.read(changes))
        rows = counts.groupBy("id", "field", "term").agg(
            F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
        op = F.when(F.col("documents") > 0, "index").otherwise("delete")
        return Change(rows.withColumns({"seq": F.lit(newest).cast("long"), "op": op}),
                      {COUNTED: newest})

    commit = statistics.update(derive)
    statistics.compact_if_longer(COMPACT_AFTER)
    return commit


def read_statistics(statistics: KeyedStore) -> DataFrame:
    """``(field, term, films, occurrences, field_films, field_terms)``: films that hold the term in
    the field and its occurrences there, beside the field's own totals."""
    rows = statistics.read()
    # One row per analyzed field.
    fields = rows.where("term IS NULL").select(
        "field", F.col("documents").alias("field_films"), F.col("occurrences").alias("field_terms"))
    return (rows.where("term IS NOT NULL").join(F.broadcast(fields), "field")
            .select("field", "term", F.col("documents").alias("films"), "occurrences",
                    "field_films", "field_terms"))
