"""Carried term counts against a full recount."""

import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from docweave.operators import search
from docweave.plans import  statistics
from docweave.plans.store import KeyedStore
from docweave.schemas import COLLECTION
from docweave.sources.tables import read_table
from tests.conftest import rows_of


def recounted(collection):
    films, occurrences, holders = Counter(), Counter(), defaultdict(set)
    lengths = Counter()
    for field, term, film, tf in search.postings(search.document_texts(collection)).collect():
        films[field, term] += 1
        occurrences[field, term] += tf
        holders[field].add(film)
        lengths[field] += tf
    return sorted(((f, t, n, occurrences[f, t], len(holders[f]), lengths[f])
                   for (f, t), n in films.items()), key=repr)


def test_counts_follow_every_kind_of_write(spark):
    run = tempfile.mkdtemp(prefix="counts-")
    films, counts = KeyedStore(spark, f"{run}/films"), KeyedStore(spark, f"{run}/counts")

    def rows(*titles, op="index", seq=1):
        found = [(film, title, None, 5.0, ["Drama"], [], ["Ann Lee"], [], None,
                  [("p1", "Ann Lee")], None) for film, title in titles]
        return spark.createDataFrame(found, COLLECTION).withColumns(
            {"seq": F.lit(seq).cast("long"), "op": F.lit(op)})

    def check():
        statistics.carry_statistics(films, counts)
        assert rows_of(statistics.read_statistics(counts)) == recounted(films.read())
        assert statistics.carry_statistics(films, counts) is None

    films.write_snapshot(rows(("a", "river river night"), ("b", "night"), ("c", None)))
    check()
    films.write_batch(rows(("a", "river"), ("d", "storm"), seq=2), batch_id=0, writer="w")
    check()
    # The same batch written again, then two commits and a compaction between two counts.
    films.write_batch(rows(("a", "river"), ("d", "storm"), seq=2), batch_id=0, writer="w")
    check()
    films.write_batch(rows(("d", "storm"), ("b", "night"), op="delete", seq=3))
    films.compact()
    films.write_batch(rows(("c", "night night"), seq=4))
    check()
    counts.compact()
    films.compact()
    assert rows_of(statistics.read_statistics(counts)) == recounted(films.read())
    films.write_snapshot(rows(("e", "dawn")))
    check()
    films.write_batch(rows(("e", "dawn"), op="delete", seq=9))
    check()
    assert statistics.read_statistics(counts).isEmpty()
