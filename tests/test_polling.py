"""Hourly polls against a simulation that polls hour by hour."""

import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from docweave.operators.changes import valid_changes
from docweave.plans import polling
from docweave.plans.store import KeyedStore
from docweave.sources.tables import read_table, scan_tables
from tests.conftest import rows_of


def simulated(changes):
    """One poll after another over a film table that takes the changes as they are committed."""
    rows = sorted(map(tuple, valid_changes(changes).select("committed_at", "seq", "op", "id",
                                                           "modified").collect()))
    hour = timedelta(hours=1)
    poll = rows[0][0].replace(minute=0, second=0, microsecond=0)
    table, done, carried, at = {}, set(), [], 0
    while at < len(rows):
        while at < len(rows) and rows[at][0] <= poll:
            _, seq, op, film, modified = rows[at]
            if seq > table.get(film, (-1,))[0]:
                table[film] = (seq, op, modified)
            at += 1
        for film, (seq, op, modified) in table.items():
            if op != "delete" and seq not in done:
                done.add(seq)
                carried.append((poll, seq, film, modified))
        poll += hour
    return carried


def test_polls_carry_late_rows_once(spark, odd):
    cat, changes = scan_tables(spark, odd), read_table(spark, odd, "film_work_changes")
    # Some made-up late commits: an earlier number committed after a later one, and whole hours.
    late = changes.withColumn("committed_at", F.when(
        F.col("seq") % 7 == 0, F.col("committed_at") + F.expr("INTERVAL 30 HOURS")).when(
        F.col("seq") % 11 == 0, F.date_trunc("hour", "committed_at")).otherwise(F.col("committed_at")))
    want = simulated(late)
    middle = sorted(p for p, *_ in want)[len(want) // 2]
    run = tempfile.mkdtemp(prefix="polls-")

    def poll(until=None, folder=run):
        return rows_of(polling.poll_films(spark, cat, late, f"{folder}/films", f"{folder}/carried",
                                          until))
    assert poll(folder=f"{run}/at-once") == rows_of(spark.createDataFrame(
        want, "poll timestamp, seq long, id string, modified timestamp"))
    first = poll(middle)
    assert 0 < len(first) < len(want)
    assert poll() == poll() == poll(folder=f"{run}/at-once")
    stores = [KeyedStore(spark, f"{folder}/films") for folder in (run, f"{run}/at-once")]
    assert rows_of(stores[0].read()) == rows_of(stores[1].read())
    assert rows_of(stores[0].read().select("id")) == rows_of(
        late.transform(valid_changes).groupBy("id").agg(F.max_by("op", "seq").alias("op"))
        .where("op <> 'delete'").select("id"))
