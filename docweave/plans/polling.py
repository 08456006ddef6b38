"""Polling a film table whose rows may be committed late.

A poll that asks for rows stamped after the last one it saw misses a row that was stamped early and
committed late. Here a poll carries whatever has become a film's current row since the poll before,
however old its stamp is. All polls that are due are worked out together, in one pass over the
changes committed since the last one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.operators import changes as chg
from docweave.plans.loading import LINKED_TABLES
from docweave.plans.store import Change, KeyedStore
from docweave.sources.tables import Catalogue
from docweave.streaming.sync import change_actions

POLL_CURSOR = "film_poll"
HOUR = 3600


def current_at_polls(changes: DataFrame, interval: int = HOUR) -> DataFrame:
    """Valid changes that are their film's newest at the first poll that sees them, with that
    ``poll``; deletions among them.

    Polls come at whole multiples of ``interval`` seconds and see what was committed until then.
    One change per film and poll is kept before the polls of a film are compared, so a film that
    is edited all the time has no more rows to compare than there are polls.
    """
    poll = F.timestamp_seconds(F.ceil(F.unix_micros("committed_at") / (interval * 1_000_000))
                               * interval)
    valid = chg.valid_changes(changes).withColumn("poll", poll)
    columns = [c for c in valid.columns if c not in ("id", "poll")]
    newest = (valid.groupBy("id", "poll").agg(F.max_by(F.struct(*columns), "seq").alias("c"))
              .select("id", "poll", "c.*"))
    before = (Window.partitionBy("id").orderBy("poll")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (newest.withColumn("newest seq", F.max("seq").over(before))
            .where(F.col("seq") == F.col("newest seq")).drop("newest seq"))


def poll_films(spark: SparkSession, cat: Catalogue, changes: DataFrame, collection: str,
               carried: str, until: datetime | None = None, interval: int = HOUR,
               index_name: str = "movies") -> DataFrame:
    """Carry the films of all polls that are due into ``collection``, and list them in ``carried``:
    ``(poll, seq, id, modified)``, every row once.

    Polls after ``until`` wait; by default all are due that see anything new. The list and the last
    poll's time are committed after the documents. A run stopped in between does these polls again,
    which writes the same documents and lists them once.
    """
    documents, listed = KeyedStore(spark, collection), KeyedStore(spark, carried, key="seq")
    last = listed.cursors().get(POLL_CURSOR)
    fresh = changes if last is None else changes.where(F.unix_micros("committed_at") > last)
    due = current_at_polls(fresh, interval)
    if until is not None:
        due = due.where(F.col("poll") <= F.lit(until))
    if documents.commits():
        # A change committed late may have been overtaken by one that an earlier poll saw.
        seen = documents.latest(due.select("id").distinct()).select("id", F.col("seq").alias("known"))
        due = due.join(seen, "id", "left").where("known IS NULL OR known <= seq").drop("known")
    due = due.checkpoint()
    newest = due.agg(F.max(F.unix_micros("poll"))).first()[0]
    if newest is not None:
        documents.update(lambda: Change(change_actions(due, cat.again(), index_name),
                                        sources=LINKED_TABLES))
        films = due.where("op <> 'delete'").select("poll", "seq", "id", "modified")
        listed.write_batch(films.withColumn("op", F.lit("index")), cursors={POLL_CURSOR: newest})
    return listed.read(keep_seq=True).select("poll", "seq", "id", "modified")
