"""A keyed collection kept as Parquet: committed snapshots plus committed change batches.

Layout below the collection folder:

- ``data/<uuid>/``: Parquet written by one snapshot or one batch attempt;
- ``commits/<number>.json``: a record naming the data folder, the batch id and the cursors.

A write is visible only once its commit record exists, so a run stopped between writing data
and committing leaves an unreferenced folder and nothing else. Batches are numbered by their
writer. Replaying one writes a new attempt and a new commit; readers take the newest commit
per writer and batch id, so the replay replaces the earlier attempt instead of adding to it.
Nothing is ever deleted.

Several writers may update one collection. Each commit takes the next number, which only one
writer can get (:class:`RecordLog`). Rows derived from the collection are committed by
:meth:`KeyedStore.update`: if another writer has since changed what they were derived from, they
are derived anew. A retry so always means that another writer got ahead. A compaction names the
last commit it covers, and later ones stay in force beside it.

Rows carry ``seq`` (their order), ``op`` (``index`` or ``delete``) and ``commit`` (the number
that their writer expected for its commit). The current state of a key is its row with the
highest ``(seq, commit)`` when that row is not a delete. Deletes are kept when batches are
folded into a snapshot, so a late change can't bring a deleted key back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.matching import maybe_among
from docweave.plans.records import RecordLog

BASE_SEQ = -(2 ** 62)  # snapshot rows sort before every change


@dataclass
class Commit:
    """``cursors`` are all in force after the commit, ``moved`` names those it moved. A snapshot
    holds everything up to the commit ``covers``; a ``fold`` of earlier batches changes nothing."""
    number: int
    kind: str
    data: str
    cursors: dict
    moved: list[str]
    batch_id: int | None = None
    writer: str = ""
    covers: int = 0
    fold: bool = False


@dataclass
class Change:
    """Rows to commit with the cursors they move, and what they were derived from: the current
    rows of ``keys``, if any, and tables that other writers follow with the cursors ``sources``."""
    rows: DataFrame
    cursors: dict = field(default_factory=dict)
    keys: DataFrame | None = None
    sources: tuple[str, ...] = ()


class KeyedStore:
    """Snapshots and batches of keyed rows below ``path`` (see the module notes)."""

    def __init__(self, spark: SparkSession, path: str, key: str = "id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self._log = RecordLog(spark, f"{self.path}/commits")
        self._read: dict[int, Commit] = {}
        self._fixed: list[Commit] | None = None  # what reads see while a change is derived

    # --- commits ------------------------------------------------------------------------
    def _records(self, after: int) -> Iterator[Commit]:
        """All commits later than number ``after``, newest first."""
        for number in reversed(self._log.numbers()):
            if number <= after:
                return
            if number not in self._read:
                self._read[number] = Commit(**self._log.read(number))
            yield self._read[number]

    def commits(self) -> list[Commit]:
        """The commits in force, oldest first: the newest snapshot and all after what it covers."""
        if self._fixed is not None:
            return self._fixed
        found = self._in_force()
        self._read = {c.number: c for c in found}
        return found

    def _in_force(self, version: int | None = None) -> list[Commit]:
        found, covered = [], 0
        for commit in self._records(0):
            if version is not None and commit.number > version:
                continue
            if commit.number <= covered:
                break
            found.append(commit)
            covered = max(covered, commit.covers)
        return found[::-1]

    def version(self) -> int:
        """The number of the newest commit, 0 before the first."""
        cs = self.commits()
        return cs[-1].number if cs else 0

    def cursors(self) -> dict:
        """The cursor values in force (cursors only move with a commit)."""
        cs = self.commits()
        return dict(cs[-1].cursors) if cs else {}

    def has_snapshot(self) -> bool:
        return any(c.kind == "snapshot" for c in self.commits())

    def _commit(self, kind: str, data: str, cursors: dict, base: int | None = None,
                may_follow=None, **more) -> Commit | None:
        """Take the next number. If ``may_follow`` is given, it is asked about all commits after
        ``base``, and None returned if it refuses."""
        while True:
            cs = self.commits()
            last = cs[-1].number if cs else 0
            if may_follow is not None and last > base:
                if not may_follow(list(self._records(base))):
                    return None
                base = last
            commit = Commit(last + 1, kind, data, {**(cs[-1].cursors if cs else {}), **cursors},
                            sorted(cursors), **more)
            if kind == "snapshot" and not commit.fold:
                commit.covers = last
            if self._log.create(commit.number, asdict(commit)):
                return commit

    @contextmanager
    def _one_version(self) -> Iterator[int]:
        """Reads within see the collection as it is now; gives its version."""
        self._fixed = self.commits()
        try:
            yield self.version()
        finally:
            self._fixed = None

    # --- writes -------------------------------------------------------------------------
    def _write_data(self, df: DataFrame) -> str:
        name = uuid.uuid4().hex
        if "commit" not in df.columns:
            df = df.withColumn("commit", F.lit(self.version() + 1).cast("long"))
        df.write.parquet(f"{self.path}/data/{name}")
        return name

    def write_snapshot(self, rows: DataFrame, cursors: dict | None = None,
                       after: int | None = None) -> Commit | None:
        """Commit ``rows`` (key plus value columns) as the whole new state. Rows that carry a
        ``seq`` keep it, so later changes still resolve against it; others sort first.

        With ``after``, nothing is committed and None returned if that is no longer the newest
        version.
        """
        if "seq" not in rows.columns:
            rows = rows.withColumn("seq", F.lit(BASE_SEQ))
        if "op" not in rows.columns:
            rows = rows.withColumn("op", F.lit("index"))
        refuse = None if after is None else lambda newer: False
        return self._commit("snapshot", self._write_data(rows), cursors or {}, after, refuse)

    def write_batch(self, actions: DataFrame, batch_id: int | None = None,
                    cursors: dict | None = None, writer: str = "") -> Commit:
        """Commit change rows (key, ``seq``, ``op`` and value columns) that don't depend on the
        collection as a batch.

        Writing the same ``batch_id`` of the same ``writer`` again supersedes the earlier
        attempt; without an id the batch stands for itself.
        """
        return self._commit("batch", self._write_data(actions), cursors or {}, batch_id=batch_id,
                            writer=writer)

    def update(self, derive: Callable[[], Change | None], batch_id: int | None = None,
               writer: str = "") -> Commit | None:
        """Commit the batch that ``derive`` gives from the collection as it is, or nothing if it
        gives None. ``derive`` is called again whenever another writer has meanwhile changed
        what the rows were derived from."""
        while True:
            with self._one_version() as base:
                change = derive()
                if change is None:
                    return None
                data = self._write_data(change.rows)
            commit = self._commit("batch", data, change.cursors, base,
                                  lambda newer: not self._conflict(newer, change),
                                  batch_id=batch_id, writer=writer)
            if commit is not None:
                return commit

    def _conflict(self, newer: list[Commit], change: Change) -> bool:
        newer = [c for c in newer if not c.fold]
        if any(c.kind == "snapshot" for c in newer):
            return True
        if {m for c in newer for m in c.moved} & {*change.cursors, *change.sources}:
            return True
        if not newer or change.keys is None:
            return False
        theirs = self._rows([c.data for c in newer]).select(self.key)
        return not theirs.join(change.keys.select(self.key), self.key, "left_semi").isEmpty()

    def written_rows(self, commit: Commit) -> DataFrame:
        """The rows that ``commit`` wrote."""
        return self._rows([commit.data])

    def _rows(self, data: list[str]) -> DataFrame:
        """The rows of data folders in one scan, under the columns of the first."""
        first, *others = [f"{self.path}/data/{name}" for name in data]
        rows = self.spark.read.parquet(first)
        return self.spark.read.schema(rows.schema).parquet(first, *others) if others else rows

    # --- reads --------------------------------------------------------------------------
    def _live(self) -> list[Commit]:
        cs = self.commits()
        snaps = [c for c in cs if c.kind == "snapshot"]
        head = [max(snaps, key=lambda c: (c.covers, c.number))] if snaps else []
        start = head[0].covers if head else 0
        newest: dict[tuple, Commit] = {}
        for c in cs:
            if c.kind == "batch" and c.number > start:
                own = c.number if c.batch_id is None else c.batch_id
                newest[c.writer, c.batch_id is None, own] = c
        return head + sorted(newest.values(), key=lambda c: c.number)

    def changes(self) -> DataFrame | None:
        """All live rows (snapshot and batches) with ``seq``, ``op`` and ``commit``, in one
        scan; None when empty."""
        live = self._live()
        return self._rows([c.data for c in live]) if live else None

    def latest(self, keys: DataFrame | None = None, column: str | None = None,
               without: Sequence[str] = ()) -> DataFrame:
        """Each key's newest row with ``seq``, ``op`` and ``commit``, deletes included; only
        those of ``keys`` if given, or those whose ``column`` is in the one of ``keys``.
        Columns ``without`` are left out."""
        rows = self.changes()
        if rows is None:
            raise ValueError(f"collection {self.path} has no commits")
        rows = rows.drop(*without)
        if keys is not None:
            column = column or self.key
            wanted = keys.select(column)
            return self._newest(maybe_among(rows, [column], wanted)
                                .join(wanted, column, "left_semi"))
        return self._newest_of_all(rows)

    def _newest_of_all(self, rows: DataFrame) -> DataFrame:
        """Each key's newest row. Keys and positions of all rows are grouped, and hardly any row is
        moved: those that no older position may match are the newest for sure."""
        order = [c for c in ("seq", "commit") if c != self.key]
        place = [self.key, *order]
        versions = rows.groupBy(self.key).agg(
            F.sort_array(F.collect_list(F.struct(*order))).alias("at"))
        # Rows that tie with the newest are among the older ones, so that one of them is chosen.
        older = versions.select(self.key, F.explode(F.expr("slice(at, 1, size(at) - 1)")).alias("r")
                                ).select(self.key, "r.*")
        newest = versions.select(self.key, F.element_at("at", -1).alias("r")).select(self.key, "r.*")
        sure = maybe_among(rows, place, older, "left_anti")
        unsure = maybe_among(maybe_among(rows, place, older), place, newest).alias("u")
        same = [F.col(f"u.{c}").eqNullSafe(F.col(f"n.{c}")) for c in place]
        return self._newest(unsure.join(newest.alias("n"), same, "left_semi")).unionByName(sure)

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c != self.key]
        return (rows.groupBy(self.key).agg(F.max_by(F.struct(*values), F.struct("seq", "commit"))
                                           .alias("_r"))
                .select(self.key, *[F.col(f"_r.{c}").alias(c) for c in values]))

    def read(self, keys: DataFrame | None = None, keep_seq: bool = False,
             without: Sequence[str] = ()) -> DataFrame:
        """The current state: each key's newest row, deletes removed (with its ``seq`` when
        ``keep_seq``), and not the columns ``without``."""
        dropped = ["op", "commit"] + ([] if keep_seq else ["seq"])
        return self.latest(keys, without=without).where("op <> 'delete'").drop(*dropped)

    def at(self, version: int) -> KeyedStore:
        """The collection as it was at ``version``, for reading only."""
        past = KeyedStore(self.spark, self.path, self.key)
        past._fixed = past._in_force(version)
        return past

    def keys_changed(self, after: int, until: int) -> DataFrame | None:
        """The keys written after version ``after`` and up to ``until``, or None if a whole new
        state was written in between."""
        newer = [c for c in self._records(after) if c.number <= until and not c.fold]
        if any(c.kind == "snapshot" for c in newer):
            return None
        if not newer:
            return self.changes().select(self.key).limit(0)
        return self._rows([c.data for c in newer]).select(self.key).distinct()

    def compact(self) -> Commit:
        """Write each key's newest row as a new snapshot, so reads skip the batch history.
        Batches that others commit meanwhile stay in force."""
        with self._one_version() as base:
            data = self._write_data(self.latest())
        return self._commit("snapshot", data, {}, covers=base, fold=True)

    def compact_if_longer(self, max_batches: int) -> Commit | None:
        """Compact once more than ``max_batches`` batches follow the newest snapshot."""
        if len(self._live()) - 1 > max_batches:
            return self.compact()
        return None
