"""Keyed tables stored as the rows each run brought, so an upsert costs what it brings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cauce.operators.transforms import fits_broadcast
from cauce.operators.versions import BATCH, latest_per_key
from cauce.session import stored
from cauce.sources.layers import LayerStore

RUN = "_run"
MAX_REPLACED_ROWS = 2_000_000  # rows whose keys a read sends to every task: about 100 MB


class ChangeTable:
    """A table of a ``LayerStore`` whose runs hold only their own rows.

    Reading takes the row of the newest run per key; rows with a NULL key all stay. When the
    runs since the last fold hold as many rows as the folded table, they are folded into it.
    Each fold therefore writes at most twice the rows that arrived since the one before, and
    all writes together stay within three times the rows that ever arrived. The first run that
    ``upsert`` stores counts as a fold. A fold has one row per key, so a read does not shuffle
    it: it only leaves out the keys that later runs brought.

    ``order`` names a column that decides instead of the run which row of a key is newest,
    for rows that do not arrive in time order.
    """

    def __init__(self, store: LayerStore, layer: str, table: str, keys: Sequence[str],
                 schema: StructType, order: str = RUN):
        self.store, self.layer, self.table, self.order = store, layer, table, order
        self.keys = list(keys)
        self.columns = schema.fieldNames()
        self.schema = StructType([*schema.fields, StructField(RUN, LongType(), True)])

    def upsert(self, rows: DataFrame, run_id: int) -> int:
        """Store ``rows`` (one per key) as run ``run_id`` and return how many rows were written,
        folded ones included. Repeating a run replaces its rows. A run may be older than others
        that are stored; folds of later runs are then made anew, as they lack its rows."""
        self._check_kept(run_id - 1)
        stamped = rows.select(*self.columns, F.lit(run_id).cast("bigint").alias(RUN))
        self.store.write(stamped, self.layer, self.table, run_id)
        written = self.store.count(f"{self.store.table_dir(self.layer, self.table)}/run={run_id}")
        base, *later = self.store.appended_paths(self.layer, self.table, before_run=run_id + 1)
        if not later and run_id not in self._folds():
            self.store.mark_folded(self.layer, self.table, run_id)
        repeated = base.endswith(f"/compacted={run_id}")
        due = repeated or later and self.store.count_all(later) >= self.store.count(base)
        alone = len(later) == 1 and base in self._folds().values() and self.order == RUN and not repeated
        for fold in [run_id] * bool(due) + [r for r in self._folds() if r > run_id]:
            self._fold_in(fold) if alone and fold == run_id else self._fold(fold)
            written += self.store.count(self._folds()[fold])
        return written

    def fill_in(self, rows: DataFrame, run_id: int) -> DataFrame:
        """Store ``rows`` (one per key) as run ``run_id``, which was missed while later ones were
        stored. Returns the rows that are current from now on, with ``change``: "inserted" where
        the key had no row, else "updated". Rows that a later run replaced, that say what the table
        held already, or that have no key are stored but not returned. No rows store no run.
        """
        rows = stored(rows.select(*self.columns), "missed-rows")
        current = (self._newest_of(rows.select(*self.keys))
                   .select(*self.keys, F.struct(*self.columns).alias("_held"), F.col(RUN).alias("_since")))
        differs = ~F.col("_held").eqNullSafe(F.struct(*self.columns))
        change = (F.when(F.greatest(*[F.col(k).isNull() for k in self.keys], F.lit(False)), None)
                  .when(F.col("_since").isNull(), "inserted")
                  .when((F.col("_since") <= run_id) & differs, "updated"))
        marked = stored(rows.join(current, self.keys, "left").select(*self.columns, change.alias("change")),
                        "missed-changes")
        if not marked.isEmpty():
            self.upsert(marked, run_id)
        return marked.filter("change IS NOT NULL")

    def erase(self, keys: DataFrame) -> None:
        """Remove the rows of ``keys`` from every run and every fold, so that no version holds them.
        Only folders that hold such rows are rewritten, from a copy of their other rows. The
        store must be one that this process began (``fresh``), as their old files are deleted."""
        if not self.store.fresh:
            raise ValueError(f"{self.layer}.{self.table} was not written by this process")
        few = fits_broadcast(keys)  # then the other rows stay in the order of their files
        keys = F.broadcast(keys) if few else keys

        def others(rows: DataFrame) -> DataFrame:
            return stored(rows.join(keys, self.keys, "left_anti"), "kept-rows")

        oldest = self.store.oldest_kept(self.layer, self.table)
        if any(oldest is None or r > oldest for r in self.store.run_ids(self.layer, self.table)):
            history = self.history()
            held = {r[0] for r in history.join(keys, self.keys, "left_semi").select(RUN).distinct().collect()}
            kept = others(history.filter(F.col(RUN).isin(*held)))
            emptied = held - set(self.store.write_runs(kept, self.layer, self.table, RUN, few))
            for run in emptied:
                self.store.write(kept.limit(0), self.layer, self.table, run)
        for path in [p for run, p in self._folds().items() if oldest is None or run >= oldest]:
            folded = self.store.spark.read.schema(self.schema).parquet(path)
            if not folded.join(keys, self.keys, "left_semi").isEmpty():
                self.store.rewrite(path, others(folded))

    def load(self, extracts: DataFrame, time: str = BATCH, in_files: bool = False) -> None:
        """Upsert every extract of ``extracts`` onto the table, which must be new, all in one
        write. Each becomes a run of its own, numbered by its ``time`` in microseconds. Copies
        of a row within an extract are stored, and count once when the table is read. ``in_files``
        says that ``extracts`` reads files of one extract each, so its rows need no shuffle."""
        if self.store.run_ids(self.layer, self.table):
            raise ValueError(f"{self.layer}.{self.table} has runs already; upsert onto them")
        rows = extracts.select(*self.columns, F.unix_micros(time).alias(RUN))
        if not self.store.write_runs(rows, self.layer, self.table, RUN, in_files):
            self.upsert(rows.drop(RUN), 0)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """What the table holds once all of ``rows`` have been brought."""
        return latest_per_key(rows, self.keys, self.order)

    def _newest_of(self, keys: DataFrame) -> DataFrame:
        """The current rows of ``keys``. Where these are few, no other row is shuffled."""
        keys = F.broadcast(keys) if fits_broadcast(keys, MAX_REPLACED_ROWS) else keys
        known = self.store.read_appended(self.layer, self.table, self.schema)
        return self._newest(known.join(keys, self.keys, "left_semi"))

    def _folds(self) -> dict[int, str]:
        """The folder of every fold by the last run in it, oldest first."""
        return self.store.folds(self.layer, self.table)

    def _fold(self, run_id: int) -> None:
        self.store.compact(self.layer, self.table, self.schema, run_id, fold=self._newest)

    def _fold_in(self, run_id: int) -> None:
        """Fold run ``run_id``, which holds one row per key, into the fold before it. Only the rows of
        that fold are shuffled, and the keys of the run."""
        def fold(rows: DataFrame) -> DataFrame:
            brought, folded = rows.filter(F.col(RUN) == run_id), rows.filter(F.col(RUN) != run_id)
            keys = brought.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
            return folded.join(keys, self._same_key(), "left_anti").unionByName(brought)

        self.store.compact(self.layer, self.table, self.schema, run_id, fold=fold)

    def _same_key(self) -> Column:
        """Whether a row's key is the one in the columns that start with an underscore."""
        return reduce(Column.__and__, [self._match(F.col(k), F.col(f"_{k}")) for k in self.keys])

    def _check_kept(self, run_id: int) -> None:
        oldest = self.store.oldest_kept(self.layer, self.table)
        if oldest is not None and run_id < oldest:
            raise ValueError(f"{self.layer}.{self.table} before run {oldest} has expired")

    def versions(self) -> list[int]:
        """The runs after which the table can be read, oldest first."""
        oldest = self.store.oldest_kept(self.layer, self.table)
        return [r for r in self.store.run_ids(self.layer, self.table) if oldest is None or r >= oldest]

    def expire(self, upto_run: int) -> None:
        """Delete what only versions older than the one current at ``upto_run`` need. That one
        and all later ones stay readable. Repeating it deletes nothing."""
        base = max((r for r in self.versions() if r <= upto_run), default=None)
        if base is not None and base != self.store.oldest_kept(self.layer, self.table):
            self._fold(base)
            self.store.expire(self.layer, self.table, base)

    def history(self) -> DataFrame:
        """The rows every run brought, with the run's number in ``_run``."""
        return self.store.read_runs(self.layer, self.table, self.schema)

    def brought(self, run_id: int) -> DataFrame:
        """The rows that run ``run_id`` upserted."""
        return self.store.spark.read.schema(self.schema).parquet(
            f"{self.store.table_dir(self.layer, self.table)}/run={run_id}").drop(RUN)

    def stored_rows(self, before_run: int | None = None) -> DataFrame:
        """What is stored, of runs older than ``before_run`` when given: the current row of every
        key then, and some that it had replaced."""
        return self.store.read_appended(self.layer, self.table, self.schema, before_run).drop(RUN)

    def read(self, before_run: int | None = None) -> DataFrame | None:
        """The current row of every key, as of runs older than ``before_run`` when given."""
        if before_run is not None:
            self._check_kept(before_run - 1)
        paths = self.store.appended_paths(self.layer, self.table, before_run)
        return self._current(*paths).drop(RUN) if paths else None

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """The current rows of ``keys``, which holds the key columns and no NULL."""
        return self._newest_of(keys).drop(RUN)

    def _current(self, base: str, *later: str) -> DataFrame:
        """The current row of every key in the folder ``base`` and in those of later runs."""
        def rows(*paths: str) -> DataFrame:
            return self.store.spark.read.schema(self.schema).parquet(*paths)

        if base not in self._folds().values() or later and self.store.count_all(later) > MAX_REPLACED_ROWS:
            return self._newest(rows(base, *later))
        if not later:
            return rows(base)
        folded, brought = rows(base), rows(*later)
        keys = F.broadcast(brought.select(*[F.col(k).alias(f"_{k}") for k in self.keys]).distinct())
        same = self._same_key()
        if self.order != RUN:  # a row that came earlier can still be the newest
            brought = brought.unionByName(folded.join(keys, same, "left_semi"))
        return folded.join(keys, same, "left_anti").unionByName(self._newest(brought))

    @staticmethod
    def _match(left: Column, right: Column) -> Column:
        return left == right

    def most_rows(self, before_run: int | None = None) -> int:
        """An upper bound of the rows ``read`` returns, from the counts in the file footers."""
        return self.store.count_all(self.store.appended_paths(self.layer, self.table, before_run))


class GroupTable(ChangeTable):
    """A change table whose keys have several rows each.

    A run brings all rows of a key or none, identical ones included. The newest run of a key
    hides the rows that earlier ones brought for it. A NULL key is a key like any other.
    """

    @staticmethod
    def _match(left: Column, right: Column) -> Column:
        return left.eqNullSafe(right)

    def _newest(self, rows: DataFrame) -> DataFrame:
        by_run = Window.partitionBy(*self.keys).orderBy(F.desc(self.order))
        return rows.withColumn("_age", F.rank().over(by_run)).filter("_age = 1").drop("_age")
