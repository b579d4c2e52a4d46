"""Stored layer tables (bronze, silver, gold) as Parquet run folders.

Spark cannot safely overwrite a Parquet folder it is reading from, and a merge has to
read the table it replaces. Each write therefore goes to a new run folder, and a small
run log names the current one::

    <root>/<layer>/<table>/run=<id>/      the whole table as of that run
    <root>/logs/<layer>/<table>/*.csv     run_id, write_path, write_time

A log row is appended only after its folder is committed, so readers never see a
partial table. Writing a run again (a retried job, a replayed micro-batch) overwrites
the same folder with the same rows, and merging "before run N" reads the newest run
older than N, so a replay never merges onto its own output. This assumes one writer per
table; it is not a table format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cauce.operators.merge import upsert
from cauce.session import CODEC

RUN_LOG_SCHEMA = StructType([
    StructField("run_id", LongType(), True),
    StructField("write_path", StringType(), True),
    StructField("write_time", StringType(), True),
])


class LayerStore:
    """Layer tables under ``root``.

    ``fresh=True`` declares the root new and empty (a folder made for this run), so the
    store never has to look for logs that cannot exist. Runs written through this store
    are remembered in-process; as there is one writer per table, the log on storage and
    this memory agree, and the log stays the record for other readers.
    """

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fresh = fresh
        self._written: dict[tuple[str, str], dict[int, str]] = {}
        self._counts: dict[str, int] = {}

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def log_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/logs/{layer}/{table}"

    def runs(self, layer: str, table: str) -> DataFrame | None:
        try:
            return (self.spark.read.schema(RUN_LOG_SCHEMA).option("header", True)
                    .csv(self.log_dir(layer, table)))
        except Exception as exc:  # no run written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current_path(self, layer: str, table: str, before_run: int | None = None) -> str | None:
        """Folder of the newest run, older than ``before_run`` when given."""
        if self.fresh:
            known = {r: p for r, p in self._written.get((layer, table), {}).items()
                     if before_run is None or r < before_run}
            return known[max(known)] if known else None
        runs = self.runs(layer, table)
        if runs is None:
            return None
        if before_run is not None:
            runs = runs.filter(F.col("run_id") < before_run)
        row = runs.agg(F.max_by("write_path", "run_id").alias("p")).first()
        return None if row is None else row["p"]

    def rows(self, layer: str, table: str, before_run: int | None = None) -> int | None:
        """Row count of the table's newest run. Parquet answers a count from its file
        footers, and a run never changes once written, so each is counted once."""
        path = self.current_path(layer, table, before_run)
        return None if path is None else self.count(path)

    def count(self, path: str) -> int:
        """Row count of one stored folder, read once until the folder is written again."""
        if path not in self._counts:
            self._counts[path] = self.spark.read.parquet(path).count()
        return self._counts[path]

    def count_all(self, paths: Sequence[str]) -> int:
        """Row count of several stored folders. Those not counted yet are read in one job."""
        unknown = [p for p in paths if p not in self._counts]
        if len(unknown) == 1:
            self.count(unknown.pop())
        known = sum(self._counts.get(p, 0) for p in paths)
        return known + (self.spark.read.parquet(*unknown).count() if unknown else 0)

    def read(self, layer: str, table: str, before_run: int | None = None) -> DataFrame | None:
        """The table as of its newest run (older than ``before_run`` when given)."""
        path = self.current_path(layer, table, before_run)
        return None if path is None else self.spark.read.parquet(path)

    def _log(self, layer: str, name: str, paths: dict[int, str]) -> None:
        """Append a row per run to a run log. They are made of literals, so no Python worker
        starts."""
        rows = [F.struct(F.lit(int(run)).cast("bigint").alias("run_id"), F.lit(path).alias("write_path"))
                for run, path in paths.items()]
        (self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
         .withColumn("write_time", F.current_timestamp().cast("string"))
         .write.mode("append").option("header", True).csv(self.log_dir(layer, name)))
        self._written.setdefault((layer, name), {}).update({int(r): p for r, p in paths.items()})

    def write(self, df: DataFrame, layer: str, table: str, run_id: int = 0,
              partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as run ``run_id`` of the table, log it, and return the stored rows."""
        path = f"{self.table_dir(layer, table)}/run={run_id}"
        if partition_by:  # else every task could write a file for every value
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._counts.pop(path, None)
        self._log(layer, table, {run_id: path})
        stored = self.spark.read.schema(df.schema).parquet(path)
        return stored.select(*df.columns)

    def write_runs(self, df: DataFrame, layer: str, table: str, run_column: str,
                   in_files: bool = False) -> list[int]:
        """Write the rows of every value of ``run_column`` as a run of its own, all in one job.
        Returns the runs. Rows in which it is NULL belong to no run, so there must be none.

        ``in_files`` says that ``df`` reads files that hold one run each. Its tasks then have few
        runs each, and write them without a shuffle."""
        # One number per run, which the log needs too.
        runs = [r[0] for r in df.select(run_column).distinct().orderBy(run_column).collect()]
        if runs:
            folder = self.table_dir(layer, table)
            rows = df.withColumn("run", F.col(run_column))
            ((rows if in_files else rows.hint("rebalance", "run")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
             .partitionBy("run").parquet(folder))
            paths = {run: f"{folder}/run={run}" for run in runs}
            for path in paths.values():
                self._counts.pop(path, None)
            self._log(layer, table, paths)
        return runs

    def _runs_before(self, layer: str, name: str, before_run: int | None) -> dict[int, str]:
        if self.fresh:
            runs = self._written.get((layer, name), {})
        else:
            log = self.runs(layer, name)
            runs = {} if log is None else {r.run_id: r.write_path for r in
                                           log.orderBy("write_time").select("run_id", "write_path").collect()}
        return {r: p for r, p in runs.items() if before_run is None or r < before_run}

    def run_ids(self, layer: str, table: str) -> list[int]:
        """Every run of the table, oldest first."""
        return sorted(self._runs_before(layer, table, None))

    def appended_paths(self, layer: str, table: str, before_run: int | None = None,
                       base_below: int | None = None) -> list[str]:
        """Folders holding an append-only table as of runs older than ``before_run``: the
        newest compaction among them (older than ``base_below`` when given), then every
        run after it."""
        bases = self._runs_before(layer, f"{table}-compacted", before_run)
        if base_below is not None:
            bases = {r: p for r, p in bases.items() if r < base_below}
        runs = self._runs_before(layer, table, before_run)
        if bases:
            upto = max(bases)
            return [bases[upto]] + [p for r, p in sorted(runs.items()) if r > upto]
        return [p for _, p in sorted(runs.items())]

    def compact(self, layer: str, table: str, schema, upto_run: int,
                fold: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Fold runs up to ``upto_run`` of an append-only table into one folder, so
        readers list one folder plus the runs after it. ``fold`` may drop rows that later
        ones replace. Rerunning it rewrites the same folder with the same rows."""
        # Built from older compactions and raw runs only, never from the folder it
        # replaces; raw runs are kept, so a rerun rewrites the same rows.
        paths = self.appended_paths(layer, table, before_run=upto_run + 1, base_below=upto_run)
        if not paths:
            return
        rows = fold(self.spark.read.schema(schema).parquet(*paths))
        path = f"{self.table_dir(layer, table)}/compacted={upto_run}"
        rows.write.mode("overwrite").option("compression", CODEC).parquet(path)
        self._counts.pop(path, None)
        self._log(layer, f"{table}-compacted", {upto_run: path})

    def mark_folded(self, layer: str, table: str, run: int) -> None:
        """Let the first run of an append-only table serve as its first compaction."""
        self._log(layer, f"{table}-compacted", {run: f"{self.table_dir(layer, table)}/run={run}"})

    def folds(self, layer: str, table: str) -> dict[int, str]:
        """The folder of every compaction by the last run in it, oldest first."""
        return dict(sorted(self._runs_before(layer, f"{table}-compacted", None).items()))

    def rewrite(self, path: str, rows: DataFrame) -> None:
        """Replace the rows of one stored folder by ``rows``, which must not read it."""
        rows.write.mode("overwrite").option("compression", CODEC).parquet(path)
        self._counts.pop(path, None)

    def oldest_kept(self, layer: str, table: str) -> int | None:
        """The oldest run that ``expire`` left readable; None if it never ran."""
        return max(self._runs_before(layer, f"{table}-expired", None), default=None)

    def expire(self, layer: str, table: str, run: int) -> list[str]:
        """Give up the versions of an append-only table before ``run``, which must be compacted.

        Deletes the folders that no later version needs, if this store wrote them. Returns
        those that other processes wrote, which stay for their owner to delete.
        """
        if run not in self._runs_before(layer, f"{table}-compacted", None):
            raise ValueError(f"run {run} of {layer}.{table} is not compacted")
        known = self.oldest_kept(layer, table)
        if known is not None and run <= known:
            return []
        needless = {(table, r): p for r, p in self._runs_before(layer, table, run + 1).items()
                    if known is None or r > known}
        needless |= {(f"{table}-compacted", r): p for r, p in
                     self._runs_before(layer, f"{table}-compacted", run).items()
                     if known is None or r >= known}
        # Logged first, so no reader looks for a folder that is already gone.
        self._log(layer, f"{table}-expired", {run: self.table_dir(layer, table)})
        left = []
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for (name, r), path in needless.items():
            if self._written.get((layer, name), {}).get(r) != path:
                left.append(path)
                continue
            folder = hadoop.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._counts.pop(path, None)
        return left

    def read_appended(self, layer: str, table: str, schema,
                      before_run: int | None = None) -> DataFrame | None:
        """An append-only table: the union of all its runs (older than ``before_run``).

        Each run holds only the rows that run added, so writing a run costs what that
        run adds, not the whole table. A replayed run overwrites its own folder.
        """
        paths = self.appended_paths(layer, table, before_run)
        if not paths:
            return None
        return self.spark.read.schema(schema).parquet(*paths)

    def read_runs(self, layer: str, table: str, schema) -> DataFrame:
        """The rows of every run of an append-only table that has not expired, without its
        compactions."""
        oldest = self.oldest_kept(layer, table)
        runs = {r: p for r, p in self._runs_before(layer, table, before_run=None).items()
                if oldest is None or r > oldest}
        return self.spark.read.schema(schema).parquet(*[runs[r] for r in sorted(runs)])

    def upsert(self, df: DataFrame, layer: str, table: str, keys: Sequence[str],
               run_id: int = 0, *, partition_by: Sequence[str] = (),
               change_column: str | None = None, source_is_unique: bool = False,
               order_column: str | None = None) -> DataFrame:
        """Write ``df`` onto the table: as it is when no earlier run exists (a first load
        keeps every row), else merged by ``keys`` onto the newest earlier run."""
        target = self.read(layer, table, before_run=run_id)
        if target is None:
            merged = df
            if change_column:
                merged = merged.withColumn(change_column, F.lit("inserted"))
        else:
            merged = upsert(target, df, keys, change_column=change_column,
                            source_is_unique=source_is_unique, order_column=order_column)
        return self.write(merged, layer, table, run_id, partition_by)
