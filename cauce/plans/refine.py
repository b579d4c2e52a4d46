"""The layer transforms, and lazy layer tables over a folder of staged extracts.

``to_bronze`` types the staged text; ``to_silver`` applies a table's row rule and keeps
its report columns. Applying every extract in order as an upsert leaves, per key, the
row of its latest extract, and a silver table maintained by the daily job keeps, per
key, the latest version that passed its rule (rows are never deleted). Both are
computed here in one pass over all versions, which equals replaying the daily job
once per extract.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.functions.time import parse_date, parse_timestamp
from cauce.operators.transforms import in_small_tasks
from cauce.operators.versions import latest_per_key
from cauce.plans.specs import DATE, SPECS, TS, TableSpec
from cauce.session import pin_utc
from cauce.sources.extracts import BATCH, Extracts


def to_bronze(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the date columns bronze types; every other column is kept as staged."""
    parsed = {}
    for column, kind in spec.parse.items():
        if kind == TS:
            parsed[column] = parse_timestamp(column)
        elif kind == DATE:
            parsed[column] = parse_date(column)
    return staged.withColumns(parsed) if parsed else staged


def to_silver(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep rows passing the table's rule, derive, and narrow to the report columns.
    ``batch_time`` is carried along when present."""
    df = bronze
    if spec.silver_rule is not None:
        df = df.filter(spec.silver_rule())
    if spec.silver_derive is not None:
        df = spec.silver_derive(df)
    keep = list(spec.silver_columns) + ([BATCH] if BATCH in df.columns else [])
    return df.select(*keep)


def current(versions: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the version of the latest extract; ``batch_time`` is dropped."""
    return latest_per_key(versions, [spec.key], BATCH).drop(BATCH)


class Layers:
    """Bronze, silver and gold tables computed lazily from all staged extracts.

    Nothing is materialised here; each property is a DataFrame whose plan starts at the
    staged Parquet files, so Catalyst prunes columns and pushes filters into the scans.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, *,
                 extracts: Callable[[str], DataFrame] | None = None):
        """Read staged extracts from ``tables_dir``, or from ``extracts(table)``, which
        returns a table's staged rows with the declared columns and ``batch_time``."""
        pin_utc(spark)
        self.spark = spark
        if extracts is None:
            extracts = Extracts(spark, tables_dir).read
        self.read_extracts = extracts
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def _memo(self, kind: str, table: str, build) -> DataFrame:
        key = (kind, table)
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def versions(self, table: str) -> DataFrame:
        """Every staged row, typed as bronze types it, with ``batch_time``."""
        return self._memo("versions", table,
                          lambda: to_bronze(self.read_extracts(table), SPECS[table]))

    def bronze(self, table: str) -> DataFrame:
        return self._memo("bronze", table,
                          lambda: current(self.versions(table), SPECS[table]))

    def bronze_columns(self, table: str, columns: list[str]) -> DataFrame:
        """``columns`` of the bronze table. However large it is, each task holds a bounded number of
        rows, which leaves memory for what is then computed per task."""
        spec = SPECS[table]
        rows = self.versions(table).select(*dict.fromkeys([spec.key, *columns, BATCH]))
        known = self.report_input_rows
        rows = in_small_tasks(rows, known[table] if table in known else rows.count(), spec.key)
        return current(rows, spec).select(*columns)

    def silver(self, table: str) -> DataFrame:
        spec = SPECS[table]
        return self._memo("silver", table,
                          lambda: current(to_silver(self.versions(table), spec), spec))

    @cached_property
    def report_input_rows(self) -> dict[str, int]:
        """The staged rows of each table the report reads, which bound the rows of its layers.
        One job counts them all, and Parquet answers it from its file footers."""
        from cauce.plans.gold import GOLD_INPUTS
        counts = [self.versions(t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n")
                  for t in GOLD_INPUTS]
        return {r.t: r.n for r in reduce(DataFrame.union, counts).collect()}

    @cached_property
    def gold(self) -> DataFrame:
        from cauce.plans.gold import report_rows
        return report_rows(self.silver, self.report_input_rows.__getitem__)
