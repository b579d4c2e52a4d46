"""Reading staged extracts with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_time"


def conform(df: DataFrame, schema: StructType, keep: tuple[str, ...] = (BATCH,)) -> DataFrame:
    """Columns of ``schema`` in order and type; a declared column the data lacks reads
    as NULL, and undeclared columns are dropped. ``keep`` columns are carried along."""
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    cols += [F.col(c) for c in keep if c in present]
    return df.select(*cols)


def read_extracts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All extracts of one table: the declared staging columns plus ``batch_time``.

    The Parquet scan reads only the declared columns, and filters on them are pushed
    to it.
    """
    return conform(spark.read.parquet(path), schema)


class Extracts:
    """The staged extracts of the ten tables under one folder, ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """Exactly as staged, every column."""
        return self.spark.read.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        from cauce.plans.specs import SPECS
        return read_extracts(self.spark, self.path(table), SPECS[table].staging_schema)
