"""CSV seed files for the lookup tables: headerless UTF-8, every field quoted, LF line
ends, columns in table order. Values may hold commas, quotes, accents, leading zeros,
carriage returns and line feeds; a NULL is an empty unquoted field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

READ_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # A quoted value may span lines; rows end only at an LF outside quotes.
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is NULL and a quoted one is "": the parser hands back
    # nullValue for the former, so it must differ from emptyValue. NUL never occurs in
    # the seed text.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def seed_line(df: DataFrame) -> Column:
    """One seed line per row: each value quoted, inner quotes doubled, NULL empty.

    Built from column expressions rather than the CSV writer, which trims surrounding
    white space (dropping a trailing carriage return) and quotes NULLs like empty text.
    """
    fields = [
        F.when(F.col(c).isNull(), F.lit("")).otherwise(F.concat(
            F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')),
            F.lit('"')))
        for c in df.columns
    ]
    return F.concat_ws(",", *fields)


def write_seed(df: DataFrame, path: str) -> None:
    """Write ``df`` as seed files (one part file per task)."""
    df.select(seed_line(df).alias("value")).write.mode("overwrite").option(
        "lineSep", "\n").text(path)


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read seed files with a declared schema; values come back unchanged."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
