"""Typed scans and writes of the refund tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from .schemas import REFUND_TABLES, SCHEMAS


# Order of the typed copies of tables that are searched by serial.
BY_SERIAL = {"cards": ("serial", "card_id"), "fraud_cards": ("serial",), "activation_cards": ("serial", "activation_id")}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan by
    Catalyst, so callers select only the columns they use.
    """
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).cards``.

    The scan of a table is defined once per accessor and stays lazy, so nothing
    is read until a job runs.  A new accessor sees files added since.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._scans: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._scans:
            self._scans[name] = read_table(self.spark, self.base_dir, name)
        return self._scans[name]


def blank_to_null(df: DataFrame) -> tuple[DataFrame, object]:
    """Turn every string cell that is empty or only white space into NULL.

    Returns the cleaned frame and a column expression counting, per row, the
    cells that were blanked.  Other strings stay exactly as they are.
    """
    blank_flags = []
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            # (?U) takes in no-break and other Unicode spaces.
            is_blank = c.isNotNull() & (F.regexp_replace(c, r"(?U)^\s+$", "") == F.lit(""))
            blank_flags.append(F.when(is_blank, 1).otherwise(0))
            cols.append(F.when(is_blank, F.lit(None).cast("string")).otherwise(c).alias(field.name))
        else:
            cols.append(c)
    n_blank = reduce(lambda a, b: a + b, blank_flags) if blank_flags else F.lit(0)
    return df.select(*cols, n_blank.alias("__n_blank")), n_blank


def load_tables(spark: SparkSession, base_dir: str,
                names: tuple[str, ...] = REFUND_TABLES) -> dict[str, DataFrame]:
    """Typed scans of the named tables, blank strings turned into NULL."""
    out = {}
    for name in names:
        cleaned, _ = blank_to_null(read_table(spark, base_dir, name))
        out[name] = cleaned.drop("__n_blank")
    return out


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Append to a log table or replace a derived one, as Parquet."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    df.write.mode(mode).parquet(path)
    return path


def append_new_rows(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append rows to a log whose keys it doesn't have yet, so that a repeated run adds nothing."""
    spark = rows.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        rows = rows.join(spark.read.parquet(path).select(*key), list(key), "left_anti").select(rows.columns)
    rows.write.mode("append").parquet(path)


def check_columns(spark: SparkSession, base_dir: str, name: str) -> None:
    """Fail unless the stored table exists and has every declared column."""
    stored = set(spark.read.parquet(table_path(base_dir, name)).columns)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in stored]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")


def load_refund_tables(spark: SparkSession, base_dir: str, out_dir: str,
                       names: tuple[str, ...] = REFUND_TABLES) -> DataFrame:
    """Typed copies of the raw tables, blank strings turned into NULL.

    Each table is read with its declared schema (a missing table or column
    fails the load), written to ``out_dir/<name>.parquet``, and reported with
    its row count and the number of string cells that were blank.  Tables with
    serials are laid out by them, so that a search for a few ranges skips most files.
    """
    reports = []
    for name in names:
        check_columns(spark, base_dir, name)
        cleaned, _ = blank_to_null(read_table(spark, base_dir, name))
        typed, order = cleaned.drop("__n_blank"), BY_SERIAL.get(name)
        if order:
            typed = typed.repartitionByRange(*order).sortWithinPartitions(*order)
        write_table(typed, table_path(out_dir, name))
        reports.append(cleaned.agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.coalesce(F.sum("__n_blank"), F.lit(0)).cast("long").alias("n_blank_nulled"))
                       .select(F.lit(name).alias("table_name"), "n_rows", "n_blank_nulled"))
    return reduce(DataFrame.unionByName, reports)
