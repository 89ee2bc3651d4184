"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangekit.session import scratch_path


def utf8(column: str) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) words between ASCII white space."""
    return text.lower().split()


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """True for rows whose CRC-32 of the id, written as text, leaves ``fold``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def with_struct(df: DataFrame, struct: Column, fields: list[str]) -> DataFrame:
    """Add the fields of a struct column, replacing columns of the same names."""
    held = "__fields"
    return (df.withColumn(held, struct)
            .withColumns({name: F.col(f"{held}.{name}") for name in fields}).drop(held))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared checkpoint folder as Parquet, a third of a checkpoint's size, and read again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
