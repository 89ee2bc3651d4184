"""Stages of the corpus pipeline: documents in, documents kept out.

Every stage takes ``(spark, docs, base_dir)`` and returns the columns it was given.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from .decontamination import find_benchmark_passages
from .mixing import first_words, mix_sources, readings
from .queries import MIX_WEIGHTS, TOXIC_FROM, read, toxicity_model
from .passages import remove_repeats
from .simhash import simhash_groups
from .toxicity import score_toxicity


def whole_rows(docs: DataFrame) -> DataFrame:
    """Documents as one column beside their text, so that results can't replace a column."""
    return docs.select(F.struct("*").alias("document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text does not read as toxic."""
    scored = score_toxicity(whole_rows(docs), toxicity_model(spark, base_dir))
    return scored.filter(F.col("toxicity") < TOXIC_FROM).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id, then text hash.

    Rows of one id with different texts are documents of their own.  Rows without
    an id can't be told apart from others and stay.
    """
    known = docs.filter("doc_id IS NOT NULL").withColumn("__row", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    first = simhash_groups(known, doc_id="__row").filter("__row = component_id").select("__row").distinct()
    kept = known.join(first, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
    return kept.unionByName(docs.filter("doc_id IS NULL")).select(docs.columns)


@arrow_udf(StringType())
def whole_characters(texts: pa.Array) -> pa.Array:
    """UTF-8 bytes as text, without the parts of characters that a cut has left."""
    return pa.array([t.as_py().decode("utf-8", "ignore") for t in texts], pa.string())


def with_text(rows: DataFrame, changed: Column, docs: DataFrame) -> DataFrame:
    """The documents in ``document`` with the text in ``__left``; where it changed, ``n_chars`` follows it."""
    document = F.col("document").withField("text", F.col("__left"))
    if "n_chars" in docs.columns:
        count = F.when(changed, F.char_length("__left")).otherwise(F.col("document.n_chars"))
        document = document.withField("n_chars", count.cast(docs.schema["n_chars"].dataType))
    return rows.select(document.alias("document")).select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go.

    ``n_chars`` follows the text where documents have it.  Empty and null texts stay.
    """
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    cut = remove_repeats(rows).filter("size(removed) = 0 OR octet_length(kept) > 0")
    changed = F.size("removed") > 0
    left = cut.withColumn("__left", F.when(changed, whole_characters("kept")).otherwise(F.col("text")))
    return with_text(left, changed, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = find_benchmark_passages(whole_rows(docs), read(spark, base_dir, "benchmark"))
    return found.filter("n_hit = 0").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as often as a weighted mixture reads them, each time as a row.

    One document per shard may be read in part: that row has its first words only.
    Documents that the mixture does not read go.
    """
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")
    read = readings(mix_sources(rows, MIX_WEIGHTS, share=1.5))
    partly = F.col("read") < F.col("size")
    text = F.when(partly, first_words(F.col("document.text"), F.col("read"))).otherwise(F.col("document.text"))
    return with_text(read.withColumn("__left", text), partly, docs)
