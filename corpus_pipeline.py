"""A training corpus from raw documents, in stages that each write their result.

``STAGES`` lists the stages in order as (name, function).  A function takes
``(spark, docs, base_dir)`` and returns the documents that the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rangekit.llm import stages
from rangekit.llm.queries import read
from rangekit.session import scratch_path

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("simhash near copies", stages.drop_near_copies),
    ("repeated passages", stages.cut_repeats),
    ("benchmark decontamination", stages.drop_contaminated),
    ("source mixture", stages.mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``.

    Every stage's result is written to the shared checkpoint folder and read
    again, so a lost executor repeats part of one stage at most.
    """
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
