"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalesces small shuffle
# partitions, splits skewed join partitions, switches to broadcast joins when a
# side proves small at run time), UTC for timestamps, and ANSI-safe casts done
# explicitly with try_cast in the operators.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rangekit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage (iterative rounds, label propagation) write there,
    so a lost executor never loses a round.  The setting must name a folder
    every executor can reach; it is read from the session, never invented.
    """
    sc = spark.sparkContext
    value = (spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
             or sc.getCheckpointDir())
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a folder shared by "
                               "all executors to checkpoint into")
        # A single-machine session has no shared folder to name; its own scratch folder serves.
        value = tempfile.mkdtemp(prefix="rangekit-checkpoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for a job's own output."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
