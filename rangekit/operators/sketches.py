"""Counts, shares and quantiles over whole tables.

Where an exact answer costs no more than a sketch, the exact one is used:
distinct claimed serials are the total length of the merged runs (no
expansion, no sketch error), and fraud shares are exact counts.  Quantiles
use Spark's ``percentile_approx`` (a mergeable quantile summary, built
partially per task), whose rank error at the default accuracy is 0.01%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranges import well_formed
from .intervals import merge_ranges
from .reports import request_totals

QUANTILE_ACCURACY = 10_000


def claimed_serials_by_status(requests: DataFrame, request_ranges: DataFrame) -> DataFrame:
    """Distinct serials in the well-formed ranges of the requests of each status."""
    ranged = (request_ranges.where(well_formed())
              .join(requests.select("request_id", "status"), "request_id")
              .select("status", "lo", "hi"))
    runs = merge_ranges(ranged, keys=["status"])
    counts = runs.groupBy("status").agg(F.sum(F.col("run_hi") - F.col("run_lo") + 1).alias("__n"))
    return (requests.select("status").distinct().join(counts, "status", "left")
            .select("status", F.coalesce("__n", F.lit(0)).cast("double").alias("n_serials")))


def request_amount_quantiles(requests: DataFrame, request_ranges: DataFrame,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of request money per payment type."""
    totals = request_totals(requests, request_ranges).join(requests.select("request_id", "payment_type"),
                                                           "request_id")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (totals.groupBy("payment_type").agg(F.count(F.lit(1)).alias("n_requests"), q.alias("q"))
            .select("payment_type", "n_requests", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


def fraud_share_by_batch(cards: DataFrame, fraud: DataFrame, min_cards: int = 1000) -> DataFrame:
    """Share of each large batch's card rows whose serial is fraud-listed."""
    flagged = fraud.select("serial").distinct().withColumn("__f", F.lit(1))
    per = (cards.where(F.col("batch_id").isNotNull()).select("batch_id", "serial")
           .join(flagged, "serial", "left")
           .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_cards"), F.count("__f").alias("__nf")))
    return (per.where(F.col("n_cards") >= min_cards)
            .select("batch_id", "n_cards", (F.col("__nf") / F.col("n_cards")).alias("fraud_share")))
