"""Stock audits over the warehouse ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import constants as K
from ..functions.ranges import overlap_size, range_size, well_formed
from ..session import cut_lineage
from .cards import unique_cards
from .intervals import ORDER_BIN_SHIFT, merge_ranges, per_range_aggregate, point_in_range_join, range_overlap_join


def _require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise ValueError(f"{what} is empty")


def warehouse_status_mismatch(warehouse: DataFrame, cards: DataFrame,
                              expected: int = K.CARD_IN_STOCK) -> DataFrame:
    """Per warehouse range row: size, cards inside, cards in another status, alert.

    NULL statuses and serials without a card are not counted as other.
    """
    _require_rows(warehouse, "warehouse_ranges")
    pts = cards.select(F.col("serial").alias("__s"), F.col("status").alias("__st"))
    aggs = [F.count("__s").alias("n_cards"),
            F.count_if(F.col("__st").isNotNull() & (F.col("__st") != F.lit(expected))).alias("n_other")]
    out = per_range_aggregate(pts, warehouse.select("lo", "hi", "loaded_ts"), ["lo", "hi", "loaded_ts"],
                              aggs, point="__s")
    return out.select("lo", "hi", "loaded_ts", range_size().alias("size"), "n_cards", "n_other",
                      (F.col("n_other") > 0).alias("alert"))


def number_ranges(warehouse: DataFrame) -> DataFrame:
    """Number the warehouse rows from 1 in order of ``lo``, ``hi``, ``loaded_ts``.

    Rows are numbered within bins of ``lo``, and each bin is offset by the
    row count of the bins before it (a small per-bin summary), so no window
    runs over the whole table in one task.  Equal rows get separate numbers.
    """
    w = warehouse.withColumn("__b", F.shiftright("lo", ORDER_BIN_SHIFT))
    w = w.withColumn("__rn", F.row_number().over(
        Window.partitionBy("__b").orderBy("lo", "hi", "loaded_ts")))
    counts = w.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("__n")
    return w.join(offsets, "__b").withColumn("range_no", (F.col("__off") + F.col("__rn")).cast("long")).drop(
        "__b", "__rn", "__off")


def warehouse_status_audit(warehouse: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards per numbered warehouse range and status (NULL status is a group).

    A range covering no card keeps its number but gives no row.
    """
    _require_rows(warehouse, "warehouse_ranges")
    numbered = number_ranges(warehouse.select("lo", "hi", "loaded_ts"))
    distinct = numbered.select("lo", "hi").distinct()
    pts = cards.select(F.col("serial").alias("__s"), F.col("status").alias("status"))
    per_bounds = (point_in_range_join(pts, distinct, "__s")
                  .groupBy("lo", "hi", "status").agg(F.count(F.lit(1)).alias("n_cards")))
    return numbered.join(per_bounds, ["lo", "hi"]).select("range_no", "lo", "hi", "status", "n_cards")


def stock_outside_warehouse(cards: DataFrame, warehouse: DataFrame,
                            stock_status: int = K.CARD_IN_STOCK) -> DataFrame:
    """Cards in stock status that no well-formed warehouse range covers, per batch."""
    stock = cards.where(F.col("status") == F.lit(stock_status)).select("card_id", "serial", "batch_id")
    rng = (warehouse.where(well_formed()).select(F.col("lo").alias("__lo"), F.col("hi").alias("__hi"))
           .distinct())
    covered = point_in_range_join(stock.select("card_id", F.col("serial").alias("__s")), rng, "__s",
                                  "__lo", "__hi").select("card_id").distinct()
    return (stock.join(covered, "card_id", "left_anti").groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_cards"), F.min("serial").alias("min_serial"),
                 F.max("serial").alias("max_serial")))


def stock_runs(cards: DataFrame, warehouse: DataFrame, stock_status: int = K.CARD_IN_STOCK) -> DataFrame:
    """Maximal runs of consecutive serials in stock, and how far the warehouse ranges already cover them.

    A serial is in stock when exactly one card has it, in the stock status.  Returns ``lo``, ``hi``,
    ``n_covered`` (serials inside any warehouse range) and ``listed`` (a warehouse range has exactly
    these bounds).  Both sides of the overlap join are disjoint runs, so it gives no more
    pairs than there are runs.
    """
    stock = unique_cards(cards, "status").where(F.col("status") == F.lit(stock_status))
    # Read three times below, and to find the levels of the overlap join.
    runs = cut_lineage(merge_ranges(stock, "serial", "serial").select(F.col("run_lo").alias("lo"), F.col("run_hi").alias("hi")))
    covered = (range_overlap_join(runs, merge_ranges(warehouse), "lo", "hi", "run_lo", "run_hi")
               .groupBy("lo", "hi").agg(F.sum(overlap_size("lo", "hi", "run_lo", "run_hi")).alias("n_covered")))
    listed = warehouse.select("lo", "hi").distinct().withColumn("listed", F.lit(True))
    return (runs.join(covered, ["lo", "hi"], "left").join(listed, ["lo", "hi"], "left")
            .select("lo", "hi", F.coalesce("n_covered", F.lit(0).cast("long")).alias("n_covered"),
                    F.coalesce("listed", F.lit(False)).alias("listed")))
