"""Cross-checks between the refund tables: which records contradict each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import constants as K
from ..functions.ranges import well_formed
from ..session import cut_lineage
from .activation import activation_progress
from .intervals import merge_ranges, point_in_range_join, range_containment_join

_STATE = ("status", "payment_type", "bank_id", "bank_account", "person_account")


def missing_keys(users: list[DataFrame], owner: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` that some table uses but ``owner`` lacks."""
    used = reduce(DataFrame.unionByName, [u.select(key).distinct() for u in users])
    return used.where(F.col(key).isNotNull()).distinct().join(owner.select(key), key, "left_anti")


def stale_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Requests without history, or in another state than their last history row; NULL equals only NULL."""
    last = history.groupBy("request_id").agg(F.max(F.struct("history_id", *_STATE)).alias("last"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"last.{c}")) for c in _STATE])
    return requests.join(last, "request_id", "left").where(F.col("last").isNull() | ~same).select("request_id")


def stale_cards(cards: DataFrame, history: DataFrame) -> DataFrame:
    """Cards with history, but none for their current version and status; a NULL status is never recorded.

    Cards and history are counted together per version and then per card, so that a card
    with very many versions or repeated rows is summed up before it moves.
    """
    state = ["card_id", "version", "status"]
    both = (cards.select(*state, F.lit(True).alias("current"))
            .unionByName(history.select(*state, F.lit(False).alias("current"))))
    versions = both.groupBy(*state).agg(F.bool_or("current").alias("current"), F.bool_or(~F.col("current")).alias("recorded"))
    lacking = F.col("current") & (~F.col("recorded") | F.col("status").isNull())
    return (versions.groupBy("card_id").agg(F.bool_or("recorded").alias("known"), F.bool_or(lacking).alias("lacking"))
            .where("known AND lacking").select("card_id"))


def requests_not_written_off(requests: DataFrame, request_ranges: DataFrame, cards: DataFrame) -> DataFrame:
    """Committed requests with a serial that is not exactly one defective or archived card.

    No range is expanded: written-off serials are merged into runs, and a range is in order
    when one run holds all of it.
    """
    committed = requests.where(F.col("status") == K.REQ_COMMITTED).select("request_id")
    ranges = (request_ranges.where(well_formed()).join(committed, "request_id", "left_semi")
              .select("request_id", "lo", "hi").distinct())
    inside = point_in_range_join(cards.select("serial", "status"), merge_ranges(ranges), "serial", "run_lo", "run_hi")
    written_off = (inside.groupBy("serial").agg(F.count(F.lit(1)).alias("n"), F.max("status").alias("status"))
                   .where((F.col("n") == 1) & F.col("status").isin(K.CARD_ARCHIVED, K.CARD_DEFECTIVE)))
    # The join below reads the runs twice; the card table is searched once.
    runs = cut_lineage(merge_ranges(written_off, "serial", "serial"))
    in_order = range_containment_join(runs, ranges, "run_lo", "run_hi", "lo", "hi").select("request_id", "lo", "hi")
    return ranges.join(in_order, ["request_id", "lo", "hi"], "left_anti").select("request_id")


def refund_books_audit(requests: DataFrame, request_ranges: DataFrame, request_history: DataFrame, cards: DataFrame,
                       card_history: DataFrame, activations: DataFrame, queue: DataFrame) -> DataFrame:
    """One ``(rule, record_id)`` per rule and the request, activation or card that breaks it."""
    activated = requests.where(F.col("status") == K.REQ_ACTIVATED).select("request_id")
    complete = activation_progress(activations, queue, request_ranges).where("complete").select("request_id")
    broken = {
        "missing_request": missing_keys([request_ranges, request_history, activations], requests, "request_id"),
        "missing_activation": missing_keys([queue], activations, "activation_id"),
        "request_state": stale_requests(requests, request_history),
        "card_state": stale_cards(cards, card_history),
        "not_written_off": requests_not_written_off(requests, request_ranges, cards),
        "not_activated": activated.join(complete, "request_id", "left_anti"),
    }
    rows = [ids.select(F.lit(rule).alias("rule"), F.col(ids.columns[0]).alias("record_id")) for rule, ids in broken.items()]
    return reduce(DataFrame.unionByName, rows).distinct()
