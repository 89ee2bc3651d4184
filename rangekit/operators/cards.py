"""Card lookups by serial: identity, face value, PIN and defect history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import constants as K


def unique_cards(cards: DataFrame, *cols: str, within: DataFrame | None = None) -> DataFrame:
    """Cards whose serial has exactly one row, with the requested columns.

    A serial held by two rows (a re-registered card) resolves to no card, as
    an exactly-one lookup does.  With ``within`` (a frame with ``serial``),
    only those serials are looked at: the card table is first semi-joined
    with them, which Spark broadcasts when the probe set is small, so the
    large table is filtered in place instead of shuffled.  The aggregate is
    partial map-side, so a serial with many rows costs no more than one with
    two.
    """
    cols = cols or ("card_id", "status", "batch_id", "balance", "pin", "version", "user_id")
    if within is not None:
        cards = cards.join(within.select("serial").distinct(), "serial", "left_semi")
    packed = F.min(F.struct(*[F.col(c) for c in cols])).alias("__card")
    return (cards.groupBy("serial").agg(F.count(F.lit(1)).alias("__n"), packed)
            .where(F.col("__n") == 1)
            .select("serial", *[F.col(f"__card.{c}").alias(c) for c in cols]))


def resolve_cards(serials: DataFrame, cards: DataFrame, archive: DataFrame | None = None,
                  as_of=None) -> DataFrame:
    """Card id and status of each serial, or ``(0, 0)`` without exactly one card row.

    A matched card keeps a NULL status as NULL.  With ``archive`` (``card_id,
    serial, status, end_ts``) a serial without a live card falls back to its
    one archive row still valid a day after ``as_of`` (``end_ts > as_of + 1
    day``); several such rows count as none.
    """
    one = unique_cards(cards, "card_id", "status", within=serials).withColumn("__hit", F.lit(True))
    j = serials.join(one, "serial", "left")
    hit = F.col("__hit").isNotNull()
    card_id, status = F.col("card_id"), F.col("status")
    if archive is not None:
        from ..functions.values import ts_lit
        valid = archive.where(F.col("end_ts") > ts_lit(as_of) + F.expr("INTERVAL 1 DAY"))
        arch = (unique_cards(valid, "card_id", "status", within=serials)
                .select("serial", F.col("card_id").alias("__acid"), F.col("status").alias("__ast"),
                        F.lit(True).alias("__ahit")))
        j = j.join(arch, "serial", "left")
        use_arch = ~hit & F.col("__ahit").isNotNull()
        card_id = F.when(use_arch, F.col("__acid")).otherwise(card_id)
        status = F.when(use_arch, F.col("__ast")).otherwise(status)
        hit = hit | use_arch
    out = (j.withColumn("card_id", F.when(hit, card_id).otherwise(F.lit(0).cast("long")))
           .withColumn("status", F.when(hit, status).otherwise(F.lit(0).cast("long"))))
    return out.drop(*[c for c in ("__hit", "__acid", "__ast", "__ahit") if c in out.columns])


def card_face_value(serials: DataFrame, cards: DataFrame, batches: DataFrame,
                    fraud: DataFrame) -> DataFrame:
    """Face value per serial: first non-zero of card balance and batch price.

    Otherwise the fraud list decides: no row gives -1, a row without price 0,
    else its price.
    """
    one = unique_cards(cards, "balance", "batch_id", within=serials)
    prices = batches.select("batch_id", F.col("price").alias("__bprice"))
    fr = fraud.select("serial", F.col("price").alias("__fprice"), F.lit(True).alias("__fhit"))
    j = (serials.join(one, "serial", "left")
         .join(prices, "batch_id", "left")
         .join(fr, "serial", "left"))
    from_card = F.coalesce(F.nullif(F.col("balance"), F.lit(0)), F.nullif(F.col("__bprice"), F.lit(0)))
    from_fraud = (F.when(F.col("__fhit").isNull(), F.lit(-1).cast("long"))
                  .otherwise(F.coalesce(F.col("__fprice"), F.lit(0).cast("long"))))
    return j.withColumn("face_value", F.coalesce(from_card, from_fraud)).drop(
        "balance", "batch_id", "__bprice", "__fprice", "__fhit")


def card_pins(serials: DataFrame, cards: DataFrame, status: int | None = None) -> DataFrame:
    """PIN per serial from the one card row with it (and ``status``, if given); else ``'0'``.

    PINs are returned as stored.
    """
    pool = cards if status is None else cards.where(F.col("status") == F.lit(status))
    one = unique_cards(pool, "pin", within=serials)
    return (serials.join(one, "serial", "left")
            .withColumn("pin", F.coalesce(F.col("pin"), F.lit("0"))))


def _history_versions(card_history: DataFrame) -> DataFrame:
    """One row per ``(card_id, version)``; exact repeats collapse."""
    return (card_history.groupBy("card_id", "version")
            .agg(F.min(F.struct("status", "start_ts", "end_ts", "user_id")).alias("h"))
            .select("card_id", "version", "h.*"))


def sold_then_defective(cards: DataFrame, card_history: DataFrame) -> DataFrame:
    """Cards now defective whose current version is defective and previous version sold.

    The previous version is the number just below; a skipped number does not
    qualify (a plain ``lag`` over recorded versions would be wrong).  Dates
    come from the history rows, the user from the card row.
    """
    h = _history_versions(card_history)
    cur = h.where(F.col("status") == K.CARD_DEFECTIVE).select(
        "card_id", "version", "start_ts", "end_ts")
    prev = h.where(F.col("status") == K.CARD_SOLD).select(
        "card_id", (F.col("version") + 1).alias("version"), F.col("start_ts").alias("sold_start_ts"))
    now = cards.where(F.col("status") == K.CARD_DEFECTIVE).select("card_id", "serial", "version", "user_id")
    return (now.join(cur, ["card_id", "version"]).join(prev, ["card_id", "version"])
            .select("card_id", "serial", "version", "start_ts", "end_ts", "sold_start_ts", "user_id"))


def refundable_defects(cards: DataFrame, card_history: DataFrame, fraud: DataFrame) -> DataFrame:
    """Defective cards sold just before the defect and not on the fraud list."""
    return (sold_then_defective(cards, card_history)
            .join(fraud.select("serial"), "serial", "left_anti")
            .select("card_id", "serial", F.col("start_ts").alias("defect_ts"),
                    F.col("sold_start_ts").alias("sold_ts"), "user_id"))
