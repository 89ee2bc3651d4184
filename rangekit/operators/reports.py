"""Money and workflow reports over requests, their ranges and their history.

Aggregates are taken before joining (ranges are summed per request first),
and history is reduced with ``min``/``max`` of a struct led by ``history_id``
so that "first" and "last" follow write order, never time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import constants as K
from ..functions.ranges import padded_serial, range_label, range_size, well_formed
from ..functions.values import date_lit
from .cards import unique_cards
from .intervals import expand_ranges, merge_ranges, point_in_range_join
from .eligibility import range_fraud_counts


def range_money(request_ranges: DataFrame) -> DataFrame:
    """Cards and money per request id present in the ranges, inverted ranges as written."""
    size = range_size()
    return request_ranges.groupBy("request_id").agg(
        F.sum(size).alias("n_cards"), F.sum(size * F.col("face_value")).alias("amount"))


def request_totals(requests: DataFrame, request_ranges: DataFrame) -> DataFrame:
    """Card count and money per request; a request without ranges shows 0 and 0."""
    zero = F.lit(0).cast("long")
    return (requests.select("request_id").join(range_money(request_ranges), "request_id", "left")
            .select("request_id", F.coalesce("n_cards", zero).alias("n_cards"),
                    F.coalesce("amount", zero).alias("amount")))


def request_denominations(request_ranges: DataFrame) -> DataFrame:
    """Cards per request and face value."""
    return request_ranges.groupBy("request_id", "face_value").agg(F.sum(range_size()).alias("n_cards"))


_STATE = ("user_id", "status", "ts")


def history_first_last(history: DataFrame, cols: Iterable[str] = _STATE) -> DataFrame:
    """Per request, the rows with the smallest and largest ``history_id``.

    Returns ``request_id, first, last`` as structs led by ``history_id``.
    Exact repeats do not change a minimum or maximum.  The aggregate is
    partial map-side, so a request with very many rows is no hot spot.
    """
    row = F.struct("history_id", *cols)
    return history.groupBy("request_id").agg(F.min(row).alias("first"), F.max(row).alias("last"))


def request_first_last(history: DataFrame, developers: Iterable[int] = K.DEVELOPER_USER_IDS) -> DataFrame:
    """First and last user, status and time per request, by history id.

    Requests first touched by a developer are left out.
    """
    fl = history_first_last(history)
    out = fl.select("request_id",
                    F.col("first.user_id").alias("first_user_id"), F.col("first.status").alias("first_status"),
                    F.col("first.ts").alias("first_ts"), F.col("last.user_id").alias("last_user_id"),
                    F.col("last.status").alias("last_status"), F.col("last.ts").alias("last_ts"))
    devs = list(developers)
    if devs:
        out = out.where(~F.col("first_user_id").isin(*devs))
    return out


def request_origin(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Current request row with its creation time and creator (first history row)."""
    first = history.groupBy("request_id").agg(F.min(F.struct("history_id", "ts", "user_id")).alias("f"))
    return (requests.join(first, "request_id")
            .select("request_id", "customer_id", "bank_id", "bank_account", "person_account", "status",
                    "payment_type", F.col("f.ts").alias("created_ts"), F.col("f.user_id").alias("creator_id")))


def card_report_base(request_ranges: DataFrame, history: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per refunded serial with its range, first/last status and request totals."""
    fl = request_first_last(history).select("request_id", "first_status", "first_ts", "first_user_id",
                                            "last_status")
    totals = request_totals(requests, request_ranges)
    # Ranges meet their request first: there are far fewer of them than serials.
    return (expand_ranges(request_ranges.join(fl, "request_id").join(totals, "request_id"))
            .select("request_id", "serial", "lo", "hi", "face_value", "first_status", "first_ts",
                    "first_user_id", "last_status", "n_cards", "amount"))


def drilldown_report(requests: DataFrame, request_ranges: DataFrame, history: DataFrame,
                     start, end, level: int = 4) -> DataFrame:
    """Total, request, range and card rows for requests created in ``[start, end]``.

    Creation is the time of the request's first history row; cancelled
    requests count.  Level 1 is one row (count = requests, amount = money,
    both NULL when there are none); level 2 one row per request (count =
    cards); level 3 one per distinct range; level 4 one per distinct
    ``(request, face value, serial)``.  Only levels up to ``level`` are
    planned, and cards are expanded only for level 4.  Rows are sorted depth
    first by request, face value, serial and level, NULLs first.
    """
    if level not in (1, 2, 3, 4):
        raise ValueError("level must be 1, 2, 3 or 4")
    origin = request_origin(requests, history).select("request_id", "created_ts", "creator_id")
    day = F.to_date("created_ts")
    kept = origin.where((day >= date_lit(start)) & (day <= date_lit(end)))
    rr = request_ranges.join(kept.select("request_id"), "request_id", "left_semi")
    size = range_size()
    null_l, null_s = F.lit(None).cast("long"), F.lit(None).cast("string")

    def shape(df, lvl, request_id, face_value, lo, hi, serial, count, amount, info):
        return df.select(F.lit(lvl).cast("int").alias("lvl"), request_id.alias("request_id"),
                         face_value.alias("face_value"), lo.alias("lo"), hi.alias("hi"),
                         serial.alias("serial"), count.alias("count"), amount.alias("amount"),
                         info.alias("info"))

    per_req = range_money(rr)
    total = kept.join(per_req, "request_id", "left").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    period = F.concat_ws(" - ", F.date_format(date_lit(start), "yyyy/MM/dd"),
                         F.date_format(date_lit(end), "yyyy/MM/dd"))
    parts = [shape(total, 1, null_l, null_l, null_l, null_l, null_l,
                   F.when(F.col("n") > 0, F.col("n")), F.col("amount"), period)]
    if level >= 2:
        fl = history_first_last(history, ("status",)).select(
            "request_id", F.col("first.status").alias("first_status"), F.col("last.status").alias("last_status"))
        req = kept.join(per_req, "request_id", "left").join(fl, "request_id", "left")
        info = F.concat_ws(" | ", F.col("request_id").cast("string"), F.col("first_status").cast("string"),
                           F.date_format("created_ts", "yyyy/MM/dd"), F.col("creator_id").cast("string"),
                           F.col("last_status").cast("string"))
        zero = F.lit(0).cast("long")
        parts.append(shape(req, 2, F.col("request_id"), null_l, null_l, null_l, null_l,
                           F.coalesce("n_cards", zero), F.coalesce("amount", zero), info))
    if level >= 3:
        rng = rr.select("request_id", "lo", "hi", "face_value").distinct()
        parts.append(shape(rng, 3, F.col("request_id"), F.col("face_value"), F.col("lo"), F.col("hi"), null_l,
                           size, size * F.col("face_value"), range_label()))
    if level >= 4:
        cards = expand_ranges(rr.select("request_id", "lo", "hi", "face_value")).select(
            "request_id", "face_value", "serial").distinct()
        parts.append(shape(cards, 4, F.col("request_id"), F.col("face_value"), null_l, null_l, F.col("serial"),
                           F.lit(1).cast("long"), F.col("face_value"), padded_serial("serial")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.asc_nulls_first("request_id"), F.asc_nulls_first("face_value"),
                       F.asc_nulls_first("serial"), F.asc("lvl"), F.asc_nulls_first("lo"),
                       F.asc_nulls_first("hi"))


def request_listing(requests: DataFrame, history: DataFrame, request_ranges: DataFrame,
                    request_id: int = 0, status: int | None = None) -> DataFrame:
    """Front-office request list: creator, creation minute and money."""
    out = request_origin(requests, history)
    if request_id:
        out = out.where(F.col("request_id") == F.lit(request_id))
    if status is not None:
        out = out.where(F.col("status") == F.lit(status))
    totals = request_totals(requests, request_ranges)
    return (out.join(totals, "request_id", "left")
            .select("request_id", "status", "creator_id",
                    F.date_format("created_ts", "dd.MM.yyyy HH:mm").alias("created_minute"),
                    "customer_id", "bank_id", "bank_account", "person_account", "payment_type",
                    "n_cards", "amount"))


def request_range_listing(request_ranges: DataFrame, fraud: DataFrame) -> DataFrame:
    """Every range with padded bounds, face value, count, sum and fraud count."""
    counted = range_fraud_counts(request_ranges.select("request_id", "lo", "hi", "face_value"), fraud)
    size = range_size()
    return counted.select("request_id", padded_serial("lo").alias("lo_text"),
                          padded_serial("hi").alias("hi_text"), "face_value", size.alias("n_cards"),
                          (size * F.col("face_value")).alias("amount"), "n_fraud")


def request_history_listing(history: DataFrame, requests: DataFrame, request_ranges: DataFrame) -> DataFrame:
    """Each history row with the request's current customer and total."""
    totals = request_totals(requests, request_ranges).select("request_id", "amount")
    current = requests.select("request_id", "customer_id").join(totals, "request_id")
    return (history.join(current, "request_id")
            .select("history_id", "request_id", "user_id",
                    F.date_format("ts", "dd.MM.yyyy HH:mm:ss").alias("ts_text"), "status", "bank_id",
                    "payment_type", "customer_id", "amount"))


def daily_refund_volume(requests: DataFrame, history: DataFrame, request_ranges: DataFrame) -> DataFrame:
    """Requests created, cancelled, cards and money per creation day."""
    origin = request_origin(requests, history).select("request_id", "status", "created_ts")
    totals = request_totals(requests, request_ranges)
    return (origin.join(totals, "request_id")
            .groupBy(F.to_date("created_ts").alias("created_date"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(F.col("status") == K.REQ_CANCELLED).alias("n_cancelled"),
                 F.sum("n_cards").alias("n_cards"), F.sum("amount").alias("amount")))


def customer_refund_totals(requests: DataFrame, request_ranges: DataFrame) -> DataFrame:
    """Requests, live requests, cards and money per customer."""
    totals = request_totals(requests, request_ranges)
    return (requests.select("request_id", "customer_id", "status").join(totals, "request_id")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(F.col("status") != K.REQ_CANCELLED).alias("n_live"),
                 F.sum("n_cards").alias("n_cards"), F.sum("amount").alias("amount")))


def monthly_write_off_money(history: DataFrame, request_ranges: DataFrame) -> DataFrame:
    """Money written off per month, by the last time each request entered status 300."""
    commit = (history.where(F.col("status") == K.REQ_COMMITTED)
              .groupBy("request_id").agg(F.max(F.struct("history_id", "ts")).alias("c")))
    zero = F.lit(0).cast("long")
    return (commit.join(range_money(request_ranges), "request_id", "left")
            .groupBy(F.trunc(F.to_date("c.ts"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum(F.coalesce("n_cards", zero)).alias("n_cards"),
                 F.sum(F.coalesce("amount", zero)).alias("amount")))


def request_status_durations(history: DataFrame) -> DataFrame:
    """Intervals spent in each status: from a row to the request's next row by id."""
    h = history.select("request_id", "history_id", "status", "ts").dropDuplicates(["request_id", "history_id"])
    w = Window.partitionBy("request_id").orderBy("history_id")
    h = h.withColumn("__next", F.lead("ts").over(w)).where(F.col("__next").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, ts, __next)")
    secs = F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(-F.floor(-micros / 1_000_000)).cast("long")
    return (h.withColumn("seconds", secs).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n_intervals"), F.sum("seconds").alias("total_seconds"),
                 F.max("seconds").alias("max_seconds")))


def card_status_transitions(card_history: DataFrame) -> DataFrame:
    """Moves between the statuses of neighbouring recorded versions of each card."""
    h = card_history.select("card_id", "version", "status").dropDuplicates(["card_id", "version"])
    w = Window.partitionBy("card_id").orderBy("version")
    t = (h.withColumn("to_status", F.lead("status").over(w)).withColumn("__next_v", F.lead("version").over(w))
         .where(F.col("__next_v").isNotNull()))
    return (t.groupBy(F.col("status").alias("from_status"), "to_status")
            .agg(F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("card_id").alias("n_cards")))


def batch_refund_exposure(live: DataFrame, cards: DataFrame, fraud: DataFrame) -> DataFrame:
    """Serials, money and fraud-listed serials claimed by live requests, per batch."""
    serials = expand_ranges(live.where(well_formed()).select("request_id", "lo", "hi", "face_value"))
    batch = unique_cards(cards, "batch_id", within=serials.select("serial"))
    flagged = fraud.select("serial", F.lit(True).alias("__fraud"))
    return (serials.join(batch, "serial", "left").join(flagged, "serial", "left")
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_serials"), F.sum("face_value").alias("amount"),
                 F.count_if(F.col("__fraud").isNotNull()).alias("n_fraud")))


def fraud_in_refunds(live: DataFrame, fraud: DataFrame) -> DataFrame:
    """Share of fraud-listed serials among the distinct serials of each live request.

    A request's ranges are merged into disjoint runs first: the distinct
    serials are the runs' total length and each fraud-listed serial falls in
    at most one run, so no serial is expanded and repeats cannot double count.
    """
    lw = live.where(well_formed()).select("request_id", "lo", "hi")
    runs = merge_ranges(lw, keys=["request_id"])
    sizes = runs.groupBy("request_id").agg(F.sum(F.col("run_hi") - F.col("run_lo") + 1).alias("n_serials"))
    hits = (point_in_range_join(fraud.select(F.col("serial").alias("__s")).distinct(), runs, "__s", "run_lo", "run_hi")
            .groupBy("request_id").agg(F.count(F.lit(1)).alias("__nf")))
    out = sizes.join(hits, "request_id", "left").select(
        "request_id", "n_serials", F.coalesce("__nf", F.lit(0).cast("long")).alias("n_fraud"))
    return out.withColumn("fraud_share", F.col("n_fraud").cast("double") / F.col("n_serials"))


def unclaimed_refundable_defects(defects: DataFrame, live: DataFrame) -> DataFrame:
    """Refundable defective cards no live request claims yet."""
    rng = live.where(well_formed()).select(F.col("lo").alias("__lo"), F.col("hi").alias("__hi")).distinct()
    claimed = point_in_range_join(defects.select(F.col("serial").alias("__s")), rng, "__s", "__lo", "__hi")
    return (defects.join(claimed.select(F.col("__s").alias("serial")).distinct(), "serial", "left_anti")
            .select("card_id", "serial", "defect_ts"))


def face_value_disagreements(cards: DataFrame, batches: DataFrame, fraud: DataFrame) -> DataFrame:
    """Per priced batch, cards and fraud rows whose price differs from the batch's."""
    priced = batches.where(F.col("price").isNotNull()).select("batch_id", "price")
    card_vals = (cards.where(F.col("balance").isNotNull() & (F.col("balance") != 0))
                 .groupBy("batch_id", "balance").agg(F.count(F.lit(1)).alias("__n")))
    cm = (card_vals.join(priced, "batch_id").where(F.col("balance") != F.col("price"))
          .groupBy("batch_id").agg(F.sum("__n").alias("n_card_mismatch")))
    fraud_vals = (fraud.where(F.col("price").isNotNull()).select("batch_id", F.col("price").alias("__fp"))
                  .groupBy("batch_id", "__fp").agg(F.count(F.lit(1)).alias("__n")))
    fm = (fraud_vals.join(priced, "batch_id").where(F.col("__fp") != F.col("price"))
          .groupBy("batch_id").agg(F.sum("__n").alias("n_fraud_mismatch")))
    zero = F.lit(0).cast("long")
    out = priced.join(cm, "batch_id", "left").join(fm, "batch_id", "left").select(
        "batch_id", "price", F.coalesce("n_card_mismatch", zero).alias("n_card_mismatch"),
        F.coalesce("n_fraud_mismatch", zero).alias("n_fraud_mismatch"))
    return out.where((F.col("n_card_mismatch") > 0) | (F.col("n_fraud_mismatch") > 0))


def daily_status_balance(history: DataFrame, requests: DataFrame, request_ranges: DataFrame) -> DataFrame:
    """Requests, cards and money in each status at the end of every day from the first to the last of the history.

    A request's status on a day is that of its largest ``history_id`` written up to then.  Each
    request is reduced to its changes of status; their sums per day and status are small and
    are added up over the days.
    """
    daily = (history.groupBy("request_id", F.to_date("ts").alias("day"))
             .agg(F.max(F.struct("history_id", "status")).alias("last")))
    by_day = Window.partitionBy("request_id").orderBy("day")
    daily = daily.withColumn("now", F.max("last").over(by_day)["status"]).withColumn("before", F.lag("now").over(by_day))
    moves = daily.where(~F.col("now").eqNullSafe(F.col("before")))
    totals = request_totals(requests, request_ranges).select("request_id", "n_cards", "amount")
    moves = moves.join(totals, "request_id", "left").na.fill(0, ["n_cards", "amount"])
    measures = {"n_requests": F.lit(1), "n_cards": F.col("n_cards"), "amount": F.col("amount")}

    def counted(status: str, sign: int) -> DataFrame:
        return moves.where(F.col(status).isNotNull()).select(
            "day", F.col(status).alias("status"), *[(sign * c).cast("long").alias(name) for name, c in measures.items()])

    sums = (counted("now", 1).unionByName(counted("before", -1)).groupBy("day", "status")
            .agg(*[F.sum(name).alias(name) for name in measures]))
    end = history.agg(F.max(F.to_date("ts"))).first()[0]
    days = sums.groupBy("status").agg(F.min("day").alias("start")).select(
        "status", F.explode(F.sequence("start", F.lit(end).cast("date"))).alias("day"))
    so_far = Window.partitionBy("status").orderBy("day")
    return (days.join(sums, ["status", "day"], "left")
            .select("day", "status", *[F.sum(name).over(so_far).alias(name) for name in measures])
            .where("n_requests > 0"))
