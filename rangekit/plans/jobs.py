"""Runnable jobs: each reads the tables of one folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir, **params)``.  Parameters
default to the values used for the standard reports (``AS_OF`` and friends);
pass others to run the job for another day or period.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import constants as K
from ..functions.ranges import well_formed
from ..functions.values import ts_lit
from ..operators import activation as act
from ..operators import audit as au
from ..operators import cards as cd
from ..operators import conflicts as cf
from ..operators import eligibility as el
from ..operators import intervals as iv
from ..operators import parsing as ps
from ..operators import reports as rp
from ..operators import sketches as sk
from ..operators import warehouse as wh
from ..operators import workflow as wf
from ..session import cut_lineage, scratch_path
from ..sources.tables import Tables, append_new_rows, load_refund_tables as _load_refund_tables, table_path
from ..streaming import jobs as st

AS_OF = datetime(2024, 2, 1)
DEFECT_SINCE = datetime(2018, 7, 5)
DEFECT_MAKER = 1058
REPORT_START = date(2018, 1, 1)
REPORT_END = date(2023, 12, 31)


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# ---- parsing and candidates -------------------------------------------------

def parsed_submissions(t: Tables, keep=("submission_id",)) -> DataFrame:
    return ps.parse_range_lists(t.range_submissions, keep=keep)


def parse_range_lists(spark, base_dir) -> DataFrame:
    """Positioned ranges and parse codes of every submission's range list."""
    return parsed_submissions(_t(spark, base_dir)).select("submission_id", "pos", "lo", "hi", "code")


def normalize_ranges(spark, base_dir) -> DataFrame:
    """Candidates from the parsed lists, bounds filled, sized, labelled and flagged."""
    cands = ps.submission_candidates(parsed_submissions(_t(spark, base_dir)), with_stand_in=True)
    return ps.normalize_ranges(cands).select("submission_id", "pos", "lo", "hi", "size", "label", "code")


def check_ranges_full(t: Tables, kept: list | None = None) -> DataFrame:
    """Verdict of every submitted range with all diagnostic columns."""
    cands = ps.submission_candidates(parsed_submissions(t))
    live = cf.active_ranges(t.request_ranges, t.requests)
    return el.check_ranges(cands, t.cards, t.fraud_cards, t.card_history, t.batches, live, t.warehouse_ranges, kept=kept)


CHECK_COLUMNS = ("submission_id", "pos", "lo", "hi", "size", "code", "action", "n_cards", "amount")
AUDIT_KEY = ("submission_id", "pos", "action")


def check_ranges(spark, base_dir, out_dir: str | None = None, log_path: str | None = None) -> DataFrame:
    """Range check: one verdict per submitted range.

    Writes the verdicts, with a flag for ranges that touch warehouse stock, and
    appends what was asked and answered to the audit log at ``log_path``.
    """
    t, kept = _t(spark, base_dir), []
    out_dir = out_dir or scratch_path(spark, "range-check")
    verdicts = _written(spark, out_dir, {"verdicts": check_ranges_full(t, kept).select(*CHECK_COLUMNS, "warehouse_flag")})
    for frame in kept:
        frame.unpersist()
    append_new_rows(wf.audit_events(verdicts, t.range_submissions), log_path or table_path(out_dir, "audit_log"), AUDIT_KEY)
    return verdicts.select(*CHECK_COLUMNS)


def audit_events(spark, base_dir, log_path: str | None = None) -> DataFrame:
    """Audit rows for every range-check verdict, appended to the log at ``log_path`` unless it has them."""
    out_dir = scratch_path(spark, "audited-ranges")
    log_path = log_path or table_path(out_dir, "audit_log")
    verdicts = check_ranges(spark, base_dir, out_dir, log_path)
    return wf.audit_events(verdicts, _t(spark, base_dir).range_submissions)


# ---- card lookups -----------------------------------------------------------

def _request_serials(t: Tables) -> DataFrame:
    return iv.expand_ranges(t.request_ranges.select("lo", "hi")).select("serial").distinct()


def resolve_card_serials(spark, base_dir) -> DataFrame:
    """Card id and status of every serial named by a request range."""
    t = _t(spark, base_dir)
    return cd.resolve_cards(_request_serials(t), t.cards).select("serial", "card_id", "status")


def card_face_values(spark, base_dir) -> DataFrame:
    """Face value of every serial named by a request range."""
    t = _t(spark, base_dir)
    return cd.card_face_value(_request_serials(t), t.cards, t.batches, t.fraud_cards).select("serial", "face_value")


def card_pins(spark, base_dir, status: int | None = None) -> DataFrame:
    """PIN of every queued activation card."""
    t = _t(spark, base_dir)
    serials = t.activation_cards.select("serial").distinct()
    return cd.card_pins(serials, t.cards, status).select("serial", "pin")


def sold_then_defective(spark, base_dir) -> DataFrame:
    """Cards now defective right after being sold."""
    t = _t(spark, base_dir)
    return cd.sold_then_defective(t.cards, t.card_history)


def refresh_refundable_defects(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Snapshot of refundable defective cards, written anew."""
    t = _t(spark, base_dir)
    return _written(spark, out_dir or scratch_path(spark, "refundable-defects"), {
        "verdicts": cd.refundable_defects(t.cards, t.card_history, t.fraud_cards)})


# ---- per-range profiles -----------------------------------------------------

def range_fraud_counts(spark, base_dir) -> DataFrame:
    """Fraud-listed serials per request range."""
    t = _t(spark, base_dir)
    return el.range_fraud_counts(t.request_ranges, t.fraud_cards).select("request_id", "lo", "hi", "n_fraud", "note")


def range_warehouse_flags(spark, base_dir) -> DataFrame:
    """Request ranges touching stock that should still be in the warehouse."""
    t = _t(spark, base_dir)
    return el.range_warehouse_flags(t.request_ranges, t.warehouse_ranges).select(
        "request_id", "lo", "hi", "n_warehouse", "flag")


def range_status_mix(spark, base_dir) -> DataFrame:
    """Sold / fraud / refundable defective mix of every request range."""
    t = _t(spark, base_dir)
    return el.range_status_mix(t.request_ranges, t.cards, t.fraud_cards, t.card_history).select(
        "request_id", "lo", "hi", "n_sold", "n_fraud", "n_defective", "mix")


def range_defect_eligibility(spark, base_dir, since=DEFECT_SINCE, maker: int = DEFECT_MAKER) -> DataFrame:
    """Whether each request range may be refunded as defective."""
    t = _t(spark, base_dir)
    return el.range_defect_eligibility(t.request_ranges, t.cards, t.card_history, t.fraud_cards, since, maker).select(
        "request_id", "lo", "hi", "n_cards", "n_ok", "eligible")


def range_card_listing(spark, base_dir) -> DataFrame:
    """Known cards of every request range."""
    t = _t(spark, base_dir)
    return el.range_card_listing(t.request_ranges, t.cards, t.fraud_cards)


# ---- interval operators on the stored ranges -------------------------------

def range_overlap_pairs(spark, base_dir) -> DataFrame:
    """Request ranges paired with the warehouse ranges they share serials with."""
    t = _t(spark, base_dir)
    w = t.warehouse_ranges.select(F.col("lo").alias("w_lo"), F.col("hi").alias("w_hi"))
    pairs = iv.range_overlap_join(t.request_ranges.select("request_id", "lo", "hi"), w, "lo", "hi", "w_lo", "w_hi")
    return pairs.select("request_id", "lo", "hi", "w_lo", "w_hi",
                        (F.least("hi", "w_hi") - F.greatest("lo", "w_lo") + 1).alias("overlap"))


def range_containment_pairs(spark, base_dir) -> DataFrame:
    """Warehouse ranges wholly containing each request range."""
    t = _t(spark, base_dir)
    w = t.warehouse_ranges.select(F.col("lo").alias("w_lo"), F.col("hi").alias("w_hi"))
    pairs = iv.range_containment_join(w, t.request_ranges.select("request_id", "lo", "hi"),
                                      "w_lo", "w_hi", "lo", "hi")
    return pairs.select("request_id", "lo", "hi", "w_lo", "w_hi")


def cards_in_request_ranges(spark, base_dir) -> DataFrame:
    """Each card attached to every request range holding its serial."""
    t = _t(spark, base_dir)
    rr = t.request_ranges.select("request_id", "lo", "hi")
    return iv.point_in_range_join(t.cards.select("card_id", "serial", "status"), rr).select(
        "card_id", "serial", "status", "request_id", "lo", "hi")


def expand_request_ranges(spark, base_dir) -> DataFrame:
    """One row per serial of every request range."""
    t = _t(spark, base_dir)
    return iv.expand_ranges(t.request_ranges).select("request_id", "lo", "hi", "serial", "face_value")


def warehouse_gaps(spark, base_dir, universe_lo: int | None = None, universe_hi: int | None = None) -> DataFrame:
    """Runs of serials no warehouse range covers, within the card serial span."""
    t = _t(spark, base_dir)
    ranges = t.warehouse_ranges
    if ranges.where(well_formed()).limit(1).count() == 0:
        raise ValueError("no well-formed warehouse range")
    if universe_lo is None or universe_hi is None:
        span = t.cards.agg(F.min("serial").alias("lo"), F.max("serial").alias("hi")).first()
        universe_lo = span["lo"] if universe_lo is None else universe_lo
        universe_hi = span["hi"] if universe_hi is None else universe_hi
    return iv.range_gaps(ranges, int(universe_lo), int(universe_hi))


def active_request_ranges(spark, base_dir) -> DataFrame:
    """Ranges of every request that is not cancelled."""
    t = _t(spark, base_dir)
    return cf.active_ranges(t.request_ranges, t.requests)


def candidate_range_conflicts(spark, base_dir) -> DataFrame:
    """Live request ranges each submitted range overlaps, and the smallest one."""
    t = _t(spark, base_dir)
    cands = parsed_submissions(t).where(F.col("code") == 0).select("submission_id", "pos", "lo", "hi")
    live = cf.live_ranges(t.request_ranges, t.requests)
    per = el.range_conflicts(cands, live)
    return (cands.join(per, ["lo", "hi"], "left")
            .select("submission_id", "pos",
                    F.coalesce("n_conflicts", F.lit(0).cast("long")).alias("n_conflicts"),
                    F.col("conflict.request_id").alias("conflict_request_id"),
                    F.col("conflict.lo").alias("conflict_lo"), F.col("conflict.hi").alias("conflict_hi")))


def request_overlap_codes(spark, base_dir) -> DataFrame:
    """Live requests whose ranges overlap their own or another live request's."""
    t = _t(spark, base_dir)
    return cf.request_overlap_codes(cf.live_ranges(t.request_ranges, t.requests), t.requests)


def reopen_conflicts(spark, base_dir) -> DataFrame:
    """Live request blocking each cancelled request from reopening."""
    t = _t(spark, base_dir)
    return cf.reopen_conflicts(t.request_ranges, t.requests)


def maximal_session_ranges(spark, base_dir) -> DataFrame:
    """Each session's basket of checked ranges that no other contains."""
    t = _t(spark, base_dir)
    drafts = parsed_submissions(t, keep=("submission_id", "session_id", "seq")).where(F.col("code") == 0)
    return iv.maximal_ranges(drafts, "session_id").select("session_id", "seq", "pos", "lo", "hi")


def reconcile_submitted_ranges(spark, base_dir) -> DataFrame:
    """Saved against staged ranges per submission and its request."""
    t = _t(spark, base_dir)
    staged = parsed_submissions(t).where(F.col("code") == 0).select("submission_id", "lo", "hi")
    return wf.reconcile_ranges(staged, t.request_ranges.select("request_id", "lo", "hi"))


def claimed_coverage(spark, base_dir) -> DataFrame:
    """Maximal runs of serials claimed by live requests."""
    t = _t(spark, base_dir)
    return cf.claimed_coverage(cf.live_ranges(t.request_ranges, t.requests))


def claimed_stock_conflicts(spark, base_dir) -> DataFrame:
    """Live claims on serials still recorded in warehouse stock."""
    t = _t(spark, base_dir)
    return cf.claimed_stock_conflicts(cf.live_ranges(t.request_ranges, t.requests), t.warehouse_ranges)


def double_claimed_serials(spark, base_dir) -> DataFrame:
    """Serials claimed by two or more live requests."""
    t = _t(spark, base_dir)
    return cf.double_claimed_serials(cf.live_ranges(t.request_ranges, t.requests))


def request_conflict_clusters(spark, base_dir) -> DataFrame:
    """Clusters of live requests connected by shared serials."""
    t = _t(spark, base_dir)
    return cf.request_conflict_clusters(cf.live_ranges(t.request_ranges, t.requests))


def sequential_reopen_admission(spark, base_dir) -> DataFrame:
    """Which cancelled requests may be reopened, deciding in request order."""
    t = _t(spark, base_dir)
    cancelled = t.requests.where(F.col("status") == K.REQ_CANCELLED).select("request_id")
    rr = t.request_ranges.where(well_formed()).select("request_id", "lo", "hi")
    with_ranges = rr.join(cancelled, "request_id", "left_semi")
    without = (cancelled.join(with_ranges.select("request_id").distinct(), "request_id", "left_anti")
               .select("request_id", F.lit(None).cast("long").alias("lo"), F.lit(None).cast("long").alias("hi")))
    commands = with_ranges.unionByName(without).withColumn("cmd_id", F.col("request_id"))
    live = cf.live_ranges(t.request_ranges, t.requests)
    return cf.sequential_admission(commands, live, order="request_id").select(
        "request_id", "code", "blocking_request_id")


# ---- warehouse --------------------------------------------------------------

def warehouse_status_mismatch(spark, base_dir, expected: int = K.CARD_IN_STOCK) -> DataFrame:
    """Warehouse ranges holding cards in another status."""
    t = _t(spark, base_dir)
    return wh.warehouse_status_mismatch(t.warehouse_ranges, t.cards, expected)


def warehouse_status_audit(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Cards per numbered warehouse range and status, written as a new audit table."""
    t = _t(spark, base_dir)
    return _written(spark, out_dir or scratch_path(spark, "warehouse-audit"), {
        "verdicts": wh.warehouse_status_audit(t.warehouse_ranges, t.cards)})


def stock_outside_warehouse(spark, base_dir, stock_status: int = K.CARD_IN_STOCK) -> DataFrame:
    """Stock cards outside every warehouse range, per batch."""
    t = _t(spark, base_dir)
    return wh.stock_outside_warehouse(t.cards, t.warehouse_ranges, stock_status)


def rebuild_warehouse_ranges(spark, base_dir, stock_status: int = K.CARD_IN_STOCK, as_of=AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """Runs of serials in stock, with how far the recorded ranges covered them.

    Writes them as the new warehouse range table, loaded at ``as_of``.
    """
    t = _t(spark, base_dir)
    runs = cut_lineage(wh.stock_runs(t.cards, t.warehouse_ranges, stock_status))
    return _written(spark, out_dir or scratch_path(spark, "rebuilt-warehouse"), {
        "warehouse_ranges": runs.select("lo", "hi", ts_lit(as_of).alias("loaded_ts")), "verdicts": runs})


def refund_books_audit(spark, base_dir) -> DataFrame:
    """Requests, activations and cards on which the refund tables contradict each other."""
    t = _t(spark, base_dir)
    return au.refund_books_audit(t.requests, t.request_ranges, t.request_history, t.cards, t.card_history,
                                 t.activations, t.activation_cards)


# ---- reports ----------------------------------------------------------------

def request_denominations(spark, base_dir) -> DataFrame:
    """Cards per request and face value."""
    return rp.request_denominations(_t(spark, base_dir).request_ranges)


def request_totals(spark, base_dir) -> DataFrame:
    """Cards and money owed per refund request."""
    t = _t(spark, base_dir)
    return rp.request_totals(t.requests, t.request_ranges)


def request_first_last(spark, base_dir, developers=K.DEVELOPER_USER_IDS) -> DataFrame:
    """First and last state of each request, by history id."""
    return rp.request_first_last(_t(spark, base_dir).request_history, developers)


def request_origin(spark, base_dir) -> DataFrame:
    """Current request rows with creation time and creator."""
    t = _t(spark, base_dir)
    return rp.request_origin(t.requests, t.request_history).select(
        "request_id", "customer_id", "bank_id", "status", "payment_type", "created_ts", "creator_id")


def card_report_base(spark, base_dir) -> DataFrame:
    """One row per refunded serial with request context."""
    t = _t(spark, base_dir)
    return rp.card_report_base(t.request_ranges, t.request_history, t.requests)


def period_drilldown_report(spark, base_dir, start=REPORT_START, end=REPORT_END, level: int = 4) -> DataFrame:
    """Four-level money report over a creation period."""
    t = _t(spark, base_dir)
    return rp.drilldown_report(t.requests, t.request_ranges, t.request_history, start, end, level)


def request_listing(spark, base_dir, request_id: int = 0, status: int | None = None) -> DataFrame:
    """Front-office list of requests."""
    t = _t(spark, base_dir)
    return rp.request_listing(t.requests, t.request_history, t.request_ranges, request_id, status)


def request_range_listing(spark, base_dir) -> DataFrame:
    """Every request range with display bounds, money and fraud count."""
    t = _t(spark, base_dir)
    return rp.request_range_listing(t.request_ranges, t.fraud_cards)


def request_history_listing(spark, base_dir) -> DataFrame:
    """History rows with the request's current customer and total."""
    t = _t(spark, base_dir)
    return rp.request_history_listing(t.request_history, t.requests, t.request_ranges)


def daily_refund_volume(spark, base_dir) -> DataFrame:
    """Requests, cards and money per creation day."""
    t = _t(spark, base_dir)
    return rp.daily_refund_volume(t.requests, t.request_history, t.request_ranges)


def customer_refund_totals(spark, base_dir) -> DataFrame:
    """Requests, cards and money per customer."""
    t = _t(spark, base_dir)
    return rp.customer_refund_totals(t.requests, t.request_ranges)


def monthly_write_off_money(spark, base_dir) -> DataFrame:
    """Money written off per month of commit."""
    t = _t(spark, base_dir)
    return rp.monthly_write_off_money(t.request_history, t.request_ranges)


def daily_status_balance(spark, base_dir) -> DataFrame:
    """Requests, cards and money in each status at the end of every day."""
    t = _t(spark, base_dir)
    return rp.daily_status_balance(t.request_history, t.requests, t.request_ranges)


def request_status_durations(spark, base_dir) -> DataFrame:
    """Time spent per status, from history ordered by id."""
    return rp.request_status_durations(_t(spark, base_dir).request_history)


def card_status_transitions(spark, base_dir) -> DataFrame:
    """Card status moves between neighbouring versions."""
    return rp.card_status_transitions(_t(spark, base_dir).card_history)


def batch_refund_exposure(spark, base_dir) -> DataFrame:
    """Money and cards claimed by live requests per batch."""
    t = _t(spark, base_dir)
    return rp.batch_refund_exposure(cf.active_ranges(t.request_ranges, t.requests), t.cards, t.fraud_cards)


def fraud_in_refunds(spark, base_dir) -> DataFrame:
    """Share of fraud-listed serials per live request."""
    t = _t(spark, base_dir)
    return rp.fraud_in_refunds(cf.active_ranges(t.request_ranges, t.requests), t.fraud_cards)


def unclaimed_refundable_defects(spark, base_dir) -> DataFrame:
    """Refundable defective cards no live request claims."""
    t = _t(spark, base_dir)
    defects = cd.refundable_defects(t.cards, t.card_history, t.fraud_cards)
    return rp.unclaimed_refundable_defects(defects, cf.active_ranges(t.request_ranges, t.requests))


def face_value_disagreements(spark, base_dir) -> DataFrame:
    """Cards and fraud rows priced differently from their batch."""
    t = _t(spark, base_dir)
    return rp.face_value_disagreements(t.cards, t.batches, t.fraud_cards)


# ---- workflow ---------------------------------------------------------------

def _written(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each table to ``out_dir``, which has none of them yet, and return the verdicts.

    The verdicts come last, so that a folder with verdicts is complete.
    """
    for name, rows in sorted(tables.items(), key=lambda table: table[0] == "verdicts"):
        rows.write.parquet(table_path(out_dir, name))
    return spark.read.parquet(table_path(out_dir, "verdicts"))


def append_request_history(spark, base_dir, as_of=AS_OF) -> DataFrame:
    """History plus one row per request with its current state."""
    t = _t(spark, base_dir)
    return wf.append_request_history(t.requests, t.request_history, as_of)


def write_off_committed_cards(spark, base_dir, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write-off result per committed request.

    Writes the results, the card versions to append, the ledger rows that no
    earlier request holds, and the result of every range.
    """
    t = _t(spark, base_dir)
    off = wf.write_off_cards(t.requests, t.request_ranges, t.cards, as_of)
    return _written(spark, out_dir or scratch_path(spark, "written-off-cards"), {
        "verdicts": off.summary, "card_history": off.card_versions,
        "card_ledger": off.ledger.where(F.col("code") == 0).drop("code"), "range_audit": off.audit})


def restore_written_off_cards(spark, base_dir, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Previous status of every card that a committed request gives back.

    Writes the listing, the card versions to append, the ledger rows and the
    result of every range.
    """
    t = _t(spark, base_dir)
    committed = t.requests.where(F.col("status") == K.REQ_COMMITTED).select("request_id")
    back = wf.restore_cards(committed, t.request_ranges, t.cards, t.card_history, as_of)
    return _written(spark, out_dir or scratch_path(spark, "restored-cards"), {
        "card_history": back.card_versions, "card_ledger": back.ledger.where(F.col("code") == 0).drop("code"),
        "range_audit": back.audit, "verdicts": back.listing})


def upsert_card_ledger(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Card ledger built request by request, with refused conflicts.

    Writes all updates with their codes, and the ledger that the accepted ones make up.
    """
    t = _t(spark, base_dir)
    out_dir = out_dir or scratch_path(spark, "card-ledger")
    updates = _written(spark, out_dir, {"verdicts": wf.ledger_from_ranges(t.requests, t.request_ranges, t.cards)})
    updates.where(F.col("code") == 0).drop("code").write.parquet(table_path(out_dir, "card_ledger"))
    return updates


def _selections(t: Tables) -> DataFrame:
    parsed = parsed_submissions(t, keep=("submission_id", "session_id", "seq"))
    return wf.session_selections(parsed)


def stage_session_ranges(spark, base_dir) -> DataFrame:
    """Each session's currently staged ranges."""
    return wf.stage_session_ranges(_selections(_t(spark, base_dir)))


def stage_selection_codes(spark, base_dir) -> DataFrame:
    """Whether each range selection's session was still valid on the selection's day."""
    t = _t(spark, base_dir)
    selections = wf.session_selections(parsed_submissions(t, keep=("submission_id", "session_id", "seq", "ts")))
    return wf.selection_codes(selections, wf.session_logons(t.range_submissions)).select(
        "session_id", "seq", "pos", "lo", "hi", "code")


def expire_sessions(spark, base_dir, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Sessions past retention, and the staged ranges still usable.

    Writes the sessions, and the staged ranges and baskets (``draft_ranges``) that remain.
    """
    t = _t(spark, base_dir)
    staged = wf.stage_session_ranges(_selections(t))
    sessions = wf.expire_sessions(wf.session_logons(t.range_submissions), staged, as_of).select(
        "session_id", "logon_ts", "expired", "n_staged")
    current = sessions.where(~F.col("expired")).select("session_id")
    return _written(spark, out_dir or scratch_path(spark, "sessions"), {
        "verdicts": sessions, "staged_ranges": staged.join(current, "session_id", "left_semi"),
        "draft_ranges": maximal_session_ranges(spark, base_dir).join(current, "session_id", "left_semi")})


def create_refund_requests(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Request creation verdict per submission, decided in seq order.

    Writes the verdicts and the rows to append: requests, their ranges and
    first history rows, and new customers.
    """
    t = _t(spark, base_dir)
    new = wf.create_requests(t.range_submissions, t.requests, t.request_ranges, t.cards, t.batches, t.fraud_cards)
    return _written(spark, out_dir or scratch_path(spark, "created-requests"), {
        "verdicts": new.verdicts, "requests": new.requests, "request_ranges": new.ranges,
        "request_history": new.history, "customers": new.customers})


# ---- activation -------------------------------------------------------------

def apply_activation_results(spark, base_dir) -> DataFrame:
    """The activation queue after the latest result of every card."""
    t = _t(spark, base_dir)
    return act.apply_activation_results(t.activation_cards, t.activation_results).select(
        "card_id", "activation_id", "serial", "result_code", "result_message")


def activation_counts(spark, base_dir) -> DataFrame:
    """Successful activations per activation."""
    t = _t(spark, base_dir)
    return act.activation_counts(t.activations, t.activation_cards)


def activation_progress(spark, base_dir) -> DataFrame:
    """Activated against total cards per request."""
    t = _t(spark, base_dir)
    return act.activation_progress(t.activations, t.activation_cards, t.request_ranges)


def activation_monitor(spark, base_dir) -> DataFrame:
    """Activation watch: counts per request, phone and result."""
    t = _t(spark, base_dir)
    return act.activation_monitor(t.activations, t.activation_cards)


def batch_activation_outcomes(spark, base_dir) -> DataFrame:
    """Activation successes, failures and pending cards per issue batch."""
    t = _t(spark, base_dir)
    return act.batch_activation_outcomes(t.activation_cards, t.cards, t.batches)


def activation_outcomes_daily(spark, base_dir) -> DataFrame:
    """Activation outcomes per start day."""
    t = _t(spark, base_dir)
    return act.activation_outcomes_daily(t.activations, t.activation_cards)


def lease_backlog(spark, base_dir, as_of=AS_OF) -> DataFrame:
    """Ready, leased and answered queue rows per open activation."""
    t = _t(spark, base_dir)
    return act.lease_backlog(t.activations, t.activation_cards, as_of)


def lease_activation_batch(spark, base_dir, as_of=AS_OF, n: int = K.LEASE_BATCH_DEFAULT,
                           out_dir: str | None = None) -> DataFrame:
    """Next batch of ready cards for the activation service; writes it and the queue stamped with its lease."""
    t = _t(spark, base_dir)
    lease = act.lease_activation_batch(t.activation_cards, t.activations, t.cards, as_of, n)
    return _written(spark, out_dir or scratch_path(spark, "leased-batch"), {
        "verdicts": lease.batch, "activation_cards": lease.queue})


def lease_all_activations(spark, base_dir, as_of=None, n: int = K.LEASE_BATCH_DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Next ready cards of every waiting activation at once; writes them and the queue stamped with their leases.

    ``as_of`` is by default the time of the latest lease in the queue.
    """
    t = _t(spark, base_dir)
    as_of = as_of or t.activation_cards.agg(F.max("leased_ts")).first()[0] or AS_OF
    lease = act.lease_all_activations(t.activation_cards, t.activations, t.cards, as_of, n)
    return _written(spark, out_dir or scratch_path(spark, "leased-cards"), {
        "verdicts": lease.batch, "activation_cards": lease.queue})


def close_activated_requests(spark, base_dir, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Requests whose cards are all activated, closed.

    Writes them, the new activations and requests, and the history rows to append.
    """
    t = _t(spark, base_dir)
    done = act.close_activated_requests(t.activations, t.activation_cards, t.request_ranges, t.requests,
                                        t.request_history, as_of)
    return _written(spark, out_dir or scratch_path(spark, "closed-requests"), {
        "verdicts": done.closed, "activations": done.activations, "requests": done.requests,
        "request_history": done.history_rows})


def plan_card_activations(spark, base_dir, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Verdict per activation command, one command per stored activation.

    Writes the verdicts, the new queue and requests, and the rows to append to
    the request history.
    """
    t = _t(spark, base_dir)
    commands = t.activations.select("activation_id", "request_id", "phone", "start_ts")
    queue = t.activation_cards
    plan = act.plan_card_activations(commands, t.requests, t.request_ranges, t.cards, t.activations, queue,
                                     t.request_history, as_of)
    return _written(spark, out_dir or scratch_path(spark, "planned-activations"), {
        "verdicts": plan.verdicts, "activation_cards": plan.queue, "requests": plan.requests,
        "request_history": plan.history_rows})


# ---- streams ------------------------------------------------------------------
# Each stream reads its table's file from the folder as a landing location,
# runs to the end of the available input (available-now trigger) with its
# checkpoint and outputs in a fresh folder under the shared checkpoint folder,
# and returns the resulting view.

def _table_stream(spark, base_dir, name):
    return st.stream_table(spark, base_dir, name, file_glob=f"{name}.parquet")


def activation_results_stream(spark, base_dir) -> DataFrame:
    """Activation progress kept current from the streamed activation results."""
    t = _t(spark, base_dir)
    root = scratch_path(spark, "activation-results-stream")
    st.run_to_end(st.run_activation_results_stream(
        _table_stream(spark, base_dir, "activation_results"), t.activation_cards, t.activations,
        t.request_ranges, root, root + "/_checkpoint"))
    return st.activation_progress_view(spark, t.activation_cards, t.activations, t.request_ranges, root)


def activation_monitor_stream(spark, base_dir) -> DataFrame:
    """Activation watch view kept current from the streamed activation results."""
    t = _t(spark, base_dir)
    root = scratch_path(spark, "activation-monitor-stream")
    st.run_to_end(st.run_activation_results_stream(
        _table_stream(spark, base_dir, "activation_results"), t.activation_cards, t.activations,
        t.request_ranges, root, root + "/_checkpoint"))
    return st.activation_monitor_view(spark, t.activation_cards, t.activations, root)


def request_history_stream(spark, base_dir) -> DataFrame:
    """First and last state per request from the streamed history."""
    root = scratch_path(spark, "request-history-stream")
    st.run_to_end(st.run_request_history_stream(_table_stream(spark, base_dir, "request_history"), root,
                                                root + "/_checkpoint"))
    return st.request_history_view(spark, root)


def range_check_stream(spark, base_dir) -> DataFrame:
    """Range-check verdicts of the streamed submissions."""
    t = _t(spark, base_dir)
    root = scratch_path(spark, "range-check-stream")
    live = cf.active_ranges(t.request_ranges, t.requests)
    st.run_to_end(st.run_range_check_stream(
        _table_stream(spark, base_dir, "range_submissions"), t.cards, t.fraud_cards, t.card_history, t.batches, live,
        t.warehouse_ranges, root, root + "/_checkpoint"))
    return st.range_check_view(spark, root)


# ---- sketches and loading -------------------------------------------------------

def approx_claimed_serials(spark, base_dir) -> DataFrame:
    """Distinct claimed serials per request status (exact, from merged runs)."""
    t = _t(spark, base_dir)
    return sk.claimed_serials_by_status(t.requests, t.request_ranges)


def approx_request_amount_quantiles(spark, base_dir) -> DataFrame:
    """Quantiles of request money per payment type."""
    t = _t(spark, base_dir)
    return sk.request_amount_quantiles(t.requests, t.request_ranges)


def approx_fraud_share_by_batch(spark, base_dir) -> DataFrame:
    """Fraud-listed share of the cards of each large batch."""
    t = _t(spark, base_dir)
    return sk.fraud_share_by_batch(t.cards, t.fraud_cards)


def load_refund_tables(spark, base_dir) -> DataFrame:
    """Typed, blank-nulled copies of the raw tables, with counts per table."""
    return _load_refund_tables(spark, base_dir, scratch_path(spark, "typed-tables"))


# ---- models ------------------------------------------------------------------------

def activation_failure_model(spark, base_dir) -> DataFrame:
    """Failure probability of every pending queue row, learned from answered rows."""
    from ..operators import models
    t = _t(spark, base_dir)
    return models.activation_failure_model(t.activation_cards, t.activations, t.cards, t.batches).scores


def request_cancellation_model(spark, base_dir) -> DataFrame:
    """Cancellation probability of every open request, learned from finished ones."""
    from ..operators import models
    t = _t(spark, base_dir)
    return models.request_cancellation_model(t.requests, t.request_history, t.request_ranges,
                                             t.fraud_cards, t.cards).scores


def fraud_range_scoring(spark, base_dir) -> DataFrame:
    """Fraud risk of every submitted range, from a card model trained on the fraud list."""
    from ..operators import models
    t = _t(spark, base_dir)
    cands = parsed_submissions(t).where(F.col("code") == 0).select("submission_id", "pos", "lo", "hi")
    return models.fraud_range_scoring(cands, t.cards, t.fraud_cards, t.batches).scores.select(
        "submission_id", "pos", "lo", "hi", "n_cards", "expected_fraud", "fraud_score", "max_card_score")
