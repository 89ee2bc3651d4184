"""The refund workflow as batch jobs: each step maps tables and commands to
verdicts and new table versions, never mutating its inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import constants as K
from ..functions.ranges import range_size, well_formed
from ..functions.values import date_lit, ts_lit
from .cards import card_face_value, resolve_cards, unique_cards
from .conflicts import sequential_admission
from .intervals import expand_ranges, kept_ranges, overlap_summary, range_overlap_join
from .parsing import parse_range_lists
from ..session import cut_lineage

HISTORY_COLUMNS = ("history_id", "request_id", "user_id", "ts", "bank_id", "bank_account",
                   "person_account", "status", "payment_type")


def history_rows_for(changed: DataFrame, history: DataFrame, as_of, actor: int | None = None) -> DataFrame:
    """New history rows carrying each changed request's current state.

    ``history_id`` is the request's largest existing id plus one (1 without
    history); the user is ``actor`` or, without one, the user of the request's
    latest history row.
    """
    last = history.groupBy("request_id").agg(F.max(F.struct("history_id", "user_id")).alias("__last"))
    user = F.lit(actor).cast("long") if actor is not None else F.col("__last.user_id")
    return (changed.join(last, "request_id", "left")
            .select((F.coalesce(F.col("__last.history_id"), F.lit(0)) + 1).cast("long").alias("history_id"),
                    "request_id", user.alias("user_id"), ts_lit(as_of).alias("ts"), "bank_id", "bank_account",
                    "person_account", "status", "payment_type"))


def append_request_history(requests: DataFrame, history: DataFrame, as_of, actor: int | None = None) -> DataFrame:
    """History unchanged plus one row per request with its current state."""
    rows = history_rows_for(requests, history, as_of, actor)
    return history.select(*HISTORY_COLUMNS).unionByName(rows.select(*HISTORY_COLUMNS))


@dataclass
class WriteOff:
    summary: DataFrame       # request_id, total, already, on_target, code
    card_versions: DataFrame  # card_id, version, status, start_ts, end_ts, user_id
    ledger: DataFrame        # request_id, card_id, serial, status, committed, code
    audit: DataFrame         # per range results


def write_off_cards(requests: DataFrame, request_ranges: DataFrame, cards: DataFrame, as_of,
                    actor: int | None = None) -> WriteOff:
    """Write off the cards of every committed request.

    Serials of well-formed ranges are resolved to the one card holding them
    (a serial in two ranges counts twice).  ``total`` serials, ``already`` on
    target before the change, ``on_target`` after it: every resolved card ends defective or
    stays archived.  Codes: 50901 no well-formed range, 50915 a shortfall, else 0.
    Cards that needed no change get no new version.
    """
    cmds = requests.where(F.col("status") == K.REQ_COMMITTED).select("request_id")
    rr = request_ranges.join(cmds, "request_id", "left_semi").where(well_formed())
    serials = expand_ranges(rr.select("request_id", "lo", "hi"))
    # Every table to write needs the cards: they are looked up once.
    resolved = cut_lineage(resolve_cards(serials, cards).withColumn("__known", F.col("card_id") != 0))
    done = F.col("status") == K.CARD_DEFECTIVE
    stats = resolved.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("__known") & done).alias("already"),
        F.count_if(F.col("__known")).alias("on_target"))
    zero = F.lit(0).cast("long")
    summary = cmds.join(stats, "request_id", "left").select(
        "request_id", F.coalesce("total", zero).alias("total"), F.coalesce("already", zero).alias("already"),
        F.coalesce("on_target", zero).alias("on_target"))
    code = (F.when(F.col("total") == 0, F.lit(K.WRITE_OFF_NO_RANGES))
            .when(F.col("on_target") < F.col("total"), F.lit(K.WRITE_OFF_SHORT))
            .otherwise(F.lit(0))).cast("int")
    summary = summary.withColumn("code", code)

    known = resolved.where("__known").select("request_id", "card_id", "serial", "status").distinct()
    archived = F.col("status") == K.CARD_ARCHIVED
    defective = F.lit(K.CARD_DEFECTIVE).cast("long")
    current = cards.select("card_id", F.col("version").alias("__v"), F.col("user_id").alias("__u"))
    user = F.lit(actor).cast("long") if actor is not None else F.col("__u")
    versions = (known.where(~done & ~archived).select("card_id").distinct().join(current, "card_id")
                .select("card_id", (F.col("__v") + 1).alias("version"), defective.alias("status"),
                        ts_lit(as_of).alias("start_ts"), F.lit(None).cast("timestamp_ntz").alias("end_ts"),
                        user.alias("user_id")))
    updates = known.select("request_id", "card_id", "serial", F.when(archived, F.col("status")).otherwise(defective).alias("status"))
    return WriteOff(summary=summary, card_versions=versions, ledger=upsert_card_ledger(updates), audit=_range_audit(rr, summary))


def _range_audit(ranges: DataFrame, codes: DataFrame) -> DataFrame:
    return (ranges.select("request_id", "lo", "hi").distinct()
            .join(codes.select("request_id", "code").distinct(), "request_id").select("request_id", "lo", "hi", "code"))


def unresolved_requests(commands: DataFrame, request_ranges: DataFrame, cards: DataFrame) -> DataFrame:
    """Requests of ``commands`` whose cards can't all be written off: no range, or a serial without exactly one card."""
    ranges = request_ranges.join(commands, "request_id", "left_semi").where(well_formed()).select("request_id", "lo", "hi")
    found = resolve_cards(expand_ranges(ranges), cards).groupBy("request_id").agg(F.min("card_id").alias("least"))
    return (commands.select("request_id").distinct().join(found, "request_id", "left")
            .where(F.coalesce("least", F.lit(0)) == 0).select("request_id"))


def restored_serials(commands: DataFrame, request_ranges: DataFrame, cards: DataFrame,
                     card_history: DataFrame) -> DataFrame:
    """What restoring the written-off cards of each request in ``commands`` gives, per serial.

    A defective card gets the status of its highest version below the current one, gaps in the
    numbering allowed; all others keep their status.  Returns ``request_id, serial, card_id, version,
    user_id, old_status, new_status, code``: 50916 on all rows of a request that has a card without
    such a status, and one row with 50901 for a request without any well-formed range.
    """
    ranges = request_ranges.join(commands, "request_id", "left_semi").where(well_formed()).select("request_id", "lo", "hi")
    serials = expand_ranges(ranges).select("request_id", "serial").distinct()
    # Cards get their earlier status before they meet the serials, most of which may have no card and so no key to spread by.
    found = cut_lineage(unique_cards(cards, "card_id", "status", "version", "user_id", within=serials))
    is_defective = F.col("status") == K.CARD_DEFECTIVE
    defective = found.where(is_defective).select("card_id", F.col("version").alias("__now")).distinct()
    earlier = (card_history.select("card_id", "version", "status").join(defective, "card_id")
               .where(F.col("version") < F.col("__now")).groupBy("card_id").agg(F.max_by("status", "version").alias("__before")))
    restored = found.join(earlier, "card_id", "left").withColumn(
        "new_status", F.when(is_defective, F.coalesce("__before", "status")).otherwise(F.col("status")))
    none = F.col("card_id").isNull()
    zero = F.lit(0).cast("long")
    listed = serials.join(restored, "serial", "left").select(
        "request_id", "serial", F.when(none, zero).otherwise(F.col("card_id")).alias("card_id"), "version", "user_id",
        F.when(none, zero).otherwise(F.col("status")).alias("old_status"),
        F.when(none, zero).otherwise(F.col("new_status")).alias("new_status"))
    stuck = F.max(F.coalesce(F.col("new_status") == K.CARD_DEFECTIVE, F.lit(False)))
    codes = listed.groupBy("request_id").agg(F.when(stuck, K.WRITE_OFF_RESTORE_SHORT).otherwise(0).cast("int").alias("code"))
    # The many serials stand left: a join holds all rows of a key from its right side at once.
    empty = (commands.select("request_id").distinct().join(ranges, "request_id", "left_anti")
             .withColumn("code", F.lit(K.WRITE_OFF_NO_RANGES).cast("int")))
    return listed.join(codes, "request_id").unionByName(empty, allowMissingColumns=True)


@dataclass
class Restoration:
    listing: DataFrame       # request_id, serial, card_id, old_status, new_status, code
    card_versions: DataFrame  # one per restored card
    ledger: DataFrame        # request_id, card_id, serial, status, committed, code
    audit: DataFrame         # per range results


def restore_cards(commands: DataFrame, request_ranges: DataFrame, cards: DataFrame, card_history: DataFrame, as_of,
                  actor: int | None = None) -> Restoration:
    """Give the written-off cards of each request in ``commands`` their previous status back.

    Requests with a non-zero code (see ``restored_serials``) change nothing.
    """
    listed = cut_lineage(restored_serials(commands, request_ranges, cards, card_history))
    ready = listed.where((F.col("code") == 0) & (F.col("card_id") != 0))
    user = F.lit(actor).cast("long") if actor is not None else F.col("user_id")
    versions = (ready.where(F.col("old_status") == K.CARD_DEFECTIVE)
                .select("card_id", (F.col("version") + 1).alias("version"), F.col("new_status").alias("status"),
                        ts_lit(as_of).alias("start_ts"), F.lit(None).cast("timestamp_ntz").alias("end_ts"),
                        user.alias("user_id")).distinct())
    ledger = upsert_card_ledger(ready.select("request_id", "card_id", "serial", F.col("new_status").alias("status")))
    ranges = request_ranges.where(well_formed())
    return Restoration(listed.drop("version", "user_id"), versions, ledger, _range_audit(ranges, listed))


def upsert_card_ledger(updates: DataFrame) -> DataFrame:
    """Apply per-request card updates in request order to an empty ledger.

    A card already held by another (earlier) request is refused with 60001;
    the first request claiming a card owns it, so the result per
    ``(request_id, card_id)`` follows from the smallest claiming request per
    card.  ``committed`` is true for status 9 or 10.  Repeated updates of a
    key collapse to one row.
    """
    u = updates.where(F.col("card_id") != 0).select("request_id", "card_id", "serial", "status")
    per_key = u.groupBy("request_id", "card_id").agg(F.max(F.struct("serial", "status")).alias("__u"))
    owner = u.groupBy("card_id").agg(F.min("request_id").alias("__owner"))
    code = F.when(F.col("request_id") == F.col("__owner"), F.lit(0)).otherwise(F.lit(K.LEDGER_HELD_ELSEWHERE))
    return (per_key.join(owner, "card_id")
            .select("request_id", "card_id", F.col("__u.serial").alias("serial"), F.col("__u.status").alias("status"),
                    F.coalesce(F.col("__u.status").isin(K.CARD_ARCHIVED, K.CARD_DEFECTIVE), F.lit(False))
                    .alias("committed"),
                    code.cast("int").alias("code")))


def ledger_from_ranges(requests: DataFrame, request_ranges: DataFrame, cards: DataFrame) -> DataFrame:
    """Ledger updates for every request: its resolved cards, in request order."""
    rr = request_ranges.join(requests.select("request_id"), "request_id", "left_semi").where(well_formed())
    serials = expand_ranges(rr.select("request_id", "lo", "hi")).select("request_id", "serial")
    return upsert_card_ledger(resolve_cards(serials, cards))


def session_selections(parsed: DataFrame) -> DataFrame:
    """Selections ``(session_id, seq, pos, lo, hi, reset)`` from parsed submissions.

    Code-0 tokens are selections; a submission without tokens is the
    ``(0, 0)`` reset at pos 0.
    """
    sel = parsed.where(F.col("code") == K.PARSE_OK).withColumn("reset", F.lit(False))
    reset = (parsed.where(F.col("code") == K.PARSE_NO_TOKEN)
             .withColumn("lo", F.lit(0).cast("long")).withColumn("hi", F.lit(0).cast("long"))
             .withColumn("reset", F.lit(True)))
    keep = [c for c in ("ts",) if c in parsed.columns]
    return sel.unionByName(reset).select("session_id", "seq", "pos", "lo", "hi", "reset", *keep)


def selection_codes(selections: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``code``: whether each selection's session may stage it at the selection's ``ts``.

    A session that ``sessions`` lacks is refused, and so is one whose latest logon was before
    the selection's day.  A reset always passes.
    """
    logons = sessions.groupBy("session_id").agg(F.max("logon_ts").alias("__logon"))
    code = (F.when(F.col("reset"), F.lit(0)).when(F.col("__logon").isNull(), F.lit(K.STAGE_UNKNOWN_SESSION))
            .when(F.to_date("__logon") < F.to_date("ts"), F.lit(K.STAGE_STALE_LOGON)).otherwise(F.lit(0)))
    return selections.join(logons, "session_id", "left").withColumn("code", code.cast("int")).drop("__logon")


def stage_session_ranges(selections: DataFrame) -> DataFrame:
    """Each session's staged ranges: the selections after its last reset."""
    last_reset = (selections.where("reset").groupBy("session_id")
                  .agg(F.max(F.struct("seq", "pos")).alias("__r")))
    after = F.col("__r").isNull() | (F.struct("seq", "pos") > F.col("__r"))
    return (selections.where(~F.col("reset")).join(last_reset, "session_id", "left").where(after)
            .select("session_id", "seq", "pos", "lo", "hi"))


def session_logons(submissions: DataFrame) -> DataFrame:
    """Sessions with their logon time, the first submission's time."""
    return submissions.groupBy("session_id").agg(F.min("ts").alias("logon_ts"))


def expire_sessions(sessions: DataFrame, staged: DataFrame, as_of,
                    retention_days: int = K.SESSION_RETENTION_DAYS) -> DataFrame:
    """Flag sessions that began before midnight ``retention_days`` days before ``as_of``.

    Expired sessions lose their staged ranges; ``n_staged`` counts what stays.
    """
    cutoff = F.date_sub(date_lit(as_of), retention_days).cast("timestamp_ntz")
    counts = staged.groupBy("session_id").agg(F.count(F.lit(1)).alias("__n"))
    rows = sessions.groupBy("session_id").agg(F.count(F.lit(1)).alias("__rows"))
    expired = F.col("logon_ts") < cutoff
    fresh = F.col("logon_ts") >= ts_lit(as_of) - F.expr(f"INTERVAL {retention_days} DAYS")
    # A session can carry a basket only when it has exactly one row and is at most the retention old.
    usable = (F.col("__rows") == 1) & fresh
    return (sessions.join(counts, "session_id", "left").join(rows, "session_id")
            .select("session_id", "logon_ts", expired.alias("expired"),
                    F.when(expired, F.lit(0)).otherwise(F.coalesce("__n", F.lit(0))).cast("long").alias("n_staged"),
                    F.when(usable, F.lit(0)).otherwise(F.lit(K.SESSION_UNUSABLE)).cast("int").alias("usable_code"))
            .dropDuplicates(["session_id"]))


def reconcile_ranges(staged: DataFrame, request_ranges: DataFrame) -> DataFrame:
    """Pair each submission's staged ranges with the request that saved them, and compare.

    A submission pairs with the smallest request whose ranges include every
    one of its staged ``(lo, hi)``.  Counts are compared per range: staged
    ``{A, A}`` does not match saved ``{A, B}``.  Code 0 when staged, saved and
    matched counts are equal and positive, else 82002.
    """
    st = staged.groupBy("submission_id", "lo", "hi").agg(F.count(F.lit(1)).alias("__sn"))
    sv = request_ranges.groupBy("request_id", "lo", "hi").agg(F.count(F.lit(1)).alias("__vn"))
    n_distinct = st.groupBy("submission_id").agg(F.count(F.lit(1)).alias("__nd"))
    hits = st.join(sv, ["lo", "hi"]).groupBy("submission_id", "request_id").agg(F.count(F.lit(1)).alias("__h"))
    pairs = (hits.join(n_distinct, "submission_id").where(F.col("__h") == F.col("__nd"))
             .groupBy("submission_id").agg(F.min("request_id").alias("request_id")))
    n_staged = st.groupBy("submission_id").agg(F.sum("__sn").alias("n_staged"))
    n_saved = sv.groupBy("request_id").agg(F.sum("__vn").alias("n_saved"))
    matched = (st.join(pairs, "submission_id").join(sv, ["request_id", "lo", "hi"])
               .groupBy("submission_id").agg(F.sum(F.least("__sn", "__vn")).alias("n_matched")))
    out = (pairs.join(n_staged, "submission_id").join(n_saved, "request_id")
           .join(matched, "submission_id", "left")
           .withColumn("n_matched", F.coalesce("n_matched", F.lit(0).cast("long"))))
    ok = (F.col("n_staged") == F.col("n_saved")) & (F.col("n_saved") == F.col("n_matched")) & (F.col("n_matched") > 0)
    return out.select("submission_id", "request_id", "n_staged", "n_saved", "n_matched",
                      F.when(ok, F.lit(0)).otherwise(F.lit(K.RECONCILE_MISMATCH)).cast("int").alias("code"))


@dataclass
class Creation:
    verdicts: DataFrame      # submission_id, code, n_ranges, n_cards
    requests: DataFrame      # new requests rows, status 100
    ranges: DataFrame        # new request_ranges rows
    history: DataFrame       # first history row per new request
    customers: DataFrame     # new customers (submissions with customer_id 0)


def create_requests(submissions: DataFrame, requests: DataFrame, request_ranges: DataFrame,
                    cards: DataFrame, batches: DataFrame, fraud: DataFrame,
                    actor_ids: DataFrame | None = None) -> Creation:
    """Turn submissions, in ``seq`` order, into requests or rejection codes.

    Static rules (token syntax, own overlaps, account, bank, face value) are
    decided per submission in one pass.  Which of the remaining submissions
    are accepted depends on earlier acceptances, so that part runs as
    sequential admission against the live ranges.  Codes are then assigned
    token by token against the live ranges plus the ranges accepted earlier.
    First history rows carry the submitting user, found by login in ``actor_ids``
    (``actor, user_id``).
    """
    subs = submissions
    # The parsed tokens feed every rule and the admission rounds; materialise
    # them once in the shared checkpoint folder.
    parsed = kept_ranges(parse_range_lists(subs, keep=("submission_id", "seq")))
    tokens = parsed.where(F.col("code") != K.PARSE_NO_TOKEN)
    ok_tokens = tokens.where(F.col("code") == K.PARSE_OK)
    # Own overlaps between distinct tokens of one submission.
    a = ok_tokens.select(F.col("submission_id").alias("a_sub"), F.col("pos").alias("a_pos"),
                         F.col("lo").alias("a_lo"), F.col("hi").alias("a_hi"))
    b = ok_tokens.select(F.col("submission_id").alias("b_sub"), F.col("pos").alias("b_pos"),
                         F.col("lo").alias("b_lo"), F.col("hi").alias("b_hi"))
    self_overlap = (range_overlap_join(a, b, "a_lo", "a_hi", "b_lo", "b_hi")
                    .where((F.col("a_sub") == F.col("b_sub")) & (F.col("a_pos") != F.col("b_pos")))
                    .select(F.col("a_sub").alias("submission_id")).distinct().withColumn("__self", F.lit(True)))
    first_serials = ok_tokens.select(F.col("lo").alias("serial")).distinct()
    values = card_face_value(first_serials, cards, batches, fraud).select(
        F.col("serial").alias("lo"), F.col("face_value"))
    priced = cut_lineage(ok_tokens.join(values, "lo", "left"))
    unpriced = (priced.where(F.coalesce(F.col("face_value"), F.lit(-1)) < 1).select("submission_id").distinct()
                .withColumn("__unpriced", F.lit(True)))
    bad_tokens = (tokens.where(F.col("code") != K.PARSE_OK).select("submission_id").distinct()
                  .withColumn("__bad_token", F.lit(True)))
    no_token = (parsed.where(F.col("code") == K.PARSE_NO_TOKEN).select("submission_id")
                .withColumn("__no_token", F.lit(True)))
    acct = F.length(F.trim(F.coalesce(F.col("bank_account"), F.lit("?"))))
    base = (subs.select("submission_id", "seq", "payment_type", "bank_id", "bank_account", "customer_id",
                        "surname", "first_name", "patronymic", "passport", "address", "birth_date", "phone",
                        "person_account", "actor", "ts")
            .join(no_token, "submission_id", "left").join(bad_tokens, "submission_id", "left")
            .join(self_overlap, "submission_id", "left").join(unpriced, "submission_id", "left"))
    static_ok = (F.col("__no_token").isNull() & F.col("__bad_token").isNull() & F.col("__self").isNull()
                 & ~((F.col("payment_type") == K.PAY_BANK) & (acct != K.BANK_ACCOUNT_LENGTH))
                 & ~((F.col("payment_type") == K.PAY_BANK) & (F.col("bank_id") == 0))
                 & F.col("__unpriced").isNull())
    base = cut_lineage(base.withColumn("__static_ok", static_ok))
    static_ok = F.col("__static_ok")
    live = (request_ranges.join(requests.where(F.col("status") != K.REQ_CANCELLED).select("request_id"),
                                "request_id", "left_semi").select("request_id", "lo", "hi"))
    candidates = base.where(static_ok).select("submission_id", "seq")
    cmd_rows = (ok_tokens.join(candidates, ["submission_id", "seq"], "left_semi")
                .select(F.col("submission_id").alias("cmd_id"), "seq",
                        F.col("submission_id").alias("request_id"), "lo", "hi"))
    admitted = sequential_admission(cmd_rows, live, order="seq")
    accepted = admitted.where(F.col("code") == 0).select(F.col("cmd_id").alias("submission_id"))
    # Codes: first failing token against live ranges plus earlier accepted ones.
    # Live ranges count as claimed before every submission.
    claims = (ok_tokens.join(accepted, "submission_id", "left_semi").select("seq", "lo", "hi")
              .unionByName(live.select(F.lit(None).cast("long").alias("seq"), "lo", "hi"))
              .select(F.coalesce("seq", F.lit(-(1 << 63))).alias("x_seq"), F.col("lo").alias("x_lo"), F.col("hi").alias("x_hi")))
    first_claim = overlap_summary(ok_tokens, claims, "lo", "hi", "x_lo", "x_hi", first=(F.min, F.col("x_seq")))
    conflict_tokens = (ok_tokens.join(first_claim, ["lo", "hi"]).where(F.col("first") < F.col("seq"))
                       .select("submission_id", "pos").distinct().withColumn("__conf", F.lit(True)))
    tcode = (tokens.join(conflict_tokens, ["submission_id", "pos"], "left")
             .withColumn("__tc", F.when(F.col("code") != 0, F.col("code"))
                         .when(F.col("__conf").isNotNull(), F.lit(K.CREATE_OVERLAPS_LIVE)))
             .where(F.col("__tc").isNotNull())
             .groupBy("submission_id").agg(F.min(F.struct("pos", "__tc")).alias("__first")))
    j = base.join(tcode, "submission_id", "left")
    code = (F.when(F.col("__no_token").isNotNull(), F.lit(K.PARSE_NO_TOKEN))
            .when(F.col("__first").isNotNull(), F.col("__first.__tc"))
            .when(F.col("__self").isNotNull(), F.lit(K.CREATE_SELF_OVERLAP))
            .when((F.col("payment_type") == K.PAY_BANK) & (acct != K.BANK_ACCOUNT_LENGTH), F.lit(K.CREATE_BAD_ACCOUNT))
            .when((F.col("payment_type") == K.PAY_BANK) & (F.col("bank_id") == 0), F.lit(K.CREATE_NO_BANK))
            .when(F.col("__unpriced").isNotNull(), F.lit(K.CREATE_NO_FACE_VALUE))
            .otherwise(F.lit(0))).cast("int")
    sizes = ok_tokens.groupBy("submission_id").agg(F.count(F.lit(1)).cast("int").alias("__nr"),
                                                   F.sum(range_size()).alias("__nc"))
    # All tables to write follow from the verdicts.
    verdicts = cut_lineage(j.withColumn("code", code).join(sizes, "submission_id", "left")
                           .select("submission_id", "code",
                                   F.when(F.col("code") == 0, F.col("__nr")).alias("n_ranges"),
                                   F.when(F.col("code") == 0, F.col("__nc")).alias("n_cards")))

    ok = verdicts.where(F.col("code") == 0).select("submission_id")
    new_subs = base.join(ok, "submission_id", "left_semi")
    # New ids follow the stored maximum, offset by the submission's seq, so a
    # rerun assigns the same ids and no global numbering window is needed.
    top = requests.agg(F.max("request_id").alias("r"), F.max("customer_id").alias("c")).first()
    max_req, max_cust = (top["r"] or 0), (top["c"] or 0)
    numbered = (new_subs.withColumn("request_id", (F.lit(max_req) + F.col("seq")).cast("long"))
                .withColumn("customer_id", F.when(F.col("customer_id") == 0, F.lit(max_cust) + F.col("seq"))
                            .otherwise(F.col("customer_id")).cast("long")))
    new_requests = numbered.select("request_id", "customer_id", "bank_id", "bank_account", "person_account",
                                   F.lit(K.REQ_ACCEPTED).cast("long").alias("status"), "payment_type")
    new_ranges = (priced.join(numbered.select("submission_id", "request_id"), "submission_id")
                  .select("request_id", "lo", "hi", "face_value"))
    # Without a directory a user's id comes from the login, the same for every spelling of it.
    acting_user = F.shiftrightunsigned(F.xxhash64(F.upper(F.trim("actor"))), 1)
    if actor_ids is not None:
        named = actor_ids.groupBy(F.upper(F.trim("actor")).alias("__login")).agg(F.min("user_id").alias("__user"))
        numbered = numbered.join(named, F.upper(F.trim("actor")) == F.col("__login"), "left")
        acting_user = F.coalesce("__user", acting_user)
    new_history = numbered.select(F.lit(1).cast("long").alias("history_id"), "request_id",
                                  acting_user.alias("user_id"), F.col("ts"), "bank_id",
                                  "bank_account", "person_account",
                                  F.lit(K.REQ_ACCEPTED).cast("long").alias("status"), "payment_type")
    customers = (numbered.join(subs.where(F.col("customer_id") == 0).select("submission_id"), "submission_id",
                               "left_semi")
                 .select("customer_id", "surname", "first_name", "patronymic", "passport", "address",
                         "birth_date", "phone"))
    return Creation(verdicts=verdicts, requests=new_requests, ranges=new_ranges, history=new_history,
                    customers=customers)


def audit_events(verdicts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Two audit rows per range-check verdict: the question (300) and its answer.

    The answer is the verdict's action when it passed, 651 for a range with
    cards that cannot be refunded, 1001 for any other refusal.  Notes carry
    the bounds and code only, never a PIN or passport.
    """
    # Many verdicts make a small file, so Spark would copy them to every task by way of the driver.
    sessions = submissions.select("submission_id", F.col("session_id").alias("session"))
    v = verdicts.hint("merge").join(sessions, "submission_id")
    note = F.concat_ws(" ", F.lit("range"), F.col("lo").cast("string"), F.lit("-"), F.col("hi").cast("string"))
    answer = (F.when(F.col("code") == 0, F.col("action"))
              .when(F.col("code") == K.CHECK_NOT_REFUNDABLE, F.lit(K.ACTION_REFUSED_STATUS))
              .otherwise(F.lit(K.ACTION_REFUSED)))
    event = lambda action, code, text: F.struct(action.cast("int").alias("action"), code.cast("int").alias("code"), text.alias("note"))
    events = F.array(event(F.lit(K.ACTION_ASKED), F.lit(0), note),
                     event(answer, F.col("code"), F.concat_ws(": ", note, F.concat(F.lit("code "), F.col("code").cast("string")))))
    return (v.select("submission_id", F.col("pos").cast("int").alias("pos"), "session", F.explode(events).alias("__event"))
            .select("submission_id", "pos", F.lit(None).cast("long").alias("user_id"), "__event.action", "session",
                    "__event.code", "__event.note"))
