"""Patches to refund requests: judged in order, then carried out.

Every patch is judged on what the earlier patches to its request have left, so one
run can approve a request and cancel it again.  Patches travel sorted by request and
``seq`` and are walked once; only the current state of one request is held.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import constants as K
from ..functions.ranges import well_formed
from ..functions.values import ts_lit
from ..session import cut_lineage
from .conflicts import sequential_admission
from .intervals import smallest_others
from .workflow import HISTORY_COLUMNS, restored_serials, unresolved_requests

REOPENS = -1  # stands for a patch that reopens a request, until it is known whether it may
JUDGED = ("request_id long, seq long, actor string, old_status long, new_status long, n_bank long, n_bacc string, "
          "n_pacc string, n_pay long, code int")


@dataclass(frozen=True)
class State:
    """What patches can change about a request."""

    bank_id: int | None
    bank_account: str | None
    person_account: str | None
    payment_type: int | None
    status: int | None


def patched(now: State, patch: dict) -> State:
    """The state that a patch asks for; NULL, -1 (bank), ``?`` (accounts) and 0 (payment type, status) keep the old value."""
    def keep(name: str, *skip):
        return getattr(now, name) if patch[name] is None or patch[name] in skip else patch[name]

    return State(keep("bank_id", -1), keep("bank_account", "?"), keep("person_account", "?"), keep("payment_type", 0),
                 keep("status", 0))


def first_failure(now: State, new: State, patch: dict, edges: set[tuple[int, int]]) -> int:
    """Code of the first rule that the step from ``now`` to ``new`` breaks, or 0."""
    old, to = now.status, new.status
    moves = old != to
    skips = (patch["is_it"] and old in (K.REQ_COMMITTED, K.REQ_CANCELLED) and to in (K.REQ_ACCEPTED, K.REQ_IN_PROGRESS))
    rules = (
        (new == now and patch["status"] == old, K.CHANGE_NOTHING),
        (old == to == K.REQ_CANCELLED, K.CHANGE_STILL_CANCELLED),
        (not moves and old != K.REQ_ACCEPTED, K.CHANGE_SAME_STATUS),
        (new.payment_type == K.PAY_CASH and to == K.REQ_IN_PROGRESS, K.CHANGE_CASH_IN_PROGRESS),
        (new.payment_type == K.PAY_BANK and new.bank_id == 0, K.CHANGE_NO_BANK),
        (new.payment_type == K.PAY_BANK and new.bank_account is not None
         and len(new.bank_account.strip(" ")) != K.BANK_ACCOUNT_LENGTH, K.CHANGE_BAD_ACCOUNT),
        (moves and (old, to) not in edges and not skips, K.CHANGE_NO_EDGE),
        ({old, to} == {K.REQ_ACCEPTED, K.REQ_APPROVED} and not patch["is_security"], K.CHANGE_NEEDS_SECURITY),
        (moves and to == K.REQ_IN_PROGRESS and not patch["is_finance"], K.CHANGE_NEEDS_FINANCE),
        (moves and to == K.REQ_COMMITTED and not (patch["is_sales"] or patch["is_finance"]),
         K.CHANGE_NEEDS_SALES_OR_FINANCE),
        (moves and old == K.REQ_COMMITTED and not patch["is_sales"], K.CHANGE_NEEDS_SALES))
    return next((code for broken, code in rules if broken), 0)


def walk(batches: Iterator[pa.RecordBatch], edges: set[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Judge patches sorted by request and ``seq``, carrying each request's state from one to the next.

    A request whose reopening isn't decided yet stops there with the code ``REOPENS``.
    """
    schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[t])
                        for n, t in (field.split() for field in JUDGED.split(", "))])
    current, now, waits = None, None, False
    for batch in batches:
        out = []
        for patch in batch.to_pylist():
            if patch["request_id"] != current or now is None:
                current, waits = patch["request_id"], False
                now = State(*(patch[f"o_{name}"] for name in State.__dataclass_fields__))
            if waits:
                continue
            new = patched(now, patch)
            code = first_failure(now, new, patch, edges) if patch["known"] else K.CHANGE_NO_REQUEST
            if code == 0 and now.status == K.REQ_CANCELLED:
                waits = patch["may_reopen"] is None
                code = REOPENS if waits else 0 if patch["may_reopen"] else K.CHANGE_REOPEN_CONFLICT
            if code == 0 and now.status != new.status:
                if new.status == K.REQ_COMMITTED and patch["no_write_off"]:
                    code = K.CHANGE_WRITE_OFF_FAILED
                elif now.status == K.REQ_COMMITTED and patch["no_restore"]:
                    code = K.CHANGE_RESTORE_FAILED
            out.append((current, patch["seq"], patch["actor"], now.status, new.status, new.bank_id, new.bank_account,
                        new.person_account, new.payment_type, code))
            if code == 0:
                now = replace(new)
        columns = zip(*out) if out else [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def validate_changes(changes: DataFrame, requests: DataFrame, transitions: DataFrame, flags: DataFrame,
                     request_ranges: DataFrame, failing: DataFrame | None = None) -> DataFrame:
    """A verdict for every patch: the first failing rule, judged on the state that earlier patches left.

    ``changes`` has ``request_id, seq, actor`` and the patch columns ``bank_id, bank_account,
    person_account, payment_type, status``.  ``flags`` is ``role_flags`` of the actors;
    ``failing`` names requests whose cards can't be written off or restored
    (``request_id, no_write_off, no_restore``).  A refused patch changes nothing.

    Reopening (leaving 400) is admitted in ``seq`` order, each reopened request blocking later
    ones.  A request cancelled in the same run keeps its serials until the run ends.
    """
    edges = {(r.old_status, r.new_status) for r in transitions.select("old_status", "new_status").distinct().collect()}
    stored = requests.select("request_id", F.lit(True).alias("known"),
                             *[F.col(name).alias(f"o_{name}") for name in State.__dataclass_fields__])
    roles = [f"is_{role.lower()}" for role in K.ROLES]
    patches = (changes.join(stored, "request_id", "left")
               .join(flags.select(F.col("actor").alias("__actor"), *roles).distinct(), F.col("actor") == F.col("__actor"), "left")
               .drop("__actor"))
    if failing is None:
        patches = patches.withColumns({"no_write_off": F.lit(False), "no_restore": F.lit(False)})
    else:
        patches = patches.join(failing, "request_id", "left")
    patches = cut_lineage(patches.na.fill(False, ["known", "no_write_off", "no_restore", *roles]))

    def judged(rows: DataFrame) -> DataFrame:
        return (rows.repartition("request_id").sortWithinPartitions("request_id", "seq")
                .mapInArrow(lambda batches: walk(batches, edges), JUDGED))

    unknown = patches.withColumn("may_reopen", F.lit(None).cast("boolean"))
    attempts = cut_lineage(judged(unknown).where(F.col("code") == REOPENS).select("request_id", "seq"))
    return judged(patches.join(_may_reopen(attempts, requests, request_ranges), "request_id", "left"))


def _may_reopen(attempts: DataFrame, requests: DataFrame, request_ranges: DataFrame) -> DataFrame:
    """Whether each request may be reopened, given when it is first tried."""
    ranges = request_ranges.where(well_formed()).select("request_id", "lo", "hi")
    live = requests.where(F.col("status") != K.REQ_CANCELLED).select("request_id")
    claims = ranges.join(live, "request_id", "left_semi")
    # Requests cancelled in this run still hold their serials; only other live requests stand in their way.
    held = attempts.join(live, "request_id", "left_semi")
    others = smallest_others(claims.join(held, "request_id", "left_semi").withColumnRenamed("request_id", "own"),
                             claims.select(F.col("request_id").alias("id"), F.col("lo").alias("range_lo"), F.col("hi").alias("range_hi")))
    blocked = others.select(F.col("own").alias("request_id"), F.lit(False).alias("free")).distinct()
    back = held.join(blocked, "request_id", "left").select("request_id", F.coalesce("free", F.lit(True)).alias("may_reopen"))
    commands = (attempts.join(live, "request_id", "left_anti").join(ranges, "request_id", "left")
                .select(F.col("request_id").alias("cmd_id"), "seq", "request_id", "lo", "hi"))
    admitted = sequential_admission(commands, claims, order="seq")
    return back.unionByName(admitted.select("request_id", (F.col("code") == 0).alias("may_reopen")))


@dataclass
class Changes:
    verdicts: DataFrame      # request_id, seq, actor, old_status, new_status, code, applied
    requests: DataFrame      # the requests table after the applied patches
    history_rows: DataFrame  # one new history row per applied patch
    card_versions: DataFrame  # new card versions from write-offs and restores
    ledger_drop: DataFrame   # request ids whose ledger rows are deleted (cancelled requests)


def change_requests(changes: DataFrame, requests: DataFrame, transitions: DataFrame, flags: DataFrame,
                    request_ranges: DataFrame, cards: DataFrame, card_history: DataFrame, history: DataFrame, as_of,
                    actor_ids: DataFrame | None = None) -> Changes:
    """Judge all patches and carry out the accepted ones.

    Entering 300 writes the request's cards off, leaving 300 gives them their previous status
    back; where cards are missing or have no such status the patch is refused with 30051 or 30052.
    Each applied patch gets a history row, by the actor's user id when ``actor_ids`` maps ``actor`` to
    ``user_id``; a request that ends cancelled loses its ledger rows.
    """
    committed = F.col("status") == K.REQ_COMMITTED
    moving = (requests.where(committed).select("request_id").join(changes.select("request_id"), "request_id", "left_semi")
              .unionByName(changes.where(committed).select("request_id")).distinct())
    moving = cut_lineage(moving)
    listed = cut_lineage(restored_serials(moving, request_ranges, cards, card_history))
    failing = (unresolved_requests(moving, request_ranges, cards).withColumn("no_write_off", F.lit(True))
               .join(listed.where("code <> 0").select("request_id").distinct().withColumn("no_restore", F.lit(True)),
                     "request_id", "full"))
    verdicts = cut_lineage(validate_changes(changes, requests, transitions, flags, request_ranges, failing)
                           .withColumn("applied", F.col("code") == 0))
    applied = verdicts.where("applied")
    last = applied.groupBy("request_id").agg(F.max_by(F.struct("n_bank", "n_bacc", "n_pacc", "n_pay", "new_status"), "seq").alias("n"))
    changed = F.col("n").isNotNull()
    new_requests = requests.join(last, "request_id", "left").select("request_id", "customer_id", *[
        F.when(changed, F.col(f"n.{new}")).otherwise(F.col(old)).alias(old)
        for old, new in (("bank_id", "n_bank"), ("bank_account", "n_bacc"), ("person_account", "n_pacc"),
                         ("status", "new_status"), ("payment_type", "n_pay"))]).select(requests.columns)
    in_order = Window.partitionBy("request_id").orderBy("seq")
    return Changes(
        verdicts=verdicts.select("request_id", "seq", "actor", "old_status", "new_status", "code", "applied"),
        requests=new_requests,
        history_rows=_history_of(applied.withColumn("place", F.row_number().over(in_order)), history, as_of, actor_ids),
        card_versions=_card_versions(applied, listed, in_order, as_of),
        ledger_drop=last.where(F.col("n.new_status") == K.REQ_CANCELLED).select("request_id"))


def _history_of(applied: DataFrame, history: DataFrame, as_of, actor_ids: DataFrame | None) -> DataFrame:
    known = history.groupBy("request_id").agg(F.max(F.struct("history_id", "user_id")).alias("last"))
    rows = applied.join(known, "request_id", "left").withColumn("user_id", F.col("last.user_id"))
    if actor_ids is not None:
        rows = (rows.join(actor_ids.select("actor", F.col("user_id").alias("acting")), "actor", "left")
                .withColumn("user_id", F.coalesce("acting", "user_id")))
    return rows.select(
        (F.coalesce(F.col("last.history_id"), F.lit(0)) + F.col("place")).cast("long").alias("history_id"), "request_id",
        "user_id", ts_lit(as_of).alias("ts"), F.col("n_bank").alias("bank_id"), F.col("n_bacc").alias("bank_account"),
        F.col("n_pacc").alias("person_account"), F.col("new_status").alias("status"),
        F.col("n_pay").alias("payment_type")).select(*HISTORY_COLUMNS)


def _card_versions(applied: DataFrame, listed: DataFrame, in_order, as_of) -> DataFrame:
    """A version per card and applied step into or out of 300; a card keeps a status that it already has."""
    enters = F.col("new_status") == K.REQ_COMMITTED
    steps = (applied.where(enters != (F.col("old_status") == K.REQ_COMMITTED))
             .select("request_id", enters.alias("enters"), F.row_number().over(in_order).alias("step")))
    first = steps.where("step = 1").select("request_id", F.col("enters").alias("begins"))
    # A write-off that comes first finds defective cards done, and so does a restore with the others.
    done = F.coalesce(F.col("old_status") == K.CARD_DEFECTIVE, F.lit(False)) == F.col("begins")
    cards = listed.where((F.col("card_id") > 0) & ~F.col("old_status").eqNullSafe(F.lit(K.CARD_ARCHIVED)))
    return (cards.join(steps, "request_id").join(first, "request_id")
            .withColumn("nth", F.col("step") - done.cast("int"))
            .where("nth > 0")
            .select("card_id", (F.col("version") + F.col("nth")).alias("version"),
                    F.when(F.col("enters"), F.lit(K.CARD_DEFECTIVE).cast("long")).otherwise(F.col("new_status")).alias("status"),
                    ts_lit(as_of).alias("start_ts"), F.lit(None).cast("timestamp_ntz").alias("end_ts"), "user_id")
            .dropDuplicates(["card_id", "version"]))
