"""Hand-worked cases, one per rule that is easy to get wrong."""

from datetime import datetime


from rangekit import constants as K
from rangekit.operators import cards as cd
from rangekit.operators import changes as ch
from rangekit.operators import lookups as lk
from rangekit.operators import reports as rp
from rangekit.operators import workflow as wf

from .tables_for_tests import frame


def test_face_value_falls_back_in_order(spark):
    cards = frame(spark, "cards", [{"card_id": 1, "serial": 100, "batch_id": 7, "balance": 0, "version": 1,
                                    "user_id": 1}])
    batches = frame(spark, "batches", [{"batch_id": 7, "price": 10, "name": "b"}])
    fraud = frame(spark, "fraud_cards", [{"serial": 300, "price": None, "status_name": "x"}])
    serials = spark.createDataFrame([(100,), (200,), (300,)], "serial long")
    got = {r.serial: r.face_value for r in cd.card_face_value(serials, cards, batches, fraud).collect()}
    assert got == {100: 10, 200: -1, 300: 0}


def test_request_totals_and_report_levels(spark):
    ranges = frame(spark, "request_ranges", [{"request_id": 1, "lo": 1, "hi": 10, "face_value": 5},
                                             {"request_id": 1, "lo": 21, "hi": 22, "face_value": 20}])
    requests = frame(spark, "requests", [{"request_id": 1, "status": 100}, {"request_id": 2, "status": 100}])
    totals = {r.request_id: (r.n_cards, r.amount) for r in rp.request_totals(requests, ranges).collect()}
    assert totals == {1: (12, 90), 2: (0, 0)}
    history = frame(spark, "request_history", [{"history_id": 1, "request_id": 1, "user_id": 5,
                                                "ts": datetime(2023, 5, 1, 10), "status": 100}])
    report = rp.drilldown_report(requests.where("request_id = 1"), ranges, history, "2023-01-01", "2023-12-31", 4)
    rows = report.collect()
    assert len(rows) == 16
    total = [r for r in rows if r.lvl == 1][0]
    assert (total["count"], total.amount) == (1, 90)
    assert sum(r.amount for r in rows if r.lvl == 4) == 90
    assert [r.lvl for r in rows][:3] == [1, 2, 3]
    empty = rp.drilldown_report(requests, ranges, history, "2020-01-01", "2020-01-02", 1).collect()
    assert [(r["count"], r.amount) for r in empty] == [(None, None)]


def test_it_may_skip_an_edge_but_not_leave_commit_without_sales(spark):
    requests = frame(spark, "requests", [{"request_id": 1, "customer_id": 1, "bank_id": 3, "status": 300,
                                          "payment_type": 2}])
    changes = spark.createDataFrame([(1, 1, "tech", None, None, None, 0, 100)],
                                    "request_id long, seq long, actor string, bank_id long, bank_account string, "
                                    "person_account string, payment_type long, status long")
    members = spark.createDataFrame([("TECH ", "it", 1)], "login string, role string, is_active int")
    flags = lk.role_flags(changes, members)
    edges = spark.createDataFrame([(150, 300)], "old_status long, new_status long")
    ranges = frame(spark, "request_ranges", [])
    v = ch.validate_changes(changes, requests, edges, flags, ranges).first()
    assert v.code == K.CHANGE_NEEDS_SALES


def test_write_off_counts_sold_defective_archived(spark):
    cards = frame(spark, "cards", [{"card_id": 1, "serial": 1, "status": 5, "version": 1, "user_id": 1},
                                   {"card_id": 2, "serial": 2, "status": 10, "version": 2, "user_id": 1},
                                   {"card_id": 3, "serial": 3, "status": 9, "version": 4, "user_id": 1}])
    requests = frame(spark, "requests", [{"request_id": 7, "status": 300}, {"request_id": 8, "status": 300}])
    ranges = frame(spark, "request_ranges", [{"request_id": 7, "lo": 1, "hi": 3, "face_value": 5},
                                             {"request_id": 8, "lo": 5, "hi": 4, "face_value": 5}])
    out = wf.write_off_cards(requests, ranges, cards, datetime(2024, 2, 1))
    got = {r.request_id: (r.total, r.already, r.on_target, r.code) for r in out.summary.collect()}
    assert got == {7: (3, 1, 3, 0), 8: (0, 0, 0, K.WRITE_OFF_NO_RANGES)}
    versions = [(r.card_id, r.version, r.status) for r in out.card_versions.collect()]
    assert versions == [(1, 2, 10)]
    ledger = {r.card_id: (r.status, r.committed) for r in out.ledger.collect()}
    assert ledger == {1: (10, True), 2: (10, True), 3: (9, True)}


def test_ledger_refuses_a_card_held_elsewhere(spark):
    updates = spark.createDataFrame([(1, 50, 500, 5), (2, 50, 500, 5), (2, 51, 501, 5), (2, 51, 501, 5)],
                                    "request_id long, card_id long, serial long, status long")
    got = sorted((r.request_id, r.card_id, r.code) for r in wf.upsert_card_ledger(updates).collect())
    assert got == [(1, 50, 0), (2, 50, 60001), (2, 51, 0)]


def test_role_flags_admin_and_inactive(spark):
    members = spark.createDataFrame([(" Boss", "ADMIN", 1), ("clerk", "sales", 1), ("clerk", "FINANCE", 0)],
                                    "login string, role string, is_active int")
    actors = spark.createDataFrame([("BOSS ",), ("Clerk",), ("nobody",)], "actor string")
    got = {r.actor: (r.is_security, r.is_finance, r.is_sales, r.is_it, r.has_any_role)
           for r in lk.role_flags(actors, members).collect()}
    assert got == {"BOSS ": (True, True, True, True, True), "Clerk": (False, False, True, False, True),
                   "nobody": (False, False, False, False, False)}


def test_archive_fallback_needs_one_valid_row(spark):
    cards = frame(spark, "cards", [{"card_id": 1, "serial": 10, "status": 5, "version": 1, "user_id": 1}])
    archive = spark.createDataFrame([
        (2, 20, 9, datetime(2999, 1, 1)), (3, 30, 9, datetime(2020, 1, 1)),
        (4, 40, 9, datetime(2999, 1, 1)), (5, 40, 9, datetime(2999, 1, 1))],
        "card_id long, serial long, status long, end_ts timestamp_ntz")
    serials = spark.createDataFrame([(10,), (20,), (30,), (40,), (50,)], "serial long")
    got = {r.serial: (r.card_id, r.status) for r in
           cd.resolve_cards(serials, cards, archive, datetime(2024, 2, 1)).collect()}
    assert got == {10: (1, 5), 20: (2, 9), 30: (0, 0), 40: (0, 0), 50: (0, 0)}


def test_session_usable_only_when_single_and_recent(spark):
    sessions = spark.createDataFrame([("a", datetime(2024, 1, 30)), ("b", datetime(2024, 1, 1)),
                                      ("c", datetime(2024, 1, 31)), ("c", datetime(2024, 1, 31))],
                                     "session_id string, logon_ts timestamp_ntz")
    staged = spark.createDataFrame([("a", 1, 1, 5, 6), ("b", 1, 1, 5, 6)],
                                   "session_id string, seq long, pos int, lo long, hi long")
    got = {r.session_id: (r.expired, r.n_staged, r.usable_code) for r in
           wf.expire_sessions(sessions, staged, datetime(2024, 2, 1)).collect()}
    assert got == {"a": (False, 1, 0), "b": (True, 0, -98003), "c": (False, 0, -98003)}
