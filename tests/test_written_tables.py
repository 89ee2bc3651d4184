"""Jobs that change tables write the new rows; all rows here are made up for the test."""

from datetime import datetime

import pytest

from rangekit.plans import jobs
from rangekit.sources.schemas import SCHEMAS
from rangekit.sources.tables import table_path

from .tables_for_tests import frame

DAY = datetime(2024, 1, 5)


@pytest.fixture
def run(spark, tmp_path):
    def run(job, **tables):
        for name in SCHEMAS:
            frame(spark, name, tables.get(name, [])).write.parquet(table_path(str(tmp_path / "in"), name))
        verdicts = job(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out")).collect()
        return verdicts, lambda name, *cols: sorted(
            map(tuple, spark.read.parquet(table_path(str(tmp_path / "out"), name)).select(*cols).collect()), key=str)
    return run


def test_planned_activations(run):
    verdicts, read = run(
        jobs.plan_card_activations,
        cards=[{"card_id": i, "serial": i, "status": 10 if i == 6 else 5, "version": 1} for i in range(1, 7)],
        requests=[{"request_id": 1, "status": 150}, {"request_id": 2, "status": 150}],
        request_ranges=[{"request_id": 1, "lo": 1, "hi": 2}, {"request_id": 2, "lo": 5, "hi": 6}],
        request_history=[{"history_id": 3, "request_id": 1, "user_id": 8, "ts": DAY, "status": 150}],
        activations=[{"activation_id": a, "request_id": r, "phone": 66000001, "start_ts": DAY.replace(hour=a - 9)}
                     for a, r in ((10, 1), (11, 1), (20, 2))],
        activation_cards=[{"card_id": 1, "activation_id": 10, "serial": 1, "result_code": "0", "result_message": "ok"},
                          {"card_id": 2, "activation_id": 10, "serial": 2},
                          {"card_id": 5, "activation_id": 20, "serial": 5, "lease_id": 4}])
    assert {(r.activation_id, r.code, r.n_cards) for r in verdicts} == {(10, 0, 2), (11, 0, 2), (20, 70002, None)}
    assert read("activation_cards", "activation_id", "card_id", "result_code", "lease_id") == [
        (10, 1, "0", None), (11, 1, None, None), (11, 2, None, None), (20, 5, None, 4)]
    assert read("requests", "request_id", "status") == [(1, 500), (2, 150)]
    assert read("request_history", "history_id", "request_id", "user_id", "status") == [(4, 1, 8, 500)]


def test_written_off_cards(run):
    verdicts, read = run(
        jobs.write_off_committed_cards,
        cards=[{"card_id": 1, "serial": 1, "status": 5, "version": 1, "user_id": 1},
               {"card_id": 2, "serial": 2, "status": 10, "version": 2, "user_id": 1}],
        requests=[{"request_id": 7, "status": 300}, {"request_id": 8, "status": 300}],
        request_ranges=[{"request_id": 7, "lo": 1, "hi": 2}, {"request_id": 8, "lo": 2, "hi": 3}])
    assert {(r.request_id, r.code) for r in verdicts} == {(7, 0), (8, 50915)}
    assert read("card_history", "card_id", "version", "status") == [(1, 2, 10)]
    assert read("card_ledger", "request_id", "card_id", "committed") == [(7, 1, True), (7, 2, True)]
    assert read("range_audit", "request_id", "lo", "hi", "code") == [(7, 1, 2, 0), (8, 2, 3, 50915)]


def test_created_requests(run):
    base = {"payment_type": 2, "bank_id": 0, "surname": "Testova", "ts": DAY, "actor": " Clerk"}
    verdicts, read = run(
        jobs.create_refund_requests,
        cards=[{"card_id": i, "serial": i, "status": 5, "balance": 5, "version": 1} for i in range(1, 9)],
        requests=[{"request_id": 7, "customer_id": 3, "status": 400}],
        range_submissions=[base | {"submission_id": 1, "seq": 1, "customer_id": 0, "range_list": "1-4"},
                           base | {"submission_id": 2, "seq": 2, "customer_id": 3, "range_list": "4-5"}])
    assert {(r.submission_id, r.code, r.n_cards) for r in verdicts} == {(1, 0, 4), (2, 20011, None)}
    assert read("requests", "request_id", "customer_id", "status") == [(8, 4, 100)]
    assert read("request_ranges", "request_id", "lo", "hi", "face_value") == [(8, 1, 4, 5)]
    assert read("request_history", "history_id", "request_id", "ts", "status") == [(1, 8, DAY, 100)]
    assert all(user is not None for user, in read("request_history", "user_id"))
    assert read("customers", "customer_id", "surname") == [(4, "Testova")]


SOLD = [{"card_id": i, "serial": i, "status": 5, "batch_id": 1, "version": 1} for i in range(1, 7)]


def test_range_verdicts_and_audit_log(run, spark, tmp_path):
    log = str(tmp_path / "log")
    job = lambda *a, **k: jobs.check_ranges(*a, log_path=log, **k)
    verdicts, read = run(job, cards=SOLD, batches=[{"batch_id": 1, "price": 5}], warehouse_ranges=[{"lo": 2, "hi": 2}],
                         range_submissions=[{"submission_id": 1, "range_list": "1-3;9-8", "session_id": "s"}])
    assert {(r.pos, r.code, r.amount) for r in verdicts} == {(1, 0, 15), (2, 10002, None)}
    assert read("verdicts", "pos", "code", "warehouse_flag") == [(1, 0, True), (2, 10002, False)]
    logged = lambda: sorted((r.pos, r.action, r.code) for r in spark.read.parquet(log).collect())
    assert logged() == [(1, 300, 0), (1, 400, 0), (2, 300, 0), (2, 1001, 10002)]
    jobs.audit_events(spark, str(tmp_path / "in"), log_path=log)  # the same answers again
    assert len(logged()) == 4


def test_stock_audit_and_refundable_defects(run, spark, tmp_path):
    _, read = run(jobs.warehouse_status_audit, cards=[*SOLD, {"card_id": 9, "serial": 9, "status": 10, "version": 2}],
                  warehouse_ranges=[{"lo": 5, "hi": 9, "loaded_ts": DAY}],
                  card_history=[{"card_id": 9, "version": v, "status": s, "start_ts": DAY} for v, s in ((1, 5), (2, 10))])
    assert read("verdicts", "range_no", "status", "n_cards") == [(1, 10, 1), (1, 5, 2)]
    jobs.refresh_refundable_defects(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "defects"))
    assert [r.card_id for r in spark.read.parquet(table_path(str(tmp_path / "defects"), "verdicts")).collect()] == [9]


def test_card_ledger(run):
    verdicts, read = run(jobs.upsert_card_ledger, cards=SOLD, requests=[{"request_id": 1}, {"request_id": 2}],
                         request_ranges=[{"request_id": 1, "lo": 1, "hi": 2}, {"request_id": 2, "lo": 2, "hi": 3}])
    assert len(verdicts) == 4 and read("card_ledger", "request_id", "card_id") == [(1, 1), (1, 2), (2, 3)]


def test_expired_sessions_lose_their_ranges(run):
    old = DAY.replace(year=2023)
    _, read = run(lambda *a, **k: jobs.expire_sessions(*a, as_of=DAY, **k), range_submissions=[
        {"submission_id": i, "seq": i, "session_id": name, "ts": ts, "range_list": "1-9;2-3"}
        for i, (name, ts) in enumerate((("old", old), ("new", DAY)))])
    assert read("verdicts", "session_id", "expired", "n_staged") == [("new", False, 2), ("old", True, 0)]
    assert read("staged_ranges", "session_id", "lo") == [("new", 1), ("new", 2)]
    assert read("draft_ranges", "session_id", "lo") == [("new", 1)]


QUEUE = {"activations": [{"activation_id": a, "request_id": a, "phone": p, "start_ts": DAY} for a, p in ((1, 66), (2, 67), (3, None))],
         "activation_cards": [{"activation_id": a, "card_id": c, "serial": c} for a, c in ((1, 1), (1, 2), (2, 2), (3, 3), (2, 8))]}


def test_leased_batch_is_stamped(run):
    _, read = run(lambda *a, **k: jobs.lease_activation_batch(*a, as_of=DAY, n=1, **k), cards=SOLD, **QUEUE)
    assert read("activation_cards", "activation_id", "card_id", "leased_ts")[:2] == [(1, 1, DAY), (1, 2, None)]


def test_every_activation_gets_a_lease(run):
    cards = [c | {"pin": "42" if c["serial"] == 2 else None} for c in SOLD]
    verdicts, read = run(lambda *a, **k: jobs.lease_all_activations(*a, n=2, **k), cards=cards, **QUEUE)
    assert {(r.activation_id, r.phone, r.card_id, r.pin) for r in verdicts} == {
        (1, 66, 1, None), (1, 66, 2, "42"), (2, 67, 2, "42"), (2, 67, 8, "0")}
    leases = {(a, lease) for a, lease in read("activation_cards", "activation_id", "lease_id")}
    assert len(leases) == 3 and (3, None) in leases and len({lease for _, lease in leases}) == 3


def test_closed_requests(run):
    _, read = run(lambda *a, **k: jobs.close_activated_requests(*a, as_of=DAY.replace(day=9), **k),
                  requests=[{"request_id": 1, "status": 500}, {"request_id": 2, "status": 500}],
                  request_ranges=[{"request_id": 1, "lo": 1, "hi": 1}, {"request_id": 2, "lo": 2, "hi": 3}],
                  request_history=[{"request_id": 1, "history_id": 4, "user_id": 7}],
                  activations=[{"activation_id": r, "request_id": r, "start_ts": DAY} for r in (1, 2)],
                  activation_cards=[{"activation_id": r, "card_id": r, "serial": r, "result_code": "0"} for r in (1, 2)])
    assert read("activations", "activation_id", "closed") == [(1, True), (2, None)]
    assert read("requests", "request_id", "status") == [(1, 600), (2, 500)]
    assert read("request_history", "history_id", "request_id", "user_id", "status") == [(5, 1, 7, 600)]
