"""Cross-checks of the books and rebuilt stock ranges; all rows are made up for the test."""

from datetime import datetime

from rangekit.operators.audit import refund_books_audit
from rangekit.operators.warehouse import stock_runs

from .tables_for_tests import frame

DAY = datetime(2024, 1, 5)
STATE = {"payment_type": 2, "bank_id": 0}


def test_each_rule_names_its_record_once(spark):
    requests = [{"request_id": i, "status": s, **STATE} for i, s in ((1, 150), (2, 150), (3, 300), (4, 300), (5, 600), (6, 600), (7, 150))]
    history = [{"history_id": i, "request_id": i, "status": 300 if i == 2 else r["status"], **STATE}
               for i, r in enumerate(requests[:6], 1)]
    # A later row with another account than the request, and a repeated row.
    history += [{"history_id": 20, "request_id": 1, "status": 150, "bank_account": "X", **STATE}, history[2], {"history_id": 30, "request_id": 90, **STATE}]
    cards = [{"card_id": i, "serial": i, "status": s, "version": 2} for i, s in ((1, 10), (2, 9), (3, 5), (4, 10), (5, None))]
    cards.append({"card_id": 40, "serial": 4, "status": 10, "version": 1})
    broken = refund_books_audit(
        frame(spark, "requests", requests),
        frame(spark, "request_ranges", [{"request_id": r, "lo": lo, "hi": hi} for r, lo, hi in (
            (3, 1, 2), (3, 2, 2), (3, 9, 8), (4, 1, 1), (4, 2, 4), (5, 1, 2), (6, 1, 2), (91, 1, 1))]),
        frame(spark, "request_history", history), frame(spark, "cards", cards),
        frame(spark, "card_history", [{"card_id": c, "version": v, "status": s} for c, v, s in (
            (1, 1, 5), (1, 2, 10), (1, 2, 10), (2, 1, 9), (3, 2, 10), (5, 2, None), (77, 1, 5))]),
        frame(spark, "activations", [{"activation_id": 1, "request_id": 5, "start_ts": DAY}, {"activation_id": 2, "request_id": 6, "start_ts": DAY}]),
        frame(spark, "activation_cards", [{"activation_id": a, "card_id": c, "serial": c, "result_code": r} for a, c, r in (
            (1, 1, "0"), (1, 2, "0"), (2, 1, "0"), (2, 2, "7"), (50, 1, "0"))]))
    assert sorted(map(tuple, broken.collect())) == [
        ("card_state", 2), ("card_state", 3), ("card_state", 5), ("missing_activation", 50), ("missing_request", 90),
        ("missing_request", 91), ("not_activated", 6), ("not_written_off", 4), ("request_state", 1),
        ("request_state", 2), ("request_state", 7)]


def test_stock_runs(spark):
    # Serial 4 has two cards, 7 no status; 4096 starts a new bin of the ordering.
    cards = [{"card_id": s, "serial": s, "status": 1} for s in (1, 2, 3, 4, 5, 6, 4095, 4096)]
    cards += [{"card_id": 40, "serial": 4, "status": 1}, {"card_id": 7, "serial": 7}, {"card_id": 8, "serial": 8, "status": 5}]
    ranges = [{"lo": lo, "hi": hi} for lo, hi in ((2, 5), (3, 3), (3, 3), (6, 2), (4095, 4096), (4096, 9000))]
    runs = stock_runs(frame(spark, "cards", cards), frame(spark, "warehouse_ranges", ranges))
    assert sorted(map(tuple, runs.collect())) == [(1, 3, 2, False), (5, 6, 1, False), (4095, 4096, 2, True)]


def test_no_rows(spark):
    tables = [frame(spark, name, []) for name in ("requests", "request_ranges", "request_history", "cards", "card_history",
                                                  "activations", "activation_cards")]
    assert refund_books_audit(*tables).count() == 0
    assert stock_runs(tables[3], frame(spark, "warehouse_ranges", [])).count() == 0
