"""Patches to refund requests and restored cards; all rows are made up for the test."""

from datetime import datetime

from rangekit import constants as K
from rangekit.operators import changes as ch
from rangekit.operators import lookups as lk
from rangekit.operators import workflow as wf

from .tables_for_tests import frame

DAY = datetime(2024, 2, 1)
EDGES = [(100, 150), (150, 400), (100, 400), (400, 100), (150, 300), (300, 150), (300, 400)]
PATCH = ("request_id long, seq long, actor string, bank_id long, bank_account string, person_account string, "
         "payment_type long, status long")


def change(spark, patches, requests, ranges=(), cards=(), card_history=(), history=()):
    """Patches are (request, seq, status); the actor has every role."""
    rows = [(r, s, "boss", None, None, None, None, status) for r, s, status in patches]
    changes = spark.createDataFrame(rows, PATCH)
    flags = lk.role_flags(changes, spark.createDataFrame([("boss", "ADMIN", 1)], "login string, role string, is_active int"))
    out = ch.change_requests(
        changes, frame(spark, "requests", [{"request_id": r, "status": s, "payment_type": 2} for r, s in requests]),
        spark.createDataFrame(EDGES, "old_status long, new_status long"), flags,
        frame(spark, "request_ranges", [{"request_id": r, "lo": lo, "hi": hi} for r, lo, hi in ranges]),
        frame(spark, "cards", [dict(zip(("card_id", "serial", "status", "version"), (c, *rest))) for c, *rest in cards]),
        frame(spark, "card_history", [dict(zip(("card_id", "version", "status"), h)) for h in card_history]),
        frame(spark, "request_history", [{"request_id": r, "history_id": h, "user_id": 7} for r, h in history]), DAY)
    codes = {(r.request_id, r.seq): r.code for r in out.verdicts.collect()}
    return out, codes


def test_second_patch_sees_what_the_first_left(spark):
    out, codes = change(spark, [(1, 5, 150), (1, 9, 400), (2, 6, 400), (2, 7, 150), (3, 1, 150)], [(1, 100), (2, 100)],
                        history=[(1, 1), (1, 4)])
    assert codes == {(1, 5): 0, (1, 9): 0, (2, 6): 0, (2, 7): K.CHANGE_NO_EDGE, (3, 1): K.CHANGE_NO_REQUEST}
    assert sorted((r.request_id, r.status) for r in out.requests.collect()) == [(1, 400), (2, 400)]
    rows = sorted((r.request_id, r.history_id, r.status, r.user_id) for r in out.history_rows.collect())
    assert rows == [(1, 5, 150, 7), (1, 6, 400, 7), (2, 1, 400, None)]
    assert sorted(r.request_id for r in out.ledger_drop.collect()) == [1, 2]


def test_reopened_requests_block_later_ones(spark):
    ranges = [(1, 1, 9), (2, 5, 12), (3, 12, 20), (4, 30, 40), (5, 40, 50), (6, 60, 60)]
    patches = [(1, 1, 100), (2, 2, 100), (3, 3, 100), (2, 4, 100), (4, 5, 100), (6, 6, 400), (6, 7, 100)]
    _, codes = change(spark, patches, [(1, 400), (2, 400), (3, 400), (4, 400), (5, 100), (6, 100)], ranges)
    conflict = K.CHANGE_REOPEN_CONFLICT
    assert codes == {(1, 1): 0, (2, 2): conflict, (3, 3): 0, (2, 4): conflict, (4, 5): conflict, (6, 6): 0, (6, 7): 0}


CARDS = [(11, 1, 10, 6), (12, 2, 9, 2), (13, 3, 10, 2), (14, 4, 10, 4), (15, 5, 5, 1), (16, 6, None, 1), (17, 7, 5, 1), (18, 7, 5, 1)]
VERSIONS = [(11, 1, 5), (11, 3, 7), (11, 3, 7), (11, 6, 10), (13, 2, 10), (14, 3, 5), (14, 4, 10)]
CLAIMS = [(1, 1, 2), (1, 2, 2), (2, 3, 4), (3, 9, 8), (4, 4, 7)]


def test_leaving_committed_restores_the_previous_status(spark):
    out, codes = change(spark, [(1, 1, 150), (2, 2, 150), (4, 3, 150), (4, 4, 300), (5, 5, 300), (5, 6, 150), (5, 7, 300)],
                        [(1, 300), (2, 300), (4, 300), (5, 150)], [*CLAIMS, (5, 5, 6)], CARDS, VERSIONS)
    # Card 13 has no earlier status, and serial 7 has two cards, so it can't be written off again.
    assert codes == {(1, 1): 0, (2, 2): K.CHANGE_RESTORE_FAILED, (4, 3): 0, (4, 4): K.CHANGE_WRITE_OFF_FAILED,
                     (5, 5): 0, (5, 6): 0, (5, 7): 0}
    versions = sorted((r.card_id, r.version, r.status) for r in out.card_versions.collect() if r.card_id != 16)
    assert versions == [(11, 7, 7), (14, 5, 5), (15, 2, 10), (15, 3, 5), (15, 4, 10)]


def test_restored_cards(spark):
    back = wf.restore_cards(
        spark.createDataFrame([(r,) for r in (1, 2, 3, 4)], "request_id long"),
        frame(spark, "request_ranges", [{"request_id": r, "lo": lo, "hi": hi} for r, lo, hi in CLAIMS]),
        frame(spark, "cards", [dict(zip(("card_id", "serial", "status", "version"), c)) for c in CARDS]),
        frame(spark, "card_history", [dict(zip(("card_id", "version", "status"), h)) for h in VERSIONS]), DAY)
    columns = ("request_id", "serial", "card_id", "old_status", "new_status", "code")
    assert sorted(map(tuple, back.listing.select(*columns).collect()), key=str) == sorted([
        (1, 1, 11, 10, 7, 0), (1, 2, 12, 9, 9, 0), (2, 3, 13, 10, 10, 50916), (2, 4, 14, 10, 5, 50916),
        (3, None, None, None, None, 50901), (4, 4, 14, 10, 5, 0), (4, 5, 15, 5, 5, 0), (4, 6, 16, None, None, 0),
        (4, 7, 0, 0, 0, 0)], key=str)
    assert sorted((r.card_id, r.version, r.status) for r in back.card_versions.collect()) == [(11, 7, 7), (14, 5, 5)]
    assert {r.request_id: r.code for r in back.audit.collect()} == {1: 0, 2: 50916, 4: 0}
    assert all(not r.committed or r.status == 9 for r in back.ledger.collect())
