"""Jobs whose answer depends on order or on chains: checked by brute force."""

import random

from pyspark.sql import functions as F

from rangekit.operators import conflicts as cf
from rangekit.operators import workflow as wf

from .tables_for_tests import frame


def _overlap(a, b):
    return a[0] <= b[1] and b[0] <= a[1]


def _admit_one_at_a_time(commands, live):
    """commands: list of (id, [ranges]) in order; live: list of (request_id, lo, hi)."""
    live = list(live)
    out = {}
    for cid, ranges in commands:
        ranges = [r for r in ranges if r[0] <= r[1]]
        blockers = [rid for rid, lo, hi in live for r in ranges if _overlap(r, (lo, hi))]
        if blockers:
            out[cid] = (30011, min(blockers))
        else:
            out[cid] = (0, None)
            live.extend((cid, lo, hi) for lo, hi in ranges)
    return out


def _run_admission(spark, commands, live):
    rows = []
    for cid, ranges in commands:
        good = [r for r in ranges if r[0] <= r[1]]
        if not good:
            rows.append((cid, cid, None, None))
        rows.extend((cid, cid, lo, hi) for lo, hi in good)
    cmd = spark.createDataFrame(rows, "cmd_id long, request_id long, lo long, hi long")
    lv = spark.createDataFrame(live or [(-1, 1, 0)], "request_id long, lo long, hi long")
    got = cf.sequential_admission(cmd, lv, order="cmd_id").collect()
    return {r.cmd_id: (r.code, r.blocking_request_id) for r in got}


def test_admission_chain_golden(spark):
    # B overlaps A, C overlaps only B: A and C are admitted once B is refused.
    commands = [(1, [(1, 10)]), (2, [(8, 15)]), (3, [(14, 20)])]
    assert _run_admission(spark, commands, []) == {1: (0, None), 2: (30011, 1), 3: (0, None)}


def test_admission_matches_one_at_a_time(spark):
    rng = random.Random(7)
    live = []
    for rid in range(1000, 1008):
        lo = rng.randint(0, 3000)
        live.append((rid, lo, lo + rng.randint(0, 40)))
    commands = []
    for cid in range(1, 60):
        ranges = []
        for _ in range(rng.randint(0, 3)):
            lo = rng.randint(0, 3000)
            ranges.append((lo, lo + rng.randint(-2, 120)))
        commands.append((cid, ranges))
    assert _run_admission(spark, commands, live) == _admit_one_at_a_time(commands, live)


def test_clusters_match_union_find(spark):
    rng = random.Random(13)
    ranges = []
    for rid in range(1, 80):
        for _ in range(rng.randint(1, 3)):
            lo = rng.randint(0, 5000)
            ranges.append((rid, lo, lo + rng.randint(0, 60)))
    ranges.append((200, 10, 12))
    ranges.append((200, 11, 13))  # overlaps only its own range: no link
    df = spark.createDataFrame(ranges, "request_id long, lo long, hi long")
    got = {r.request_id: (r.cluster_id, r.cluster_size) for r in cf.request_conflict_clusters(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    linked = set()
    for i, a in enumerate(ranges):
        for b in ranges[i + 1:]:
            if a[0] != b[0] and _overlap(a[1:], b[1:]):
                linked.update((a[0], b[0]))
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for r in linked:
        comps.setdefault(find(r), []).append(r)
    want = {r: (min(c), len(c)) for c in comps.values() for r in c}
    assert got == want


def test_create_requests_in_seq_order(spark):
    # Made-up submitters and cards for the test.
    cards = frame(spark, "cards", [{"card_id": 100 + s, "serial": s, "status": 5, "batch_id": 1, "balance": 5,
                                    "version": 1, "user_id": 1} for s in range(1, 31)])
    batches = frame(spark, "batches", [{"batch_id": 1, "price": 5, "name": "b", "issued_ts": None}])
    fraud = frame(spark, "fraud_cards", [])
    requests = frame(spark, "requests", [{"request_id": 7, "customer_id": 1, "bank_id": 0, "status": 400,
                                          "payment_type": 2}])
    ranges = frame(spark, "request_ranges", [{"request_id": 7, "lo": 1, "hi": 30, "face_value": 5}])
    base = {"customer_id": 5, "surname": "Testova", "first_name": "Anna", "payment_type": 2, "bank_id": 0,
            "actor": "clerk", "session_id": "s1"}
    subs = frame(spark, "range_submissions", [
        dict(base, submission_id=1, seq=1, range_list="1-10"),
        dict(base, submission_id=2, seq=2, range_list="8-15"),
        dict(base, submission_id=3, seq=3, range_list="14-20"),
        dict(base, submission_id=4, seq=4, range_list=" ;; "),
        dict(base, submission_id=5, seq=5, range_list="21-22;22-23"),
        dict(base, submission_id=6, seq=6, range_list="25-26", payment_type=1, bank_account="123"),
        dict(base, submission_id=7, seq=7, range_list="40-41"),
        dict(base, submission_id=8, seq=8, range_list="9;x7"),
    ])
    out = wf.create_requests(subs, requests, ranges, cards, batches, fraud)
    codes = {r.submission_id: (r.code, r.n_ranges, r.n_cards) for r in out.verdicts.collect()}
    assert codes == {1: (0, 1, 10), 2: (20011, None, None), 3: (0, 1, 7), 4: (20002, None, None),
                     5: (20004, None, None), 6: (20005, None, None), 7: (20007, None, None),
                     8: (20011, None, None)}
    new = {r.request_id: r.status for r in out.requests.collect()}
    assert len(new) == 2 and set(new.values()) == {100}
    assert out.ranges.agg(F.sum(F.col("hi") - F.col("lo") + 1)).first()[0] == 17


def test_clusters_on_a_long_chain(spark):
    # Each request overlaps only the next one: one component of 60 requests.
    ranges = [(rid, rid * 10, rid * 10 + 12) for rid in range(60, 0, -1)]
    df = spark.createDataFrame(ranges, "request_id long, lo long, hi long")
    got = {r.request_id: (r.cluster_id, r.cluster_size) for r in cf.request_conflict_clusters(df).collect()}
    assert got == {rid: (1, 60) for rid in range(1, 61)}


def test_long_chain_is_settled_by_doubling(spark, monkeypatch):
    # Each command overlaps only the one before it, so every second one is admitted.
    rounds = []
    settle = cf._settled
    monkeypatch.setattr(cf, "_settled", lambda *a: rounds.append(1) or settle(*a))
    commands = [(i, [(i * 10, i * 10 + 12)]) for i in range(1, 1001)]
    got = _run_admission(spark, commands, [])
    assert got == _admit_one_at_a_time(commands, []) and len(rounds) == 1


def test_crowd_of_equal_commands(spark):
    commands = [(i, [(5, 9)]) for i in range(1, 3001)]
    got = _run_admission(spark, commands, [(9000, 20, 30)])
    assert got[1] == (0, None) and {got[i] for i in range(2, 3001)} == {(30011, 1)}
