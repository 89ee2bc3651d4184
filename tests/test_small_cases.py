"""Odd values that single jobs must read right."""
from rangekit.operators.reports import request_status_durations
from rangekit.operators.workflow import selection_codes


def test_history_ids_repeat_across_requests(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1L, 1L, 100L, timestamp'2024-01-01 00:00:00'), (1L, 2L, 150L, timestamp'2024-01-01 00:00:05'),
        (2L, 1L, 100L, timestamp'2024-01-01 00:00:00'), (2L, 2L, 150L, timestamp'2024-01-01 00:00:07')
        AS t(request_id, history_id, status, ts)""")
    assert [tuple(r) for r in request_status_durations(rows).collect()] == [(100, 2, 12, 7)]


def test_selections_of_unknown_and_outdated_sessions(spark):
    selections = spark.sql("""SELECT * FROM VALUES ('a', 1L, false, timestamp_ntz'2024-01-02 23:59:00'), ('a', 2L, false, timestamp_ntz'2024-01-03 00:00:00'),
        ('a', 3L, true, timestamp_ntz'2024-01-03 00:00:00'), ('A', 4L, false, timestamp_ntz'2024-01-02 23:59:00')
        AS t(session_id, seq, reset, ts)""")
    sessions = spark.sql("SELECT 'a' AS session_id, timestamp_ntz'2024-01-02 08:00:00' AS logon_ts")
    assert {r.seq: r.code for r in selection_codes(selections, sessions).collect()} == {1: 0, 2: 81003, 3: 0, 4: 81002}
