"""Quantiles within their rank tolerance; typed copies read back identically."""

import os
import tempfile

from pyspark.sql import functions as F

from rangekit.operators import reports as rp
from rangekit.operators import sketches as sk
from rangekit.operators.intervals import point_in_range_join
from rangekit.sources.tables import Tables, blank_to_null, load_refund_tables, read_table

from .tables_for_tests import frame


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    t = Tables(spark, odd_dir)
    got = {r.payment_type: r for r in sk.request_amount_quantiles(t.requests, t.request_ranges).collect()}
    amounts = {}
    totals = rp.request_totals(t.requests, t.request_ranges).join(t.requests.select("request_id", "payment_type"),
                                                                  "request_id")
    for r in totals.collect():
        amounts.setdefault(r.payment_type, []).append(r.amount)
    for ptype, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[ptype]
        assert row.n_requests == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            target = q * n
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_typed_copies_round_trip(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="rangekit-typed-")
    report = {r.table_name: r for r in load_refund_tables(spark, odd_dir, out).collect()}
    assert len(report) == 12
    for name, r in report.items():
        cleaned, _ = blank_to_null(read_table(spark, odd_dir, name))
        cleaned = cleaned.drop("__n_blank")
        copy = spark.read.parquet(os.path.join(out, f"{name}.parquet"))
        assert copy.schema == cleaned.schema
        assert r.n_rows == cleaned.count()
        assert copy.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(copy).count() == 0


def test_blank_strings_become_null(spark):
    # Made-up account strings for the test.
    df = frame(spark, "requests", [
        {"request_id": 1, "bank_account": "", "person_account": "  ", "status": 100},
        {"request_id": 2, "bank_account": " 12 ", "person_account": "\t", "status": 100},
        {"request_id": 3, "bank_account": None, "person_account": "Ж", "status": 100}])
    cleaned, _ = blank_to_null(df)
    rows = {r["request_id"]: (r["bank_account"], r["person_account"], r["__n_blank"]) for r in cleaned.collect()}
    assert rows == {1: (None, None, 2), 2: (" 12 ", None, 1), 3: (None, "Ж", 0)}


def test_no_break_space_is_blank(spark):
    # Made-up account strings of a no-break, a wide and an ordinary space, and one with a digit.
    df = frame(spark, "requests", [{"request_id": 1, "bank_account": "\u00a0\u3000 ", "person_account": "\u00a07"}])
    row = blank_to_null(df)[0].first()
    assert (row.bank_account, row.person_account) == (None, "\u00a07")


def test_range_search_skips_cards_laid_out_by_serial(spark):
    base, out = tempfile.mkdtemp(prefix="rangekit-raw-"), tempfile.mkdtemp(prefix="rangekit-typed-")
    rows = [{"card_id": i, "serial": i * 7919 % 1000} for i in range(1000)]
    frame(spark, "cards", rows).write.parquet(os.path.join(base, "cards.parquet"))
    load_refund_tables(spark, base, out, names=("cards",))
    cards = Tables(spark, out).cards
    files = cards.groupBy(F.input_file_name()).agg(F.min("serial"), F.max("serial"), F.count("serial")).collect()
    assert all(last - first + 1 == n for _, first, last, n in files)
    found = point_in_range_join(cards.select("serial"), spark.createDataFrame([(20, 22), (30, 31)], "lo long, hi long"))
    assert sorted(r.serial for r in found.collect()) == [20, 21, 22, 30, 31]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(serial,20), LessThanOrEqual(serial,31)" in plan


def test_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="rangekit-broken-")
    spark.createDataFrame([(1, 2)], "lo long, hi long").write.parquet(os.path.join(folder, "warehouse_ranges.parquet"))
    try:
        load_refund_tables(spark, folder, tempfile.mkdtemp(), names=("warehouse_ranges",))
    except ValueError as err:
        assert "loaded_ts" in str(err)
    else:
        raise AssertionError("a missing column must fail the load")
