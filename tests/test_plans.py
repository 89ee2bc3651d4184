"""Physical plans: no nested-loop or cartesian joins, no Python UDFs, pruned scans."""

import re

import pytest
from pyspark.sql import functions as F
from rangekit.operators import intervals as iv
from rangekit.operators import workflow as wf
from rangekit.plans import jobs
from rangekit.sources.tables import Tables

# Jobs that run actions while planning (rounds, streams, model fits, scalar bounds) are covered elsewhere.
EAGER = {"create_refund_requests", "sequential_reopen_admission", "request_conflict_clusters", "load_refund_tables",
         "activation_results_stream", "activation_monitor_stream", "request_history_stream", "range_check_stream",
         "warehouse_gaps", "activation_failure_model", "request_cancellation_model", "fraud_range_scoring"}
NAMES = [n for n in re.findall(r"^def ([a-z][a-z_]+)\(spark, base_dir", open(jobs.__file__).read(), re.M)
         if n not in EAGER]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _formatted(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", NAMES)
def test_no_nested_loops_or_python(spark, sf_small, name):
    plan = _formatted(spark, getattr(jobs, name)(spark, sf_small))
    assert not [f for f in FORBIDDEN if f in plan]


def test_card_scan_reads_only_needed_columns(spark, sf_small):
    plan = _formatted(spark, jobs.check_ranges_full(Tables(spark, sf_small)).select(*jobs.CHECK_COLUMNS))
    assert "cards.parquet" in plan
    card_schemas = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "serial" in s and "pin" in s]
    assert card_schemas == []
    totals = _formatted(spark, jobs.request_totals(spark, sf_small))
    assert "ReadSchema: struct<request_id:bigint,lo:bigint,hi:bigint,face_value:bigint>" in totals


def test_range_joins_are_equi_joins(spark, sf_small):
    plan = _formatted(spark, jobs.range_overlap_pairs(spark, sf_small))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def _joins(df):
    """The joins of the plan that Spark starts with, before it knows any real size."""
    return re.findall(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin)", df._jdf.queryExecution().executedPlan().toString())


def test_card_report_joins_ranges_before_expanding_them(spark, sf_small):
    plan = jobs.card_report_base(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    # The tree is printed from the top: no join stands above the serials.
    assert plan.index("Generate explode") < plan.index("Join")


def test_serials_of_ranges_are_not_copied_to_every_task(spark):
    serials = iv.expand_ranges(spark.createDataFrame([(1, 5_000_000)], "lo long, hi long"))
    assert _joins(serials.select("serial").join(spark.range(10).withColumnRenamed("id", "serial"), "serial")) == ["SortMergeJoin"]


def _wide_ranges(spark, n):
    """Few bytes by Spark's estimate, but thirty bins each."""
    return spark.range(n).select((F.col("id") * 2000).alias("lo"), (F.col("id") * 2000 + 1900).alias("hi"))


@pytest.mark.parametrize(("n", "join"), [(100, "BroadcastHashJoin"), (6000, "SortMergeJoin")])
def test_points_meet_many_ranges_by_a_shuffle(spark, n, join):
    points = spark.range(0, n * 2000, 500).withColumnRenamed("id", "serial")
    hits = iv.point_in_range_join(points, _wide_ranges(spark, n))
    assert _joins(hits) == [join]
    assert hits.count() == 4 * n


@pytest.mark.parametrize(("n", "join"), [(100, "BroadcastHashJoin"), (6000, "SortMergeJoin")])
def test_many_ranges_meet_by_a_shuffle(spark, n, join):
    left = _wide_ranges(spark, n)
    right = left.select((F.col("lo") + 1000).alias("r_lo"), (F.col("hi") + 1000).alias("r_hi"))
    pairs = iv.range_overlap_join(left, right, "lo", "hi", "r_lo", "r_hi")
    assert _joins(pairs) == [join]
    assert pairs.count() == 2 * n - 1


@pytest.mark.parametrize(("n", "join"), [(100, "BroadcastHashJoin"), (6000, "SortMergeJoin")])
def test_overlaps_of_many_ranges_are_counted_by_a_shuffle(spark, n, join):
    left = _wide_ranges(spark, n)
    right = left.select((F.col("lo") + 1000).alias("r_lo"), (F.col("hi") + 1000).alias("r_hi"))
    counts = iv.overlap_summary(left, right, "lo", "hi", "r_lo", "r_hi", met=(F.sum, F.lit(1)))
    assert _joins(counts) == [join]
    assert counts.agg(F.sum("met")).first()[0] == 2 * n - 1


def test_many_parsed_ranges_are_not_copied_to_every_task(spark):
    parsed = spark.range(1500).select("id", F.explode(F.sequence(F.lit(1), F.lit(100))).alias("lo"))
    assert _joins(spark.range(10**7).join(iv.kept_ranges(parsed), "id")) == ["SortMergeJoin"]


def test_restored_serials_are_not_held_per_request(spark, sf_small):
    t = Tables(spark, sf_small)
    found = wf.restored_serials(t.requests.select("request_id"), t.request_ranges, t.cards, t.card_history)
    assert "LeftOuter, (request_id" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_verdicts_are_not_copied_to_every_task_for_the_audit_log(spark):
    verdicts = spark.range(3).selectExpr("id AS submission_id", "0 AS pos", "id AS lo", "id AS hi", "0 AS code", "400 AS action")
    events = wf.audit_events(verdicts, spark.range(3).selectExpr("id AS submission_id", "'s' AS session_id"))
    assert _joins(events) == ["SortMergeJoin"]
    assert events.count() == 6


def test_card_features_are_joined_once(spark, sf_small):
    assert "fraud_cards.parquet" not in _formatted(spark, jobs.fraud_range_scoring(spark, sf_small))
