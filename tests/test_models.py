"""Models beat chance clearly on held-out rows and score every row they should."""


import pytest
from pyspark.sql import functions as F

from rangekit.operators import models as m
from rangekit.plans import jobs
from rangekit.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return Tables(spark, sf_mid)


def test_activation_failure_held_out(spark, tables):
    t = tables
    feats = m.activation_features(t.activation_cards, t.activations, t.cards, t.batches).where("label IS NOT NULL")
    assert m.held_out_auc(feats, m.ACTIVATION_FEATURES, F.col("card_id")) > 0.8


def test_request_cancellation_held_out(spark, tables):
    t = tables
    feats = m.request_features(t.requests, t.request_history, t.request_ranges, t.fraud_cards, t.cards)
    assert m.held_out_auc(feats.where("label IS NOT NULL"), m.REQUEST_FEATURES, F.col("request_id")) > 0.7


def test_card_fraud_held_out(spark, tables):
    t = tables
    feats = m.card_fraud_features(t.cards, t.fraud_cards, t.batches)
    assert m.held_out_auc(feats, m.CARD_FEATURES, F.col("serial")) > 0.8


def test_scores_cover_their_rows(spark, sf_mid, tables):
    t = tables
    pending = t.activation_cards.where("result_code IS NULL").count()
    scores = jobs.activation_failure_model(spark, sf_mid)
    assert scores.count() == pending
    assert scores.where("p_fail < 0 OR p_fail > 1 OR p_fail IS NULL").count() == 0
    open_requests = t.requests.where(~F.col("status").isin(*m.FINISHED)).count()
    assert jobs.request_cancellation_model(spark, sf_mid).count() == open_requests
    ranges = jobs.fraud_range_scoring(spark, sf_mid)
    assert ranges.count() == jobs.parse_range_lists(spark, sf_mid).where("code = 0").count()


def test_later_attempts_do_not_change_earlier_features(spark, tables):
    """Made-up queue: a card that failed is tried again."""
    t = tables
    activations = spark.createDataFrame([(1, "2023-01-01", None), (2, "2023-01-02", None)],
                                        "activation_id long, start_ts string, phone long").withColumn(
        "start_ts", F.col("start_ts").cast("timestamp_ntz"))
    queue = spark.createDataFrame([(7, 1, 70, 5), (7, 2, 70, 0)],
                                  "card_id long, activation_id long, serial long, result_code long")
    first = lambda rows: m.activation_features(rows, activations, t.cards, t.batches).where("activation_id = 1").first()
    assert first(queue) == first(queue.where("activation_id = 1"))


def test_new_accessor_sees_added_files(spark, tmp_path):
    path = str(tmp_path / "batches.parquet")
    tables_now = lambda: Tables(spark, str(tmp_path)).batches.count()
    rows = spark.range(1).select(F.col("id").alias("batch_id"))
    rows.write.parquet(path)
    assert tables_now() == 1
    rows.write.mode("append").parquet(path)
    assert tables_now() == 2
