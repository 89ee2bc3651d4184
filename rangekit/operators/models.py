"""Risk models trained and applied with Spark ML.

Features are built with joins and aggregates on the tables; the models are
Spark ML logistic regressions (distributed L-BFGS over the partitioned
training rows), so neither training nor scoring passes through the driver.
Each builder returns the scored rows; ``held_out_auc`` trains on a
deterministic hash split and reports the AUC on the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import constants as K
from ..functions.ranges import well_formed
from ..session import scratch_path
from .cards import unique_cards
from .intervals import point_in_range_join, range_overlap_join
from .reports import range_money


@dataclass
class Scored:
    scores: DataFrame
    model: PipelineModel


def _pipeline(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="__raw", handleInvalid="keep"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="__features", labelCol="label", probabilityCol="__prob",
                           rawPredictionCol="__rawpred", predictionCol="__pred", maxIter=50, regParam=0.01),
    ])


def _fit_and_score(train: DataFrame, score: DataFrame, features: list[str]) -> tuple[PipelineModel, DataFrame]:
    model = _pipeline(features).fit(train)
    scored = model.transform(score).withColumn("p", vector_to_array("__prob")[1])
    return model, scored.drop("__raw", "__features", "__prob", "__rawpred", "__pred")


def held_out_auc(labelled: DataFrame, features: list[str], key: Column, test_share: float = 0.3) -> float:
    """AUC on a deterministic hash split of ``labelled`` by ``key``."""
    bucket = F.abs(F.xxhash64(key)) % 100
    train = labelled.where(bucket >= int(test_share * 100))
    test = labelled.where(bucket < int(test_share * 100))
    model = _pipeline(features).fit(train)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="__rawpred", labelCol="label",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(model.transform(test)))


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


# ---- activation failures ---------------------------------------------------------

ACTIVATION_FEATURES = ["phone_valid", "phone_missing", "card_sold", "card_defective", "card_status_missing",
                       "balance_missing", "balance_zero", "price", "price_missing", "log_queue_size",
                       "attempts", "start_hour", "start_dow"]


def activation_features(queue: DataFrame, activations: DataFrame, cards: DataFrame, batches: DataFrame) -> DataFrame:
    """One feature row per queue row, with ``label`` 1 for a failed answer, 0 for a success.

    ``attempts`` counts the card's activations up to the row's own: a failure causes
    later ones, so they would give the answer away.
    """
    acts = activations.select("activation_id", "phone", "start_ts")
    sizes = queue.groupBy("activation_id").agg(F.count(F.lit(1)).alias("__n"))
    tries = Window.partitionBy("card_id").orderBy("start_ts", "activation_id")
    card = unique_cards(cards, "status", "batch_id", "balance", within=queue)
    price = batches.select("batch_id", "price")
    j = (queue.select("card_id", "activation_id", "serial", "result_code")
         .join(acts, "activation_id", "left").join(sizes, "activation_id", "left")
         .withColumn("attempts", F.dense_rank().over(tries)).join(card, "serial", "left").join(price, "batch_id", "left"))
    phone = F.col("phone")
    return j.select(
        "card_id", "activation_id", "serial", "result_code",
        _flag(phone.between(K.PHONE_MIN, K.PHONE_MAX)).alias("phone_valid"),
        phone.isNull().cast("double").alias("phone_missing"),
        _flag(F.col("status") == K.CARD_SOLD).alias("card_sold"),
        _flag(F.col("status") == K.CARD_DEFECTIVE).alias("card_defective"),
        F.col("status").isNull().cast("double").alias("card_status_missing"),
        F.col("balance").isNull().cast("double").alias("balance_missing"),
        _flag(F.col("balance") == 0).alias("balance_zero"),
        F.coalesce(F.col("price"), F.lit(0)).cast("double").alias("price"),
        F.col("price").isNull().cast("double").alias("price_missing"),
        F.log1p(F.coalesce(F.col("__n"), F.lit(0))).alias("log_queue_size"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("double").alias("attempts"),
        F.coalesce(F.hour("start_ts"), F.lit(0)).cast("double").alias("start_hour"),
        F.coalesce(F.dayofweek("start_ts"), F.lit(0)).cast("double").alias("start_dow"),
        F.when(F.col("result_code").isNull(), F.lit(None))
        .otherwise((F.col("result_code") != K.ACTIVATION_OK).cast("double")).alias("label"))


def activation_failure_model(queue: DataFrame, activations: DataFrame, cards: DataFrame,
                             batches: DataFrame) -> Scored:
    """Train on answered queue rows; score the pending ones with ``p_fail``."""
    feats = activation_features(queue, activations, cards, batches)
    train = feats.where(F.col("label").isNotNull())
    pending = feats.where(F.col("result_code").isNull())
    model, scored = _fit_and_score(train, pending, ACTIVATION_FEATURES)
    return Scored(scores=scored.select("card_id", "activation_id", "serial", F.col("p").alias("p_fail")),
                  model=model)


# ---- request cancellation -----------------------------------------------------------

FINISHED = (K.REQ_COMMITTED, K.REQ_CANCELLED, K.REQ_ACTIVATED)
REQUEST_FEATURES = ["log_cards", "log_amount", "n_ranges", "inverted_ranges", "pay_bank", "pay_cash", "no_bank",
                    "account_ok", "n_bank_changes", "n_customer_requests", "fraud_share", "max_face_value",
                    "unknown_share", "overlaps_other", "n_early_rows", "log_days_open"]
# Card statuses are left out on purpose: writing a request off changes its
# cards' status, so they would leak the outcome of finished requests.


def request_features(requests: DataFrame, history: DataFrame, request_ranges: DataFrame,
                     fraud: DataFrame, cards: DataFrame) -> DataFrame:
    """One feature row per request, from its ranges, account data and the
    history before any final status; ``label`` 1 for cancelled, 0 for other
    finished requests, NULL for open ones."""
    money = range_money(request_ranges)
    shape = request_ranges.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_ranges"), F.count_if(F.col("lo") > F.col("hi")).alias("inverted_ranges"),
        F.max("face_value").alias("max_face_value"))
    fraud_hits = (point_in_range_join(fraud.select(F.col("serial").alias("__s")),
                                      request_ranges.where(well_formed()).select("request_id", "lo", "hi"), "__s")
                  .groupBy("request_id").agg(F.count(F.lit(1)).alias("__nf")))
    early = history.where(~F.col("status").isin(*FINISHED))
    changes = (early.groupBy("request_id")
               .agg((F.countDistinct("bank_id", "bank_account", "person_account") - 1).alias("n_bank_changes"),
                    F.countDistinct("history_id").alias("n_early_rows"),
                    (F.expr("timestampdiff(HOUR, min(ts), max(ts))") / 24.0).alias("__days")))
    wf_ranges = request_ranges.where(well_formed()).select("request_id", "lo", "hi")
    card_status = (point_in_range_join(cards.select(F.col("serial").alias("__s")), wf_ranges, "__s")
                   .groupBy("request_id").agg(F.count(F.lit(1)).alias("__known")))
    a = wf_ranges.select(F.col("request_id").alias("a_rid"), F.col("lo").alias("a_lo"), F.col("hi").alias("a_hi"))
    b = wf_ranges.select(F.col("request_id").alias("b_rid"), F.col("lo").alias("b_lo"), F.col("hi").alias("b_hi"))
    overlaps = (range_overlap_join(a, b, "a_lo", "a_hi", "b_lo", "b_hi").where(F.col("a_rid") != F.col("b_rid"))
                .groupBy(F.col("a_rid").alias("request_id")).agg(F.countDistinct("b_rid").alias("__ov")))
    per_customer = requests.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_customer_requests"))
    acct_len = F.length(F.trim(F.col("bank_account")))
    j = (requests.join(money, "request_id", "left").join(shape, "request_id", "left")
         .join(fraud_hits, "request_id", "left").join(changes, "request_id", "left")
         .join(per_customer, "customer_id", "left").join(card_status, "request_id", "left")
         .join(overlaps, "request_id", "left"))
    zero = F.lit(0)
    cards = F.greatest(F.coalesce(F.col("n_cards"), zero), zero)
    return j.select(
        "request_id", "status",
        F.log1p(cards).alias("log_cards"),
        F.log1p(F.greatest(F.coalesce(F.col("amount"), zero), zero)).alias("log_amount"),
        F.coalesce(F.col("n_ranges"), zero).cast("double").alias("n_ranges"),
        F.coalesce(F.col("inverted_ranges"), zero).cast("double").alias("inverted_ranges"),
        (F.col("payment_type") == K.PAY_BANK).cast("double").alias("pay_bank"),
        (F.col("payment_type") == K.PAY_CASH).cast("double").alias("pay_cash"),
        (F.col("bank_id") == 0).cast("double").alias("no_bank"),
        _flag(acct_len == K.BANK_ACCOUNT_LENGTH).alias("account_ok"),
        F.coalesce(F.col("n_bank_changes"), zero).cast("double").alias("n_bank_changes"),
        F.log1p(F.coalesce(F.col("n_customer_requests"), zero)).alias("n_customer_requests"),
        F.when(cards > 0, F.coalesce(F.col("__nf"), zero) / cards).otherwise(0.0).alias("fraud_share"),
        F.coalesce(F.col("max_face_value"), zero).cast("double").alias("max_face_value"),
        F.when(cards > 0, 1 - F.coalesce(F.col("__known"), zero) / cards).otherwise(0.0).alias("unknown_share"),
        F.coalesce(F.col("__ov"), zero).cast("double").alias("overlaps_other"),
        F.coalesce(F.col("n_early_rows"), zero).cast("double").alias("n_early_rows"),
        F.log1p(F.greatest(F.coalesce(F.col("__days"), F.lit(0.0)), F.lit(0.0))).alias("log_days_open"),
        F.when(F.col("status") == K.REQ_CANCELLED, 1.0)
        .when(F.col("status").isin(*FINISHED), 0.0).alias("label"))


def request_cancellation_model(requests: DataFrame, history: DataFrame, request_ranges: DataFrame,
                               fraud: DataFrame, cards: DataFrame) -> Scored:
    """Train on finished requests; score open ones with ``p_cancel``."""
    feats = request_features(requests, history, request_ranges, fraud, cards)
    train = feats.where(F.col("label").isNotNull())
    open_ = feats.where(F.col("label").isNull())
    model, scored = _fit_and_score(train, open_, REQUEST_FEATURES)
    return Scored(scores=scored.select("request_id", "status", F.col("p").alias("p_cancel")), model=model)


# ---- fraud risk of ranges ---------------------------------------------------------

NEIGHBOUR_SHIFT = 6
CARD_FEATURES = ["neighbour_fraud", "log_batch_size", "batch_missing", "price", "price_missing", "balance_missing",
                 "balance_zero", "status_missing", "sold", "log_versions", "duplicate_serial"]


def card_fraud_features(cards: DataFrame, fraud: DataFrame, batches: DataFrame,
                        card_history: DataFrame | None = None) -> DataFrame:
    """One feature row per card row, ``label`` 1 when its serial is fraud-listed.

    ``neighbour_fraud`` is the fraud-listed share of the other cards in the
    same block of 64 serials (the card's own label left out), so runs of
    stolen serials raise the risk of their neighbours.
    """
    listed = fraud.select("serial").distinct().withColumn("label", F.lit(1.0))
    c = (cards.select("card_id", "serial", "status", "batch_id", "balance", "version")
         .join(listed, "serial", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
         .withColumn("__blk", F.shiftright("serial", NEIGHBOUR_SHIFT)))
    blocks = c.groupBy("__blk").agg(F.count(F.lit(1)).alias("__bn"), F.sum("label").alias("__bf"))
    bsize = cards.groupBy("batch_id").agg(F.count(F.lit(1)).alias("__size"))
    dup = cards.groupBy("serial").agg((F.count(F.lit(1)) > 1).cast("double").alias("duplicate_serial"))
    j = (c.join(blocks, "__blk").join(bsize, "batch_id", "left")
         .join(batches.select("batch_id", "price"), "batch_id", "left").join(dup, "serial"))
    others = F.col("__bn") - 1
    return j.select(
        "card_id", "serial", "label",
        F.when(others > 0, (F.col("__bf") - F.col("label")) / others).otherwise(0.0).alias("neighbour_fraud"),
        F.log1p(F.coalesce(F.col("__size"), F.lit(0))).alias("log_batch_size"),
        F.col("batch_id").isNull().cast("double").alias("batch_missing"),
        F.coalesce(F.col("price"), F.lit(0)).cast("double").alias("price"),
        F.col("price").isNull().cast("double").alias("price_missing"),
        F.col("balance").isNull().cast("double").alias("balance_missing"),
        _flag(F.col("balance") == 0).alias("balance_zero"),
        F.col("status").isNull().cast("double").alias("status_missing"),
        _flag(F.col("status") == K.CARD_SOLD).alias("sold"),
        F.log1p(F.coalesce(F.col("version"), F.lit(0))).alias("log_versions"),
        "duplicate_serial")


def fraud_range_scoring(candidates: DataFrame, cards: DataFrame, fraud: DataFrame, batches: DataFrame) -> Scored:
    """Score candidate ranges by the fraud probability of the cards inside.

    A card-level model is trained on the fraud list; each range gets the
    expected number of fraud-listed cards, their mean probability and the
    highest one.  Ranges without known cards get NULL scores.
    """
    # Fitting and scoring read the features of all cards several times; their joins run once.
    path = scratch_path(cards.sparkSession, "card-features")
    card_fraud_features(cards, fraud, batches).write.parquet(path)
    feats = cards.sparkSession.read.parquet(path)
    model, scored = _fit_and_score(feats, feats, CARD_FEATURES)
    probs = scored.select(F.col("serial").alias("__s"), "p")
    per = (point_in_range_join(probs, candidates.select("lo", "hi").where(well_formed()).distinct(), "__s")
           .groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("n_cards"), F.sum("p").alias("expected_fraud"),
                                    F.avg("p").alias("fraud_score"), F.max("p").alias("max_card_score")))
    out = candidates.join(per, ["lo", "hi"], "left").withColumn(
        "n_cards", F.coalesce("n_cards", F.lit(0).cast("long")))
    return Scored(scores=out, model=model)
