"""Tests for model accuracy on held-out data and behavior on edge cases."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysieve.datasets import clean_rows
from paysieve.models import queries, supervised
from paysieve.models.forecast import forecast_sales
from paysieve.models.scorecard import Scorecard
from paysieve.models.segments import cluster_senders
from paysieve.models.unusual import score_unusual_transactions
from paysieve.schema import FEED_SCHEMA
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    data_dir,
    message,
    payment,
    table,
    collect_tuples,
)

LATER = at(days=1)
EDGE_CASE_HISTORY = [
    payment(
        amount=INF, location_region='it\'s "odd" \\', anomaly="flagged", risk_score=90.0
    ),
    payment(session_duration=-INF, login_frequency=-1, risk_score=INF),
    payment(amount=3.0),
    payment(amount=4.0, risk_score=20.0),
]
EDGE_CASE_FEED = [
    message(
        1,
        1,
        amount="Infinity",
        timestamp=LATER,
        age_group="unseen",
        session_duration=INF,
    ),
    *[message(2, 1, timestamp=LATER, anomaly="flagged")] * 2,
    message(3, 1, timestamp=LATER, risk_score=NAN, anomaly=None),
    message(4, 1, timestamp=LATER, amount="0"),
    message(5, 1),
]


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def test_anomaly_classifier_predicts_feed_flags(spark):
    scored_pdf = queries.anomaly_classifier(spark, data_dir("sf0.01")).toPandas()
    assert (
        scored_pdf.message_id.is_unique and scored_pdf.probability.between(0, 1).all()
    )
    assert roc_auc(scored_pdf.probability, scored_pdf.is_flagged) > 0.9
    assert 0.7 < scored_pdf.probability.mean() / scored_pdf.is_flagged.mean() < 1.4


def test_risk_score_imputation_beats_mean_baseline(spark):
    scored_pdf = queries.risk_score_imputation(spark, data_dir("sf0.01")).toPandas()
    mean_risk = (
        clean_rows(spark, data_dir("sf0.01")).agg(F.avg("risk_score")).first()[0]
    )
    assert (
        scored_pdf.given_risk.isna().any()
        and scored_pdf.predicted_risk.between(0, 100).all()
    )
    mse = ((scored_pdf.given_risk - scored_pdf.predicted_risk) ** 2).mean()
    assert mse**0.5 < 0.5 * ((scored_pdf.given_risk - mean_risk) ** 2).mean() ** 0.5


def test_models_learn_weights_for_rare_category(spark):
    rows = [
        (
            payment(
                amount=1.0 + i % 97,
                age_group="rare",
                risk_score=95.0,
                anomaly="flagged",
            )
            if i % 1000 == 0
            else payment(
                amount=1.0 + i % 97, anomaly="flagged" if i % 50 == 1 else "normal"
            )
        )
        for i in range(20_000)
    ]
    feed_rows = [
        message(1, 1, timestamp=LATER),
        message(2, 1, timestamp=LATER, age_group="rare"),
    ]
    train_df = table(spark, rows)
    feed_df = table(spark, feed_rows, FEED_SCHEMA)
    common, rare = sorted(
        collect_tuples(
            supervised.predict_flags(feed_df, supervised.train_flag_model(train_df))
        )
    )
    assert common[2] < 0.03 and rare[2] > 0.8
    common, rare = sorted(
        collect_tuples(
            supervised.predict_risk(feed_df, supervised.train_risk_model(train_df))
        )
    )
    assert (common[2], rare[2]) == pytest.approx((40, 95), abs=0.5)


@pytest.mark.parametrize(
    "history", [EDGE_CASE_HISTORY, EDGE_CASE_HISTORY[:1], EDGE_CASE_HISTORY[2:3]]
)
def test_predictions_stay_in_range_for_edge_case_rows(spark, tmp_path, history):
    train_df = table(spark, history)
    feed_df = table(spark, EDGE_CASE_FEED, FEED_SCHEMA)
    model = supervised.train_flag_model(train_df)
    for scorecard in (Scorecard(0.0, {}, {}, None), model):
        scorecard.save(spark, str(tmp_path))
    assert Scorecard.load(spark, str(tmp_path)) == model
    flags = sorted(collect_tuples(supervised.predict_flags(feed_df, model)))
    assert [row[:2] for row in flags] == [(1, False), (2, True)]
    assert all(0 <= row[2] <= 1 for row in flags)
    risks = sorted(
        collect_tuples(
            supervised.predict_risk(feed_df, supervised.train_risk_model(train_df))
        )
    )
    assert [row[:2] for row in risks] == [(1, 40.0), (2, 40.0), (3, None)]
    assert all(0 <= row[2] <= 100 for row in risks)


def test_segments_explain_most_of_the_variance(spark):
    senders_pdf = queries.sender_segments(spark, data_dir("sf0.01")).toPandas()
    senders_pdf = senders_pdf.set_index("sending_address").sort_index()
    clean_pdf = clean_rows(spark, data_dir("sf0.01")).drop("timestamp").toPandas()
    features = ["amount", "login_frequency", "session_duration", "risk_score"]
    means = (
        clean_pdf.assign(amount=np.log(clean_pdf.amount))
        .groupby("sending_address")[features]
        .mean()
    )
    np.testing.assert_allclose(senders_pdf.drop(columns="segment"), means, atol=1e-9)

    scaled = (means - means.mean()) / means.std()
    residuals = scaled - scaled.groupby(senders_pdf.segment).transform("mean")
    assert set(senders_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.45 * (scaled**2).to_numpy().sum()


def test_senders_with_identical_features_share_segment(spark):
    df = table(spark, [payment("a"), payment("b"), payment("c", amount=INF)])
    segments_df = cluster_senders(df).select("sending_address", "segment")
    assert_same_rows(segments_df, [("a", 0), ("b", 0)])
    df = table(spark, [payment("a"), payment("b"), payment("c", amount=1.0)])
    segment_by_sender = dict(
        collect_tuples(cluster_senders(df).select("sending_address", "segment"))
    )
    assert segment_by_sender["a"] == segment_by_sender["b"] != segment_by_sender["c"]


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 0.4), ("sf0.1", 0.15)])
def test_forecast_holdout_error_is_within_bound(spark, scale, bound):
    daily_pdf = queries.region_sales_forecast(spark, data_dir(scale)).toPandas()
    assert set(daily_pdf.groupby("location_region").day.nunique()) == {14}
    assert daily_pdf.expected_sales.between(0, 1e9).all()
    assert (
        daily_pdf.expected_sales - daily_pdf.actual_sales
    ).abs().sum() < bound * daily_pdf.actual_sales.sum()


def test_holdout_data_does_not_leak_into_forecast(spark):
    train_rows = [payment(timestamp=at(days=day)) for day in (0, 1, 2)]
    train_rows.append(payment(timestamp=at(days=-19_000), location_region="long gone"))
    holdout_rows = [payment(amount=1.0 + i, timestamp=at(days=16)) for i in range(9)]
    holdout_rows.append(payment(timestamp=at(days=3), location_region="too new"))
    forecast_df = forecast_sales(table(spark, train_rows + holdout_rows)).drop("day")
    expected = (
        [("north", 0, 1.0)] * 13 + [("north", 9, 1.0)] + [("long gone", 0, 0.0)] * 14
    )
    assert_same_rows(forecast_df, expected)


def test_unusual_score_ranks_flagged_transactions_higher(spark):
    scored_pdf = (
        queries.unusual_transactions(spark, data_dir("sf0.01"))
        .drop("timestamp")
        .toPandas()
    )
    assert len(scored_pdf) == clean_rows(spark, data_dir("sf0.01")).count()
    assert roc_auc(scored_pdf.unusual_score, scored_pdf.anomaly == "flagged") > 0.75


def test_injected_outliers_rank_highest_with_correct_reason(spark):
    rng = Random(5)
    sender_profiles = {
        "small": (10, "north"),
        "large": (5000, "north"),
        "abroad": (10, "south"),
    }
    rows = [
        payment(
            sender,
            "shop",
            amount * rng.uniform(0.8, 1.2),
            at(days=day),
            location_region=region,
        )
        for sender, (amount, region) in sender_profiles.items()
        for day in range(400)
    ]
    rows += [
        payment("small", "amount", 5000.0),
        payment("small", "region", location_region="south"),
        payment("small", "hour", timestamp=at(hours=7)),
        payment("small", "session", session_duration=900.0),
    ]
    top_df = (
        score_unusual_transactions(table(spark, rows))
        .orderBy(F.desc("unusual_score"))
        .limit(4)
    )
    expected = [(reason, reason) for reason in ("amount", "region", "hour", "session")]
    assert_same_rows(top_df.select("receiving_address", "main_reason"), expected)


def test_unusual_scores_are_finite_for_edge_case_rows(spark):
    scores = (
        score_unusual_transactions(table(spark, EDGE_CASE_HISTORY))
        .toPandas()
        .unusual_score
    )
    assert len(scores) == len(EDGE_CASE_HISTORY) and all(map(math.isfinite, scores))
