"""Tests that evaluate the models on held-out data and synthetic cases."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import (
    timestamp_at,
    create_df,
    read_table,
    make_trade,
    create_df_from_tuples,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tradestrata import schemas
from tradestrata.functions.times import utc_day
from tradestrata.models.behaviour import unusual_traders
from tradestrata.models.forecast import forecast_volume
from tradestrata.models.mispricing import score_reviews
from tradestrata.models.segments import trader_segments
from tradestrata.queries import models
from tradestrata.queries.workspace import bronze_trades
from tradestrata.sources.datasets import load

TODAY = timestamp_at().date()


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segment_clusters_are_compact_and_converged(spark, sample_dir, size):
    segments_pdf = models.trader_segments(spark, sample_dir(size)).toPandas()
    features = np.c_[
        np.log(segments_pdf.trades),
        segments_pdf.purchase_share,
        np.log(segments_pdf.typical_price),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments_pdf.segment).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()


def test_traders_with_identical_features_share_a_segment(spark):
    prices = {
        "a": [1.0, 4.0] * 3,
        "b": [2.0] * 6,
        "c": [9.0] * 5,
        "few": [1.0] * 4 + [math.nan],
    }
    rows = [
        make_trade(person_name=name, price=price)
        for name in prices
        for price in prices[name]
    ]
    segments_df = trader_segments(create_df(spark, rows))
    expected_profiles = [("a", 6, 0.0, 2.0), ("b", 6, 0.0, 2.0), ("c", 5, 0.0, 9.0)]
    assert_rows_equal(segments_df.drop("segment"), expected_profiles)
    a, b, c = (row[-1] for row in collect_sorted_rows(segments_df))
    assert a == b != c


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("first_day", [date(2025, 9, 1), models.FIRST_FORECAST_DAY])
def test_forecast_error_is_comparable_to_weekday_mean_baseline(
    spark, sample_dir, size, first_day
):
    timestamped_trades = (
        row for row in read_table(sample_dir(size)) if row["timestamp"]
    )
    daily_volume = Counter(
        (row["exchange"], row["timestamp"].date()) for row in timestamped_trades
    )
    lookback_days = [first_day - timedelta(lag) for lag in range(1, 85)]
    model_error = baseline_error = 0
    for exchange, day, actual, forecast in collect_sorted_rows(
        models.volume_forecast(spark, sample_dir(size), first_day)
    ):
        assert actual == daily_volume[exchange, day] and 0 <= forecast < math.inf
        baseline = (
            sum(
                daily_volume[exchange, d]
                for d in lookback_days
                if d.weekday() == day.weekday()
            )
            / 12
        )
        model_error += abs(forecast - actual)
        baseline_error += abs(baseline - actual)
    assert 0 < model_error <= 1.1 * baseline_error


def test_forecast_ignores_spike_but_tracks_level_shift(spark):
    def make_daily_trades(exchange, days, count):
        return [
            make_trade(exchange=exchange, timestamp=timestamp_at(days=day))
            for day in days
        ] * count

    spike_trades = make_daily_trades("RUSHED", range(-350, 0), 10) + make_daily_trades(
        "RUSHED", [-200], 5_000
    )
    level_shift_trades = make_daily_trades(
        "RISEN", range(-350, -84), 1
    ) + make_daily_trades("RISEN", range(-84, 0), 30)
    for exchange, _, _, forecast in collect_sorted_rows(
        forecast_volume(create_df(spark, spike_trades + level_shift_trades), TODAY)
    ):
        assert forecast == pytest.approx(
            {"RUSHED": 10, "RISEN": 30}[exchange], rel=0.03
        )


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    trades_df = bronze_trades(spark, awkward_dir)
    first_day = date(2025, 2, 10)
    expected_df = forecast_volume(
        trades_df.where(utc_day("timestamp") < first_day), first_day
    )
    actual_df = forecast_volume(trades_df, first_day).drop("actual_trades")
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df.drop("actual_trades")))
    assert actual_df.count() == 28 * 8


def test_classifier_auc_is_comparable_to_median_distance_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    monthly_prices = defaultdict(list)
    prices_by_id = {}
    for row in read_table(data_dir):
        if (
            None not in (row["symbol"], row["timestamp"])
            and 0 < (row["price"] or 0) < math.inf
        ):
            peer_prices = monthly_prices[row["symbol"], row["timestamp"].month]
            peer_prices.append(row["price"])
            prices_by_id[row["operation_id"]] = row["price"], peer_prices
    prices_by_id.pop(None, None)
    scores = {
        row[0]: row[2]
        for row in collect_sorted_rows(models.bad_trade_classifier(spark, data_dir))
    }
    held_out = [
        (
            scores[review["review_id"]],
            *prices_by_id[review["operation_id"]],
            review["is_error"],
        )
        for review in read_table(data_dir, "trade_reviews")
        if review["review_id"] in scores and review["is_error"] is not None
        if review["operation_id"] in prices_by_id
    ]
    labels = [example[3] for example in held_out]
    baseline_scores = [
        abs(math.log(price / statistics.median(peer_prices)))
        for _, price, peer_prices, _ in held_out
    ]
    model_auc = compute_roc_auc([example[0] for example in held_out], labels)
    assert model_auc >= compute_roc_auc(baseline_scores, labels) - 0.02


@pytest.mark.parametrize("since", [models.SCORING_START_TIME, timestamp_at(days=-100)])
def test_every_new_review_is_scored_without_label_leakage(spark, awkward_dir, since):
    reviews_df = load(spark, awkward_dir, "trade_reviews")
    trades_df = bronze_trades(spark, awkward_dir)
    scored_rows = collect_sorted_rows(score_reviews(reviews_df, trades_df, since))
    stored_ids = {row["operation_id"] for row in read_table(awkward_dir)} - {None}
    assert sorted(row[:2] for row in scored_rows) == [
        (review["review_id"], review["operation_id"] in stored_ids)
        for review in read_table(awkward_dir, "trade_reviews")
        if review["opened_at"] >= since
    ]
    assert all(0 <= row[2] <= 1 for row in scored_rows)
    flipped_labels_df = reviews_df.withColumn(
        "is_error", col("is_error") != (col("opened_at") >= since)
    )
    assert_rows_equal(score_reviews(flipped_labels_df, trades_df, since), scored_rows)


def test_classifier_learns_from_three_examples_per_class(spark):
    # The labels mark null prices as errors, even though their distance from the median is zero.
    trades = [make_trade(f"t{i}", price=None if i % 2 else 10.0) for i in range(8)]
    reviews = [(i, f"t{i}", timestamp_at(i), i % 2 == 1) for i in range(8)]
    reviews_df = create_df_from_tuples(
        spark, reviews, schemas.REVIEW_SCHEMA.simpleString()
    )
    (*_, valid_price_score), (*_, null_price_score) = collect_sorted_rows(
        score_reviews(reviews_df, create_df(spark, trades), timestamp_at(6))
    )
    assert valid_price_score < 0.2 and null_price_score > 0.8


def test_injected_anomalies_rank_first_with_correct_main_aspect(spark):
    rng = Random(7)

    def make_typical_trade(name):
        return make_trade(
            person_name=name,
            symbol=rng.choice("ABCDEF"),
            timestamp=timestamp_at(rng.randrange(6 * 3600), days=rng.randrange(5)),
            price=rng.choice([*[100.0] * 20, 140.0, None]),
        )

    anomalies = {
        "timing": {"timestamp": timestamp_at(-9 * 3600, days=6)},
        "symbols": {"symbol": "RARE"},
        "prices": {"price": 1.0},
    }
    rows = [make_typical_trade(f"trader {n}") for n in range(100) for _ in range(40)]
    rows += [
        make_typical_trade(name) | overrides
        for name, overrides in anomalies.items()
        for _ in range(40)
    ]
    rows += [
        make_typical_trade("one trade"),
        make_typical_trade(None),
        make_typical_trade("undated") | {"timestamp": None},
    ]
    ranked = unusual_traders(create_df(spark, rows)).orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, 106))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert {row.person_name: row.main_aspect for row in ranked[:3]} == {
        a: a for a in anomalies
    }
