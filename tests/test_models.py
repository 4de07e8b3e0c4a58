"""Tests for the ML jobs: performance on holdout data and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.anomalies import (
    account_day_anomaly_scores,
    run_account_day_anomaly_scores,
)
from ledgerloom.models.classifier import LogisticModel
from ledgerloom.models.clusters import (
    customer_behavior_clusters,
    run_customer_behavior_clusters,
)
from ledgerloom.models.forecast import hourly_flow_forecast, run_hourly_flow_forecast
from ledgerloom.models.fraud_features import (
    fraud_features,
    sender_pasts,
    with_prior_day_history,
)
from ledgerloom.models.fraud_scores import (
    HISTORY_CUTOFF,
    STREAM_CUTOFF,
    FraudScoring,
    fraud_score_model,
    run_fraud_score_model,
    run_stream_fraud_scoring,
)
from ledgerloom.models.habits import habit_uses, with_habits
from ledgerloom.models.lapses import customer_lapse_model, run_customer_lapse_model
from ledgerloom.models.recommendations import run_product_recommendations
from ledgerloom.schema import ACCOUNT, MESSAGE, POSITION, SENDER, VERDICT
from ledgerloom.sources.tables import Tables
from ledgerloom.statements import load_statement
from ledgerloom.streaming.replay import feed_in_order, replay
from tests.compare import (
    run_sql,
    assert_matches_statement,
    assert_rows_equal,
    physical_plan,
    collect_rows,
)
from tests.made_up import at, frame, landed, message, transaction, transfer


def table(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive example scores higher than a negative one."""
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 100
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def fraud_score_auc(scores: pd.DataFrame, data_dir: str) -> float:
    labels = run_sql(
        data_dir, "SELECT * FROM fraud_reviews WHERE confirmed_fraud IS NOT NULL"
    ).to_pandas()
    reviewed = scores.merge(labels, on="transaction_id")
    assert scores.fraud_score.between(0, 1).all()
    return area_under_curve(reviewed.fraud_score, reviewed.confirmed_fraud)


def test_fraud_scores_meet_holdout_auc_threshold(spark, folder, large_bank):
    scores = run_fraud_score_model(spark, large_bank, folder.path)
    holdout_query = "SELECT transaction_id, min(timestamp) t FROM landed_transactions GROUP BY ALL HAVING t >= '2024-02-01'"
    assert_rows_equal(
        scores.drop("fraud_score"), collect_rows(run_sql(large_bank, holdout_query))
    )
    assert fraud_score_auc(table(scores), large_bank) >= 0.85
    assert LogisticModel.load(folder).weights.keys() == fraud_features().keys()


def test_future_rows_and_labels_do_not_leak_into_fraud_scores(spark, awkward_bank):
    tables = Tables(spark, awkward_bank)
    before_horizon = F.col("timestamp") < at(days=5)
    known_ids = tables.transactions.where(before_horizon).select("transaction_id")
    labels = tables.verdicts.join(known_ids, "transaction_id", "left_semi")
    model, full_scores = fraud_score_model(tables.transactions, labels, HISTORY_CUTOFF)
    pre_cutoff_labels = labels.where(F.col("reviewed_at") < HISTORY_CUTOFF)
    _, as_of_scores = fraud_score_model(
        tables.transactions.where(before_horizon), pre_cutoff_labels, HISTORY_CUTOFF
    )
    merged = table(full_scores.where(before_horizon)).merge(
        table(as_of_scores), on="transaction_id", how="outer"
    )
    assert model.weights and len(merged)
    assert np.allclose(merged.fraud_score_x, merged.fraud_score_y, atol=1e-6)


def test_duplicate_rows_do_not_change_fraud_scores(spark, awkward_bank):
    tables = Tables(spark, awkward_bank)
    original_scores, scores_with_duplicates = (
        table(fraud_score_model(df, tables.verdicts, HISTORY_CUTOFF)[1])
        .sort_values("transaction_id")
        .fraud_score
        for df in (tables.transactions, tables.transactions.union(tables.transactions))
    )
    assert np.allclose(original_scores, scores_with_duplicates, atol=1e-6)


def test_fraud_scoring_does_not_materialize_full_history(spark, stored_sizes):
    rows = [
        transaction(at(minutes=i), transaction_id=str(i % 990)) for i in range(1000)
    ]
    _, scores = fraud_score_model(
        landed(spark, rows), frame(spark, VERDICT, []), HISTORY_CUTOFF
    )
    assert_rows_equal(
        scores.drop("fraud_score"), [(str(i), at(minutes=i)) for i in range(990)]
    )
    assert max(stored_sizes) < 100


def test_new_receivers_are_detected_for_account_with_thousands_of_receivers(spark):
    def build_transfers(receivers: range, day: int) -> DataFrame:
        return with_habits(
            landed(
                spark,
                [transfer("A", str(receiver), at(days=day)) for receiver in receivers],
            )
        )

    second_day = build_transfers(range(2950, 3050), 1)
    df = build_transfers(range(3000), 0).union(second_day)
    enriched = with_prior_day_history(
        second_day, sender_pasts(df), habit_uses(df), df.limit(0)
    )
    new_receivers = (
        enriched.withColumns(fraud_features())
        .where("new_receiver > 0")
        .select("receiver")
    )
    assert_rows_equal(
        new_receivers, [(str(receiver),) for receiver in range(3000, 3050)]
    )


def test_single_class_labels_produce_constant_scores(spark, awkward_bank):
    tables = Tables(spark, awkward_bank)
    _, scores = fraud_score_model(
        tables.transactions, tables.verdicts.where("confirmed_fraud"), HISTORY_CUTOFF
    )
    assert table(scores).fraud_score.nunique(dropna=False) == 1


def test_stream_scores_meet_holdout_auc_threshold(spark, large_bank):
    assert (
        fraud_score_auc(table(run_stream_fraud_scoring(spark, large_bank)), large_bank)
        >= 0.85
    )


def test_stream_scores_do_not_depend_on_batches_or_restarts(
    spark, folder, awkward_bank
):
    tables = Tables(spark, awkward_bank)
    job = FraudScoring(folder)
    with pytest.raises(RuntimeError, match="train"):
        replay(job, tables)
    job.train(tables.transactions, tables.verdicts, STREAM_CUTOFF)
    feed_in_order(FraudScoring(folder), tables.messages, runs=3)
    merged = table(job.result()).merge(
        table(run_stream_fraud_scoring(spark, awkward_bank)), on=POSITION, how="outer"
    )
    assert len(merged) == len(run_sql(awkward_bank, load_statement("valid_messages")))
    assert np.allclose(merged.fraud_score_x, merged.fraud_score_y, atol=1e-6)


def test_micro_batch_is_shuffled_once_when_joining_large_saved_tables(
    spark, monkeypatch, as_if_large, folder
):
    job, plans = FraudScoring(folder), []
    rows = [transfer(str(i), "B", at(days=i)) for i in range(6)]
    job.train(landed(spark, rows[:3]), frame(spark, VERDICT, []), STREAM_CUTOFF)
    original_append = job.scores.append
    monkeypatch.setattr(
        job.scores,
        "append",
        lambda batch, key: plans.append(physical_plan(batch))
        or original_append(batch, key),
    )
    feed_in_order(
        job,
        frame(
            spark, MESSAGE, [message(offset, row) for offset, row in enumerate(rows)]
        ),
    )
    shuffles = [
        node
        for node in plans[0].split("\n\n")
        if ") Exchange" in node and "topic_offset" in node
    ]
    assert len(shuffles) == 1 and job.result().count() == 6


def test_anomaly_scores_detect_fraud_better_than_amount_baseline(spark, large_bank):
    scores = table(run_account_day_anomaly_scores(spark, large_bank))
    daily_totals_query = """
        SELECT sender_account_id, timestamp::DATE AS transaction_date, count(*) AS transaction_count,
               coalesce(bool_or(confirmed_fraud), FALSE) AS has_confirmed_fraud, sum(abs(amount))::DOUBLE AS moved
        FROM landed_transactions LEFT JOIN fraud_reviews USING (transaction_id) GROUP BY ALL
    """
    merged = scores.merge(
        run_sql(large_bank, daily_totals_query).to_pandas(), how="outer"
    )
    assert len(merged) == len(scores) and np.isfinite(merged.anomaly_score).all()
    baseline_auc = area_under_curve(merged.moved, merged.has_confirmed_fraud)
    assert area_under_curve(merged.anomaly_score, merged.has_confirmed_fraud) > max(
        0.8, baseline_auc
    )


def test_day_with_new_device_and_location_has_highest_anomaly_score(spark):
    history = [
        transaction(at(12, days=day), 20, device_type="web", location="Oslo")
        for day in range(9)
    ]
    outlier = transaction(at(3, days=20), 20, device_type="atm", location="Bergen")
    scores = table(
        account_day_anomaly_scores(
            landed(spark, [*history, outlier, transaction(sender="", amount=0)])
        )
    )
    assert np.isfinite(scores.anomaly_score).all()
    assert (
        scores.transaction_date[scores.anomaly_score.idxmax()]
        == outlier["transaction_date"]
    )


@pytest.mark.parametrize("bank", ["small_bank", "large_bank"])
def test_within_cluster_variance_is_low(spark, request, bank):
    customers = table(
        run_customer_behavior_clusters(spark, request.getfixturevalue(bank))
    )
    shares = customers[["early_share", "business_share", "evening_share"]]
    features = np.column_stack(
        [np.log(customers.total_transactions), np.log1p(customers.mean_size), shares]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(customers.cluster.unique()) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [features[customers.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.cluster).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), customers.cluster].sum()
        <= 0.45 * (features**2).sum()
    )


def test_clustering_preserves_customer_profiles(spark, awkward_bank):
    profiles = run_customer_behavior_clusters(spark, awkward_bank).drop("cluster")
    assert_matches_statement(profiles, "behavior_profiles", awkward_bank)


@pytest.mark.parametrize(
    ("amounts", "clusters"), [([5], 1), ([5, 5, 5], 1), ([5, 5, 900], 2)]
)
def test_identical_customers_share_a_cluster(spark, amounts, clusters):
    df = landed(
        spark,
        [
            transaction(amount=amount, sender=str(key))
            for key, amount in enumerate(amounts)
        ],
    )
    accounts = frame(spark, ACCOUNT, [(str(key), key) for key in range(len(amounts))])
    assert table(customer_behavior_clusters(df, accounts)).cluster.nunique() == clusters


def test_lapse_probabilities_meet_auc_threshold_and_are_calibrated(spark, large_bank):
    predictions = run_customer_lapse_model(spark, large_bank)
    assert_matches_statement(
        predictions.drop("lapse_probability"), "lapse_outcomes", large_bank
    )
    customers = table(predictions)
    assert area_under_curve(customers.lapse_probability, customers.lapsed) >= 0.85
    assert customers.lapse_probability.mean() == pytest.approx(
        customers.lapsed.mean(), abs=0.05
    )


def test_lapse_model_training_includes_old_lapses(spark):
    def predict_lapse_probability(old_days: tuple[int, ...]) -> float:
        rows = [transaction(at(days=day), sender="old") for day in old_days] + [
            transaction(at(days=-1))
        ]
        accounts = frame(spark, ACCOUNT, [("old", 1), ("A", 2)])
        return (
            customer_lapse_model(landed(spark, rows), accounts, at().date())
            .first()
            .lapse_probability
        )

    assert predict_lapse_probability(()) == 0.5 < predict_lapse_probability((-700,))


def test_forecast_uses_full_history(spark):
    def forecast(days_ago: list[int]) -> float:
        df = landed(spark, [transaction(at(days=-day)) for day in days_ago])
        return hourly_flow_forecast(df, at()).agg(F.sum("forecast_count")).first()[0]

    baseline = list(range(1, 701))
    spike = list(range(1, 15)) * 9
    assert forecast(baseline) == pytest.approx(7) and forecast(
        baseline[:7]
    ) == pytest.approx(7)
    assert (
        forecast([*baseline, *spike, *list(range(600, 660)) * 9, 700_000])
        > forecast([*baseline, *spike]) + 1
    )


def test_forecast_outperforms_last_week_baseline(spark, large_bank):
    forecast = run_hourly_flow_forecast(spark, large_bank)
    assert_matches_statement(
        forecast.drop("forecast_count"), "forecast_week_counts", large_bank
    )
    hourly = table(forecast)
    assert (hourly.forecast_count >= 0).all()
    errors = [
        ((hourly[column] - hourly.actual_count) ** 2).sum()
        for column in ("forecast_count", "last_week_count")
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_rows_at_or_after_cutoff_do_not_leak_into_predictions(spark, awkward_bank):
    tables = Tables(spark, awkward_bank)
    cutoff = at(days=11)
    full_df = tables.transactions
    pre_cutoff_df = tables.transactions.where(F.col("timestamp") < cutoff)

    def forecast(df):
        return hourly_flow_forecast(df, cutoff).drop("actual_count")

    def predict_lapses(df):
        return customer_lapse_model(df, tables.accounts, cutoff.date()).drop("lapsed")

    assert (
        full_df.where(
            F.col("timestamp").between(cutoff, cutoff + timedelta(days=7))
        ).count()
        > 0
    )
    assert_rows_equal(forecast(full_df), collect_rows(forecast(pre_cutoff_df)))
    assert_rows_equal(
        predict_lapses(full_df), collect_rows(predict_lapses(pre_cutoff_df))
    )


def purchases_around_cutoff(
    data_dir: str,
) -> tuple[dict[str, set[str]], dict[str, set[str]]]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    query = "SELECT DISTINCT sender_account_id, product_name, timestamp < '2024-02-17' FROM landed_transactions"
    for account, product, is_before_cutoff in collect_rows(
        run_sql(data_dir, f"{query} WHERE product_name IS NOT NULL")
    ):
        (train if is_before_cutoff else holdout)[account].add(product)
    return train, holdout


def test_recommendations_outperform_popularity_baseline(spark, large_bank):
    train, holdout = purchases_around_cutoff(large_bank)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = (
        table(run_product_recommendations(spark, large_bank))
        .groupby(SENDER)
        .product_name.agg(set)
    )
    hits = sum(bool(recommendations[account] & holdout[account]) for account in train)
    baseline = {
        account: [name for name in bestsellers if name not in purchased][:5]
        for account, purchased in train.items()
    }
    assert hits >= 1.3 * sum(
        bool(holdout[account].intersection(baseline[account])) for account in train
    )


def test_recommends_up_to_five_unpurchased_products_per_buyer(spark, awkward_bank):
    train, _ = purchases_around_cutoff(awkward_bank)
    catalogue = set().union(*train.values())
    actual = table(run_product_recommendations(spark, awkward_bank)).sort_values("rank")
    assert set(actual[SENDER]) <= set(train) and len(actual)
    for account, purchased in train.items():
        recommendations = actual[actual[SENDER] == account]
        assert list(recommendations["rank"]) == list(
            range(1, min(5, len(catalogue - purchased)) + 1)
        )
        assert (
            recommendations.product_name.is_unique
            and set(recommendations.product_name) <= catalogue - purchased
        )
        assert recommendations.score.is_monotonic_decreasing
