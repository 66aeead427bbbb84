"""Tests for model holdout accuracy, data leakage and edge-case handling."""

from collections import Counter
from datetime import datetime, time, timedelta

import numpy as np
import pytest

from payops.defaults import APPEAL_SCORING_START, CHURN_DATE, FORECAST_START
from payops.models import engine_effects, logistic
from payops.models.anomalies import payer_anomaly_scores
from payops.models.churn import payer_churn_model
from payops.models.forecast import client_volume_forecast
from payops.models.outcomes import appeal_rejection_model, payin_success_model
from payops.models.segments import payer_behaviour_segments
from tests.awkward import generate_edge_case_rows
from tests.compare import assert_matches_definition, assert_same_rows, query, values
from tests.tables import add_file, appeal, invoice, ticket, withdraw


def _assert_model_quality(scored_df, min_auc, max_bias):
    """Assert a minimum ROC AUC and a mean predicted probability close to the positive rate."""
    pdf = scored_df.toArrow().to_pandas()
    num_positives = pdf.label.sum()
    rank_sum = pdf.probability.rank()[pdf.label == 1].sum()
    assert (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(pdf) - num_positives)
    ) >= min_auc
    assert pdf.probability.mean() == pytest.approx(pdf.label.mean(), abs=max_bias)


def _make_modified_tables(tables, table_name, since, **overrides):
    """Write the edge-case tables, overriding one table's rows created on or after `since`."""
    rows_by_table = generate_edge_case_rows()
    cutoff = datetime.combine(since, time())
    rows_by_table[table_name] = [
        row | overrides if row["created_at"] and row["created_at"] >= cutoff else row
        for row in rows_by_table[table_name]
    ]
    return tables(**rows_by_table)


def _assert_same_probabilities(expected_df, actual_df, key):
    probabilities = dict(values(expected_df, key, "probability"))
    assert probabilities and all(
        0 <= probability <= 1 for probability in probabilities.values()
    )
    assert dict(values(actual_df, key, "probability")) == pytest.approx(
        probabilities, abs=1e-6
    )


def test_saved_payin_model_predicts_holdout_invoices(spark, sample, output):
    scored_df = payin_success_model(spark, sample, output=output)
    _assert_model_quality(scored_df, 0.65, 0.05)
    rescored_df = payin_success_model(spark, sample, learn=False, output=output)
    _assert_same_probabilities(scored_df, rescored_df, "order_id")


def test_payin_model_does_not_leak_current_or_future_outcomes(spark, awkward, tables):
    scored_df = payin_success_model(spark, awkward)
    assert_matches_definition(scored_df.drop("probability"), awkward, "scored_payins")
    rows_by_table = generate_edge_case_rows()
    cutoff = "2025-08-30"
    ids_through_cutoff = [
        row["id"]
        for row in rows_by_table["invoice"]
        if str(row["created_at"])[:10] <= cutoff
    ]
    for row in rows_by_table["invoice"]:
        if str(row["created_at"]) >= cutoff and row["status_id"] in (3, 4, 5):
            row |= {"status_id": 2, "error_code": None, "fail_cause": None}
    rescored_df = payin_success_model(spark, tables(**rows_by_table))
    scored_df, rescored_df = (
        df.where(df.order_id.isin(ids_through_cutoff))
        for df in (scored_df, rescored_df)
    )
    _assert_same_probabilities(scored_df, rescored_df, "order_id")


def test_appeal_model_predicts_holdout_appeals(spark, large_sample):
    _assert_model_quality(appeal_rejection_model(spark, large_sample), 0.62, 0.05)


def test_appeal_model_does_not_leak_holdout_labels(spark, awkward, tables):
    scored_df = appeal_rejection_model(spark, awkward)
    assert_matches_definition(scored_df.drop("probability"), awkward, "scored_appeals")
    modified_source = _make_modified_tables(
        tables, "appeal", APPEAL_SCORING_START, decline_reason_id=None
    )
    _assert_same_probabilities(
        scored_df, appeal_rejection_model(spark, modified_source), "appeal_id"
    )


def test_churn_model_predicts_next_month(spark, sample):
    _assert_model_quality(payer_churn_model(spark, sample), 0.70, 0.10)


def test_churn_model_trains_on_all_earlier_snapshots_by_default(spark, tables):
    churned_payer_invoices = [
        invoice(n, payer_id=f"p{n}", created_at="2025-01-10") for n in range(1, 40)
    ]
    source = tables(
        invoice=[*churned_payer_invoices, invoice(99, created_at="2025-08-10")]
    )
    assert values(payer_churn_model(spark, source), "probability")[0] > 0.9
    assert values(payer_churn_model(spark, source, snapshots=2), "probability") == [0.5]


def test_fit_raises_on_non_convergence(spark, awkward, monkeypatch):
    monkeypatch.setattr(logistic, "FAIL_AFTER_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        payer_churn_model(spark, awkward)


def test_churn_model_does_not_leak_future_invoices(spark, awkward, tables):
    scored_df = payer_churn_model(spark, awkward)
    assert_matches_definition(scored_df.drop("probability"), awkward, "churned_payers")
    modified_source = _make_modified_tables(
        tables, "invoice", CHURN_DATE, created_at=None
    )
    _assert_same_probabilities(
        scored_df, payer_churn_model(spark, modified_source), "payer_id"
    )


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, sample):
    pdf = client_volume_forecast(spark, sample).toArrow().to_pandas()
    assert (pdf.forecast - pdf.actual).abs().sum() < (
        pdf.baseline - pdf.actual
    ).abs().sum()


def test_forecast_uses_full_invoice_history(spark, tables):
    days = [datetime(2024, 12, 2) + timedelta(days) for days in range(273)]
    source = tables(invoice=[invoice(n, created_at=day) for n, day in enumerate(days)])
    original_forecasts = values(client_volume_forecast(spark, source), "forecast")
    add_file(source, "invoice", [invoice(9, created_at=days[0])])
    assert values(client_volume_forecast(spark, source), "forecast") != pytest.approx(
        original_forecasts
    )


def test_forecast_does_not_leak_data_from_forecast_horizon(spark, awkward, tables):
    forecast_df = client_volume_forecast(spark, awkward)
    assert_matches_definition(forecast_df.drop("forecast"), awkward, "forecast_days")
    assert all(0 <= forecast < np.inf for forecast in values(forecast_df, "forecast"))
    masked_forecast_df = client_volume_forecast(
        spark, _make_modified_tables(tables, "invoice", FORECAST_START, client_id=0)
    )
    assert_same_rows(
        masked_forecast_df.drop("actual").collect(),
        forecast_df.drop("actual").collect(),
    )


def test_segments_are_compact_and_assign_payers_to_nearest_centroid(spark, sample):
    pdf = payer_behaviour_segments(spark, sample).toArrow().to_pandas()
    recency = np.log1p(pdf.days_since_last)
    features = np.column_stack(
        [np.log(pdf.invoices), pdf.success_rate, pdf.issued_rate, recency]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.48 * (
        features**2
    ).sum()
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == pdf.segment).mean() >= 0.95


def test_every_edge_case_payer_is_assigned_a_segment(spark, awkward):
    segments_df = payer_behaviour_segments(spark, awkward, starts=1)
    assert_matches_definition(segments_df.drop("segment"), awkward, "payer_behaviour")
    assert set(values(segments_df, "segment")) == set(range(5))


def test_payers_with_identical_features_share_a_segment(spark, tables):
    source = tables(invoice=[invoice(n, payer_id=f"p{n % 7}") for n in range(21)])
    assert (
        values(payer_behaviour_segments(spark, source, starts=1), "segment") == [0] * 7
    )


def test_engine_adjusted_success_matches_ridge_regression(spark, awkward):
    rows = query(
        awkward,
        """
        SELECT engine_id, payer_id, (status_id = 2)::INT FROM invoice
        WHERE engine_id IS NOT NULL AND payer_id IS NOT NULL AND status_id BETWEEN 2 AND 5
        """,
    )
    engines, payers, labels = zip(*rows, strict=True)
    levels = list(dict.fromkeys(engines + payers))
    design = np.array(
        [[level in row[:2] for level in levels] for row in rows], dtype=float
    )
    global_mean = np.mean(labels)
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(levels)), design.T @ (labels - global_mean)
    )
    expected = [
        (
            engine,
            count,
            len({row[1] for row in rows if row[0] == engine}),
            sum(row[2] for row in rows if row[0] == engine) / count,
            global_mean + effects[levels.index(engine)],
        )
        for engine, count in Counter(engines).items()
    ]
    assert_same_rows(
        engine_effects.engine_adjusted_success(spark, awkward).collect(), expected
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, tables):
    normal_invoices = [invoice(n, payer_id=f"p{n}") for n in range(1, 200)]
    burst_invoices = [invoice(1000 + n, payer_id="flood") for n in range(50)]
    source = tables(
        invoice=[
            *normal_invoices,
            *burst_invoices,
            invoice(2000, payer_id="whale", amount="1000000"),
        ],
        withdraw=[withdraw(3000, "p1")],
        ticket=[ticket(1, 2)],
        appeal=[appeal(1, 3, reason=2)],
    )
    top_anomalies_df = payer_anomaly_scores(spark, source).where("anomaly_rank <= 5")
    assert dict(values(top_anomalies_df, "payer_id", "main_reason")) == {
        "flood": "peak_daily_attempts",
        "whale": "largest_order",
        "p1": "payout_ratio",
        "p2": "dispute_share",
        "p3": "lost_dispute_share",
    }


def test_anomaly_scores_match_brute_force_on_edge_cases(spark, awkward, small_slices):
    pdf = payer_anomaly_scores(spark, awkward).toArrow().to_pandas()
    assert list(pdf.anomaly_rank) == list(range(1, pdf.payer_id.nunique() + 1))
    assert pdf.anomaly_score.is_monotonic_decreasing
    bins = np.floor(100 * np.log1p(pdf.loc[:, "peak_daily_attempts":].to_numpy(float)))
    tail_probabilities = (bins[None, :] >= bins[:, None]).mean(axis=1)
    assert list(pdf.anomaly_score) == pytest.approx(
        -np.log(tail_probabilities).sum(axis=1)
    )
