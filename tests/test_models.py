"""Test the models on held-out data, injected synthetic records, and edge-case and empty inputs."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.models.anomalies import sale_anomaly_model
from ledgerloom.models.forecast import daily_sales_forecast
from ledgerloom.models.matching import customer_match_model
from ledgerloom.models.risk_rating import risk_rating_model
from ledgerloom.models.sale_failure import sale_failure_model
from ledgerloom.models.segments import customer_segments
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key
from ledgerloom.sources.sheets import CUSTOMERS, SALES, SHEETS
from tests.made_up import customer, sale, write_sheets

# Maps each model to its output key columns and a prediction column that must never be null.
MODELS = {
    "risk_rating_model": (["customer_key"], "confidence"),
    "sale_failure_model": (["transaction_id"], "failure_probability"),
    "customer_segments": (["customer_key"], "segment"),
    "daily_sales_forecast": (["region", "forecast_date"], "forecast_net"),
    "customer_match_model": (["row_id"], "decision"),
    "sale_anomaly_model": (["transaction_id"], "anomaly_score"),
}


def reported(output_dir, model):
    return json.loads(Path(output_dir, f"{model}_quality.json").read_text())


@pytest.mark.parametrize("model", MODELS)
def test_model_scores_edge_case_rows_and_handles_empty_input(
    spark, hostile_dir, empty_dir, model
):
    key_cols, prediction_col = MODELS[model]
    result_df = JOBS[model](spark, hostile_dir)
    pdf = result_df.toPandas()
    assert len(pdf) > 0
    assert not pdf.duplicated(key_cols).any()
    assert pdf[prediction_col].notna().all()

    empty_result_df = JOBS[model](spark, empty_dir)
    assert empty_result_df.dtypes == result_df.dtypes
    assert len(empty_result_df.collect()) == (
        450 if model == "daily_sales_forecast" else 0
    )


def test_risk_rating_beats_majority_class_baseline_on_test_set(
    spark, large_sample_dir, tmp_path
):
    pdf = risk_rating_model(spark, large_sample_dir, str(tmp_path)).toPandas()
    test = pdf[pdf.data_split == "test"]
    train = pdf[pdf.data_split == "train"]
    accuracy = (test.risk_rating == test.predicted_rating).mean()
    baseline = (test.risk_rating == train.risk_rating.mode()[0]).mean()
    assert accuracy >= baseline + 0.10
    expected = {
        "test_rows": len(test),
        "accuracy": accuracy,
        "baseline_accuracy": baseline,
    }
    assert reported(tmp_path, "risk_rating_model") == pytest.approx(expected)


def test_held_out_ratings_do_not_leak_into_training(spark, tmp_path):
    customers = [
        customer(f"C{i}", risk_rating="High" if i % 5 == 0 else "Low")
        for i in range(1, 21)
    ]
    predictions_df = risk_rating_model(
        spark, write_sheets(tmp_path, customers=customers)
    )
    assert predictions_df.select(
        "predicted_rating", "confidence"
    ).distinct().collect() == [("LOW", 1.0)]


def test_sale_failure_model_meets_auc_threshold_on_held_out_quarter(
    spark, large_sample_dir, tmp_path
):
    test = (
        sale_failure_model(spark, large_sample_dir, str(tmp_path))
        .where("data_split = 'test'")
        .toPandas()
    )
    is_failed = test.outcome == 1
    auc = (
        test.failure_probability.rank()[is_failed].mean() - (is_failed.sum() + 1) / 2
    ) / (~is_failed).sum()
    assert auc >= 0.65
    assert reported(tmp_path, "sale_failure_model")["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, large_sample_dir
):
    pdf = customer_segments(spark, large_sample_dir).toPandas()
    log_features = np.log1p(
        pdf[["recency_days", "transactions", "net_sales"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]

    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.45 * (scaled_features**2).to_numpy().sum()


def test_identical_customers_share_one_segment(spark, tmp_path):
    data_dir = write_sheets(
        tmp_path, sales=[sale(f"T{i}", customer_id=f"C{i}") for i in range(3)]
    )
    assert [row.segment for row in customer_segments(spark, data_dir).collect()] == [
        1,
        1,
        1,
    ]


def test_forecast_beats_regional_mean_baseline(spark, large_sample_dir):
    pdf = daily_sales_forecast(spark, large_sample_dir).toPandas()
    train_df = Layers.open(spark, large_sample_dir).sale_facts.where(
        "txn_date BETWEEN '2023-04-01' AND '2024-12-31'"
    )
    train_days = (date(2025, 1, 1) - date(2023, 4, 1)).days
    baseline = (
        pdf.region.map(dict(train_df.groupBy("region").count().collect())) / train_days
    )
    mae = (pdf.forecast_transactions - pdf.actual_transactions).abs().mean()
    assert mae <= 0.7 * (baseline - pdf.actual_transactions).abs().mean()


def test_forecast_horizon_does_not_leak_into_training(spark, tmp_path):
    past_sales = [sale(f"T{day}", sale_date=str(45100 + day)) for day in range(500)]
    future_sales = [
        sale(f"L{i}", sale_date="15-Jan-2025", net_amount="90000") for i in range(50)
    ]
    without_future, with_future = (
        daily_sales_forecast(spark, write_sheets(tmp_path / name, sales=sales))
        .sort("region", "forecast_date")
        .toPandas()
        for name, sales in {
            "past": past_sales,
            "all": past_sales + future_sales,
        }.items()
    )
    assert with_future.actual_transactions.sum() == 50
    assert list(with_future.forecast_net) == pytest.approx(
        list(without_future.forecast_net)
    )


def test_customer_matching_recovers_masked_customer_ids(spark, sample_dir, tmp_path):
    sales, customers = (
        pq.read_table(sheet.path_in(sample_dir)).to_pylist()
        for sheet in (SALES, CUSTOMERS)
    )
    layers = Layers.open(spark, sample_dir)
    linked_df = layers.valid_sales.select("row_id", customer_key()).join(
        layers.valid_customers.select(customer_key()), "customer_key", "left_semi"
    )
    true_keys = dict(
        linked_df.select("row_id", "customer_key")
        .sample(fraction=0.2, seed=0)
        .collect()
    )
    masked_sales = [
        record | {"customer_id": None} if record["row_id"] in true_keys else record
        for record in sales
    ]

    results = customer_match_model(
        spark, write_sheets(tmp_path, sales=masked_sales, customers=customers)
    ).collect()
    matches = [
        row for row in results if row.row_id in true_keys and row.decision == "match"
    ]
    true_positives = sum(
        row.matched_customer_key == true_keys[row.row_id] for row in matches
    )
    assert true_positives >= 0.98 * len(matches)
    assert true_positives >= 0.90 * len(true_keys)


def test_ambiguous_match_needs_review_and_unknown_customer_is_unmatched(
    spark, tmp_path
):
    duplicates = [
        customer(key, customer_name="Alpha Mills", pan="ABCDE1234F")
        for key in ("C1", "C2")
    ]
    other_customers = [customer(f"X{i}") for i in range(50)]
    sales = [
        sale("T1", customer_id=None),
        sale("T2", customer_id="C9", customer_name="Zeta", pan=None, gst_no=None),
    ]
    result_df = customer_match_model(
        spark,
        write_sheets(tmp_path, sales=sales, customers=duplicates + other_customers),
    )
    assert sorted(
        result_df.select(
            "transaction_id", "problem", "equally_likely", "decision"
        ).collect()
    ) == [
        ("T1", "missing_customer_id", 2, "review"),
        ("T2", "not_in_master", None, "no_match"),
    ]


def test_injected_anomalies_rank_first_with_expected_main_signal(spark, tmp_path):
    normal = [
        sale(f"T{i}", customer_id=f"C{i % 9}", net_amount=str(100 + i % 20))
        for i in range(300)
    ]
    anomalies = [sale("DEEP", discount_pct="60"), sale("HUGE", net_amount="9000000")]
    ranked = (
        sale_anomaly_model(spark, write_sheets(tmp_path, sales=normal + anomalies))
        .sort("review_rank")
        .collect()
    )
    assert [row.review_rank for row in ranked] == list(range(1, 303))
    signals = {row.transaction_id: row.main_signal for row in ranked[:2]}
    assert signals["DEEP"] == "discount_for_product"
    assert signals["HUGE"].startswith("amount_for")


def test_amount_outlier_with_unique_product_and_branch_ranks_near_top(
    spark, sample_dir, tmp_path
):
    records = {
        sheet.name: pq.read_table(sheet.path_in(sample_dir)).to_pylist()
        for sheet in SHEETS
    }
    outlier = {
        "product_name": "Moon Bond",
        "branch": "Nowhere",
        "net_amount": "900000000000",
        "discount_pct": "95",
    }
    records[SALES.name].append(sale("ODD", row_id=-1, **outlier))
    ranked_df = sale_anomaly_model(spark, write_sheets(tmp_path, **records))
    assert (
        ranked_df.where("transaction_id = 'ODD'").first().review_rank
        <= 0.001 * ranked_df.count()
    )
