"""Tests for the ML models: accuracy on held-out dates, no look-ahead bias, and degenerate input."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from climalert.functions.times import DAY, from_micros
from climalert.models import anomalies, calibration, clustering, forecast, heat_risk
from climalert.scaling import lookups
from climalert.sources.snapshot import read_table
from tests.support.building import at, create_reading_log_df
from tests.support.comparing import assert_tables_equal, collect_sorted_rows

NOON = datetime(2025, 3, 9, 12)


@pytest.fixture
def sample_log(spark, sample_data):
    return lambda scale: read_table(spark, str(sample_data / scale), "sensor_readings")


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_persistence_baseline(sample_log, scale):
    forecast_pdf = to_pandas(forecast.forecast_temperature(sample_log(scale)))
    assert np.isfinite(forecast_pdf.forecast).all()
    assert ((forecast_pdf.forecast - forecast_pdf.actual) ** 2).mean() < (
        (forecast_pdf.t_avg - forecast_pdf.actual) ** 2
    ).mean()


def test_forecast_falls_back_to_current_average_without_training_data(spark):
    readings_df = create_reading_log_df(
        spark, [(1, 0, 30, 50), (None, 30, 255, 50), (1, 300, 34, None)]
    )
    rows = collect_sorted_rows(forecast.forecast_temperature(readings_df))
    assert rows == [(at(0), 142.5, 142.5, 34.0), (at(300), 34.0, 34.0, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_heat_risk_meets_auc_and_brier_score_baselines(sample_log, scale):
    predictions_pdf = to_pandas(heat_risk.predict_heat_alerts(sample_log(scale)))
    assert predictions_pdf.probability.between(0, 1).all()
    labelled_pdf = predictions_pdf.dropna(subset="alerted")
    labels = labelled_pdf.alerted.astype(bool)
    baseline_auc = compute_roc_auc(labelled_pdf.t_max, labels)
    assert compute_roc_auc(labelled_pdf.probability, labels) > baseline_auc - 0.05
    assert ((labelled_pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_heat_risk_learns_from_ten_positive_examples(spark):
    def predict_risks(training_rows: list[tuple]) -> list[float]:
        readings_df = create_reading_log_df(
            spark, [*training_rows, (1, 0, 30, 50), (2, 0, 39, 50)]
        )
        predictions = collect_sorted_rows(
            heat_risk.predict_heat_alerts(readings_df), "t_max", "probability"
        )
        return [risk for _, risk in predictions]

    # In the previous day's training data, the ten cool rooms overheat and the warm ones do not.
    feature_rows = [
        (sensor_id, -86_400, 30 if sensor_id < 10 else 39, 50)
        for sensor_id in range(25)
    ]
    outcome_rows = [
        (sensor_id, -86_340, 45 if sensor_id < 10 else 39, 50)
        for sensor_id in range(25)
    ]
    (trained_cool, trained_warm), (untrained_cool, untrained_warm) = predict_risks(
        feature_rows + outcome_rows
    ), predict_risks([])
    assert trained_cool > trained_warm and untrained_cool < untrained_warm


def test_heat_risk_increases_with_temperature_without_training_data(spark):
    readings_df = create_reading_log_df(
        spark, [(1, 0, -(2**31), 50), (2, 0, 30, 50), (3, 0, 40, 50), (4, 0, 41, 50)]
    )
    predictions = collect_sorted_rows(
        heat_risk.predict_heat_alerts(readings_df), "t_max", "probability"
    )
    risks = [risk for _, risk in predictions]
    assert len(risks) == 3 and 0 <= risks[0] < risks[1] < risks[2] <= 1


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (forecast.forecast_temperature, "actual"),
        (heat_risk.predict_heat_alerts, "alerted"),
    ],
)
def test_predictions_do_not_depend_on_future_readings(sample_log, model, outcome):
    readings_df = sample_log("sf0.01")
    cutoff = lit(str(NOON)).cast("timestamp_ntz")
    full_result, truncated_result = [
        model(input_df).where(col("minute_start") < cutoff).drop(outcome).toArrow()
        for input_df in (readings_df, readings_df.where(col("reading_time") < cutoff))
    ]
    assert full_result.num_rows > 100
    assert_tables_equal(truncated_result, full_result)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_clustering_converges_and_is_no_worse_than_median_split(sample_log, scale):
    clusters_pdf = to_pandas(clustering.cluster_profiles(sample_log(scale)))
    features = clusters_pdf[["t_avg", "h_avg"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(clusters_pdf.cluster_id) <= compute_inertia(
        (features > features.median()) @ [2, 1]
    )
    centroids = scaled_features.groupby(clusters_pdf.cluster_id).mean().to_numpy()
    nearest_cluster_ids = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (nearest_cluster_ids == clusters_pdf.cluster_id).mean() >= 0.98
    assert list(clusters_pdf.sort_values("sensor_id").cluster_id.unique()) == [
        1,
        2,
        3,
        4,
    ]


def test_constant_feature_across_partitions_yields_null_anomaly_score(spark):
    row_id = col("id")
    readings_df = (
        spark.range(300_000, numPartitions=7)
        .where(F.hash(row_id) % 3 != 0)
        .select(
            (row_id % 600).alias("sensor_id"),
            from_micros(when(row_id >= 298_000, DAY).otherwise(0)).alias(
                "reading_time"
            ),
            (row_id % 60).cast("int").alias("temperature"),
            (row_id % 71).cast("int").alias("humidity"),
        )
    )
    scored_df = anomalies.score_latest_day(readings_df)
    assert set(collect_sorted_rows(scored_df, "score", "anomalous")) == {(None, False)}


def test_identical_sensors_form_one_cluster(spark):
    readings_df = create_reading_log_df(
        spark, [(1, None, 30, 50), (2, 0, 30, 50), (3, 0, None, 50)]
    )
    assert collect_sorted_rows(clustering.cluster_profiles(readings_df)) == [
        (1, 30.0, 50.0, 1),
        (2, 30.0, 50.0, 1),
    ]


@pytest.mark.parametrize(
    "broadcast_rows", [lookups.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_calibration_recovers_known_biases(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    biases = {1: -2, 2: 0, 3: 5}
    rows = [
        (sensor_id, 60 * minute, 30 + minute % 7 + bias, 50)
        for minute in range(30)
        for sensor_id, bias in biases.items()
        if minute % 3 != sensor_id - 1
    ]
    offsets_df = calibration.estimate_sensor_offsets(create_reading_log_df(spark, rows))
    offsets = dict(collect_sorted_rows(offsets_df, "sensor_id", "t_offset"))
    relative_offsets = {
        sensor_id: offset - offsets[2] for sensor_id, offset in offsets.items()
    }
    assert relative_offsets == pytest.approx(biases, abs=1e-3)


def test_drift_is_measured_in_degrees_per_day(spark):
    stable_rows = [
        (sensor_id, 3600 * hour, 30, 50) for sensor_id in (1, 2) for hour in range(10)
    ]
    drifting_rows = [(3, 3600 * hour, 32 + hour, 50) for hour in range(10)]
    rows = collect_sorted_rows(
        calibration.estimate_sensor_drift(
            create_reading_log_df(spark, stable_rows + drifting_rows)
        )
    )
    assert rows == [
        (1, 10, 0, 0),
        (2, 10, 0, 0),
        (3, 10, pytest.approx(24), pytest.approx(2)),
    ]
