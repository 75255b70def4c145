"""Check trained models and estimates against NumPy references and held-out labels."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loamwatch.models import climate_groups, plant_stress, regressions
from loamwatch.models.additive import AdditiveModel
from loamwatch.models.scoring import FEATURES, pandas_model, with_model_score
from loamwatch.plans import crops, inputs, learning
from loamwatch.plans import shared_sql as sql
from loamwatch.schemas import MEASURES, PH, SALINITY
from loamwatch.sources.tables import load
from tests.builders import archive, reading, site, table, values, write_tables
from tests.comparison import assert_estimates_quantile, assert_same_rows, run_sql

# Replace a null crop type with a placeholder, since pandas cannot look up a null key.
EVENTS_WITH_LOCATION_SQL = f"""(
    SELECT * REPLACE (coalesce(crop_type, '(none)') AS crop_type)
    FROM {sql.ARCHIVED_EVENTS} LEFT JOIN {sql.SITES} USING (location))"""


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_pandas_model_can_replace_default_rule(spark, awkward_dir):
    events = inputs.load_archived_events(spark, awkward_dir)
    equivalent_model = pandas_model(
        lambda pdf: (pdf.soil_temp > 35) & (pdf.soil_hum < 40)
    )
    assert_same_rows(
        with_model_score(events, equivalent_model), with_model_score(events)
    )


def test_trained_model_outperforms_rule_on_holdout_set(spark, sample_dir, tmp_path):
    scored = learning.train_anomaly_model(
        spark, sample_dir, model_folder=str(tmp_path)
    ).toPandas()
    labelled = query_to_pandas(
        f"FROM inspections JOIN {sql.ARCHIVED_EVENTS} USING (reading_id)", sample_dir
    )
    examples = labelled.dropna(subset=["is_anomaly", "event_ts", *FEATURES.values()])
    assert sorted(scored.inspection_id) == sorted(examples.inspection_id)

    joined = scored.merge(examples.drop(columns="is_anomaly"), on="inspection_id")
    assert (joined.held_out == (joined.event_ts >= "2025-09-08")).all()
    assert (joined.ml_anomaly_score == (joined.probability >= 0.5)).all()
    holdout = joined[joined.held_out]
    model_auc, rule_auc, *feature_aucs = (
        compute_roc_auc(holdout[column], holdout.is_anomaly)
        for column in ("probability", "hot_and_dry", *FEATURES.values())
    )
    assert model_auc > rule_auc
    assert model_auc >= max(max(auc, 1 - auc) for auc in feature_aucs) - 0.03

    report = map(json.loads, (tmp_path / "quality.json").read_text().splitlines())
    reported_aucs = {record["detector"]: record["auc"] for record in report}
    assert reported_aucs == pytest.approx(
        {"trained_model": model_auc, "stand_in_rule": rule_auc}, abs=1e-9
    )

    saved_model = AdditiveModel.load(spark, str(tmp_path / "model.json"))
    events = inputs.load_archived_events(spark, sample_dir)
    rescored = with_model_score(events, plant_stress.as_anomaly_model(saved_model))
    predictions_by_id = dict(values(rescored, "reading_id", "ml_anomaly_score"))
    assert (scored.reading_id.map(predictions_by_id) == scored.ml_anomaly_score).all()


def test_holdout_labels_do_not_leak_into_anomaly_model(spark, tmp_path_factory):
    readings = [
        reading(day * 1440, temp=temp) for day in (0, 1) for temp in range(20, 50)
    ]

    def train_and_score(holdout_label: bool) -> list[float]:
        labels = [i > 15 for i in range(30)] + [holdout_label] * 30
        inspections = [
            {"reading_id": n, "is_anomaly": label} for n, label in enumerate(labels, 1)
        ]
        tmp_dir = tmp_path_factory.mktemp("verdicts")
        tables_dir = write_tables(
            tmp_dir, sensor_readings=readings, inspections=inspections
        )
        scored = learning.train_anomaly_model(
            spark, tables_dir, held_out_from=date(2025, 8, 19)
        )
        return values(scored, "probability", by="inspection_id")

    assert train_and_score(True) == pytest.approx(train_and_score(False))


def test_watering_forecast_outperforms_base_rate_on_holdout_set(spark, sample_dir):
    forecast = learning.watering_need_forecast(spark, sample_dir).toPandas()
    expected = query_to_pandas(
        f"""WITH hours AS (
            SELECT location, window_start, window_end, avg(dry) > 0.5 AS is_dry
            FROM {sql.windowed(sql.ARCHIVED_EVENTS, 60)}
            WHERE soil_humidity_percent NOT NULL GROUP BY ALL)
        SELECT a.location, a.window_start, b.is_dry
        FROM hours a JOIN hours b ON a.location = b.location AND a.window_end = b.window_start""",
        sample_dir,
    )
    joined = forecast.merge(expected, on=["location", "window_start"])
    assert len(joined) == len(forecast) == len(expected)
    assert (joined.dry_next_hour == joined.is_dry).all()

    holdout = joined[joined.held_out]
    base_rate = joined[~joined.held_out].is_dry.mean()
    brier_score = ((holdout.probability - holdout.is_dry) ** 2).mean()
    assert brier_score <= 0.8 * ((base_rate - holdout.is_dry) ** 2).mean()


def test_holdout_labels_do_not_leak_into_watering_forecast(spark, tmp_path_factory):
    history = [reading(hour * 60, hum=10 + hour * 7 % 50) for hour in range(100)]

    def train_and_score(holdout_humidity: float) -> list[float]:
        holdout = [
            reading(40_000 + hour * 60, hum=holdout_humidity) for hour in range(50)
        ]
        tables_dir = write_tables(
            tmp_path_factory.mktemp("hours"), sensor_readings=history + holdout
        )
        forecast = learning.watering_need_forecast(spark, tables_dir)
        assert forecast.where("held_out").count() == 49
        return values(forecast.where("NOT held_out"), "probability", by="window_start")

    assert train_and_score(5) == pytest.approx(train_and_score(80))


def test_anomaly_score_matches_squared_mahalanobis_distance(spark, data_dir):
    scores = (
        learning.multivariate_anomaly_score(spark, data_dir)
        .toPandas()
        .set_index("reading_id")
    )
    complete_rows = query_to_pandas(
        f"FROM {EVENTS_WITH_LOCATION_SQL}", data_dir
    ).dropna(subset=FEATURES.values())
    assert len(scores) == len(complete_rows)
    for _, crop_rows in complete_rows.groupby("crop_type"):
        points = crop_rows[list(FEATURES.values())].to_numpy()
        expected = np.full(len(crop_rows), np.nan)
        if len(points) >= 20:
            centered = points - points.mean(axis=0)
            expected = (centered @ np.linalg.inv(np.cov(points.T)) * centered).sum(
                axis=1
            )
        actual = scores.loc[crop_rows.reading_id]
        np.testing.assert_allclose(actual.anomaly_distance, expected, rtol=1e-7)
        assert (actual.is_unusual == (expected > 18.47)).all()


def test_anomaly_score_requires_enough_rows_and_invertible_covariance(spark, tmp_path):
    samples = [
        dict(temp=n, hum=n * n % 31, ph=n % 7, light=n**3 % 101) for n in range(30)
    ]
    rows = [reading(0, "few", **measures) for measures in samples[:19]]
    rows += [reading(0, "constant", **measures | {"ph": 6.1}) for measures in samples]
    rows += [reading(0, "tied", **row | {"hum": 0.1 * row["temp"]}) for row in samples]
    rows += [reading(0, "regular", **measures) for measures in samples]
    locations = [
        site(name, crop=name) for name in ("few", "constant", "tied", "regular")
    ]
    tables_dir = write_tables(tmp_path, sensor_readings=rows, farm_locations=locations)
    scores = learning.multivariate_anomaly_score(spark, tables_dir)
    assert scores.count() == len(rows)
    assert values(scores.dropna(), "crop_type") == ["regular"] * 30


def test_health_weights_match_least_squares_fit(spark, data_dir):
    fits = learning.fit_crop_health_weights(spark, data_dir).fillna("(none)").toPandas()
    labelled = query_to_pandas(
        f"FROM inspections JOIN {EVENTS_WITH_LOCATION_SQL} USING (reading_id)", data_dir
    )
    by_crop = labelled.dropna(subset=["health_rating", "health"]).groupby("crop_type")
    assert dict(zip(fits.crop_type, fits.examples)) == by_crop.size().to_dict()
    for fit in fits.itertuples():
        crop_rows = by_crop.get_group(fit.crop_type)
        features = np.column_stack(
            [abs(crop_rows[PH] - 7), crop_rows[SALINITY], crop_rows.dry]
        )
        health_deficit = 100 - crop_rows.health_rating.to_numpy()
        weights, _, rank, _ = np.linalg.lstsq(features, health_deficit)
        if rank < 3 or len(crop_rows) < 10:
            weights = np.full(3, np.nan)
        residuals = np.array([weights, [12, 6, 12]]) @ features.T - health_deficit
        rmses = np.sqrt(np.mean(residuals**2, axis=1))
        actual = [
            fit.ph_weight,
            fit.salinity_weight,
            fit.dry_penalty,
            fit.rmse,
            fit.default_rmse,
        ]
        np.testing.assert_allclose(actual, [*weights, *rmses], rtol=1e-8)


def test_health_weights_are_null_without_dry_readings(spark):
    readings = archive(spark, [reading(0, ph=4 + n % 5, salt=n / 4) for n in range(20)])
    ratings = [{"reading_id": n, "health_rating": 50.0 + n} for n in range(1, 21)]
    locations = table(spark, "farm_locations", [site("north")])
    fit = regressions.fit_health_weights(
        table(spark, "inspections", ratings), readings, locations
    )
    assert values(fit, "examples", "ph_weight", "dry_penalty", "rmse") == [
        (20, None, None, None)
    ]


def compute_min_four_cluster_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(50):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_climate_clusters_converge_to_near_optimal_cost(spark, data_dir):
    clusters = (
        learning.location_climate_clusters(spark, data_dir)
        .toPandas()
        .set_index("location")
    )
    readings = query_to_pandas(f"FROM {sql.ARCHIVED_EVENTS}", data_dir)
    profiles = (
        readings.groupby("location")[list(climate_groups.PROFILE_FEATURES.values())]
        .mean()
        .dropna()
    )
    assert sorted(clusters.index) == sorted(profiles.index)
    clusters = clusters.loc[profiles.index]
    np.testing.assert_allclose(
        clusters[list(climate_groups.PROFILE_FEATURES)], profiles
    )

    points = ((profiles - profiles.mean()) / profiles.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[clusters.cluster_id == label].mean(axis=0) for label in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == clusters.cluster_id).all()
    np.testing.assert_allclose(
        clusters.squared_distance, sq_distances.min(axis=1), atol=1e-9
    )
    assert clusters.squared_distance.sum() <= 1.5 * compute_min_four_cluster_cost(
        points
    )


def test_two_distinct_profiles_form_two_clusters(spark):
    rows = [reading(0, f"field {i}", temp=10 + i % 2) for i in range(6)]
    clusters = climate_groups.cluster_locations(
        climate_groups.location_profiles(archive(spark, rows))
    )
    assert (
        values(clusters, "cluster_id", "squared_distance")
        == [(0, 0)] * 3 + [(1, 0)] * 3
    )


def test_crop_quantiles_are_within_rank_error(spark, data_dir):
    quantile_rows = (
        crops.crop_quantiles_approx(spark, data_dir).fillna("(none)").collect()
    )
    unpivoted = (
        query_to_pandas(f"FROM {EVENTS_WITH_LOCATION_SQL}", data_dir)
        .melt("crop_type", MEASURES)
        .dropna()
    )
    groups = unpivoted.groupby(["crop_type", "variable"]).value
    assert len(quantile_rows) == groups.ngroups
    for row in quantile_rows:
        group = groups.get_group((row.crop_type, row.measure))
        assert row.value_count == len(group)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_estimates_quantile(estimate, group, quantile, rank_error=0.005)


def test_model_trained_on_single_class_is_constant(spark, awkward_dir):
    events = inputs.load_archived_events(spark, awkward_dir)
    examples = plant_stress.build_labelled_examples(
        load(spark, awkward_dir, "inspections"), events
    )
    model = plant_stress.train(examples.where(~F.col("is_anomaly")))
    assert not any(model.weights)
    assert model.intercept < 0
