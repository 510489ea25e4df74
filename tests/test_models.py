"""Evaluate the models on held-out rows and check for target leakage."""

import math
from datetime import date, datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, months_between, when

from tests.support import assert_same_rows, collect_rows, run_sql
from wellstead.plans.production import forecasts
from wellstead.plans.production.jobs import production_forecast
from wellstead.plans.wells import models
from wellstead.plans.wells.jobs import infer_missing_county, plugged_well_model
from wellstead.schema import COUNTY, FACT, STATUS, WELL
from wellstead.sources.warehouse import Warehouse

FLAT_FORECASTS_SQL = """
    WITH series AS (
        SELECT *, date_diff('month', period_month, (
            SELECT max(period_month) FROM fact_state_production_monthly
        )) AS age
        FROM (FROM fact_state_production_monthly JOIN dim_state USING (state_id))
        UNPIVOT (volume FOR product IN (oil_bbl AS oil, gas_mcf AS gas))
    )
    SELECT state_code, product, avg(volume) FILTER (age BETWEEN 12 AND 35),
        count(*) FILTER (age < 12)
    FROM series GROUP BY ALL HAVING count(*) FILTER (age BETWEEN 12 AND 47) >= 24
"""


def relative_error(forecast: float, actual: float) -> float:
    return abs(forecast - actual) / (abs(forecast) + abs(actual) or 1)


def test_forecast_beats_recent_mean_baseline(spark, sample_dir):
    _, series = run_sql(sample_dir, FLAT_FORECASTS_SQL)
    baseline = {(state, product): volume for state, product, volume, _ in series}
    rows = production_forecast(spark, sample_dir).collect()

    assert len(rows) == len({row[:3] for row in rows}) == 12 * len(baseline)
    assert all(0 <= row.forecast_volume < math.inf for row in rows)
    test_rows = [row for row in rows if row.actual_volume is not None]
    assert len(test_rows) == sum(actual_count for *_, actual_count in series)
    model_error = mean(
        relative_error(row.forecast_volume, row.actual_volume) for row in test_rows
    )
    assert model_error <= 0.8 * mean(
        relative_error(baseline[row[:2]], row.actual_volume) for row in test_rows
    )


def test_forecast_does_not_leak_held_out_volumes(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    latest_month = warehouse.fact.agg(F.max("period_month")).first()[0]
    is_held_out = months_between(lit(latest_month), "period_month") < 12
    altered_df = warehouse.fact.withColumn(
        "oil_bbl", when(is_held_out, 1.0).otherwise(col("oil_bbl"))
    )
    assert_same_rows(
        *(
            collect_rows(
                forecasts.backtest(fact_df, warehouse.states).drop("actual_volume")
            )
            for fact_df in (warehouse.fact, altered_df)
        )
    )


def test_forecast_fits_decline_despite_outliers_zeros_and_negatives(spark):
    def to_month(index):
        return date(2020 + index // 12, index % 12 + 1, 1)

    def decline_volume(index):
        return 1e6 * 0.98**index * (to_month(index + 1) - to_month(index)).days

    outlier_factors = {20: 10, 33: 0, 35: 10}
    rows = [
        (n, state, to_month(n), oil, gas, None, datetime(2025, 1, 1))
        for n in range(36)
        for state, oil, gas in (
            (1, decline_volume(n) * outlier_factors.get(n, 1), 0.0),
            (2, -5.0, None),
        )
    ]
    result_df = forecasts.forecast_volumes(
        spark.createDataFrame(rows, FACT.ddl), to_month(35)
    )

    expected = {(1, "oil", to_month(n)): decline_volume(n) for n in range(36, 48)}
    expected |= {
        (*key, to_month(n)): 0.0
        for key in ((1, "gas"), (2, "oil"))
        for n in range(36, 48)
    }
    assert {row[:3]: row[3] for row in collect_rows(result_df)} == pytest.approx(
        expected, rel=0.001
    )


def test_plugging_model_beats_base_rate(spark, sample_dir):
    _, wells = run_sql(
        sample_dir,
        "SELECT well_id, status_desc = 'Plugged' "
        "FROM dim_well LEFT JOIN dim_well_status USING (status_id)",
    )
    train_labels = {
        well_id: label for well_id, label in wells if label is not None and well_id % 5
    }
    rows = plugged_well_model(spark, sample_dir).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (well_id, "unlabelled" if label is None else "test", label)
        for well_id, label in wells
        if well_id not in train_labels
    )
    assert all(0 <= row.plugged_probability <= 1 for row in rows)
    test_rows = [row for row in rows if row.row_role == "test"]
    base_rate = mean(map(float, train_labels.values()))
    brier_score = mean(
        (row.plugged_probability - row.is_plugged) ** 2 for row in test_rows
    )
    assert brier_score <= 0.9 * mean(
        (base_rate - row.is_plugged) ** 2 for row in test_rows
    )


def test_county_model_accuracy_is_at_least_90_percent(spark, sample_dir):
    _, wells = run_sql(
        sample_dir,
        "SELECT well_id, c.county_id FROM dim_well AS w "
        "LEFT JOIN dim_county AS c ON c.county_id = w.county_id "
        "WHERE abs(latitude) + abs(longitude) > 0",
    )
    train_labels = {
        well_id: county
        for well_id, county in wells
        if county is not None and well_id % 5
    }
    rows = infer_missing_county(spark, sample_dir).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (well_id, "unlabelled" if county is None else "test", county)
        for well_id, county in wells
        if well_id not in train_labels
    )
    assert {row.predicted_county_id for row in rows} <= set(train_labels.values())
    test_rows = [row for row in rows if row.row_role == "test"]
    assert (
        mean(float(row.predicted_county_id == row.known_county_id) for row in test_rows)
        >= 0.9
    )


@pytest.mark.parametrize(
    ("model", "dimension"),
    [(models.plugging_probabilities, STATUS), (models.county_predictions, COUNTY)],
)
def test_models_do_not_leak_held_out_labels(spark, awkward_dir, model, dimension):
    warehouse = Warehouse(spark, awkward_dir)
    altered_label = when(col("well_id") % 5 == 0, 2).otherwise(col(dimension.id))
    results = [
        [
            (row[0], row[-1])
            for row in model(wells_df, warehouse.read(dimension)).collect()
        ]
        for wells_df in (
            warehouse.wells,
            warehouse.wells.withColumn(dimension.id, altered_label),
        )
    ]
    assert all(prediction is not None for _, prediction in results[0])
    assert_same_rows(*results)


@pytest.mark.parametrize(("training_id", "county"), [(1, 7), (10, None)])
def test_models_handle_unseen_feature_values(spark, training_id, county):
    wells_df = spark.createDataFrame(
        [
            (training_id, "a", None, 1, 7, 3, 2, 10.0, 10.0, date(1990, 1, 1), None),
            (2, "b", None, 99, None, None, None, -50.0, 120.0, None, None),
        ],
        WELL.ddl,
    )
    statuses_df = spark.createDataFrame([(2, "Plugged")], STATUS.ddl)
    counties_df = spark.createDataFrame([(7, 1, "Erie")], COUNTY.ddl)
    assert (
        0
        < models.plugging_probabilities(wells_df, statuses_df)
        .filter("well_id = 2")
        .first()[-1]
        < 1
    )
    assert (
        models.county_predictions(wells_df, counties_df)
        .filter("well_id = 2")
        .first()[-1]
        == county
    )
