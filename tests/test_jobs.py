"""Tests for operational guarantees of jobs: input validation, recovery from interruption and idempotency."""

import json

import pytest
from pyspark.sql import functions as F

from bathecast import cli
from bathecast.jobs import predictions, training
from bathecast.plans.layers import Layers
from bathecast.plans.predictions import PREDICTION_KEY
from bathecast.queries import AS_OF
from bathecast.sources.inputs import Inputs
from tests.support.rows import assert_rows_equal, column, create_daily_series, table
from tests.support.tables import write_table


@pytest.fixture
def inputs(spark, awkward_folder) -> Inputs:
    return Inputs(spark, awkward_folder)


def test_rain_correction_is_idempotent(inputs, warehouse):
    rain_df = Layers(inputs).complete_day_rain
    predictions.load_or_create_predictions(inputs, warehouse)
    first_run_df = predictions.apply_rain_correction(inputs.sites, rain_df, warehouse)
    assert not first_run_df.filter("flipped").isEmpty()
    assert_rows_equal(
        warehouse.predictions.read(), first_run_df.drop("flipped", "revised")
    )
    assert (
        predictions.apply_rain_correction(inputs.sites, rain_df, warehouse)
        .filter("revised")
        .isEmpty()
    )


def test_repeated_prediction_upsert_adds_no_rows_unless_append_only(inputs, warehouse):
    existing_df = predictions.load_or_create_predictions(inputs, warehouse)
    updates_df = (
        existing_df.filter("site_id = 'a'")
        .withColumn("model_name", F.lit("new"))
        .drop("row_seq", "rain_mm_day")
    )
    empty_rain_df = create_daily_series(inputs.spark, "station_id", rain_mm=[])
    for _ in range(2):
        predictions.upsert_predictions(
            updates_df, inputs.sites, empty_rain_df, warehouse
        )
        assert_rows_equal(
            warehouse.predictions.read().select(*PREDICTION_KEY),
            existing_df.select(*PREDICTION_KEY),
        )
    predictions.upsert_predictions(
        updates_df, inputs.sites, empty_rain_df, warehouse, append_only=True
    )
    assert (
        warehouse.predictions.read().filter("model_name = 'new'").count()
        == 2 * updates_df.count()
    )


def test_retraining_warning_model_increments_version(inputs, warehouse):
    training_df = Layers(inputs).training_dataset(domain_only=True)
    for _ in range(2):
        scored_df = training.train_warning_model(training_df, inputs, warehouse, AS_OF)
    assert column(
        warehouse.model_registry.read(), "model_version", "model_version"
    ) == ["1", "2"]
    saved_model = warehouse.warning_model.read().first()
    assert (saved_model.model_version, saved_model.training_row_count) == (
        2,
        scored_df.count(),
    )
    assert all(
        round(probability, 3) == probability
        for probability in column(warehouse.warning_backtest.read(), "p_bad_final")
    )
    assert warehouse.warning_report.read().count() == 1
    assert warehouse.warning_coefficients.read().count() == len(saved_model.features)


def test_cli_runs_jobs_and_queries(inputs, warehouse, capsys):
    path_args = ["--input", inputs.folder, "--warehouse", warehouse.folder]
    for _ in range(2):
        assert cli.main(["samples", *path_args, "--show", "0"]) == 0
    assert cli.main(["superseded", *path_args]) == 0
    assert "silver/samples" in capsys.readouterr().out
    assert (
        cli.main(["query", "local_day_bounds", *path_args, "--now", "2030-01-01T12:00"])
        == 0
    )
    assert "2030-01-01" in capsys.readouterr().out
    assert (
        warehouse.query_result("local_day_bounds").read().count()
        == inputs.sites.count()
    )
