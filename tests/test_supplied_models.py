"""Tests for prediction with user-supplied models."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    Binarizer,
    Imputer,
    IndexToString,
    RFormula,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import functions as F

from bathecast import cli
from bathecast.jobs import predictions
from bathecast.models.supplied import SuppliedModel
from tests.support.rows import column, create_daily_series, day, collect_records, table
from tests.support.tables import write_inputs


@pytest.fixture
def days(spark):
    return create_daily_series(spark, rain=[1, 5, 6, None], sun=[10, 20, 30, 40])


def fit_rain_pipeline(features_df):
    """Fit a pipeline that predicts 100 * rain - 1 and skips rows where rain is missing."""
    stages = [
        VectorAssembler(inputCols=["rain"], outputCol="features", handleInvalid="skip"),
        LinearRegression(),
    ]
    return Pipeline(stages=stages).fit(
        features_df.withColumn("label", 100 * F.col("rain") - 1)
    )


def test_expression_callable_and_object_models_receive_exactly_the_declared_features(
    days,
):
    class StubPredictor:
        def predict(self, features_pdf):
            assert list(features_pdf.columns) == ["wind.max", "rain", "SUN"]
            assert features_pdf[["wind.max", "SUN"]].isna().all(axis=None)
            return 100 * features_pdf["rain"].to_numpy()

    for model in (
        StubPredictor(),
        100 * F.col("rain"),
        "100 * rain + nvl(SUN, 0)",
        lambda wind, rain, sun: 100 * rain,
    ):
        scores_df = SuppliedModel(
            "own", "ecoli", ["wind.max", "rain", "SUN"], model
        ).score(days)
        assert sorted(
            scores_df.select("prediction_date", "score", "prediction").collect()
        ) == [
            (day(2), 100, True),
            (day(3), 500, True),
            (day(4), 600, False),
            (day(5), None, None),
        ]
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        SuppliedModel("own", "ecoli", ["rain"], F.col("sun")).score(days)


def test_boolean_and_probability_outputs_are_thresholded_at_one_half(days):
    def collect_predictions(model, **options):
        scores_df = SuppliedModel("own", "pos_neg", ["sun"], model, **options).score(
            days
        )
        return column(scores_df, "prediction", "feature_date")

    assembled_df = VectorAssembler(inputCols=["sun"], outputCol="x").transform(days)
    classifier = LogisticRegression(featuresCol="x", maxIter=10).fit(
        assembled_df.selectExpr("x", "int(sun > 15) AS label")
    )
    assert (
        collect_predictions("sun > 15")
        == collect_predictions("sun / 40")
        == collect_predictions(classifier)
        == [False, True, True, True]
    )
    assert collect_predictions(
        PipelineModel([classifier]), output_column="probability"
    ) == [False, True, True, True]
    assert collect_predictions(F.lit(math.nan)) == [None] * 4


@pytest.mark.parametrize("shape", ["scaled", "nested", "tuned", "formula", "imputed"])
def test_pipeline_receives_vector_or_columns_as_required_by_first_stage(days, shape):
    assembler = VectorAssembler(inputCols=["sun"], outputCol="raw")
    regression = LinearRegression(featuresCol="raw")
    training_df = days.selectExpr("double(sun)", "20 * sun AS label")
    assembled_df = assembler.transform(training_df)
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    model_factories = {
        "scaled": lambda: Pipeline(stages=[scaler, LinearRegression()]).fit(
            assembled_df
        ),
        "nested": lambda: Pipeline(
            stages=[Pipeline(stages=[regression.setPredictionCol("count")])]
        ).fit(assembled_df),
        "tuned": lambda: CrossValidatorModel(regression.fit(assembled_df)),
        "formula": lambda: Pipeline(
            stages=[RFormula(formula="label ~ sun"), LinearRegression()]
        ).fit(training_df),
        "imputed": lambda: Pipeline(
            stages=[
                Imputer(inputCols=["sun"], outputCols=["sun"]),
                assembler,
                regression,
            ]
        ).fit(training_df),
    }
    scores_df = SuppliedModel("own", "ecoli", ["sun"], model_factories[shape]()).score(
        days
    )
    assert column(scores_df, "score", "feature_date") == pytest.approx(
        [200, 400, 600, 800]
    )


def test_pipeline_output_comes_from_last_stage(days):
    """Class index 0 maps to label 1, as it does when a StringIndexer finds that label to be the most frequent."""
    binarizer = Binarizer(threshold=35, inputCol="sun", outputCol="prediction")
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="pos_neg", labels=["1", "0"]
    )
    scores_df = SuppliedModel(
        "own", "pos_neg", ["sun"], PipelineModel([binarizer, label_decoder])
    ).score(days)
    assert column(scores_df, "prediction", "feature_date") == [True, True, True, False]


@pytest.mark.parametrize(
    ("target", "features", "complaint"),
    [
        ("entro", ["rain"], "target"),
        ("ecoli", [], "at least one"),
        ("ecoli", ["rain", "rain"], "twice"),
    ],
)
def test_invalid_metadata_raises_value_error(target, features, complaint):
    with pytest.raises(ValueError, match=complaint):
        SuppliedModel("own", target, features, "rain")


def test_pipeline_and_expression_models_write_to_separate_tables(
    spark, days, warehouse
):
    sites_df = table(spark, "site_id string, station_id string", [("a", "a")])
    rain_df = create_daily_series(spark, "station_id", rain_mm=[0, 0, 2.06, 0, 0])
    pipeline_model = SuppliedModel(
        "fitted/1", "ecoli", ["rain"], fit_rain_pipeline(days)
    )
    for features_df in (days.filter("sun <= 20"), days, days):
        predictions.predict_with_model(
            pipeline_model, features_df, sites_df, rain_df, warehouse
        )
    predictions.predict_with_model(
        SuppliedModel("sunny", "pos_neg", ["sun"], "sun > 35"),
        days,
        sites_df,
        rain_df,
        warehouse,
    )

    def read_predictions(model_name):
        predictions_df = warehouse.own_predictions(model_name).read()
        return sorted(
            predictions_df.select(
                "prediction_date", "prediction", "rain_override"
            ).collect()
        )

    assert read_predictions("fitted/1") == [
        (day(3), False, True),
        (day(4), False, False),
    ]
    assert read_predictions("sunny") == [(day(5), True, False)]
    unscored_records = collect_records(
        warehouse.rejects("unscored_by_fitted%2F1").read()
    )
    assert unscored_records == [
        {"site_id": "a", "feature_date": day(4), "reason": "no score"}
    ]
    assert not warehouse.predictions.exists()
    assert any("own_predictions" in folder for folder in warehouse.superseded_folders())


def test_cli_predicts_with_saved_pipeline(days, tmp_path, warehouse):
    fit_rain_pipeline(days).save(str(tmp_path / "model"))
    warehouse.features.replace(days)
    warehouse.weather.replace(
        days.selectExpr(
            "'7' AS station_id", "cast(date AS timestamp_ntz) AS ts", "rain AS r1"
        )
    )
    common_args = [
        "--input",
        write_inputs(tmp_path / "in"),
        "--warehouse",
        warehouse.folder,
        "--show",
        "0",
    ]
    model_args = [
        "--model-name",
        "own",
        "--predicts",
        "ecoli",
        "--features",
        "rain",
        "--pipeline",
        str(tmp_path / "model"),
    ]
    assert cli.main(["predict-own", *common_args, *model_args]) == 0
    assert column(warehouse.own_predictions("own").read(), "prediction_date") == [
        day(4)
    ]
