"""Command-line interface: ``bathecast <command> --input <folder> --warehouse <folder>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from bathecast.catalog import BACKFILL_DAYS, ECOLI_LIMIT
from bathecast.jobs import (
    audit,
    bronze,
    deliveries,
    exports,
    forecasts,
    gold,
    pages,
    runs,
    silver,
    training,
)
from bathecast.models.classifiers import MAX_FOREST_ROWS
from bathecast.models.splits import DEFAULT_WEIGHTS, ClassWeights
from bathecast.models.supplied import SuppliedModel
from bathecast.models.warning import DEFAULT_SETTINGS, WarningSettings
from bathecast.plans.sites import get_current_break_status
from bathecast.queries.directory import QUERIES
from bathecast.session import build_session
from bathecast.sources.inputs import Inputs
from bathecast.sources.warehouse import NUM_BUCKETS, PERIOD_EXPRESSIONS, Warehouse
from bathecast.streaming import daily, outlook, predictions, upserts
from bathecast.streaming.landing import Landing

_STREAMS = {
    "readings": lambda landing, run: upserts.start_readings_stream(
        landing, run.warehouse
    ),
    "archives": lambda landing, run: upserts.start_archives_stream(
        landing, run.warehouse
    ),
    "forecasts": lambda landing, run: upserts.start_forecasts_stream(
        landing, run.warehouse
    ),
    "daily-weather": lambda landing, run: daily.start_daily_weather_stream(
        landing, run.warehouse
    ),
    "predictions": lambda landing, run: predictions.follow_predictions(
        landing, run.inputs.folder, run.warehouse
    ),
    "outlook": lambda landing, run: outlook.follow_outlook(
        landing, run.inputs.folder, run.warehouse
    ),
    "history": lambda landing, run: predictions.follow_prediction_history(
        landing, run.inputs.folder, run.warehouse
    ),
}

_OPTIONS = {
    "--shift-days": {
        "type": int,
        "default": 1,
        "help": "days between a label and the features it learns from",
    },
    "--horizon-days": {
        "type": int,
        "default": 1,
        "help": "days between a feature day and the day predicted",
    },
    "--days": {
        "type": int,
        "default": BACKFILL_DAYS,
        "help": "days to look back, today included",
    },
    "--append-only": {
        "action": "store_true",
        "help": "keep stored rows that have the same key",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "also predict days that have a prediction",
    },
    "--dry-run": {"action": "store_true", "help": "count, but store nothing"},
    "--force": {
        "action": "store_true",
        "help": "include sites that are in their winter break",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "ignore labels before this date",
    },
    "--expected-bad-rate": {
        "type": float,
        "default": DEFAULT_SETTINGS.expected_bad_rate,
    },
    "--warning-threshold": {
        "type": float,
        "default": DEFAULT_SETTINGS.warning_threshold,
    },
    "--rain-limit-mm": {
        "type": float,
        "default": runs.NEXT_DAY.rain_limit_mm,
        "help": "more makes a day unsafe",
    },
    "--holdout-share": {"type": float, "default": 0.2},
    "--safe-weight": {"type": float, "default": DEFAULT_WEIGHTS.safe},
    "--unsafe-weight": {"type": float, "default": DEFAULT_WEIGHTS.unsafe},
    "--balanced": {
        "action": "store_true",
        "help": "derive the class weights from the lab samples",
    },
    "--class-weight-threshold": {
        "type": float,
        "default": ECOLI_LIMIT,
        "help": "the safe count for --balanced",
    },
    "--target": {
        "default": "pos_neg",
        "help": "the column to learn; above 0 means safe",
    },
    "--max-forest-rows": {
        "type": int,
        "default": MAX_FOREST_ROWS,
        "help": "labelled rows that a forest learns from",
    },
    "--model": {"choices": runs.SHARED_MODELS, "required": True},
    "--model-name": {
        "required": True,
        "help": "what to call your model and its prediction table",
    },
    "--predicts": {
        "choices": ("ecoli", "pos_neg"),
        "required": True,
        "help": "the count, or whether it is safe",
    },
    "--features": {
        "nargs": "+",
        "required": True,
        "help": "the features that your model takes",
    },
    "--formula": {"help": "your model as an SQL expression over its features"},
    "--pipeline": {
        "help": "your model as the folder of a saved Spark ML PipelineModel"
    },
    "--landing": {"required": True, "help": "the folder in which files land"},
    "--raw-files": {
        "action": "store_true",
        "help": "archives and forecasts land as ZIP and JSON, not as Parquet",
    },
    "--interval": {"help": "keep running with a batch this often, such as '1 hour'"},
    "--files-per-batch": {"type": int},
    "stream": {"choices": list(_STREAMS)},
    "name": {"choices": sorted(QUERIES), "metavar": "name"},
}
_WEIGHT_OPTIONS = (
    "--safe-weight",
    "--unsafe-weight",
    "--balanced",
    "--class-weight-threshold",
)
_TRAINING_OPTIONS = ("--first-day", "--expected-bad-rate", "--warning-threshold")
_PREDICTION_OPTIONS = (
    *_TRAINING_OPTIONS,
    "--horizon-days",
    "--append-only",
    "--rain-limit-mm",
)


@dataclass(frozen=True)
class Run:
    """The inputs, warehouse, run timestamp and parsed options passed to each command."""

    inputs: Inputs
    warehouse: Warehouse
    now: datetime
    options: argparse.Namespace

    def chosen(self, *names: str) -> dict:
        return {name: getattr(self.options, name) for name in names}

    def training_settings(self) -> WarningSettings:
        return WarningSettings(
            **self.chosen("first_day", "expected_bad_rate", "warning_threshold")
        )

    def prediction_settings(self) -> runs.PredictionSettings:
        kwargs = self.chosen("horizon_days", "append_only", "rain_limit_mm")
        return runs.PredictionSettings(self.training_settings(), **kwargs)


Command = Callable[[Run], DataFrame | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


@_register_command()
def crawl(run: Run) -> DataFrame:
    """Merge landed archives, and rebuild the hourly grid and the quality report."""
    return bronze.crawl(run.inputs, run.warehouse, run.now)


@_register_command()
def weather(run: Run) -> DataFrame:
    """Build the cleaned hourly weather table from the station readings."""
    return silver.build_weather(
        bronze.current_readings(run.inputs, run.warehouse), run.warehouse
    )


@_register_command()
def weather_from_files(run: Run) -> DataFrame:
    """Build cleaned hourly weather data from the station CSV files."""
    return silver.build_weather_from_files(run.inputs.station_files, run.warehouse)


@_register_command()
def samples(run: Run) -> DataFrame:
    """Build the sample table from the lab files."""
    return silver.build_samples(run.inputs.lab_files, run.warehouse)


@_register_command()
def river(run: Run) -> DataFrame:
    """Build the daily river series."""
    return silver.build_river_series(run.inputs, run.warehouse)


@_register_command()
def site_hours(run: Run) -> DataFrame:
    """Join the stored weather, samples and river series per site and hour."""
    return gold.build_site_hours(run.inputs, run.warehouse)


@_register_command()
def masterdata(run: Run) -> DataFrame:
    """Aggregate the stored hourly site table into daily master data."""
    return gold.build_masterdata(run.warehouse)


@_register_command("--shift-days")
def training_tables(run: Run) -> DataFrame:
    """Build the feature, label and training tables from the stored weather and samples."""
    return gold.build_training_tables(run.inputs, run.warehouse, run.options.shift_days)


@_register_command()
def rebuild(run: Run) -> DataFrame:
    """Rebuild all silver and gold tables."""
    return runs.rebuild_tables(run.inputs, run.warehouse)


@_register_command("--append-only")
def refresh_forecasts(run: Run) -> DataFrame:
    """Upsert the landed forecasts, or append them to the version history table."""
    write_forecasts = (
        forecasts.keep_versions if run.options.append_only else forecasts.refresh
    )
    return write_forecasts(run.inputs.forecast_payloads, run.warehouse)


@_register_command(*_TRAINING_OPTIONS)
def train_warning_model(run: Run) -> DataFrame:
    """Train, backtest and save one warning model for all sites."""
    training_df = run.warehouse.training_dataset.read()
    return training.train_warning_model(
        training_df, run.inputs, run.warehouse, run.now, run.training_settings()
    )


@_register_command(
    "--first-day", "--holdout-share", "--target", "--max-forest-rows", *_WEIGHT_OPTIONS
)
def compare_models(run: Run) -> DataFrame:
    """Cross-validate and rank four classifiers, and save the best."""
    options = run.options
    training_df = run.warehouse.training_dataset.read()
    if options.first_day:
        training_df = training_df.filter(training_df["date"] >= options.first_day)
    if options.balanced:
        weights = training.compute_balanced_weights(
            run.warehouse.samples.read(), options.class_weight_threshold
        )
    else:
        weights = ClassWeights(options.safe_weight, options.unsafe_weight)
    kwargs = run.chosen("holdout_share", "target", "max_forest_rows")
    return training.compare_candidates(
        training_df, run.warehouse, weights=weights, **kwargs
    )


@_register_command(*_PREDICTION_OPTIONS)
def predict(run: Run) -> DataFrame:
    """Retrain stale site models and predict from the latest stored features."""
    return runs.predict(run.inputs, run.warehouse, run.now, run.prediction_settings())


@_register_command("--model", "--horizon-days")
def predict_shared(run: Run) -> DataFrame:
    """Generate predictions for every site using the saved shared model."""
    return runs.predict_shared(
        run.inputs, run.warehouse, run.options.model, run.options.horizon_days
    )


@_register_command(
    "--model-name",
    "--predicts",
    "--features",
    "--formula",
    "--pipeline",
    "--horizon-days",
)
def predict_own(run: Run) -> DataFrame:
    """Score the stored features with a custom SQL formula or Spark ML pipeline, and save its latest predictions."""
    options = run.options
    if bool(options.formula) == bool(options.pipeline):
        raise ValueError("Give either --formula or --pipeline.")
    model = options.formula or PipelineModel.load(options.pipeline)
    supplied_model = SuppliedModel(
        options.model_name, options.predicts, options.features, model
    )
    return runs.predict_own(
        run.inputs, run.warehouse, supplied_model, options.horizon_days
    )


@_register_command()
def refresh_files(run: Run) -> DataFrame:
    """Ingest new and overwritten archives, lab files and river exports, and predict for the affected sites."""
    return deliveries.take_up_changes(run.inputs, run.warehouse)


@_register_command()
def audit_files(run: Run) -> DataFrame:
    """Report the row count or rejection reason for every landed file."""
    return audit.audit_files(run.inputs.folder, run.warehouse)


@_register_command(*_PREDICTION_OPTIONS)
def nightly(run: Run) -> DataFrame:
    """Rebuild all tables, retrain stale site models and predict."""
    return runs.nightly(run.inputs, run.warehouse, run.now, run.prediction_settings())


@_register_command(*_TRAINING_OPTIONS)
def from_files(run: Run) -> DataFrame:
    """Build all tables, train one model and predict using only station CSV, ZIP, lab, river and forecast files."""
    return runs.from_files(run.inputs, run.warehouse, run.now, run.training_settings())


@_register_command(*_PREDICTION_OPTIONS, "--force")
def hourly(run: Run) -> DataFrame:
    """Ingest archives and forecasts, then run the nightly pipeline for in-season sites."""
    return runs.hourly(
        run.inputs,
        run.warehouse,
        run.now,
        run.prediction_settings(),
        force=run.options.force,
    )


@_register_command("--days", "--horizon-days", "--overwrite", "--dry-run")
def backfill(run: Run) -> DataFrame:
    """Backfill missing forecasts and predictions within the lookback window."""
    kwargs = run.chosen("days", "horizon_days", "overwrite", "dry_run")
    return runs.backfill(run.inputs, run.warehouse, run.now, **kwargs)


@_register_command()
def winter_break(run: Run) -> DataFrame:
    """Show each site's current or next winter break."""
    return get_current_break_status(run.inputs.sites, run.now)


@_register_command()
def export(run: Run) -> None:
    """Write the stored master data as CSV and the stored forecasts as JSON lines."""
    exports.export_masterdata(run.warehouse.masterdata.read(), run.warehouse)
    exports.export_forecasts(run.warehouse.forecasts.read(), run.warehouse)


@_register_command()
def publish(run: Run) -> DataFrame:
    """Write the JSON documents for each site's web page from the stored tables."""
    return pages.publish(run.inputs, run.warehouse, run.now)


@_register_command(
    "stream", "--landing", "--interval", "--files-per-batch", "--raw-files"
)
def follow(run: Run) -> None:
    """Ingest landed files with Structured Streaming."""
    landing = Landing(
        run.options.landing, **run.chosen("files_per_batch", "interval", "raw_files")
    )
    _STREAMS[run.options.stream](landing, run).awaitTermination()


@_register_command("name")
def query(run: Run) -> DataFrame:
    """Run a named query on the inputs, and store its result under queries/ in the warehouse."""
    query_fn = QUERIES[run.options.name]
    kwargs = {"now": run.now} if "now" in inspect.signature(query_fn).parameters else {}
    result_df = query_fn(run.warehouse.spark, run.inputs.folder, **kwargs)
    return run.warehouse.query_result(run.options.name).replace(result_df)


@_register_command()
def superseded(run: Run) -> None:
    """List the folders that are no longer referenced by any table."""
    for folder in run.warehouse.superseded_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bathecast", description="Next-day bathing-water warnings on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--input", required=True, help="the folder with the raw tables"
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder in which results are kept"
        )
        subparser.add_argument(
            "--period",
            choices=PERIOD_EXPRESSIONS,
            default="month",
            help="how the warehouse is partitioned",
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            default=NUM_BUCKETS,
            help="parts of each period, by station or site",
        )
        subparser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="the clock, in UTC unless it names an offset",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bathecast").setLevel(logging.INFO)
    spark = build_session()
    now = options.now or datetime.now(UTC)
    warehouse = Warehouse(spark, options.warehouse, options.period, options.buckets)
    result_df = options.command(
        Run(Inputs(spark, options.input), warehouse, now, options)
    )
    if result_df is not None and options.show:
        result_df.show(options.show)
    return 0
