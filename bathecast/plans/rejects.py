"""Summary of rejected records across all input sources."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import CATEGORIES
from bathecast.functions.text import (
    first_matching_condition,
    null_if_empty,
    build_series_code,
    trim_whitespace,
)
from bathecast.functions.times import hour_stamp
from bathecast.plans import bronze, predictions, river
from bathecast.runtime import checkpoint
from bathecast.sources import archives, forecast_json, lab_csv, station_csv
from bathecast.sources.inputs import Inputs


def summarize_rejects(inputs: Inputs) -> DataFrame:
    """Count rejected lines, files and payloads by ``source`` and ``reason``.

    A file rejected as a whole counts once. In all other files, each line that produces no row is counted.
    """
    weather_reject_rules = {
        "no station": null_if_empty(trim_whitespace(F.col("stations_id"))).isNull(),
        "unreadable hour": hour_stamp(F.col("mess_datum")).isNull(),
        "unknown category": F.isnull("category") | ~F.col("category").isin(*CATEGORIES),
    }
    river_reject_rules = {
        "unreadable date": F.isnull("date"),
        "no series name": build_series_code(
            F.col("messstation"), F.col("gewaesser"), F.col("parameter_name")
        ).isNull(),
        "unreadable value": F.isnull("value"),
    }

    def flag_invalid_timestamps(lines_df: DataFrame, time_column: str) -> DataFrame:
        return lines_df.withColumn(
            "reason", F.when(F.isnull(time_column), "line with an unreadable time")
        )

    unpacked_df = checkpoint(
        archives.unpack(bronze.classify_archives_for_all_stations(inputs.archives))
    )
    river_lines_df = river.parse_lines(inputs.river_readings)
    validation_results = [
        (
            "weather_readings",
            inputs.readings.withColumn(
                "reason", first_matching_condition(weather_reject_rules)
            ),
        ),
        ("weather_archives", unpacked_df),
        ("weather_archives", bronze.parse_archive_lines(unpacked_df)),
        ("station_files", station_csv.skipped_files(inputs.station_files)),
        (
            "station_files",
            flag_invalid_timestamps(station_csv.read_lines(inputs.station_files), "ts"),
        ),
        ("lab_files", lab_csv.rejected_files(inputs.lab_files)),
        (
            "lab_files",
            flag_invalid_timestamps(lab_csv.read_lines(inputs.lab_files), "datum"),
        ),
        (
            "river_readings",
            river_lines_df.withColumn(
                "reason", first_matching_condition(river_reject_rules)
            ),
        ),
        (
            "forecast_payloads",
            forecast_json.get_rejected_payloads(inputs.forecast_payloads),
        ),
        ("prediction_log", predictions.find_invalid_log_rows(inputs.prediction_log)),
    ]
    reason_dfs = (
        df.select(F.lit(source).alias("source"), "reason")
        for source, df in validation_results
    )
    return (
        reduce(DataFrame.union, reason_dfs)
        .dropna()
        .groupBy("source", "reason")
        .agg(F.count("*").alias("n_rejected"))
    )
