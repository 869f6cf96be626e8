"""Ingestion audit that reports the parsed row count or rejection reason for every landed file."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.functions.text import first_matching_condition
from bathecast.plans import bronze
from bathecast.runtime import checkpoint, run_concurrently
from bathecast.sources import (
    archives,
    forecast_json,
    lab_csv,
    landed_files,
    station_csv,
)
from bathecast.sources.ledger import Intake
from bathecast.sources.river_csv import RiverExports
from bathecast.sources.warehouse import Warehouse

# Reader error messages, grouped by rejection reason.
_FILENAME_ERRORS = (
    "derived rain totals",
    "not a yearly file",
    "no station in the name",
)
_CORRUPTION_ERRORS = (
    "corrupt archive",
    "empty payload",
    "malformed JSON",
    "no hourly times",
    "arrays differ in length",
)
_HEADER_ERRORS = ("empty file", "no time column")


def audit_files(folder: str, warehouse: Warehouse) -> DataFrame:
    """Audit the station, archive, lab, forecast and river files in a landing folder by running their readers.

    Returns the stored audit table, one row per file, with its ``kind``, ``path`` and ``n_rows``. If ``n_rows`` is 0,
    ``reason`` is the first match among ``empty`` (zero bytes), ``name``, ``corrupt``, ``no_member``,
    ``missing_column`` and ``no_rows``, and ``fault`` holds the reader's error message. These files are also recorded
    in ``rejects/landed_files``. Reruns are incremental: only new and changed files are read, and their rows upserted.
    """
    files_df = landed_files.read_landing(warehouse.spark, folder)
    intake = warehouse.ledger("audit").unseen(files_df.drop("content"))
    if not intake and warehouse.file_audit.exists():
        return warehouse.file_audit.read()

    def audit_file_kind(kind: str) -> DataFrame:
        rejected_df, parsed_df = _read(kind, files_df, intake, folder)
        errors_df = rejected_df.selectExpr(
            "input_key", "reason AS fault", "0L AS n_rows"
        )
        return checkpoint(
            errors_df.unionByName(
                parsed_df.groupBy("input_key").agg(F.count("*").alias("n_rows")), True
            )
        )

    kinds = [
        row.kind for row in intake.entries.select("kind").dropna().distinct().collect()
    ]
    empty_df = intake.entries.selectExpr(
        "input_key", "string(null) AS fault", "0L AS n_rows"
    ).limit(0)
    per_kind_dfs = run_concurrently(
        warehouse.spark, *(partial(audit_file_kind, kind) for kind in kinds)
    )
    results_df = reduce(DataFrame.union, per_kind_dfs, empty_df)
    metadata_columns = (
        "kind",
        "path",
        "file_name",
        "file_id",
        "station_id",
        "site_id",
        "length",
        "input_key",
    )
    joined_df = (
        intake.entries.select(*metadata_columns)
        .join(results_df, "input_key", "left")
        .fillna({"n_rows": 0})
    )
    report_df = checkpoint(
        joined_df.select(
            *metadata_columns, "n_rows", _rejection_reason().alias("reason"), "fault"
        )
    )
    audit_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.file_audit.replace_groups(
            report_df, report_df, ["input_key"]
        ),
        lambda: warehouse.set_aside(
            "landed_files", report_df.dropna(subset="reason"), among=report_df
        ),
    )
    intake.record()
    return audit_df


def _read(
    kind: str, files_df: DataFrame, intake: Intake, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rejected files (with a ``reason``) and parsed rows for one file kind, both keyed by ``input_key``."""
    pending_df = intake.with_contents(files_df.filter(F.col("kind") == kind))
    if kind == "archive":
        unpacked_df = checkpoint(
            archives.unpack(
                bronze.classify_archives_for_all_stations(
                    landed_files.as_archives(pending_df)
                )
            )
        )
        return archives.rejected(unpacked_df), archives.read_lines(unpacked_df)
    if kind == "forecast":
        parsed_df = checkpoint(
            forecast_json.parse_payloads(
                landed_files.as_payloads(pending_df), "input_key"
            )
        )
        return forecast_json.rejected(parsed_df), forecast_json.explode_forecast_hours(
            parsed_df
        )
    if kind == "river":
        exports = RiverExports(
            files_df.sparkSession, f"{folder}/{landed_files.LAYOUTS[kind][0]}", intake
        )
        return exports.rejected_files(), exports.lines_of(
            exports.files.filter(F.isnull("reason"))
        )
    id_column, find_rejected, read_rows = {
        "station": ("station_id", station_csv.skipped_files, station_csv.read_values),
        "lab": ("site_id", lab_csv.rejected_files, lab_csv.read_samples),
    }[kind]
    # Use input_key as the file ID, since numbers in file names may repeat across folders.
    text_files_df = landed_files.to_text_files(pending_df, id_column).withColumn(
        "file_id", F.col("input_key")
    )
    return find_rejected(text_files_df), read_rows(text_files_df).withColumnRenamed(
        "file_id", "input_key"
    )


def _rejection_reason() -> Column:
    error = F.col("fault")
    return first_matching_condition(
        {
            "empty": F.col("length") == 0,
            "name": F.isnull("kind") | error.isin(*_FILENAME_ERRORS),
            "corrupt": error.isin(*_CORRUPTION_ERRORS),
            "no_member": error == "no product member",
            "missing_column": error.isin(*_HEADER_ERRORS)
            | error.startswith("no column "),
            "no_rows": F.col("n_rows") == 0,
        }
    )
