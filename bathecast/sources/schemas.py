"""Explicit schemas for the raw input tables. Schema inference is not used."""

from bathecast.catalog import READING_FIELDS

SITES = """
    site_id string, site_name string, station_id string, gauge_prefix string, main_code string,
    second_code string, timezone string, break_start string, break_end string
"""

READINGS = f"""
    ingest_seq bigint, landed_at_utc timestamp_ntz, category string, stations_id string,
    mess_datum string, {", ".join(f"{field} string" for field in READING_FIELDS)}
"""

ARCHIVES = """
    archive_id bigint, landed_at_utc timestamp_ntz, category string, folder string,
    file_name string, zip_bytes binary
"""

LISTINGS = """
    listing_id bigint, fetched_at_utc timestamp_ntz, category string, folder string, url string,
    html string
"""

STATION_FILES = "file_id bigint, station_id string, file_name string, csv_text string"

LAB_FILES = "file_id bigint, site_id string, file_name string, csv_text string"

RIVER_READINGS = """
    site_id string, messstation string, gewaesser string, parameter_name string, datum string,
    tagesmittelwert string, einheit string
"""

FORECAST_PAYLOADS = """
    payload_id bigint, site_id string, request_kind string, timezone string, source_name string,
    created_at_utc timestamp_ntz, payload string
"""

PREDICTION_LOG = """
    row_seq bigint, site_id string, target_name string, feature_date string, prediction_date string,
    prediction string, model_name string, model_path string, model_metadata_path string,
    features_path string, created_at_utc timestamp_ntz, rain_override string
"""

MODEL_REGISTRY = """
    row_seq bigint, site_id string, model_version string, trained_at string, training_data_until string
"""

MODEL_TERMS = "array<struct<feature: string, median: double, mean: double, std: double, coef: double>>"

SAVED_MODELS = f"""
    site_id string, task string, target_name string, best_model string, ecoli_threshold double,
    training_row_count bigint, training_max_date string, intercept double, shift double,
    features {MODEL_TERMS}
"""
