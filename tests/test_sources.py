"""Tests for source file formats and directories. All malformed files are synthetic."""

import io
import json
import math
import os
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from bathecast.sources import csv_text, forecast_json
from tests.support.rows import column, day, table


def write_files(directory: Path, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def collect_reasons_by_key(df, key_col: str) -> dict:
    return dict(df.select(key_col, "reason").collect())


def test_split_fields_handles_quoted_fields(spark):
    long_field = 'long; ""quoted"" ' * 20_000
    cases = {
        ";a;;": ["", "a", "", ""],
        ';"a;b";"say ""hi""";""': ["", "a;b", 'say "hi"', ""],
        '5" pipe;"open;end': ['5" pipe', "open;end"],
        f'"{long_field}";1': [long_field.replace('""', '"'), "1"],
    }
    lines_df = table(spark, "line string", [(line,) for line in cases])
    assert (
        dict(
            lines_df.select(
                "line", csv_text.split_fields(F.col("line"), F.lit(";"))
            ).collect()
        )
        == cases
    )


def test_large_file_is_split_across_partitions_with_line_numbers_preserved(spark):
    text = "N\n" + "".join(f"{line_no}\n\n" for line_no in range(1, 50_001))
    files_df = csv_text.with_header(
        table(spark, "id int, csv_text string", [(1, text)]), lambda header: F.lit(";")
    )
    lines_df = csv_text.explode_data_lines(files_df, "id")
    agg_exprs = (
        F.count_if(F.col("fields")[0] == F.col("line_no")),
        F.count("*"),
        F.count_distinct("task"),
    )
    match_count, row_count, partition_count = (
        lines_df.withColumn("task", F.spark_partition_id()).agg(*agg_exprs).first()
    )
    assert (match_count, row_count) == (50_000, 50_000)
    assert partition_count > 4


def test_invalid_payloads_are_rejected_with_a_reason(spark):
    valid_payload = '{"hourly": {"time": ["never", "2025-06-01T01:00"], "rain": [1, "wet"], "showers": [0, 2e-1]}}'
    expected_reasons = {
        " ": "empty payload",
        valid_payload[:-1]: "malformed JSON",
        valid_payload + valid_payload: "malformed JSON",
        valid_payload + ',"x":1': "malformed JSON",
        valid_payload + ',"complete":true} junk': "malformed JSON",
        valid_payload + "] junk": "malformed JSON",
        valid_payload.replace('"wet"', "NaN"): "malformed JSON",
        '{"hourly": {"time": ["2025-06-01"], "rain": 3}}': "malformed JSON",
        '{"error": true}': "no hourly times",
        '{"hourly": {"time": ["2025-06-01"], "rain": []}}': "arrays differ in length",
        '{"hourly": {"time": []}}': "no valid time",
    }
    payloads_df = table(
        spark,
        "payload_id long, payload string",
        enumerate([valid_payload, *expected_reasons]),
    )
    assert (
        collect_reasons_by_key(
            forecast_json.get_rejected_payloads(payloads_df), "payload"
        )
        == expected_reasons
    )
    hourly_df = forecast_json.read_hours(payloads_df).select(
        "position", "rain", "showers", "weather_code"
    )
    assert [tuple(row) for row in hourly_df.collect()] == [(2, None, 0.2, None)]
