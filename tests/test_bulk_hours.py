"""Tests for bulk cleaning of synthetic station readings."""

import pytest

from bathecast.catalog import CATEGORIES
from bathecast.plans.readings import build_clean_hours
from bathecast.sources.inputs import Inputs
from tests.support.readings import create_dirty_readings_df


@pytest.mark.parametrize(
    ("categories", "at_once"),
    [(CATEGORIES, 10_000), (CATEGORIES, 7), (["sun", "pressure"], 50)],
)
def test_bulk_hourly_cleaning_matches_standard_aggregation(
    spark, monkeypatch, categories, at_once
):
    monkeypatch.setattr("bathecast.plans.line_batches.LINES_AT_ONCE", at_once)
    readings_df = create_dirty_readings_df(spark)
    bulk_df = build_clean_hours(readings_df, categories, bulk=True)
    aggregated_df = build_clean_hours(readings_df, categories)
    assert bulk_df.dtypes == aggregated_df.dtypes
    assert sorted(bulk_df.collect()) == sorted(aggregated_df.collect()) != []
    assert (
        build_clean_hours(
            readings_df.filter("ingest_seq = 0"), categories, bulk=True
        ).collect()
        == []
    )


def test_parsed_river_exports_are_not_reread(spark, tmp_path):
    export_path = tmp_path / "river_readings" / "a" / "export.csv"
    export_path.parent.mkdir(parents=True)
    export_path.write_text(
        "Messstation;Gewaesser;Parameter;Datum;Tagesmittelwert\nAu;Bach;Temperatur;01.06.2025;17,5"
    )
    parsed_inputs = Inputs(spark, tmp_path).with_exports_parsed()
    export_path.write_text("")
    assert parsed_inputs.river_readings.select(
        "site_id", "tagesmittelwert"
    ).collect() == [("a", "17,5")]
