"""Daily river gauge means for each site.

The export is processed in two ways. For display, each gauge and parameter forms a separate series and
ambiguous values are set to null. For the models, the main gauges are averaged into four parameters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.functions.numbers import (
    decimal,
    decimal_comma,
    finite,
    normalize_decimal_separator,
)
from bathecast.functions.text import classify_by_keyword, build_series_code
from bathecast.functions.times import parse_day_first_timestamp
from bathecast.operators.columns import with_parsed_columns
from bathecast.operators.grid import densify_days
from bathecast.operators.windows import forward_fill, rolling_window

SITE_KEY = ("site_id",)
SERIES_KEY = ("site_id", "date", "code")

# Maps each of the model's river parameters to a keyword in its German name.
MODEL_PARAMETERS = {
    "turb": "Trübung",
    "cond": "Leitfähigkeit",
    "o2": "Sauerstoff",
    "wtemp": "Temperatur",
}

_PEAK_DAYS = 3
_BASELINE_DAYS = 7
_BASELINE_MIN_VALUES = 3


def _parse_date() -> Column:
    return parse_day_first_timestamp(F.col("datum")).cast("date")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``date`` and ``value`` for every line of the export. Unparseable fields become null."""
    value = decimal_comma(F.col("tagesmittelwert"))
    return lines_df.select(
        "site_id",
        "messstation",
        "gewaesser",
        "parameter_name",
        _parse_date().alias("date"),
        value.alias("value"),
    )


def _with_date_and_code(lines_df: DataFrame) -> DataFrame:
    code = build_series_code(
        F.col("messstation"), F.col("gewaesser"), F.col("parameter_name")
    )
    return with_parsed_columns(lines_df, date=_parse_date(), code=code).dropna(
        subset=["date", "code"]
    )


def river_series(lines_df: DataFrame) -> DataFrame:
    """Return one value per site, day and series code. The value is null for duplicate keys."""
    value = F.max(decimal_comma(F.col("tagesmittelwert")))
    n_rows = F.count("*")
    grouped = _with_date_and_code(lines_df).groupBy(*SERIES_KEY)
    return grouped.agg(
        F.when(n_rows == 1, value).alias("value"), n_rows.alias("n_rows")
    )


def find_duplicate_lines(lines_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return the lines whose values were discarded because of a duplicate site, day and series key."""
    duplicates_df = _with_date_and_code(lines_df).join(
        series_df.filter("n_rows > 1"), list(SERIES_KEY), "left_semi"
    )
    return duplicates_df.withColumn("reason", F.lit("repeated site, date and series"))


def compute_daily_means(lines_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Average the model parameters per site and day across the gauges matching the site's ``gauge_prefix``."""
    normalized_df = lines_df.withColumn(
        "value",
        normalize_decimal_separator(F.col("tagesmittelwert"), thousands_dots=True),
    )
    parsed_df = with_parsed_columns(
        normalized_df.withColumn("value", decimal(F.col("value"))),
        parameter=classify_by_keyword(F.col("parameter_name"), MODEL_PARAMETERS),
        measured=finite(F.col("value")),
    )
    parameter_values = {
        name: F.when(F.col("parameter") == name, F.col("measured"))
        for name in MODEL_PARAMETERS
    }
    # Pre-aggregate per gauge so that duplicate lines never reach the join, a day's parameters are
    # shuffled as one row, and their date is parsed only once.
    gauge_totals_df = (
        parsed_df.dropna(subset=["parameter", "measured"])
        .groupBy(*SITE_KEY, "messstation", "datum")
        .agg(
            *(
                F.sum(value).alias(f"{name}_total")
                for name, value in parameter_values.items()
            ),
            *(
                F.count(value).alias(f"{name}_lines")
                for name, value in parameter_values.items()
            ),
        )
    )
    main_gauges_df = gauge_totals_df.join(
        sites_df.select(*SITE_KEY, "gauge_prefix"), "site_id"
    ).filter(F.startswith("messstation", "gauge_prefix"))
    mean_exprs = (
        F.try_divide(F.sum(f"{name}_total"), F.sum(f"{name}_lines")).alias(name)
        for name in MODEL_PARAMETERS
    )
    return (
        with_parsed_columns(main_gauges_df, date=_parse_date())
        .dropna(subset="date")
        .groupBy(*SITE_KEY, "date")
        .agg(*mean_exprs)
    )


def domain_river(daily_means_df: DataFrame) -> DataFrame:
    """Build the warning model's river features for every day on which at least one has a value.

    The features are each parameter's latest value (forward-filled by at most one day), the rolling turbidity
    maximum, and the drop in conductivity below its weekly mean, which indicates rainwater inflow.
    """
    baseline_window = rolling_window(SITE_KEY, _BASELINE_DAYS)
    baseline = F.when(
        F.count("cond").over(baseline_window) >= _BASELINE_MIN_VALUES,
        F.avg("cond").over(baseline_window),
    )
    latest_values = {
        name: forward_fill(name, SITE_KEY, limit=1) for name in MODEL_PARAMETERS
    }
    return densify_days(daily_means_df, SITE_KEY, extend=_PEAK_DAYS - 1).select(
        *SITE_KEY,
        "date",
        *(value.alias(f"dom_{name}_d1") for name, value in latest_values.items()),
        F.max("turb")
        .over(rolling_window(SITE_KEY, _PEAK_DAYS))
        .alias("dom_turb_max3d"),
        (baseline - latest_values["cond"]).alias("dom_cond_drop7d"),
    )
