"""Build daily features per site and join them to labels for training.

Weather features are keyed by station, and one station may serve a large share of all sites, so
joining on station alone would be skewed. Instead, the required site dates are listed first and then
joined on station *and* date, which distributes a hot station key across all of its dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bathecast.operators.columns import to_name_value_array
from bathecast.operators.grid import with_exploded_dates
from bathecast.operators.joins import prevent_broadcast, semi_join, salted_join
from bathecast.operators.keyed import deduplicate_by_key
from bathecast.plans.daily_weather import WEATHER_FEATURES
from bathecast.runtime import checkpoint, run_concurrently

DAY_KEY = ("site_id", "date")


def get_feature_date_ranges(sites: DataFrame, station_features: DataFrame) -> DataFrame:
    """Return sites whose station has weather data, with that station's ``first_day`` and ``last_day``."""
    date_ranges = station_features.groupBy("station_id").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )
    return salted_join(sites, date_ranges, "station_id", salt_by="site_id")


def get_all_feature_days(sites: DataFrame, station_features: DataFrame) -> DataFrame:
    """Return one row per site and date for which features are available."""
    date_ranges = get_feature_date_ranges(
        sites.select("site_id", "station_id"), station_features
    )
    site_days = with_exploded_dates(
        date_ranges,
        "date",
        F.col("first_day"),
        F.col("last_day"),
        spread_by=["site_id"],
    )
    return site_days.select("site_id", "station_id", "date")


def get_latest_feature_days(sites: DataFrame, station_features: DataFrame) -> DataFrame:
    """Return the latest feature date for each site, even if that day is incomplete."""
    return get_feature_date_ranges(sites, station_features).select(
        "site_id", "station_id", F.col("last_day").alias("date")
    )


def get_label_days(labels: DataFrame, shift_days: int = 1) -> DataFrame:
    """Return the dates :func:`training_dataset` needs: each label date and the date ``shift_days`` earlier."""
    return labels.select(
        "site_id",
        F.explode(F.array("date", F.date_sub("date", shift_days))).alias("date"),
    )


def get_label_days_with_stations(
    sites: DataFrame, labels: DataFrame, shift_days: int = 1
) -> DataFrame:
    """Return the distinct rows of :func:`get_label_days` with each site's station ID."""
    return (
        get_label_days(labels, shift_days)
        .distinct()
        .join(sites.select("site_id", "station_id"), "site_id")
    )


def build_site_features(
    site_days: DataFrame, station_features: DataFrame, river_features: DataFrame
) -> DataFrame:
    """Join weather and river features to the given site days. Days without a weather row are dropped."""
    return (
        site_days.select("site_id", "station_id", "date")
        .join(prevent_broadcast(river_features), list(DAY_KEY), "left")
        .join(prevent_broadcast(station_features), ["station_id", "date"])
        .selectExpr(
            *DAY_KEY,
            *station_features.drop("station_id", "date").columns,
            *river_features.drop(*DAY_KEY).columns
        )
    )


def build_latest_site_features(
    sites: DataFrame, station_features: DataFrame, river_features: DataFrame
) -> DataFrame:
    """Build features for each site's latest date."""
    return build_sparse_site_features(
        get_latest_feature_days(sites, station_features),
        station_features,
        river_features,
    )


def build_sparse_site_features(
    site_days: DataFrame, station_features: DataFrame, river_features: DataFrame
) -> DataFrame:
    """Run :func:`build_site_features` on a small subset of days, filtering both feature tables before any shuffle."""
    site_days = checkpoint(site_days)
    weather, rivers = run_concurrently(
        site_days.sparkSession,
        lambda: semi_join(station_features, site_days, "station_id", "date"),
        lambda: semi_join(river_features, site_days, *DAY_KEY),
    )
    return build_site_features(site_days, weather, rivers)


def get_latest_feature_rows(features: DataFrame) -> DataFrame:
    """Return the latest row for each site from a stored feature table."""
    return deduplicate_by_key(features, ["site_id"], ["date"])


def training_dataset(
    labels: DataFrame, features: DataFrame, shift_days: int = 1
) -> DataFrame:
    """Left join each label to the features from ``shift_days`` earlier.

    Features are only shifted onto dates present in the feature table, so labels on other dates get nulls.
    """
    feature_keys = features.select(*DAY_KEY)
    shifted = features.withColumn("date", F.date_add("date", shift_days))
    return labels.join(
        prevent_broadcast(
            shifted.join(prevent_broadcast(feature_keys), list(DAY_KEY), "left_semi")
        ),
        list(DAY_KEY),
        "left",
    )


def with_weather_feature_array(df: DataFrame) -> DataFrame:
    """Replace the weather feature columns with a single ``weather_features`` array of name-value pairs."""
    insert_idx = df.columns.index(WEATHER_FEATURES[0])
    other_cols = [name for name in df.columns if name not in WEATHER_FEATURES]
    return df.select(
        *other_cols[:insert_idx],
        to_name_value_array(WEATHER_FEATURES).alias("weather_features"),
        *other_cols[insert_idx:]
    )
