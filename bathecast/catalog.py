"""Shared column names, thresholds and defaults for station, gauge, lab and forecast data."""

from datetime import datetime

# Measure columns for each category of hourly station file.
CATEGORY_MEASURES = {
    "precipitation": ("r1", "rs_ind", "wrtr"),
    "air_temperature": ("tt_tu", "rf_tu"),
    "sun": ("sd_so",),
    "pressure": ("p", "p0"),
    "soil_temperature": (
        "v_te002",
        "v_te005",
        "v_te010",
        "v_te020",
        "v_te050",
        "v_te100",
    ),
    "moisture": ("absf_std", "vp_std", "tf_std", "p_std", "tt_std", "rf_std", "td_std"),
    "solar": ("atmo_lberg", "fd_lberg", "fg_lberg", "sd_lberg", "zenit"),
}
CATEGORIES = tuple(CATEGORY_MEASURES)
MEASURES = tuple(
    measure for measures in CATEGORY_MEASURES.values() for measure in measures
)

# Solar files also include the true solar time, which is a string column rather than a measure.
SOLAR_TIME_COLUMN = "mess_datum_woz"

# All fields of a station record except the station ID and timestamp; qn is the quality flag.
READING_FIELDS = ("qn", *MEASURES, SOLAR_TIME_COLUMN)

# Accepted headers for the timestamp column of a station file, in priority order.
TIMESTAMP_HEADERS = (
    "MESS_DATUM",
    "MESS_DATUM_BEGINN",
    "MESS_DATUM_BEG",
    "MESS_DATUM_ANFANG",
)

# Column prefixes for temperatures, the only measures that may be negative.
SIGNED_PREFIXES = ("tt_", "td_", "tf_", "v_te")

# Station readings at or below this value indicate missing data.
MISSING_VALUE_SENTINEL = -999.0

# Start timestamps of the weather history and the hourly site table.
HISTORY_START = datetime(2023, 1, 1)
SITE_HISTORY_START = datetime(2024, 1, 1)

# Hourly forecast variables.
FORECAST_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "wind_speed_10m",
    "precipitation_probability",
    "precipitation",
    "rain",
    "showers",
    "weather_code",
)

# Input features of the warning model.
DOMAIN_FEATURES = (
    "dom_rain_24h",
    "dom_rain_48h",
    "dom_rain_72h",
    "dom_rain_7d",
    "dom_rain_max1h_72h",
    "dom_sun_72h",
    "dom_airtemp_72h",
    "dom_doy_sin",
    "dom_doy_cos",
    "dom_turb_d1",
    "dom_cond_d1",
    "dom_o2_d1",
    "dom_wtemp_d1",
    "dom_turb_max3d",
    "dom_cond_drop7d",
)

# Maximum E. coli count at which water is considered safe.
ECOLI_LIMIT = 500.0

# Minimum probability of unsafe water that triggers a warning.
WARNING_THRESHOLD = 0.35

# Fallback for sites with a missing or unknown time zone.
DEFAULT_TIMEZONE = "Europe/Berlin"

# Annual winter break (MM-dd) for sites that do not configure their own.
DEFAULT_BREAK_START = "11-01"
DEFAULT_BREAK_END = "04-30"

# Backfill lookback window in days, including today.
BACKFILL_DAYS = 30
