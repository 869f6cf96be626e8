"""Parsing for forecast API responses: JSON payloads with one array per variable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import FORECAST_VARIABLES
from bathecast.functions.numbers import number
from bathecast.functions.text import first_matching_condition, trim_whitespace
from bathecast.functions.times import parse_iso_timestamp
from bathecast.operators.columns import with_parsed_columns

# Read elements as strings so a malformed element becomes null instead of invalidating the whole payload.
_HOURLY_FIELDS_DDL = ", ".join(
    f"{name}: array<string>" for name in ("time", *FORECAST_VARIABLES)
)
_ENVELOPE_SCHEMA = f"answer struct<hourly: struct<{_HOURLY_FIELDS_DDL}>>, complete boolean, malformed string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def read_hours(payloads: DataFrame) -> DataFrame:
    """Return one row per accepted payload and valid timestamp, keeping the payload's metadata columns.

    ``position`` is the timestamp's one-based array index. Missing variables are null. Payloads are
    deduplicated first, before any further shuffling or parsing.
    """
    return explode_forecast_hours(parse_payloads(payloads))


def get_rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return the deduplicated payloads that yield no hourly rows, with the rejection ``reason``."""
    return rejected(parse_payloads(payloads))


def explode_forecast_hours(parsed: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_payloads` into hourly rows, as described in :func:`read_hours`."""
    accepted = parsed.filter(F.col("reason").isNull())
    # arrays_zip returns null if any input array is null, which would drop all of the payload's rows.
    arrays = (
        F.coalesce(f"hourly.{name}", F.array()).alias(name)
        for name in ("time", *FORECAST_VARIABLES)
    )
    exploded = accepted.select(
        "*", F.posexplode(F.arrays_zip(*arrays)).alias("index", "hour")
    )
    hours = with_parsed_columns(
        exploded, weather_time_local=parse_iso_timestamp(F.col("hour.time"))
    )
    return hours.filter(F.col("weather_time_local").isNotNull()).select(
        *parsed.drop("payload", "hourly", "reason").columns,
        (F.col("index") + 1).alias("position"),
        "weather_time_local",
        *(number(F.col(f"hour.{name}")).alias(name) for name in FORECAST_VARIABLES),
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_payloads` to rejected payloads. See :func:`get_rejected_payloads`."""
    return parsed.filter(F.col("reason").isNotNull()).drop("hourly")


def parse_payloads(payloads: DataFrame, key: str = "payload_id") -> DataFrame:
    """Deduplicate by ``key`` and parse the ``hourly`` arrays. Rejected rows keep their text and get a ``reason``."""
    # The parser ignores anything after the first JSON value. An envelope makes trailing content a parse error.
    envelope = F.concat(F.lit('{"answer":'), "payload", F.lit(',"complete":true}'))
    # Also parse as an array to catch trailing content that continues or closes the envelope object.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), "payload", F.lit("]"))
    ).eqNullSafe(1)
    deduplicated = payloads.dropDuplicates([key])
    parsed = with_parsed_columns(
        deduplicated,
        envelope=F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    times = F.col("hourly.time")
    lengths = F.array(*(F.array_size(f"hourly.{name}") for name in FORECAST_VARIABLES))
    reject_rules = {
        "empty payload": F.col("payload").isNull()
        | (trim_whitespace(F.col("payload")) == ""),
        "malformed JSON": F.col("envelope.malformed").isNotNull()
        | F.col("envelope.complete").isNull()
        | ~is_single_value,
        "no hourly times": times.isNull(),
        "arrays differ in length": F.exists(
            lengths, lambda length: length != F.array_size(times)
        ),
        "no valid time": ~F.exists(
            times, lambda time: parse_iso_timestamp(time).isNotNull()
        ),
    }
    return (
        parsed.withColumn("hourly", F.col("envelope.answer.hourly"))
        .withColumn("reason", first_matching_condition(reject_rules))
        .withColumn("payload", F.when(F.isnotnull("reason"), F.col("payload")))
        .drop("envelope")
    )
