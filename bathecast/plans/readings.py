"""Transform raw station readings into hourly weather.

Deliveries overlap and revise earlier data, so every plan here starts by deduplicating the records for
each hour. This takes a single aggregation keyed by station and hour or day, which avoids skew from
high-volume stations and combines duplicates map-side before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.catalog import (
    CATEGORIES,
    CATEGORY_MEASURES,
    HISTORY_START,
    MEASURES,
    SIGNED_PREFIXES,
    SOLAR_TIME_COLUMN,
)
from bathecast.functions.numbers import (
    clipped,
    decimal,
    finite,
    number,
    parse_numbers,
    plausible,
)
from bathecast.functions.text import trim_whitespace
from bathecast.functions.times import (
    hour_stamp,
    is_full_hour,
    parse_timestamp_digits,
    parse_hour_fast,
    timestamp_ntz_literal,
)
from bathecast.operators.columns import with_parsed_columns
from bathecast.operators.joins import prevent_broadcast
from bathecast.operators.keyed import last_non_null
from bathecast.plans import line_batches
from bathecast.sources import station_csv

HOUR_KEY = ("station_id", "ts")
READING_KEY = ("station_id", "category", "ts")
CATEGORY_DAY_KEY = ("station_id", "category", "date")

# Helper column added by with_joined_lines. Steps that retain all reading columns should drop it.
JOINED_LINE = "_joined_line"

ValueRule = Callable[[Column, Column], Column]


def to_keyed_readings(raw_df: DataFrame) -> DataFrame:
    """Parse the ``station_id`` and ``ts`` keys, dropping rows where either is missing or invalid."""
    with_digits_df = raw_df.withColumn(
        "_digits", parse_timestamp_digits(F.col("mess_datum"))
    )
    ts = F.coalesce(parse_hour_fast(F.col("_digits")), hour_stamp(F.col("mess_datum")))
    parsed_df = with_parsed_columns(
        with_digits_df, station_id=trim_whitespace(F.col("stations_id")), ts=ts
    ).drop("_digits")
    return parsed_df.filter((F.col("station_id") != "") & F.col("ts").isNotNull()).drop(
        "stations_id", "mess_datum"
    )


def with_joined_lines(raw_df: DataFrame) -> DataFrame:
    """Add each row's fields as one delimited string for bulk cleaning. Spark prunes the column if it is unused.

    Call this before :func:`to_keyed_readings` so that step carries one column instead of two dozen.
    """
    return raw_df.withColumn(JOINED_LINE, _serialize_line(CATEGORIES))


def align_categories(
    readings_df: DataFrame,
    value_rule: ValueRule,
    categories: Sequence[str] = CATEGORIES,
    *,
    flags: bool = False,
) -> DataFrame:
    """Pivot the latest record of each category into one row per station and hour.

    The latest record is used in full, including nulls. ``value_rule`` is applied to the measures and, if ``flags``
    is set, to the ``qn_<category>`` quality flags. The ``categories`` column lists the categories present that hour.
    Values are parsed only after deduplication.
    """
    fields_by_category = {
        category: CATEGORY_MEASURES[category] + (("qn",) if flags else ())
        for category in categories
    }
    string_columns = [SOLAR_TIME_COLUMN] if "solar" in categories else []
    latest_exprs = {
        category: F.split(_latest("line", category), ";") for category in categories
    }
    latest_exprs |= {name: _latest(name, "solar") for name in string_columns}
    hourly_df = (
        readings_df.filter(F.col("category").isin(*categories))
        .withColumn("line", _category_line(fields_by_category))
        .groupBy(*HOUR_KEY)
        .agg(*(expr.alias(name) for name, expr in latest_exprs.items()))
    )
    field_exprs = {
        f"qn_{category}": F.element_at(category, -1) for category in categories if flags
    }
    for category in categories:
        field_exprs |= {
            name: F.get(category, position)
            for position, name in enumerate(CATEGORY_MEASURES[category])
        }
    present_categories_sql = ", ".join(
        f"nvl2({category}, '{category}', null)" for category in categories
    )
    return hourly_df.withColumns(
        {name: decimal(expr) for name, expr in field_exprs.items()}
    ).select(
        *HOUR_KEY,
        F.expr(f"array_compact(array({present_categories_sql})) as categories"),
        *(
            value_rule(
                finite(F.col(name)), F.lit(name.startswith(SIGNED_PREFIXES))
            ).alias(name)
            for name in field_exprs
        ),
        *string_columns,
    )


def _category_cells(fields_by_category: Mapping[str, Sequence[str]]) -> Column:
    """Pack the fields of a row's category into one array, instead of two dozen mostly null columns."""
    branches = (
        f"when '{category}' then array({', '.join(fields)})"
        for category, fields in fields_by_category.items()
    )
    return F.expr(f"case category {' '.join(branches)} end")


def _category_line(fields_by_category: Mapping[str, Sequence[str]]) -> Column:
    """Serialize the fields of :func:`_category_cells` with semicolons, which is cheaper to sort and shuffle.

    Embedded semicolons are safe to replace, since a field that contains one is not a valid number.
    """
    sanitize_field = "nvl(replace({}, ';', '?'), '')".format
    branches = (
        f"when '{category}' then concat_ws(';', {', '.join(map(sanitize_field, fields))})"
        for category, fields in fields_by_category.items()
    )
    return F.expr(f"case category {' '.join(branches)} end")


def _category_ingest_seq(category: str) -> Column:
    return F.expr(f"if(category = '{category}', ingest_seq, null)")


def _latest(column: str, category: str) -> Column:
    return F.max_by(column, _category_ingest_seq(category))


def build_clean_hours(
    readings_df: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    *,
    bulk: bool = False,
) -> DataFrame:
    """Pivot categories into one row per station and reported hour, setting implausible values to null.

    ``bulk`` returns the same rows and is optimized for full histories: lines are shuffled in compressed bundles,
    Spark never sorts individual lines, and each day's hours are contiguous in the output. The trade-off is that
    unused measures are still parsed.
    """
    if not bulk:
        return align_categories(readings_df, plausible, categories)
    column_types = {}
    for category in categories:
        column_types |= dict.fromkeys(CATEGORY_MEASURES[category], "double")
        column_types |= {SOLAR_TIME_COLUMN: "binary"} if category == "solar" else {}
    schema = ", ".join(
        [
            "station_id string, ts timestamp_ntz, delivered int",
            *map(" ".join, column_types.items()),
        ]
    )
    category_subsets = (
        [name for bit, name in enumerate(categories) if mask >> bit & 1]
        for mask in range(1 << len(categories))
    )
    subsets_sql = ", ".join(
        f"array({', '.join(map(repr, subset))})" for subset in category_subsets
    )
    hourly_df = _bundle_lines(readings_df, categories).mapInArrow(
        _make_hourly_mapper(categories), schema
    )
    return hourly_df.selectExpr(
        *HOUR_KEY,
        f"array({subsets_sql})[delivered] as categories",
        *(name for name in column_types if name != SOLAR_TIME_COLUMN),
        *(
            [f"string({SOLAR_TIME_COLUMN}) as {SOLAR_TIME_COLUMN}"]
            if SOLAR_TIME_COLUMN in column_types
            else []
        ),
    )


def build_clean_days(
    readings_df: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """The bulk :func:`clean_hours` since the start of history, summed up by the task that aligns them.

    Per station and day: the set of ``measured`` hours, and each measure's ``_min``, ``_max``, ``_sum``, ``_count``.
    """
    measures = [name for category in categories for name in CATEGORY_MEASURES[category]]
    stat_fields = (
        f"{name}_min double, {name}_max double, {name}_sum double, {name}_count long"
        for name in measures
    )
    schema = ", ".join(["station_id string, date date, measured int", *stat_fields])
    to_hourly = _make_hourly_mapper(categories)
    to_daily = partial(line_batches.days, measures=measures)
    bundles_df = _bundle_lines(
        readings_df.filter(F.col("ts") >= timestamp_ntz_literal(HISTORY_START)),
        categories,
    )
    return bundles_df.mapInArrow(
        lambda batches: map(to_daily, to_hourly(batches)), schema
    )


def _bundle_lines(readings_df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Bundle lines and partition them by station and time range. Lines read together are deduplicated map-side."""
    can_reuse_line = JOINED_LINE in readings_df.columns and set(categories) == set(
        CATEGORIES
    )
    line = F.col(JOINED_LINE) if can_reuse_line else _serialize_line(categories)
    branches_sql = " ".join(
        f"when '{category}' then {index}" for index, category in enumerate(categories)
    )
    lines_df = readings_df.filter(
        F.col("category").isin(*categories) & F.isnotnull("ingest_seq")
    ).select(
        *HOUR_KEY,
        F.expr(f"case category {branches_sql} end as kind"),
        F.col("ingest_seq").cast("long").alias("arrival"),
        line.cast("binary").alias("line"),
    )
    bundles_df = lines_df.mapInArrow(
        partial(line_batches.bundle, at_once=line_batches.LINES_AT_ONCE),
        line_batches.BUNDLE_SCHEMA,
    )
    return bundles_df.repartition("station_id", "stretch").sortWithinPartitions(
        "station_id", "stretch"
    )


def _serialize_line(categories: Sequence[str]) -> Column:
    solar_time = (
        [F.when(F.col("category") == "solar", F.col(SOLAR_TIME_COLUMN))]
        if "solar" in categories
        else []
    )
    return F.concat_ws(
        ";",
        _category_line({name: CATEGORY_MEASURES[name] for name in categories}),
        *solar_time,
    )


def _make_hourly_mapper(categories: Sequence[str]) -> Callable:
    measures_by_category = {
        category: CATEGORY_MEASURES[category] for category in categories
    }
    return partial(
        line_batches.hours,
        layout=measures_by_category,
        at_once=line_batches.LINES_AT_ONCE,
    )


def filter_hourly_weather(hourly_df: DataFrame) -> DataFrame:
    """The clean hours since the start of history in which anything was measured."""
    value_columns = [
        name for name in (*MEASURES, SOLAR_TIME_COLUMN) if name in hourly_df.columns
    ]
    in_range_df = hourly_df.filter(
        F.col("ts") >= timestamp_ntz_literal(HISTORY_START)
    ).select(*HOUR_KEY, *value_columns)
    has_measurement = F.expr(
        " or ".join(f"{name} is not null" for name in value_columns)
    )
    return (
        with_parsed_columns(in_range_df, measured=has_measurement)
        .filter("measured")
        .drop("measured")
    )


def filter_lines_with_measurements(readings_df: DataFrame) -> DataFrame:
    """Keep the lines that would yield a row in :func:`filter_hourly_weather` unless superseded. Does not shuffle."""
    has_measurement = (F.col("category") == "solar") & F.isnotnull(SOLAR_TIME_COLUMN)
    for category, measures in CATEGORY_MEASURES.items():
        values = (
            plausible(number(F.col(name)), name.startswith(SIGNED_PREFIXES))
            for name in measures
        )
        has_measurement |= (F.col("category") == category) & F.coalesce(
            *values
        ).isNotNull()
    return readings_df.filter(
        (F.col("ts") >= timestamp_ntz_literal(HISTORY_START)) & has_measurement
    )


def build_clean_lines(
    readings_df: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    *,
    unique: bool = False,
) -> DataFrame:
    """Return the cleaned lines behind :func:`filter_hourly_weather`, without pivoting the categories.

    Rows are keyed by station, category, ``date`` and ``hour``. ``value0``, ``value1``, etc. hold the category's
    measures in order, and ``measured`` flags rows with any non-null value. Set ``unique`` if the readings are
    already unique by key, to skip the deduplication shuffle.
    """
    fields_by_category = {
        category: CATEGORY_MEASURES[category] for category in categories
    }
    if "solar" in fields_by_category:
        # Only the presence of the solar time matters, so encode it as an extra value.
        fields_by_category["solar"] += (f"nvl2({SOLAR_TIME_COLUMN}, '0', null)",)
    filtered_df = readings_df.filter(
        F.col("category").isin(*categories)
        & (F.col("ts") >= timestamp_ntz_literal(HISTORY_START))
    )
    with_date_hour_df = filtered_df.withColumns(
        {"date": F.col("ts").cast("date"), "hour": F.hour("ts")}
    )
    lines_df = (
        with_date_hour_df.withColumn("cells", _category_cells(fields_by_category))
        if unique
        else _get_latest_lines(with_date_hour_df, fields_by_category)
    )

    parse_exprs, clean_exprs = {}, {}
    for position in range(max(map(len, fields_by_category.values()))):
        name, source_fields = f"value{position}", {
            category: fields[position]
            for category, fields in fields_by_category.items()
            if position < len(fields)
        }
        is_signed = F.col("category").isin(
            [
                category
                for category, field in source_fields.items()
                if field.startswith(SIGNED_PREFIXES)
            ]
        )
        parse_exprs[name], clean_exprs[name] = decimal(
            F.get("cells", position)
        ), plausible(finite(F.col(name)), is_signed)
    clean_df = lines_df.withColumns(parse_exprs).withColumns(clean_exprs)
    return clean_df.select(
        *CATEGORY_DAY_KEY,
        "hour",
        *clean_exprs,
        F.coalesce(*clean_exprs).isNotNull().alias("measured"),
    )


def _get_latest_lines(
    readings_df: DataFrame, fields_by_category: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each hour's latest ``cells``. A category's day is shuffled as one row, so its hours stay co-located."""
    latest_per_hour = (
        F.expr(f"max_by(line, ingest_seq) filter (where hour = {hour})")
        for hour in range(24)
    )
    daily_df = (
        readings_df.withColumn("line", _category_line(fields_by_category))
        .groupBy(*CATEGORY_DAY_KEY)
        .agg(F.array(*latest_per_hour).alias("lines"))
    )
    lines_df = daily_df.select(
        *CATEGORY_DAY_KEY, F.posexplode("lines").alias("hour", "line")
    ).dropna(subset="line")
    return lines_df.withColumn("cells", F.split("line", ";"))


def unpivot_by_category(hourly_df: DataFrame) -> DataFrame:
    """Unpivot cleaned hourly rows into one row per reported category, setting other categories' values to null."""
    category_by_measure = {
        measure: category
        for category, measures in CATEGORY_MEASURES.items()
        for measure in measures
    }
    measure_exprs = (
        f"if(category = '{category}', {name}, null) as {name}"
        for name, category in category_by_measure.items()
    )
    return hourly_df.withColumn("category", F.explode("categories")).selectExpr(
        *READING_KEY,
        *measure_exprs,
        f"if(category = 'solar', {SOLAR_TIME_COLUMN}, null) as {SOLAR_TIME_COLUMN}",
    )


def clip_readings(readings_df: DataFrame) -> DataFrame:
    """Parse ``qn`` and all measures as numbers and clip them to the valid range."""
    fields = ("qn", *MEASURES)
    parsed_df = readings_df.withColumns({name: decimal(F.col(name)) for name in fields})
    finite_df = parsed_df.withColumns({name: finite(F.col(name)) for name in fields})
    return finite_df.withColumns(
        {
            name: clipped(F.col(name), name.startswith(SIGNED_PREFIXES))
            for name in fields
        }
    )


def merge_latest_valid_values(readings_df: DataFrame) -> DataFrame:
    """Return each measure's latest valid value per station and hour, so nulls never overwrite earlier values."""
    valid_values = F.transform(
        parse_numbers(_category_cells(CATEGORY_MEASURES)),
        lambda value: plausible(value, signed=True),
    )
    latest_exprs = (
        last_non_null(F.get("cells", position), _category_ingest_seq(category)).alias(
            measure
        )
        for category, measures in CATEGORY_MEASURES.items()
        for position, measure in enumerate(measures)
    )
    hourly_df = (
        readings_df.withColumn("cells", valid_values)
        .groupBy(*HOUR_KEY)
        .agg(F.count("*").alias("n_rows"), *latest_exprs)
    )
    return hourly_df.withColumns(
        {
            name: clipped(F.col(name), name.startswith(SIGNED_PREFIXES))
            for name in MEASURES
        }
    )


def weather_from_files(files_df: DataFrame) -> DataFrame:
    """Read hourly values from station CSV files, with one row per station, full hour and column.

    Each station column is sourced entirely from the first file (by name) that contains it, using the
    last line for each hour. Gaps are not filled from other files.
    """
    values_df = station_csv.read_values(files_df)
    deduplicated_df = values_df.groupBy(
        "station_id", "column_name", "file_name", "file_id", "ts"
    ).agg(F.max_by("value", "line_no").alias("value"))
    first_file_id = F.min(F.struct("file_name", "file_id"))["file_id"].alias("file_id")
    source_files_df = (
        values_df.groupBy("station_id", "column_name")
        .agg(first_file_id)
        .drop("station_id")
    )
    is_valid = (
        (F.col("ts") >= timestamp_ntz_literal(HISTORY_START))
        & is_full_hour(F.col("ts"))
        & F.col("value").isNotNull()
    )
    return (
        deduplicated_df.filter(is_valid)
        .join(
            prevent_broadcast(source_files_df), ["file_id", "column_name"], "left_semi"
        )
        .select(*HOUR_KEY, "column_name", "value", "file_id")
    )


def file_values_to_readings(values_df: DataFrame) -> DataFrame:
    """Convert :func:`weather_from_files` output to keyed readings with lower precedence than any ingested reading."""
    map_entries = (
        f"'{name.upper()}', '{category}'"
        for category, measures in CATEGORY_MEASURES.items()
        for name in measures
    )
    category = F.expr(f"try_element_at(map({', '.join(map_entries)}), column_name)")
    pivot_template = "string(max(value) filter (where column_name = '{}')) as {}"
    measure_exprs = (
        F.expr(pivot_template.format(name.upper(), name)) for name in MEASURES
    )
    readings_df = (
        values_df.withColumn("category", category)
        .dropna(subset="category")
        .groupBy(*READING_KEY)
        .agg(*measure_exprs)
    )
    null_string = F.lit(None).cast("string")
    return readings_df.withColumns(
        {
            "ingest_seq": F.lit(-(2**63)),
            "qn": null_string,
            SOLAR_TIME_COLUMN: null_string,
        }
    )
