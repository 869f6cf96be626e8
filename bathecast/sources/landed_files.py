"""Read landing folders as DataFrames with one row per file, including empty files.

Folder and file names may be percent-encoded. A name may start with an arrival sequence number, as in
``17~messungen_2024.csv``; otherwise, the modification time determines arrival order. Changes are detected
by file length and modification time. Spark ignores names that start with ``_`` or a dot, so use such a
name while a file is being written.

All columns except the content come from the file listing, so filtering on them prunes files without opening them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.functions.text import first_matching_condition, station_in_file_name
from bathecast.operators.joins import prevent_broadcast
from bathecast.runtime import checkpoint, create_small_dataframe, get_parallelism
from bathecast.sources import mounted
from bathecast.sources.filesystem import Folder
from bathecast.sources.ledger import TRACKING_COLUMNS

# Maps each file kind to its folder name and the number of path segments below that folder.
LAYOUTS = {
    "station": ("station_files", 2),
    "archive": ("weather_archives", 3),
    "lab": ("lab_files", 2),
    "forecast": ("forecast_payloads", 3),
    "river": ("river_readings", 2),
}

_FILE_SCHEMA = "uri string, modificationTime timestamp, length long, content binary"

# Scan tasks per shuffle partition. Using more than one reduces skew from uneven file sizes.
_TASKS_PER_PARTITION = 2

# Mounted folders with more files and subfolders than this are listed on the executors instead of the driver.
_MOST_INDEXED_FILES = 10_000

# ID range reserved for breaking ties between files that landed in the same millisecond.
_IDS_PER_MILLISECOND = 1 << 20
_ARRIVAL_NUMBER_PATTERN = "^(-?[0-9]{1,19})~"


def read_files(
    spark: SparkSession, *folders: str, skip_empty: bool = False
) -> DataFrame:
    """Read files recursively as ``path``, ``modificationTime``, ``length``, ``content`` and tracking columns.

    Spark doesn't report modification times for empty files, so they default to the Unix epoch.
    """
    mounted_paths = [Folder(spark, folder).mounted_path() for folder in folders]
    if not folders:
        files = create_small_dataframe(spark, [], _FILE_SCHEMA)
    elif all(mounted_paths) and mounted.has_more_entries_than(
        _MOST_INDEXED_FILES, mounted_paths
    ):
        files = mounted.read_files(spark, mounted_paths)
    else:
        scan_df = spark.read.load(list(folders), "binaryFile", recursiveFileLookup=True)
        files = limit_scan_partitions(
            scan_df.select(*_file_status_columns(), "content")
        )
        if not skip_empty:
            files = files.union(_find_empty_files(scan_df, files))
    return _with_tracking_columns(files).drop("uri")


def limit_scan_partitions(scan_df: DataFrame) -> DataFrame:
    """Coalesce a scan so that its task count doesn't grow with the number of files.

    Spark assumes an open cost of 4 MB per file, so a task would get only a few dozen files, however small. Each
    task then writes a block for every shuffle partition, and the driver has to track all of those blocks.
    """
    return scan_df.coalesce(
        _TASKS_PER_PARTITION * get_parallelism(scan_df.sparkSession)
    )


def read_landing(
    spark: SparkSession, folder: str, kinds: Sequence[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Read files of the given kinds from a landing folder and add metadata parsed from their paths.

    The metadata includes ``kind`` (null for a file at the wrong depth), ``file_name``, the parent ``folder``, and
    the file's ``station_id`` or ``site_id``.
    """
    subfolders = set(Folder(spark, folder).names()) & {
        LAYOUTS[kind][0] for kind in kinds
    }
    files = read_files(spark, *(f"{folder}/{name}" for name in sorted(subfolders)))
    is_kind = {
        kind: _path_part(-depth - 1) == name for kind, (name, depth) in LAYOUTS.items()
    }
    # An export with a site_id column doesn't need a per-site subfolder.
    is_export = is_kind["river"] | (_path_part(-2) == LAYOUTS["river"][0])
    station_id = F.when(is_kind["archive"], station_in_file_name(_file_name())).when(
        is_kind["station"], _path_part(-2)
    )
    site_id = F.when(is_kind["forecast"], _path_part(-3)).when(
        is_kind["lab"] | is_kind["river"], _path_part(-2)
    )
    kind = first_matching_condition(is_kind | {"river": is_export})
    return with_file_identifiers(files).withColumns(
        {"kind": kind, "station_id": station_id, "site_id": site_id}
    )


def with_file_identifiers(files: DataFrame) -> DataFrame:
    """Add the parent ``folder``, ``file_name`` and ``file_id`` (the arrival number, or a hash of folder and name)."""
    file_id = F.coalesce(_arrival_number(), F.xxhash64(_path_part(-2), _file_name()))
    return files.withColumns(
        {"folder": _path_part(-2), "file_name": _file_name(), "file_id": file_id}
    )


def with_file_tracking_columns(scan_df: DataFrame) -> DataFrame:
    """Add the source file's tracking columns to rows that come directly from any Spark file reader."""
    return _with_tracking_columns(scan_df.select("*", *_file_status_columns())).select(
        *scan_df.columns, *TRACKING_COLUMNS
    )


def to_text_files(files: DataFrame, owner: str) -> DataFrame:
    """Decode UTF-8 files stored at ``<owner>/<file_name>``."""
    files_with_ids = with_file_identifiers(files)
    return files_with_ids.select(
        "file_id",
        F.col("folder").alias(owner),
        "file_name",
        _decode_content().alias("csv_text"),
        *TRACKING_COLUMNS,
    )


def as_archives(files: DataFrame) -> DataFrame:
    """Convert ZIP files at ``<category>/<folder>/<file_name>`` to archive rows, with IDs in arrival order."""
    return files.select(
        F.col("arrival").alias("archive_id"),
        _landed_at_utc().alias("landed_at_utc"),
        _path_part(-3).alias("category"),
        _path_part(-2).alias("folder"),
        _file_name().alias("file_name"),
        F.col("content").alias("zip_bytes"),
        *TRACKING_COLUMNS,
    )


def as_payloads(files: DataFrame) -> DataFrame:
    """Convert forecast responses to payload rows, taking the time zone from each response.

    Paths have the form ``<site_id>/<request_kind>/<source_name>[.<anything>].json``.
    """
    return files.select(
        F.col("arrival").alias("payload_id"),
        _path_part(-3).alias("site_id"),
        _path_part(-2).alias("request_kind"),
        F.get_json_object(_decode_content(), "$.timezone").alias("timezone"),
        F.substring_index(_file_name(), ".", 1).alias("source_name"),
        _landed_at_utc().alias("created_at_utc"),
        _decode_content().alias("payload"),
        _file_name().alias("file_name"),
        *TRACKING_COLUMNS,
    )


def _file_status_columns() -> list[Column]:
    return [
        _normalize_uri("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_modification_time").alias("modificationTime"),
        F.col("_metadata.file_size").alias("length"),
    ]


def _find_empty_files(scan_df: DataFrame, scanned_files: DataFrame) -> DataFrame:
    """Find empty files, which Spark lists but never scans, by anti-joining the listing with the scanned files."""
    spark = scan_df.sparkSession
    # Keep the listing in the JVM, where Spark already holds it; Python would fetch it one path at a time.
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listed_files = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    empty_files = listed_files.select(_normalize_uri("value").alias("uri")).join(
        prevent_broadcast(scanned_files.select("uri")), "uri", "left_anti"
    )
    return checkpoint(empty_files).selectExpr(
        "uri", "timestamp_seconds(0)", "0L", "X''"
    )


def _normalize_uri(uri: str) -> Column:
    """Collapse the slashes after the scheme, since Spark formats URIs without a host inconsistently."""
    return F.regexp_replace(uri, "^([^/]*):/+", "$1:/")


def _with_tracking_columns(files: DataFrame) -> DataFrame:
    tie_breaker = F.pmod(
        F.xxhash64(_path_part(-3), _path_part(-2), _file_name()),
        F.lit(_IDS_PER_MILLISECOND),
    )
    tracking_columns = {
        "input_key": F.xxhash64("uri"),
        "delivery": F.xxhash64("length", "modificationTime"),
        "arrival": F.coalesce(
            _arrival_number(),
            F.unix_millis("modificationTime") * _IDS_PER_MILLISECOND + tie_breaker,
        ),
        "revision": F.lit(0),
    }
    return files.withColumn("path", _percent_decode(F.col("uri"))).withColumns(
        tracking_columns
    )


def _percent_decode(name: Column) -> Column:
    """Percent-decode a name, or return it unchanged if its encoding is invalid."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def _raw_path_part(position: int) -> Column:
    return F.split_part("path", F.lit("/"), F.lit(position))


def _path_part(position: int) -> Column:
    return _percent_decode(_raw_path_part(position))


def _file_name() -> Column:
    return _percent_decode(
        F.regexp_replace(_raw_path_part(-1), _ARRIVAL_NUMBER_PATTERN, "")
    )


def _arrival_number() -> Column:
    return F.regexp_extract(_raw_path_part(-1), _ARRIVAL_NUMBER_PATTERN, 1).try_cast(
        "long"
    )


def _landed_at_utc() -> Column:
    return F.timestamp_add(
        "SECOND",
        F.unix_seconds("modificationTime"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def _decode_content() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))
