"""Read the river authority's CSV exports: UTF-8, semicolon-delimited, one daily mean per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.functions.text import first_matching_condition, null_if_empty
from bathecast.operators.joins import salted_join
from bathecast.runtime import checkpoint
from bathecast.sources import csv_text, landed_files
from bathecast.sources.ledger import TRACKING_COLUMNS, Intake, InputSelection

# Maps each output column to its accepted header spellings.
_HEADERS = {
    "site_id": ("site_id",),
    "messstation": ("Messstation",),
    "gewaesser": ("Gewaesser", "Gewässer"),
    "parameter_name": ("Parameter",),
    "datum": ("Datum",),
    "tagesmittelwert": ("Tagesmittelwert",),
    "einheit": ("Einheit",),
}
_OPTIONAL_COLUMNS = ("site_id", "einheit")
_FILE_COLUMNS = ("file_id", "site_id", "file_name", "path")

_MAX_BROADCAST_FILES = 100_000


class RiverExports:
    """Reads a folder of exports. Spark's CSV reader splits large files; columns are mapped by each file's header.

    An export without a ``site_id`` column takes its site from its subfolder name. If a ``selection`` is given,
    such as the intake from a landing folder, only those files are opened. ``files`` has one row per file,
    with a ``reason`` if it is rejected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, selection: InputSelection | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._chosen = selection
        self.files = checkpoint(
            _with_layout(
                self._listing().join(self._header_lines(), "input_key", "left")
            )
        )

    def lines(self) -> DataFrame:
        """Read all accepted files into the river readings' string columns. Empty strings become null."""
        return self.lines_of(self.files.filter(F.isnull("reason"))).drop("input_key")

    def lines_of(self, accepted_files: DataFrame) -> DataFrame:
        """Read a subset of the accepted ``files`` as in :meth:`lines`, keeping each source file's ``input_key``."""
        max_columns, n_files = accepted_files.agg(
            F.max(F.array_size("header")), F.count("*")
        ).first()
        field_names = [f"field{position}" for position in range(max_columns or 1)]
        schema = ", ".join(f"{name} string" for name in field_names)
        scan_df = self._spark.read.csv(
            self._folder,
            schema,
            sep=";",
            escape='"',
            header=True,
            recursiveFileLookup=True,
        )
        records = self._wanted(
            scan_df.select(F.array(*field_names).alias("fields"))
        ).select("input_key", "fields")
        if n_files <= _MAX_BROADCAST_FILES:
            return _select_named_fields(
                records.join(F.broadcast(accepted_files), "input_key")
            )
        return _select_named_fields(
            salted_join(records, accepted_files, "input_key", salt_by="fields")
        )

    def rejected_files(self) -> DataFrame:
        """Return the files that are empty or lack a required column, with the rejection ``reason``."""
        return self.files.dropna(subset="reason").select(
            *_FILE_COLUMNS, "input_key", "reason"
        )

    def _listing(self) -> DataFrame:
        if isinstance(self._chosen, Intake):
            return self._chosen.entries.filter("kind = 'river'").select(
                *_FILE_COLUMNS, *TRACKING_COLUMNS
            )
        files = self._narrowed(
            landed_files.with_file_identifiers(
                landed_files.read_files(self._spark, self._folder)
            )
        )
        site_id = F.nullif("folder", F.lit(self._folder.rstrip("/").rpartition("/")[2]))
        return files.withColumn("site_id", site_id).select(
            *_FILE_COLUMNS, *TRACKING_COLUMNS
        )

    def _header_lines(self) -> DataFrame:
        scan_df = self._spark.read.text(self._folder, recursiveFileLookup=True)
        first_blocks = scan_df.filter(
            (F.col("_metadata.file_block_start") == 0) & F.col("value").rlike(r"\S")
        )
        numbered_lines = self._wanted(first_blocks).withColumn(
            "read_order", F.monotonically_increasing_id()
        )
        return numbered_lines.groupBy("input_key").agg(
            F.min_by("value", "read_order").alias("csv_text")
        )

    def _wanted(self, scan_df: DataFrame) -> DataFrame:
        return self._narrowed(
            landed_files.limit_scan_partitions(
                landed_files.with_file_tracking_columns(scan_df)
            )
        )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        return df if self._chosen is None else self._chosen.narrow(df)


def _with_layout(files: DataFrame) -> DataFrame:
    """Resolve column positions from the header line in ``csv_text``, and add a ``reason`` for invalid files."""
    positions = {
        f"{name}_at": csv_text.find_header_index(*map(str.upper, aliases))
        for name, aliases in _HEADERS.items()
    }
    reject_rules = {
        "empty file": F.isnull("header"),
        "no column site_id": F.isnull("site_id_at") & F.isnull("site_id"),
    }
    reject_rules |= {
        f"no column {name}": F.isnull(f"{name}_at")
        for name in _HEADERS
        if name not in _OPTIONAL_COLUMNS
    }
    files_with_header = csv_text.with_header(files, lambda header: F.lit(";"))
    return (
        files_with_header.withColumns(positions)
        .withColumn("reason", first_matching_condition(reject_rules))
        .drop("csv_text")
    )


def _select_named_fields(lines: DataFrame) -> DataFrame:
    fields = {name: null_if_empty(F.get("fields", f"{name}_at")) for name in _HEADERS}
    fields["site_id"] = F.when(F.isnull("site_id_at"), F.col("site_id")).otherwise(
        fields["site_id"]
    )
    return lines.select(
        *(field.alias(name) for name, field in fields.items()), "input_key"
    )
