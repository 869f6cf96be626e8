"""Parse the weather service's HTML directory listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.operators.columns import with_parsed_columns

_ZIP_LINK_PATTERN = r"""(?i)href=["']([^"']+\.zip)["']"""

# File name substrings that identify recent and historical archives.
_RECENT_MARKER = "_akt"
_HISTORICAL_MARKER = "hist"


def with_archive_links(listings: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with the sorted, distinct names of the ZIP ``files`` it links to."""
    links = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_ZIP_LINK_PATTERN)
    )
    file_names = F.transform(links, lambda link: F.substring_index(link, "/", -1))
    return with_parsed_columns(
        listings, files=F.sort_array(F.array_distinct(file_names))
    ).drop("html")


def count_archive_links(listings: DataFrame) -> DataFrame:
    """Return each page's archive names with total, recent and historical counts."""
    return with_archive_links(listings).select(
        "listing_id",
        "files",
        F.size("files").alias("n_files"),
        _count_containing(_RECENT_MARKER).alias("n_recent"),
        _count_containing(_HISTORICAL_MARKER).alias("n_historical"),
    )


def _count_containing(marker: str) -> Column:
    return F.size(F.filter("files", lambda name: name.rlike(f"(?i){marker}")))
