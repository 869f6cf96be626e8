"""Named queries that expose each job and analysis as a function of a Spark session and an input folder.

A query that runs a job creates a temporary warehouse in the cluster's shared folder and returns the
job's output from it. To persist the tables, run the job directly with your own warehouse.

Where a query can be expressed in plain SQL, ``sql/<query>.sql`` provides a DuckDB reference
implementation that is independent of the Spark plan. The tests compare the two results.
"""

from datetime import UTC, datetime

# Default as-of timestamp for queries, fixed so that results are reproducible.
AS_OF = datetime(2025, 8, 16, 3, 30, tzinfo=UTC)
