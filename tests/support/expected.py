"""Expected query results for an input directory, computed without Spark."""

import duckdb
import pyarrow as pa

from bathecast.queries.statements import SQL_FOLDER, SqlStatements

STATEMENTS = SqlStatements(SQL_FOLDER)
