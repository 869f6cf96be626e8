"""DuckDB reference SQL that defines each query's expected result.

Each file contains one SELECT. It can declare dependencies with a ``-- uses: a, b`` line, which are
prepended as common table expressions (CTEs), and can parse strings with the macros below. This avoids
duplicating definitions across files.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

# Expansion templates for NAME(column) macros; $ is the column placeholder.
SQL_MACROS = {
    "NUMBER": r"""CASE WHEN regexp_full_match(TRIMMED($), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast($ AS DOUBLE)) THEN try_cast($ AS DOUBLE) END""",
    "HOUR_STAMP": r"""CASE WHEN regexp_matches($, '^[0-9]{8}([01][0-9]|2[0-3])')
        THEN try_strptime($[1:10], '%Y%m%d%H') END""",
    "ISO_TIME": r"""CASE WHEN regexp_full_match(TRIMMED($), '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?')
        THEN try_strptime(replace(TRIMMED($), 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END""",
    "DAY_FIRST_TIME": r"""CASE WHEN regexp_full_match(TRIMMED($), '\d\d?\.\d\d?\.\d{4}( \d\d?:\d\d(:\d\d)?)?')
        THEN try_strptime(TRIMMED($), ['%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S']) END""",
    "TRIMMED": "trim($, ' ' || chr(9) || chr(13) || chr(10))",
}

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlStatements:
    """SQL statements loaded from the given folders, keyed by file stem."""

    def __init__(self, *folders: Path) -> None:
        self._texts = {
            file.stem: file.read_text("utf-8")
            for folder in folders
            for file in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Render a statement with its CTEs and macros. The input tables must be registered under their names."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]})"
            for cte in dict.fromkeys(self._needed_for(name))
        )
        for macro, template in SQL_MACROS.items():
            ctes = re.sub(
                rf"\b{macro}\((\w+)\)",
                template.replace("\\", "\\\\").replace("$", r"\1"),
                ctes,
            )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _needed_for(self, name: str) -> list[str]:
        dependencies = [
            dep
            for line in _USES_PATTERN.findall(self._texts[name])
            for dep in line.split(", ")
        ]
        return [*(cte for dep in dependencies for cte in self._needed_for(dep)), name]
