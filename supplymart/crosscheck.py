"""DuckDB reference queries over the source tables, used to validate the Spark reports.

A function's query is stored in ``sql/FUNCTION.sql`` next to its module. It can reference any other SQL file in the
package by name, as if it were a table. A name in braces inlines that file's full statement as a subquery, which can
then reference the CTEs of the enclosing query.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_report_sql(report: Callable) -> str | None:
    """Return a SQL statement equivalent to ``report`` with its default arguments, or None if it has no SQL file."""
    path = Path(inspect.getfile(report)).parent / "sql" / f"{report.__name__}.sql"
    sql_files = {
        file.stem: file for file in Path(__file__).parent.glob("*/sql/**/*.sql")
    }
    return _build_statement(path, sql_files) if path.exists() else None


def _build_statement(path: Path, sql_files: dict[str, Path]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(file: Path) -> None:
        sql = file.read_text(encoding="utf-8")
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_files and name not in ctes:
                add_cte(sql_files[name])
        ctes[file.stem] = re.sub(
            r"FROM \{(\w+)\}",
            lambda m: f"FROM ({_build_statement(sql_files[m[1]], sql_files)})",
            sql,
        )

    add_cte(path)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {path.stem}"
