"""Reference DuckDB SQL that defines the expected result of each built-in query.

The files are in the ``sql`` directory of each query's package. They favor clarity over scale, and
the tests compare the Spark results against them. A first line ``-- uses: prices, master`` includes
shared relations from ``market/sql`` or the same directory as CTEs. A qualified name such as
``research/rolling_returns`` includes one from another package.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "market" / "sql"
USES_DIRECTIVE = "-- uses:"


def get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_equivalent_sql(query: Callable) -> str | None:
    """Return self-contained SQL over the input tables, or None if there is no SQL equivalent."""
    path = get_sql_path(query)
    if not path.exists():
        return None
    ctes: dict[str, str] = {}
    sql = _read(path, ctes)
    if not ctes:
        return sql
    definitions = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)"


def _read(path: Path, ctes: dict[str, str]) -> str:
    """Return the file's SQL and add its dependencies to ``ctes`` in topological order."""
    sql = path.read_text(encoding="utf-8").strip()
    first_line, _, rest = sql.partition("\n")
    if not first_line.startswith(USES_DIRECTIVE):
        return sql
    for dependency in first_line.removeprefix(USES_DIRECTIVE).replace(",", " ").split():
        package, _, name = dependency.rpartition("/")
        if name not in ctes:
            sql_dir = (
                Path(__file__).parent / package / "sql" if package else path.parent
            )
            cte_path = sql_dir / f"{name}.sql"
            body = _read(
                cte_path if cte_path.exists() else SHARED_SQL_DIR / cte_path.name, ctes
            )
            ctes[name] = body
    return rest
