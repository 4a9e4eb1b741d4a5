"""Load the SQL definitions of the queries.

Each definition specifies a query's result independently of its Spark code, in DuckDB SQL over
views named after the tables. A `-- uses: a, b` directive on the first line includes `common/a.sql`
and `common/b.sql` as common table expressions (CTEs).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_COMMON_DIR = _ROOT / "common"
_USES_DIRECTIVE = "-- uses:"


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has a definition, keyed by query name."""
    return {
        path.stem: _read_statement(path)
        for path in sorted(_ROOT.glob("*/*.sql"))
        if path.parent != _COMMON_DIR
    }


def prepend_ctes(sql: str) -> str:
    """Prepend the CTEs that a statement depends on, directly or transitively."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_statement(path: Path) -> str:
    return prepend_ctes(path.read_text(encoding="utf-8"))


def _resolve_ctes(sql: str) -> dict[str, str]:
    first_line = sql.partition("\n")[0]
    ctes: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            body = (_COMMON_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= _resolve_ctes(body) | {name: body}
    return ctes
