"""DuckDB reference SQL, stored alongside the queries and used to validate their results.

A statement declares its dependencies with two comment directives:

    -- uses: a, b     makes statements `a` and `b` available as CTEs
    -- reads a as b   substitutes `a` for `b` in all direct and transitive dependencies
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_READS_PATTERN = re.compile(r"^-- reads (\w+) as (\w+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build the named statement over the source tables, with all its dependencies as CTEs."""
    ctes = {
        alias: build_statement(source)
        for source, alias in _READS_PATTERN.findall(_read_sql(name))
    }

    def add_cte(cte_name: str) -> None:
        if cte_name != name and _READS_PATTERN.search(_read_sql(cte_name)):
            ctes[cte_name] = build_statement(cte_name)
            return
        for dependencies in _USES_PATTERN.findall(_read_sql(cte_name)):
            for dependency in dependencies.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = _read_sql(cte_name)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}\n"
