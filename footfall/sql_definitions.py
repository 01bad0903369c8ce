"""Reference implementations of the jobs in plain SQL for DuckDB.

Each definition is a ``.sql`` file next to its job. It favours simplicity over scalability, which
makes it an independent check. A ``-- uses: a, b`` directive includes other definitions as CTEs
with those names. Dates in the definitions assume the default run date.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def definition(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query over the input tables from this package or `extra_dirs`."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    paths = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = paths[query_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                load_with_dependencies(dependency)
        sql_by_name.setdefault(query_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
