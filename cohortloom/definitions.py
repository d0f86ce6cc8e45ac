"""Reference SQL definitions of the queries, for validating results on a sample with DuckDB.

Each ``.sql`` file is stored next to the code whose result it defines, and is written for clarity rather
than performance. A ``-- uses: a, b`` line declares the other files it depends on.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_definition(name: str) -> str:
    """Build a runnable statement from ``<name>.sql``, with its dependencies as common table expressions."""
    sql_paths = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_paths[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
