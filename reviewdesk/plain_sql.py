"""Reference SQL implementations of the jobs, for cross-checking their results in DuckDB.

Each lives in the ``sql`` directory next to its job and reads the raw tables by name. They are
deliberately naive (self-joins, unpartitioned windows), so they share no logic with the jobs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def plain_sql(name: str) -> str:
    """Return a self-contained statement, with its ``-- uses:`` dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in " ".join(_USES_PATTERN.findall(sql)).split():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
