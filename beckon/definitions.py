"""Reference SQL definitions of the job results, written in DuckDB's dialect over views of the raw exports.

The queries favour clarity over performance and share no code with the jobs, so tests can compare the two
implementations. They also serve as a concise, exact specification of each column.
"""

import re
from functools import cache
from importlib import resources

_PACKAGES = ("beckon.plans", "beckon.streaming")


def sql_definition(name: str) -> str:
    """Return the query in ``sql/<name>.sql``, with the definitions it depends on prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _statements()[cte_name]):
            if table in _statements() and table not in ctes:
                add_cte(table)
        ctes[cte_name] = _statements()[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(
        f"{table} AS (\n{statement})" for table, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    return name in _statements()


@cache
def _statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }
