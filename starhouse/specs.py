"""Reference SQL that defines each job's expected output. It is not designed to scale.

The statements use the DuckDB dialect and are stored in the ``sql`` folder next to each job. They
reference source tables by name and may reference another job's result by that job's name.
The tests validate every job against its statement.
"""

import re
from functools import cache
from pathlib import Path


def build_job_sql(job_name: str) -> str:
    """Build the self-contained reference SQL for a job."""
    return prepend_dependencies(statements()[job_name])


def prepend_dependencies(query: str) -> str:
    """Prepend the statements that ``query`` transitively depends on as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statements() and name not in dependencies:
                collect_dependencies(statements()[name])
                dependencies[name] = statements()[name]

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if dependencies else query


@cache
def statements() -> dict[str, str]:
    """Load all reference SQL statements, keyed by name."""
    sql_paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}
