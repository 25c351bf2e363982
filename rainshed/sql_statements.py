"""Reference SQL queries that define each job's expected output, used to test the Spark code.

Each query is stored next to its job as `<name>.sql`, uses the DuckDB dialect, and reads views named after the
input tables. A `-- uses: a, b` directive lists other statements that it reads as tables.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Build a complete query for the named statement, with its transitive dependencies as CTEs."""
    files = find_statement_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(_USES_DIRECTIVE_PATTERN.findall(sql))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
