"""Load the DuckDB reference queries that tests compare job outputs against.

Each package stores its queries in a ``sql`` directory, one file per result. A query can select
from the raw tables and reference other queries by file name.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_statement(name: str) -> str:
    """Return the named query with its dependencies inlined, so it needs only the raw tables."""
    return prepend_dependency_ctes(f"SELECT * FROM {name}")


def prepend_dependency_ctes(query: str) -> str:
    """Prepend the transitive dependencies of ``query`` as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in SQL_FILES and name not in dependencies:
                body = SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(query)
    ctes = [
        f"{name} AS (\n{body})"
        for name, body in {**dependencies, "result": query}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
