"""Load the reference SQL that defines each query's expected result.

Each package keeps these statements in its ``sql`` directory, in DuckDB's dialect. They favour
clarity over performance, and the tests validate the Spark jobs against them. A statement declares
its dependencies in a line such as ``-- uses: silver_invoices, gold_dim_date``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named definition as a single statement over the input tables."""
    return inline_dependencies(_read_statement(name))


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _read_statement(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            body = _read_statement(name)
            dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies
