"""Reference SQL that defines the expected result of each query.

Each package has a ``sql`` directory with one file per result. The statements target DuckDB and
favor clarity over scalability; the tests validate the Spark jobs against them. A statement can
include another with a ``${statement_name}`` placeholder.
"""

import functools
from importlib import resources
from importlib.resources.abc import Traversable
from string import Template


@functools.cache
def _sql_files() -> dict[str, Traversable]:
    folders = (package / "sql" for package in resources.files(__package__).iterdir())
    files = (file for folder in folders if folder.is_dir() for file in folder.iterdir())
    return {file.name.removesuffix(".sql"): file for file in files}


def sql_names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared fragments."""
    return sorted(_sql_files())


def load_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    template = Template(_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {include: load_sql(include) for include in template.get_identifiers()}
    )
