"""Independent reference implementations of the queries, written in DuckDB SQL over the dataset's tables.

Each file lives in the ``sql`` folder of the package that defines the query. The files specify the exact results,
and the tests compare every query against its file. An ``-- include: name`` directive expands to the common table
expressions in the named file.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its includes."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/**/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition named {name}")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql_definition(match[1]).rstrip(),
        path.read_text(encoding="utf-8"),
    )


def list_defined_queries() -> list[str]:
    """Return the sorted names of all queries that have a SQL definition."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))
