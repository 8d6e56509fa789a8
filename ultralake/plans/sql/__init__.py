"""DuckDB reference queries that the tests compare with each job's output.

`<job>.sql` runs against views named after the input tables. `{{name}}` expands to the contents of
`shared/<name>.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return a job's SQL with shared fragments expanded recursively."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8").rstrip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: statement(f"shared/{match[1]}"), template
    )
