"""Independent DuckDB reference queries that compute expected job output from the input tables.

The tests compare each job's output with its query. A `{{name}}` placeholder expands to the query
in `name.sql` as a subquery. Files prefixed with '_' are shared fragments that read a table defined
by the enclosing query.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    matches = (
        re.fullmatch(r"([a-z]\w*)\.sql", file.name)
        for file in files(__name__).iterdir()
    )
    return sorted(match[1] for match in matches if match)


def render_sql(name: str) -> str:
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
