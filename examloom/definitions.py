"""Reference SQL definitions of job results.

A job that can be expressed as a single query has a `<job>.sql` file, in DuckDB's dialect, next to its module. The
query reads the source tables by name, assumes the default settings, and provides the expected result in tests. Jobs
that evaluate stored expressions have no definition, since SQL can't evaluate an expression stored in a column.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL, or None if it has no SQL file."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None
