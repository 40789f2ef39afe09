"""Reference SQL definitions of job results, in the DuckDB dialect.

Each query is named after its job and stored in the ``sql`` directory next to it. The queries serve
as documentation and validate results on small datasets; the jobs do not run them.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's reference query over a data directory's tables, or ``None`` if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return expand_includes(sql_file.read_text()) if sql_file.is_file() else None


def expand_includes(sql: str) -> str:
    """Replace each ``-- include NAME`` line with the common table expressions from that file."""
    lines = []
    for line in sql.splitlines():
        name = line.removeprefix("-- include ")
        if name != line:
            line = (
                files("blockgauge.plans") / "sql" / "common" / f"{name}.sql"
            ).read_text()
        lines.append(line)
    return "\n".join(lines)
