"""Reference implementations of the jobs, written in plain DuckDB SQL over the input tables.

`<job>.sql` is stored next to the job's module. Its first line may declare dependencies on common table
expressions in `shared_sql`, e.g. `-- uses: timed_lines`, which may have dependencies of their own. The tests
compare each job with its reference query, which also serves as the job's exact specification.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared_sql")
_USES_DIRECTIVE = "-- uses:"


def has_crosscheck(job: Callable) -> bool:
    return _sql_file_path(job).exists()


def crosscheck_sql(job: Callable) -> str:
    """Build the job's self-contained reference query. Input tables must be registered as views of the same name."""
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(_sql_file_path(job), ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _sql_file_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def _resolve_dependencies(path: Path, ctes: dict[str, str]) -> str:
    """Return a SQL file's query body, adding the CTEs it uses to `ctes` in dependency order."""
    sql = path.read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    dependencies, _, body = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
    for name in map(str.strip, dependencies.split(",")):
        if name not in ctes:
            ctes[name] = _resolve_dependencies(_SHARED_SQL_DIR / f"{name}.sql", ctes)
    return body
