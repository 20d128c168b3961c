"""Reference DuckDB SQL that defines each query's expected result for the tests.

`sql/<query>.sql` reads each table through a view of the same name and favours readability over
performance. `{{name}}` expands to the expression or subquery in `sql/shared/<name>.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def statement(name: str) -> str:
    """Load a query's SQL and recursively expand its `{{name}}` placeholders."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{statement(f'shared/{match[1]}')})",
        template,
    )


def load_sql_statements() -> dict[str, str]:
    """Load all available reference SQL statements, keyed by query name."""
    query_names = (
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )
    return {name: statement(name) for name in sorted(query_names)}
