"""Reference SQL definitions of the queries, for verifying them on small datasets with DuckDB.

The `sql` folder has a SELECT for each query, with their dependencies in `steps`. `{{name}}`
references the result of another file. `{{name(rows)}}` also binds that file's `$rows` parameter
to a table or to the result of a third file.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_PLACEHOLDER = re.compile(r"\{\{(\w+)(?:\((\w+)\))?\}\}")


def render_sql_definition(name: str, *extra_folders: Path) -> str:
    """Render a query as one self-contained SQL statement, with its dependencies as CTEs."""
    folders = (SQL_FOLDER, *extra_folders)
    files = {path.stem: path for folder in folders for path in folder.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def resolve_reference(name: str, source: str | None = None) -> str:
        alias = f"{name}_of_{source}" if source else name
        if name in files and alias not in ctes:
            sql = (
                files[name]
                .read_text()
                .replace("$rows", resolve_reference(source) if source else "")
            )
            ctes[alias] = _PLACEHOLDER.sub(
                lambda match: resolve_reference(*match.groups()), sql
            )
        return alias

    result_alias = resolve_reference(name)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {result_alias}"
