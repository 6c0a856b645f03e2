"""Reference SQL implementations of the jobs, used to cross-check results in DuckDB.

Each query is a file in an `sql` directory next to the job's code. A `$name` placeholder expands to the query in
`name.sql`, wrapped as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load `name.sql` from this package or `extra_dirs` and recursively expand its placeholders."""
    sql_files = {
        file.stem: file
        for directory in (PACKAGE_DIR, *extra_dirs)
        for file in directory.rglob("*.sql")
    }

    def expand(query_name: str) -> str:
        template = Template(sql_files[query_name].read_text(encoding="utf-8"))
        return template.substitute(
            {ref: f"(\n{expand(ref)})" for ref in template.get_identifiers()}
        )

    return expand(name)
