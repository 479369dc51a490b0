"""Independent DuckDB SQL implementations of the named queries, for cross-checking the Spark code.

`sql/<query>.sql` defines one query over views named after the datasets. A `$name` placeholder
expands to the shared subquery in `sql/steps/name.sql`. Output timestamps are timezone-naive UTC.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def _expand_sql_template(path: Path) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return f"(\n{_expand_sql_template(SQL_FOLDER / 'steps' / f'{match[1]}.sql')})"

    return re.sub(r"\$([a-z_]+)", expand_placeholder, path.read_text(encoding="utf-8"))


def load_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Return the fully expanded SQL of each query or step file in `folder`, keyed by name."""
    return {
        path.stem: _expand_sql_template(path) for path in sorted(folder.glob("*.sql"))
    }
