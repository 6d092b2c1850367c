"""Load the reference SQL queries (DuckDB dialect) stored alongside the jobs.

Each query defines a job's expected output from the raw tables and is not optimized for scale. Tests compare each
job against its query. A file can reference other files by name after declaring them in `-- uses: first, second`.
An entry `first as other` overrides the table `other` in subsequent entries.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_portable_sql(name: str) -> bool:
    return name in _FILES


def portable_sql(name: str) -> str:
    """Return `<name>.sql` as a self-contained statement with its dependencies inlined as CTEs."""
    sql = _FILES[name].read_text(encoding="utf-8")
    dependencies = [
        entry.split(" as ")
        for line in _USES_PATTERN.findall(sql)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{parts[-1]} AS (\n{portable_sql(parts[0])})" for parts in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
