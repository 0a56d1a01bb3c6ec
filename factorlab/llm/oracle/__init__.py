"""Reference SQL (DuckDB dialect) for the operators that SQL can express, one file each."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Every reference query by name."""
    files = resources.files(__name__).iterdir()
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in files if f.name.endswith(".sql")}
