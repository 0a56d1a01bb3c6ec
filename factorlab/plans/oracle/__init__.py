"""Reference SQL (DuckDB dialect) stating what several analyses return.

Each query reads the raw tables as views named after them (judge_sessions,
sus_responses, exercise_configs, ...) and recomputes the analysis from scratch,
so tests can compare the Spark result with an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Every reference query, by analysis name (one .sql file each)."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = _expand(entry.read_text(encoding="utf-8"))
    return out


def _expand(sql: str) -> str:
    """Replace `-- include: NAME` lines with the shared fragment `_NAME.sql`."""
    lines = []
    for line in sql.splitlines():
        if line.strip().startswith("-- include:"):
            name = line.split(":", 1)[1].strip()
            lines.append(resources.files(__name__).joinpath(f"_{name}.sql").read_text(encoding="utf-8"))
        else:
            lines.append(line)
    return "\n".join(lines)
