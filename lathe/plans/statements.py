"""Plain-SQL statements of what some jobs compute, kept beside the jobs as ``sql/<job>.sql``.

Each statement reads the same tables by name and states the job's result in
portable SQL (DuckDB dialect), so the Spark job can be checked against an
independent formulation.  A first line ``-- with: <prefix>`` includes a
shared ``sql/<prefix>.sql`` block of common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def statement(name: str) -> str:
    """The full SQL text of one job's statement, shared prefix included."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- with:"):
        prefix = first.split(":", 1)[1].strip()
        body = "\n".join(text.splitlines()[1:])
        return (SQL_DIR / f"{prefix}.sql").read_text() + body
    return text


def statements() -> dict[str, str]:
    """Every job that has a statement, by job name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
