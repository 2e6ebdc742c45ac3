"""Reference SQL of the jobs, for checking them on DuckDB.

Each ``sql/<query>.sql`` file states what one job returns, over views named
after the catalogue tables.  A file whose first line is ``-- uses: a, b`` is
completed with the common table expressions of ``sql/a.cte.sql`` and
``sql/b.cte.sql`` (for example the stage-one log), which are written once.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / name).read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(query: str) -> str:
    """The complete SQL text of ``query``."""
    return complete(_read(f"{query}.sql"))


def complete(text: str) -> str:
    """``text`` with the common table expressions that its first line names."""
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    ctes = [_strip_comments(_read(f"{n.strip()}.cte.sql")).strip() for n in first[8:].split(",")]
    body = _strip_comments(text).strip()
    prefix = "WITH " + ",\n".join(ctes)
    if body[:4].upper() == "WITH":
        return prefix + ",\n" + body[4:].lstrip()
    return prefix + "\n" + body


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.name.endswith(".cte.sql"))
