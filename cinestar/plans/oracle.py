"""Reference SQL of the jobs, for DuckDB over the landed tables.

Each ``sql/<job>.sql`` states what a job returns, written independently of
the Spark plan, over views named like the landed tables. Shared common table
expressions live in ``sql/_<name>.sql`` (the conformed lookups, the parsed
calendar, current versions, the whole star, the deltas since the marks); a
job's file names the ones it uses on its first line (``-- uses: ...``) and
continues the WITH list from there.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENT_ORDER = ("lookups", "calendar", "current", "star", "deltas")


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text()


def job_sql(name: str) -> str:
    """The complete DuckDB statement for one job."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    uses = set(first.split(":", 1)[1].split())
    body = text.split("\n", 1)[1]
    fragments = [_fragment(f).rstrip() for f in FRAGMENT_ORDER if f in uses]
    return "WITH " + ",\n".join(fragments) + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    return {p.stem: job_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
