"""Reference SQL for the warehouse queries, for checking them with an independent engine.

Each ``sql/NAME.sql`` file states in plain SQL what query NAME returns, over the source
extracts registered as views under their own names.  A file may use other warehouse tables by
name; its first line then reads ``-- uses: a, b``, and ``reference_sql(NAME)`` prefixes their
definitions as common table expressions, in dependency order.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _body(name).lstrip().splitlines()[0]
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The self-contained SQL text of query ``name``."""
    deps: list[str] = []
    _order(name, deps)
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    body = "\n".join(line for line in _body(name).splitlines() if not line.lstrip().startswith("--"))
    if body.lstrip()[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
