"""Reference SQL for the jobs, kept beside the operators as ``<name>.sql``.

Each file is one SELECT over the landed tables (as views under their own names)
and over other reference queries by name. ``reference_sql`` inlines the
queries a file refers to as common table expressions, so the result is one
self-contained statement that any SQL engine with DuckDB's dialect can run.
They state, independently of the DataFrame code, what each job returns.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _bodies() -> dict[str, str]:
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        lines = [ln for ln in p.read_text().splitlines() if not ln.lstrip().startswith("--")]
        out[p.stem] = "\n".join(lines).strip().rstrip(";")
    return out


def _refs(name: str) -> list[str]:
    body = _bodies()[name]
    return [other for other in _bodies() if other != name and re.search(rf"\b{other}\b", body)]


def _order(name: str) -> list[str]:
    seen: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in stack:
            raise ValueError(f"reference SQL refers to itself: {' -> '.join(stack + (n,))}")
        for dep in _refs(n):
            visit(dep, stack + (n,))
        if n not in seen:
            seen.append(n)

    visit(name, ())
    return seen


def reference_names() -> list[str]:
    return sorted(_bodies())


def reference_sql(name: str) -> str:
    """The self-contained reference statement of one job."""
    order = _order(name)
    deps = order[:-1]
    if not deps:
        return _bodies()[name]
    ctes = ",\n".join(f"{d} AS (\n{_bodies()[d]}\n)" for d in deps)
    return f"WITH {ctes}\n{_bodies()[name]}" if not _bodies()[name].upper().startswith("WITH") else (
        f"WITH {ctes},\n__result AS (\n{_bodies()[name]}\n)\nSELECT * FROM __result")
