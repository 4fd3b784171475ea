"""DuckDB SQL stating the expected result of jobs, where SQL can state it exactly.

Each ``<job>.sql`` file sits beside the operator module that implements the
job (under ``waybill/operators``).  A file may use another job's result as a
view by naming it; ``-- uses:`` on its first line lists such jobs, and their
SQL is prepended as common table expressions.  The SQL reads views named
like the six base tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def _load(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return uses, text


def _dependencies(name: str, seen: list[str]) -> None:
    uses, _ = _load(name)
    for dep in uses:
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)


def expected_sql(name: str) -> str:
    """Self-contained SQL for one job, with the jobs it uses inlined as CTEs."""
    deps: list[str] = []
    _dependencies(name, deps)
    _, body = _load(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_strip(_load(dep)[1])}\n)" for dep in deps)
    return f"WITH {ctes}\n{_strip(body)}"


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.strip().splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).rstrip().rstrip(";")


def all_expected_sql() -> dict[str, str]:
    return {p.stem: expected_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
