"""DuckDB SQL that states the result of some jobs, kept beside them as ``<job>.sql`` files."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _raw(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def sql_for(name: str) -> str:
    """The SQL of ``name`` with ``{silver}`` and ``{fact}`` expanded to their own SQL."""
    text = _raw(name)
    if "{fact}" in text:
        text = text.replace("{fact}", sql_for("gold_sales_fact"))
    if "{silver}" in text:
        text = text.replace("{silver}", _raw("silver_build"))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
