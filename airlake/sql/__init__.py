"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``.sql`` file in this folder is named for the query it states and runs
over views named as the landed tables (station_pages, archive_rows, ...).
Shared building blocks live in ``_common.sql`` and are prefixed as CTEs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_statements() -> dict[str, str]:
    """Query name -> full SQL (common CTEs plus the query's own SELECT)."""
    common = _read("_common.sql").strip().rstrip(",")
    out: dict[str, str] = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name.startswith("_"):
            continue
        body = entry.read_text(encoding="utf-8").strip().rstrip(";")
        out[name[: -len(".sql")]] = f"{common}\n{body}"
    return out
