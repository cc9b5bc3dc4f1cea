"""Reference SQL: independent DuckDB statements of what some jobs return.

Each ``<job>.sql`` file in this folder computes the result of the job of that
name over views named after the input tables (``loan_extract``,
``status_updates``, ``extract_lines``, ``scoring_policies``). The tests run them
in DuckDB and compare with the Spark jobs. Files may start with the marker line
``-- include: common``; that prepends ``common.sql``, a set of shared common
table expressions (the keyed extract and the cleaned tables).
"""

from __future__ import annotations

from importlib import resources

INCLUDE = "-- include: common"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` for every SQL file in this folder."""
    common = _read("common.sql").strip()
    out = {}
    for entry in sorted(resources.files(__package__).iterdir()):
        name = entry.name
        if not name.endswith(".sql") or name == "common.sql":
            continue
        text = entry.read_text(encoding="utf-8").strip()
        if text.startswith(INCLUDE):
            body = text[len(INCLUDE):].strip()
            # common.sql ends inside a WITH list; the job body continues it.
            text = f"{common},\n{body}"
        out[name[: -len(".sql")]] = text
    return out
