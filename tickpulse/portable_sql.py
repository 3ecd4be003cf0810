"""Load the DuckDB reference SQL that defines each job's expected output.

Each package stores these queries in its ``sql`` directory, one file per job. They favor clarity over
performance and read the input tables through views of the same names. The tests compare the Spark jobs'
output against them. Shared relations are defined once, in ``plans/sql/shared_relations.sql``.
"""

from __future__ import annotations

from pathlib import Path

_SHARED_RELATIONS_NAME = "shared_relations"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_jobs_with_sql() -> list[str]:
    return sorted(set(_files()) - {_SHARED_RELATIONS_NAME})


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relation definitions to ``statement`` to form a standalone query."""
    return f"{_files()[_SHARED_RELATIONS_NAME].read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"


def load_portable_sql(job: str) -> str:
    return with_shared_relations(_files()[job].read_text(encoding="utf-8"))
