"""Whole jobs: one function per named query, each taking ``(spark, data_dir)``.

Beside the job modules, ``<query>.sql`` files and the constants of
``reference_queries`` state in DuckDB SQL what queries return, over views named
after the raw tables. The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL giving the same rows, for the queries that have one."""
    from hamsift.plans.reference_queries import QUERIES

    out = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    out.update(QUERIES)
    return out
