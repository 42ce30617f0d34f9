"""DuckDB SQL that states the exact result of a named query.

Each ``<query>.sql`` file beside the query code computes, over the raw tables
registered under their own names, what the query must return.  They serve as
independent checks of the Spark plans; queries whose answer is an estimate
have no such file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files("encore.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files("encore.plans").iterdir()
        if entry.name.endswith(".sql")
    )
