"""Reference SQL of the relational queries, one file per query, written for
DuckDB over views named after the input tables (fixtures, odds, forecasts,
match_updates, landing_lines). Tests run each file and compare its rows with
the Spark query of the same name."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
