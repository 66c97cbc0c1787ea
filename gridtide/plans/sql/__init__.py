"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``<job>.sql`` file reads the input tables by name (``charger``, ``vehicle_event``...) with the
standard run parameters written in.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
