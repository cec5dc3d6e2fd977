"""Reference SQL for the jobs in ``agentlake.plans``.

Each ``<job>.sql`` file states, in plain SQL over the tables registered as
views under their own names, what the job of the same name returns with its
default parameters.  The tests run these files on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
