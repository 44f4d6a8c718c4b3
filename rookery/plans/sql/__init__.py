"""DuckDB SQL stating what some queries return, one ``<query>.sql`` file each.

The SQL reads the same tables, registered as views under their table names,
and is used to check the Spark queries on small tables.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """Every statement in this folder, by query name."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
