"""Reports, checks and table derivations over the shop tables."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, kept beside its code.

    The text reads the shop tables as views under their own names.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
