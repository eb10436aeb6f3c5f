"""Jobs that read a dataset folder: reports, loading, maintenance, batch runs."""

from importlib import resources


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over the tables as
    views under their own names."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
