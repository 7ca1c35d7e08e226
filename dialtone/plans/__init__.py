"""Feature recipes, evaluation and whole jobs, expressed as Spark plans."""

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL text (DuckDB dialect) stating what query ``name`` returns, used as a test oracle."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
