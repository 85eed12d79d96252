"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from pathlib import Path

from rackwatch.sqlfiles import load_sql_folder


def reference_sql() -> dict[str, str]:
    return load_sql_folder(Path(__file__).parent)
