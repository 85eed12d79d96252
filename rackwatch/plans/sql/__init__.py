"""Reference SQL (DuckDB dialect) stating what each batch query returns.

The tables are registered as views under their own names. Used by the tests
to check the Spark plans; the jobs never run it.
"""

from pathlib import Path

from rackwatch.sqlfiles import load_sql_folder


def reference_sql() -> dict[str, str]:
    return load_sql_folder(Path(__file__).parent)
