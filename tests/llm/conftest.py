"""Fixtures for locating the supplied corpus tables and querying them with DuckDB."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Yield a function that runs a SQL query on the corpus tables and returns its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "labels"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        yield lambda sql: connection.sql(sql).fetchall()
