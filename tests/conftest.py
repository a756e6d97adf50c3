"""Shared fixtures: one local Spark session, the test tables, and DuckDB over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from fleetlens.session import local_session

TABLES = ("device_lines", "topic_messages", "process_samples", "mart_changes", "device_registry")


def data_dir(name: str) -> str:
    """Folder of one scale of the test tables (``TEST_DATA_DIR`` holds them all)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("fleetlens-tests", cores=4, shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-tests-"))
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
