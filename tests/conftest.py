"""Shared fixtures: one local Spark session and DuckDB views over the raw tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tripmart.plans.models import build_fact_trips
from tripmart.session import build_session, fresh_work_dir

RAW_TABLES = ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "taxi_zone_lookup")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tripmart-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.session.timeZone": "UTC"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tripmart-test-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def small_fact(spark, small_dir) -> str:
    """The fact of the small tables, stored once for all tests."""
    path = fresh_work_dir(spark, "small-fact")
    build_fact_trips(spark, small_dir, path)
    return path


@pytest.fixture(scope="session")
def mid_fact(spark, mid_dir) -> str:
    path = fresh_work_dir(spark, "mid-fact")
    build_fact_trips(spark, mid_dir, path)
    return path


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Tables with extra NULLs, repeated rows and repeated keys (next to the sf folders)."""
    path = os.path.join(os.path.dirname(data_root()), "odd") if not os.path.isdir(
        f"{data_root()}/odd") else f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con
