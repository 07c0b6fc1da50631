import os

os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")

import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = ["assignments", "order_snapshot", "order_detail", "driver_bids", "user_events",
                "driver_events", "customers", "sleep_sessions", "plots", "samples"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cohortlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_factory():
    """DuckDB connections with one view per input table of a data folder."""
    cache = {}

    def make(data_dir: str):
        if data_dir not in cache:
            con = duckdb.connect()
            for t in INPUT_TABLES:
                path = os.path.join(data_dir, f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cache[data_dir] = con
        return cache[data_dir]

    return make
