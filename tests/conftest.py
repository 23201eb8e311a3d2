"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableferry.frames import create_local_df
from tableferry.session import build_session
from tableferry.sources.store import Workspace
from tests import awkward_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    return awkward_tables.write(Path(small_dir), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return awkward_tables.write_empty_tables(
        Path(small_dir), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def output(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def tables(small_dir, tmp_path_factory):
    """Return a factory that writes a folder of tables with only the given rows (dicts or tuples of leading columns)."""

    def write_tables(**rows_by_table):
        output_dir = tmp_path_factory.mktemp("tables")
        for path in Path(small_dir).glob("*.parquet"):
            schema = pq.read_schema(path)
            rows = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows_by_table.get(path.stem, [])
            ]
            pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / path.name)
        return str(output_dir)

    return write_tables
