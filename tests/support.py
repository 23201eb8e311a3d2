"""Test helpers for comparing results as multisets of plain tuples."""

import math
import uuid
from collections import Counter
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from tableferry.frames import create_local_df


def plain(value):
    """Normalize a value to a hashable form in which NaNs compare equal."""
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset for order-insensitive comparison."""
    return Counter(map(plain, rows.collect() if hasattr(rows, "collect") else rows))


def read_records(data_dir, table):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate a SQL expression with each value as column ``v`` and return the results in input order."""
    df = create_local_df(
        spark, enumerate(values), f"place int, v {data_type}"
    ).repartition(2)
    return [
        plain(result)
        for _, result in sorted(df.selectExpr("place", expression).collect())
    ]


def physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, it reflects adaptive query execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the number of shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    action()
    sc.setJobGroup("", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    row_count = 0
    for stage_id in stage_ids:
        # In a long-running session, skipped stages are soon evicted from the status store.
        with suppress(Py4JJavaError):
            row_count += store.lastStageAttempt(stage_id).shuffleWriteRecords()
    return row_count
