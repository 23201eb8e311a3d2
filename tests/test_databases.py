"""Tests for database reads and writes, using embedded Derby in place of database servers."""

import uuid
import zlib

import duckdb
import pytest
from tableferry.plans.publish import publish
from tableferry.sources import mysql
from tableferry.specs import ColumnSpec, TableSpec

TABLE_DDL = 'CREATE TABLE t ("k" BIGINT, "n" INT, "note" CLOB)'
ROWS = [(7 if n % 2 else n * n, n, "a\0b") for n in range(200)] + [
    (None, 1, ""),
    (7, None, None),
] * 2


@pytest.mark.parametrize(
    "declared, expression",
    [
        ("datetime(6)", "CAST(c AS CHAR) AS c"),
        ("decimal(65,30)", "CAST(c AS CHAR) AS c"),
        ("decimal(38,2)", "c"),
        ("bit(12)", "CAST(c AS UNSIGNED) AS c"),
        ("point", "ST_AsWKB(c) AS c"),
        ("enum('point','date')", "c"),
    ],
)
def test_source_expression_converts_unsafe_types_on_server(declared, expression):
    assert mysql.source_expression(ColumnSpec("c", declared), "c") == expression


def create_table(database, table_name, df):
    """Create and populate a table with raw SQL, since Spark writes strings as CLOB, which Derby can't compare."""

    def to_sql_literal(value):
        if isinstance(value, str):
            return "'" + value.replace("'", "''") + "'"
        return "NULL" if value is None else str(value)

    column_defs = (
        f'"{column}" {data_type.replace("string", "varchar(200)")}'
        for column, data_type in df.dtypes
    )
    database.execute(f"CREATE TABLE {table_name} ({', '.join(column_defs)})")
    for row in df.collect():
        database.execute(
            f"INSERT INTO {table_name} VALUES ({', '.join(map(to_sql_literal, row))})"
        )


def test_strips_fractional_seconds_from_zero_dates(frame):
    zero_date = "0000-00-00 00:00:00.000000"
    valid_date = "2020-01-01 00:00:00.000"
    df = frame(
        "at string, note string", (zero_date, zero_date), (valid_date, valid_date)
    )
    result_df = mysql.normalise_zero_dates(
        df, TableSpec("t", (ColumnSpec("at", "datetime(6)"),))
    )
    assert dict(result_df.collect()) == {
        "0000-00-00 00:00:00": zero_date,
        valid_date: valid_date,
    }
