"""Read catalog metadata and table data from a live MySQL or MariaDB server."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.catalog.describe import describe_tables
from tableferry.catalog.model import SCHEMAS, Catalog
from tableferry.concurrency import run_concurrently
from tableferry.frames import with_sql_columns, materialise
from tableferry.functions.numbers import MAX_DECIMAL_DIGITS
from tableferry.functions.sql import aliased, is_in, quoted
from tableferry.functions.temporal import ZERO_DATES
from tableferry.sources.jdbc import Database
from tableferry.specs import ColumnSpec, TableSpec

ROWS_PER_RANGE = 1_000_000

# Ranges read by each connection per batch. A restart may have to re-extract a whole batch.
RANGES_PER_CONNECTION = 10

# Types that round-trip exactly over JDBC and whose sort order is consistent with their comparison order.
_PARTITIONABLE_TYPES = (
    "tinyint",
    "smallint",
    "mediumint",
    "int",
    "bigint",
    "decimal",
    "char",
    "varchar",
    "binary",
    "varbinary",
)


def read_catalog(
    server: Database, configs: DataFrame, db_names: Sequence[str]
) -> Catalog:
    """Snapshot the catalog of the given databases from the server's information schema."""

    def read_metadata(view: str, schema_col: str = "TABLE_SCHEMA") -> DataFrame:
        rows = server.query(f"SELECT * FROM INFORMATION_SCHEMA.{view}")
        return rows.filter(is_in(schema_col, db_names)).withColumnRenamed(
            schema_col, "db_name"
        )

    catalog_dfs = {
        "catalog_tables": _with_definitions(
            read_metadata("TABLES"), read_metadata("VIEWS")
        ),
        "catalog_columns": read_metadata("COLUMNS"),
        "catalog_indexes": _index_rows(read_metadata("STATISTICS")),
        "catalog_key_usage": read_metadata("KEY_COLUMN_USAGE").selectExpr(
            "*", "REFERENCED_TABLE_SCHEMA referenced_db_name"
        ),
        "catalog_ref_rules": read_metadata(
            "REFERENTIAL_CONSTRAINTS", schema_col="CONSTRAINT_SCHEMA"
        ),
    }
    return Catalog(
        configs,
        *run_concurrently(
            server.spark,
            *(partial(_cast_and_materialise, *item) for item in catalog_dfs.items()),
        ),
    )


def _with_definitions(tables_df: DataFrame, views_df: DataFrame) -> DataFrame:
    definition_expr = "concat('CREATE VIEW `', replace(TABLE_NAME, '`', '``'), '` AS ', nullif(VIEW_DEFINITION, ''))"
    definitions_df = views_df.selectExpr(
        "db_name", "TABLE_NAME", f"{definition_expr} AS create_view"
    )
    return tables_df.join(definitions_df, ["db_name", "TABLE_NAME"], "left")


def _index_rows(statistics_df: DataFrame) -> DataFrame:
    """Number index rows in server order: primary key first, then unique keys. Older servers lack expression indexes."""
    return statistics_df.selectExpr(
        "*",
        "INDEX_NAME AS key_name",
        "SUB_PART AS prefix_length",
        f"{'EXPRESSION' if 'EXPRESSION' in statistics_df.columns else 'NULL'} AS key_expression",
        """row_number() OVER (
            PARTITION BY db_name, TABLE_NAME ORDER BY INDEX_NAME <> 'PRIMARY', NON_UNIQUE, INDEX_NAME, SEQ_IN_INDEX
        ) AS listing_no""",
    )


def _cast_and_materialise(name: str, rows: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    cast_exprs = (
        aliased(f"CAST({column.name} AS {column.dataType.simpleString()})", column.name)
        for column in schema
    )
    return materialise(rows.selectExpr(*cast_exprs), name)


def source_expression(column: ColumnSpec, name: str) -> str:
    """Return a column's server-side SELECT expression, converting values that JDBC would reject or corrupt."""
    declaration = column.declaration
    exceeds_precision = declaration.base in (
        "decimal",
        "numeric",
    ) and declaration.sizes[:1] > (MAX_DECIMAL_DIGITS,)
    if (
        declaration.value_class == "datetime"
        or declaration.base in ("time", "json")
        or exceeds_precision
    ):
        return f"CAST({name} AS CHAR) AS {name}"
    if declaration.base in ("bit", "year"):
        return f"CAST({name} AS UNSIGNED) AS {name}"
    return (
        f"ST_AsWKB({name}) AS {name}" if declaration.value_class == "spatial" else name
    )


class DatabaseSource:
    """Reads the tables of one database, each in parallel range partitions regardless of which keys it has."""

    def __init__(
        self,
        server: Database,
        catalog: Catalog,
        db_name: str,
        rows_per_range: int = ROWS_PER_RANGE,
    ) -> None:
        self._server = server
        self._db_name = db_name
        self._rows_per_range = rows_per_range
        db_catalog = catalog.of_database(db_name)
        self._tables = describe_tables(db_catalog.columns)
        leading_cols_df = db_catalog.indexes.filter(
            "seq_in_index = 1 AND index_type = 'BTREE' AND prefix_length IS NULL"
        )
        self._indexed = (
            leading_cols_df.orderBy("non_unique", "listing_no")
            .select("table_name", "column_name")
            .collect()
        )

    def count(self, name: str) -> int:
        """Count a table's rows on the server."""
        return self._server.count(self._qualified(name))

    def read(self, name: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table, explicitly selecting each column with its :func:`source_expression`."""
        select_exprs = (
            source_expression(column, self._server.quote(column.name))
            for column in self._tables[name].columns
        )
        rows = self._server.query(
            f"SELECT {', '.join(select_exprs)} FROM {self._qualified(name)}", predicates
        )
        return normalise_zero_dates(rows, self._tables[name])

    def predicates(self, name: str) -> list[str]:
        """Return predicates that range-partition a table on the leading column of its most selective B-tree index."""
        table = self._tables[name]
        indexed_cols = (
            table.column(column)
            for table_name, column in self._indexed
            if table_name == name
        )
        partition_col = next(
            (
                column.name
                for column in indexed_cols
                if column.declaration.base in _PARTITIONABLE_TYPES
            ),
            None,
        )
        columns = [column.name for column in table.columns]
        return self._server.divide(
            self._qualified(name), columns, partition_col, self._rows_per_range
        )

    def portions(self, name: str, start: int = 0) -> Iterator[DataFrame]:
        """Extract batches of ranges to the shared folder, so the source is read once and all steps see the same rows."""
        batch_size = self._server.max_connections * RANGES_PER_CONNECTION
        for ranges in batched(self.predicates(name)[start * batch_size :], batch_size):
            yield materialise(self.read(name, list(ranges)), "extract")

    def _qualified(self, name: str) -> str:
        return self._server.quote(self._db_name, name)


def normalise_zero_dates(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Strip the fractional seconds the server adds to a zero ``datetime(6)``, so it is recognised as a zero date."""
    date_cols = [
        column.name
        for column in table.columns
        if column.declaration.value_class == "datetime"
    ]
    exprs = {
        name: f"regexp_replace({quoted(name)}, '^({ZERO_DATES[1]})[.]0+$', '$1')"
        for name in date_cols
    }
    return with_sql_columns(rows, **exprs) if exprs else rows
