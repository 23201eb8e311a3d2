"""Map source column definitions to their target equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.catalog.model import COLUMN_KEY, TABLE_KEY
from tableferry.catalog.naming import with_target_names
from tableferry.frames import aggregate, with_sql_columns, lookup_join
from tableferry.functions import declarations
from tableferry.functions.sql import is_in
from tableferry.functions.text import ascii_lower
from tableferry.typemap import DEFAULT_TYPE_MAP, UTF8_CHARSETS, TypeMap

_BASE = declarations.base_type("column_type")


def with_target_type(
    columns: DataFrame, type_map: TypeMap = DEFAULT_TYPE_MAP
) -> DataFrame:
    """Add ``target_type``, which is null if the source type is missing from ``type_map``."""
    base_type_df = with_sql_columns(columns, _base=_BASE)
    return with_sql_columns(
        base_type_df,
        target_type=declarations.target_type("column_type", "_base", type_map),
    ).drop("_base")


def with_value_class(columns: DataFrame) -> DataFrame:
    """Add ``value_class``, which determines how the column's values are normalized."""
    return with_sql_columns(columns, value_class=declarations.value_class(_BASE))


def with_target_default(columns: DataFrame) -> DataFrame:
    """Add ``default_sql``, the column's default expression in the target SQL dialect."""
    return with_sql_columns(
        columns, default_sql=declarations.target_default("column_default", _BASE)
    )


def validate_defaults(
    columns: DataFrame, type_map: TypeMap = DEFAULT_TYPE_MAP
) -> DataFrame:
    """Return each column that has a default, with a ``verdict`` on whether the default is valid in the target."""
    verdict_expr = declarations.classify_default(
        "column_default", "column_type", "_base", "target_type"
    )
    defaults_df = with_sql_columns(
        with_target_type(columns.filter("column_default IS NOT NULL"), type_map),
        _base=_BASE,
    )
    return defaults_df.selectExpr(
        *COLUMN_KEY, "column_type", "column_default", f"{verdict_expr} AS verdict"
    )


def classify_columns(configs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each column's value class and whether it needs hex decoding or NUL character stripping."""
    charsets_df = configs.selectExpr(
        "db_name", f"{is_in(ascii_lower('source_charset'), UTF8_CHARSETS)} AS is_utf8"
    )
    return lookup_join(with_value_class(columns), charsets_df, ["db_name"]).selectExpr(
        *COLUMN_KEY,
        "value_class",
        "value_class IN ('binary', 'spatial') AS needs_decoding",
        "value_class = 'text' AND is_utf8 IS TRUE AS strips_nul",
    )


def enum_members(columns: DataFrame) -> DataFrame:
    """Return one row per member of each ENUM or SET column, numbered from 1."""
    members_df = columns.filter("column_type RLIKE '(?i)^(enum|set)[(]'").selectExpr(
        *COLUMN_KEY,
        f"{_BASE} AS kind",
        f"posexplode({declarations.quoted_members('column_type')}) AS (place, text)",
    )
    member_expr = declarations.unquote_member("text")
    return members_df.selectExpr(
        *COLUMN_KEY, "place + 1 AS member_no", "kind", f"{member_expr} AS member"
    )


def identity_specs(configs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each table's first auto-increment column and the name of its target sequence."""
    identity_df = aggregate(
        columns.filter("extra = 'auto_increment'"),
        TABLE_KEY,
        column_name="min(struct(ordinal_position, column_name)).column_name",
    )
    return with_sql_columns(
        with_target_names(identity_df, configs),
        sequence_name="concat(target_table, '_', target_column, '_seq')",
    )
