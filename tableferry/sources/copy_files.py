"""Encode rows as bulk-load (COPY) text and decode it into typed rows. Neither direction requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions import copy_text, numbers, temporal
from tableferry.functions.sql import (
    aliased,
    any_of,
    pushdown_barrier,
    first_matching_label,
    literal,
    quoted,
)
from tableferry.sources.store import StoredTable
from tableferry.specs import ColumnSpec, TableSpec

FIELD_COUNT_ERROR = "field_count"

_DATE_TYPES = (DateType, TimestampNTZType, TimestampType)


class CopyTextTable(StoredTable):
    """A table of bulk-load lines, stored as UTF-8 text files that ``COPY ... FROM`` can read."""

    file_format = "text"
    file_options = {"lineSep": copy_text.LINE_END}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder of COPY text, returning each ``line`` with its source ``file_path``."""
    text_df = spark.read.text(path, lineSep=copy_text.LINE_END)
    return text_df.selectExpr("_metadata.file_path AS file_path", "value AS line")


def encode_rows(df: DataFrame, table: TableSpec, keep_nul: bool = False) -> DataFrame:
    """Encode each row as a COPY ``line``, normalising each value by the class of its declared type.

    NUL characters are stripped from text unless ``keep_nul`` is set, as it is for non-UTF-8 sources.
    """
    field_exprs = (
        copy_text.encode_null(
            _encode_field(table.column(field.name), field.dataType, keep_nul)
        )
        for field in df.schema
    )
    return df.selectExpr(
        f"concat_ws({literal(copy_text.FIELD_SEPARATOR)}, {', '.join(field_exprs)}) AS line"
    )


def _encode_field(column: ColumnSpec, data_type: DataType, keep_nul: bool) -> str:
    value = quoted(column.name)
    declaration = column.declaration
    match data_type:
        case BinaryType():
            return copy_text.encode_binary_field(value)
        case IntegralType() if declaration.value_class == "bit":
            return f"bin({value})"
        case FloatType() | DoubleType() if len(declaration.sizes) == 2:
            return numbers.to_fixed_point_string(value, scale=declaration.sizes[1])
        case NumericType():
            return numbers.to_plain_string(value)
    text = f"string({value})"
    escaped = copy_text.escape(text, keep_nul)
    if declaration.value_class == "datetime":
        return f"if({temporal.is_zero_date(text)}, {literal(temporal.MINUS_INFINITY)}, {escaped})"
    return escaped


def decode_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line``, adding a ``record`` struct with the schema's columns and an ``error`` column.

    The error is ``field_count``, or the name of the first column that fails to parse or is null despite
    being non-nullable. The record is only valid when the error is null. In the record, each date column
    is followed by a ``<name>_zero`` flag that distinguishes a zero date from null.
    """
    passthrough_cols = [quoted(name) for name in lines_df.columns]
    text_exprs = []
    value_exprs = []
    record_fields = []
    error_conditions = {}
    for position, column in enumerate(schema):
        text_col = f"_text_{position}"
        value_col = f"_value_{position}"
        text_exprs.append(
            aliased(copy_text.unescape(f"get(_fields, {position})"), text_col)
        )
        value_exprs.append(
            aliased(copy_text.parse(text_col, column.dataType), value_col)
        )
        record_fields.append(aliased(value_col, column.name))
        parse_failed = f"{value_col} IS NULL AND {text_col} IS NOT NULL"
        if isinstance(column.dataType, _DATE_TYPES):
            record_fields.append(
                aliased(
                    copy_text.is_minus_infinity(text_col),
                    temporal.zero_date_flag_name(column.name),
                )
            )
            parse_failed += f" AND NOT {copy_text.is_minus_infinity(text_col)}"
        error_conditions[column.name] = (
            parse_failed
            if column.nullable
            else any_of([parse_failed, f"{text_col} IS NULL"])
        )
    error_expr = f"if(size(_fields) <> {len(schema)}, {literal(FIELD_COUNT_ERROR)}, {first_matching_label(error_conditions)})"
    return (
        lines_df.selectExpr(
            "*", f"split(line, {literal(copy_text.FIELD_SEPARATOR)}) AS _fields"
        )
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr("*", aliased(pushdown_barrier(error_expr), "error"))
        .selectExpr(
            *passthrough_cols, f"struct({', '.join(record_fields)}) AS record", "error"
        )
    )


def get_valid_rows(decoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` followed by the record fields for lines that :func:`decode_lines` could parse."""
    return decoded_df.filter("error IS NULL").selectExpr(
        *map(quoted, passthrough_cols), "record.*"
    )


def get_invalid_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the raw lines that :func:`decode_lines` could not parse, with their errors."""
    return decoded_df.filter("error IS NOT NULL").drop("record")
