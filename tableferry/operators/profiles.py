"""Profile tables before migration. Unless noted otherwise, each profile scans once and shuffles only aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    NumericType,
    ShortType,
    StringType,
    StructField,
)

from tableferry.frames import aggregate, with_sql_columns, summary_rows
from tableferry.functions import temporal
from tableferry.functions.copy_text import NULL_MARKER
from tableferry.functions.numbers import to_megabytes
from tableferry.functions.sql import array_of, is_in, literal, quoted
from tableferry.functions.text import NUL, contains_any, strip_nul
from tableferry.operators.conform import columns_of_type

# Size in bytes of each fixed-width type; unlisted types default to 8.
VALUE_BYTES = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
}
DECIMAL_BYTES = 16

DATE_VERDICTS = ("null", "valid", "zero", "half_zero", "impossible", "malformed")

# 2**15 registers give distinct counts a standard error of 0.6%.
_SKETCH_LOG_REGISTERS = 15
# Bounds the error in frequent-key counts to 0.04% of the total value count.
_TRACKED_KEYS = 10_000


def table_size(rows: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count``, total content bytes, largest row's bytes and size in MB."""
    row_sizes = rows.selectExpr(" + ".join(map(_value_bytes, rows.schema)) + " AS size")
    totals = row_sizes.selectExpr(
        "count(*) AS row_count",
        "coalesce(sum(size), 0) AS content_bytes",
        "coalesce(max(size), 0) largest_row_bytes",
    )
    return with_sql_columns(totals, size_mb=to_megabytes("content_bytes"))


def _value_bytes(column: StructField) -> str:
    column_expr = quoted(column.name)
    data_type = column.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({column_expr}), 0L)"
    if not isinstance(data_type, AtomicType):
        raise TypeError(
            f"{column.name} has the nested type {data_type.simpleString()}, which has no set size"
        )
    width = (
        DECIMAL_BYTES
        if isinstance(data_type, DecimalType)
        else VALUE_BYTES.get(type(data_type), 8)
    )
    return f"if({column_expr} IS NULL, 0L, {width}L)"


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute exact counts and min/max values per column, with one scan and one shuffle of the distinct values."""
    # Adding zero normalises -0.0 to 0.0, so equal numbers cast to the same string.
    float_columns = columns_of_type(rows, FloatType, DoubleType)
    string_exprs = ", ".join(
        f"string({quoted(name)}{' + 0D' if name in float_columns else ''})"
        for name in rows.columns
    )
    unpivoted_df = rows.selectExpr(
        f"posexplode(array({string_exprs})) AS (place, value)"
    )
    value_counts = _pad_missing_columns(
        aggregate(unpivoted_df, ["place", "value"], holders="count(*)"), rows.columns
    )

    def restrict_to_type(data_type: type[DataType], expr: str) -> str:
        indices = (
            rows.columns.index(name) for name in columns_of_type(rows, data_type)
        )
        return f"if({is_in('place', indices)}, {expr}, NULL)"

    number_expr = restrict_to_type(NumericType, "nanvl(double(value), NULL)")
    text_expr = restrict_to_type(StringType, "value")
    stats = aggregate(
        with_sql_columns(
            value_counts,
            number=number_expr,
            text=text_expr,
            size=restrict_to_type(BinaryType, "octet_length(value)"),
        ),
        ["place"],
        row_count="sum(holders)",
        null_count="sum(holders) FILTER (WHERE value IS NULL)",
        distinct_count="count(value)",
        min_number="min(number)",
        max_number="max(number)",
        min_text="min(text)",
        max_text="max(text)",
        max_length="bigint(max(coalesce(length(text), size)))",
    )
    return _with_column_names(stats, rows.columns)


def estimate_distinct(rows: DataFrame) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count."""
    hashes = with_sql_columns(
        rows,
        **{
            name: f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL)"
            for name in rows.columns
        },
    )
    summaries = []
    for name in rows.columns:
        non_null_count = f"count({quoted(name)})"
        sketch = f"hll_sketch_agg({quoted(name)}, {_SKETCH_LOG_REGISTERS})"
        summaries.append(
            (
                literal(name),
                non_null_count,
                f"least(hll_sketch_estimate({sketch}), {non_null_count})",
            )
        )
    return summary_rows(
        hashes, summaries, "column_name string, filled bigint, distinct_estimate bigint"
    )


def estimate_value_sizes(rows: DataFrame) -> DataFrame:
    """Return the p50, p90, p99 and maximum value size in bytes for each string or binary column.

    These come from a size histogram, which stays small: a million distinct sizes would take half a terabyte of data.
    """
    column_names = columns_of_type(rows, StringType, BinaryType)
    sizes_expr = f"CAST(array({', '.join(f'octet_length({quoted(name)})' for name in column_names)}) AS array<bigint>)"
    unpivoted_df = rows.selectExpr(f"posexplode({sizes_expr}) AS (place, size)")
    size_counts = aggregate(unpivoted_df, ["place", "size"], holders="count(size)")
    histogram = with_sql_columns(
        _pad_missing_columns(size_counts, column_names),
        up_to="sum(holders) OVER (PARTITION BY place ORDER BY size)",
        filled="sum(holders) OVER (PARTITION BY place)",
    )
    quantiles = {
        f"p{percentile}_bytes": f"min(size) FILTER (WHERE up_to * 100 >= filled * {percentile})"
        for percentile in (50, 90, 99)
    }
    return _with_column_names(
        aggregate(histogram, ["place", "filled"], **quantiles, max_bytes="max(size)"),
        column_names,
    )


def _pad_missing_columns(counts: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Append a zero-count ``place, value, holders`` row per column, so every column appears in the result."""
    return counts.union(
        counts.sparkSession.range(0, len(column_names), 1, 1).selectExpr(
            "int(id)", "NULL", "0"
        )
    )


def _with_column_names(stats: DataFrame, column_names: Sequence[str]) -> DataFrame:
    return stats.selectExpr(
        f"string({array_of(column_names)}[place]) AS column_name", "* EXCEPT (place)"
    )


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find values that make up at least ``min_fraction`` of an integer column, using a frequent-items sketch.

    For fractions down to 0.2%, there are no false negatives and no value below half that fraction is reported.
    """
    threshold = 0.75 * min_fraction
    summaries = [
        (
            literal(name),
            f"count({quoted(name)})",
            f"approx_top_k(bigint({quoted(name)}), {int(2 / min_fraction)}, {_TRACKED_KEYS})"
            f" FILTER (WHERE {quoted(name)} IS NOT NULL)",
        )
        for name in columns
    ]
    schema = "column_name string, filled bigint, top array<struct<key_value bigint, row_estimate bigint>>"
    candidates = summary_rows(rows, summaries, schema).selectExpr(
        "column_name", "filled", "inline(top)"
    )
    hot_keys = candidates.filter(f"row_estimate >= {threshold} * filled")
    return hot_keys.select("column_name", "key_value", "filled", "row_estimate")


def audit_dates(rows: DataFrame, column: str) -> DataFrame:
    """Return the row count and min/max value for each ``verdict`` found in a column of date strings.

    Uses one global aggregation with a filter per verdict, since grouping by verdict would sort the whole column.
    """
    classified_df = rows.selectExpr(
        f"{quoted(column)} AS value",
        f"{temporal.classify_date(quoted(column))} AS verdict",
    )
    summaries = (
        [
            literal(column),
            literal(verdict),
            *(
                f"{agg_expr} FILTER (WHERE verdict = '{verdict}')"
                for agg_expr in ("count(*)", "min(value)", "max(value)")
            ),
        ]
        for verdict in DATE_VERDICTS
    )
    schema = "column_name string, verdict string, row_count bigint, least_value string, greatest_value string"
    return summary_rows(classified_df, summaries, schema).filter("row_count > 0")


def audit_text(rows: DataFrame) -> DataFrame:
    """Count the values in each string column that loading would alter or that would break unescaped bulk-load text."""
    schema = """column_name string, filled bigint, with_nul bigint, nul_characters bigint, with_backslash bigint,
        with_separator bigint, like_null bigint, with_four_bytes bigint"""
    return summary_rows(
        rows, map(_text_audit_exprs, columns_of_type(rows, StringType)), schema
    )


def _text_audit_exprs(column: str) -> list[str]:
    column_expr = quoted(column)
    four_byte_pattern = literal(r"\A[\x{0}-\x{FFFF}]*+.")
    return [
        literal(column),
        f"count({column_expr})",
        f"count_if(contains({column_expr}, {NUL}))",
        f"coalesce(sum(octet_length({column_expr}) - octet_length({strip_nul(column_expr)})), 0)",
        *(
            f"count_if({contains_any(column_expr, characters)})"
            for characters in ("\\", "\t\n\r")
        ),
        f"count_if({column_expr} = {literal(NULL_MARKER)})",
        f"count_if(octet_length({column_expr}) - length({column_expr}) >= 3 AND {column_expr} RLIKE {four_byte_pattern})",
    ]
