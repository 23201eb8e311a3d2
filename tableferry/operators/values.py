"""Convert or classify individual columns whose source type has no Spark equivalent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DecimalType

from tableferry.frames import with_sql_columns
from tableferry.functions import binary, json_text, numbers, temporal, text
from tableferry.functions.sql import pushdown_barrier, first_matching_label, quoted
from tableferry.operators.conform import columns_of_type


def narrow_decimals(
    df: DataFrame, column: str, target_type: DecimalType, result: str
) -> DataFrame:
    """Add a ``verdict`` for each decimal string, and its cast value as ``result`` where the cast is lossless."""
    classified_df = with_sql_columns(
        df,
        verdict=numbers.classify_decimal_cast(
            quoted(column), target_type.precision, target_type.scale
        ),
    )
    return with_sql_columns(
        classified_df,
        **{
            result: f"if(verdict = 'exact', CAST({quoted(column)} AS {target_type.simpleString()}), NULL)"
        },
    )


def convert_long_times(df: DataFrame, column: str, result: str) -> DataFrame:
    """Convert a source TIME to seconds as ``result``, and add a ``verdict`` on which type can represent it."""
    seconds_df = with_sql_columns(
        df, **{result: temporal.source_time_to_seconds(quoted(column))}
    )
    return with_sql_columns(
        seconds_df, verdict=temporal.classify_source_time(quoted(result))
    )


def split_set(df: DataFrame, column: str, members: Sequence[str]) -> DataFrame:
    """Split a SET column into its declared ``members`` and its ``unknown_members``."""
    return with_sql_columns(
        df,
        members=text.declared_set_members(quoted(column), members),
        unknown_members=text.unknown_set_members(quoted(column), members),
    )


def classify_json(df: DataFrame, column: str) -> DataFrame:
    """Add ``json_kind``, determined by strictly parsing the column after stripping NUL characters."""
    cleaned_df = with_sql_columns(df, _json=text.strip_nul(quoted(column)))
    return with_sql_columns(cleaned_df, json_kind=json_text.json_kind("_json")).drop(
        "_json"
    )


def invalid_json(df: DataFrame, column: str) -> DataFrame:
    """Return the rows that :func:`classify_json` classifies as invalid.

    The fast pre-filter is a separate step so that it runs as compiled code.
    """
    candidates = df.filter(f"NOT {json_text.parses_as_variant(quoted(column))}")
    cleaned_df = with_sql_columns(
        candidates, _json=pushdown_barrier(text.strip_nul(quoted(column)))
    )
    return cleaned_df.filter(f"NOT {json_text.is_json('_json')}").drop("_json")


def decode_hex_columns(df: DataFrame) -> DataFrame:
    """Decode hex text in every binary column, leaving other values unchanged.

    Adds a ``<column>_outcome`` of decoded, null or not_hex, since this can't be inferred from the resulting bytes.
    """
    update_exprs = {}
    for name in columns_of_type(df, BinaryType):
        column_expr = quoted(name)
        decoded_expr = binary.from_stored_hex(column_expr)
        update_exprs[name] = f"coalesce({decoded_expr}, {column_expr})"
        update_exprs[f"{name}_outcome"] = first_matching_label(
            {"null": f"{column_expr} IS NULL", "not_hex": f"{decoded_expr} IS NULL"},
            otherwise="decoded",
        )
    return with_sql_columns(df, **update_exprs)


def encode_hex_columns(df: DataFrame) -> DataFrame:
    """Encode every binary column as hex text, to match a table that has not been decoded yet."""
    binary_columns = columns_of_type(df, BinaryType)
    return with_sql_columns(
        df,
        **{
            name: f"binary({binary.to_hex_text(quoted(name))})"
            for name in binary_columns
        },
    )
