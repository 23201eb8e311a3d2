"""Validate column values against their target types and convert them."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from tableferry.functions import numbers, temporal
from tableferry.functions.declarations import (
    BIT_DEFAULT_PATTERN,
    LOCAL_CLOCK_DEFAULTS,
    NULL_DEFAULTS,
    UTC_CLOCK_DEFAULTS,
)
from tableferry.functions.sql import is_in, literal
from tableferry.specs import ColumnSpec
from tableferry.typemap import TypeDeclaration

# Maps each target base type to its Spark type.
SPARK_TYPES = {
    "smallint": ShortType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "real": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "time": StringType(),
    "bit": StringType(),
    "character": StringType(),
    "text": StringType(),
    "json": StringType(),
    "bytea": BinaryType(),
    "geometry": BinaryType(),
}

_INTEGER_BITS = {ShortType(): 16, IntegerType(): 32, LongType(): 64}


def target_spark_type(column: ColumnSpec, stored_type: DataType) -> DataType:
    """Return the target column's Spark type. Unmapped columns and decimals too wide for Spark keep the stored type."""
    target = TypeDeclaration(column.target_type or "")
    if target.base in ("decimal", "numeric") and target.sizes:
        precision, scale = _precision_and_scale(target)
        return (
            DecimalType(precision, scale)
            if precision <= numbers.MAX_DECIMAL_DIGITS
            else stored_type
        )
    return SPARK_TYPES.get(target.base, stored_type)


def may_be_zero_date(column: ColumnSpec, stored_type: DataType) -> bool:
    """Check whether the column is a date or timestamp stored as a string."""
    return column.declaration.value_class == "datetime" and isinstance(
        stored_type, StringType
    )


def type_violation(value: str, column: ColumnSpec, stored_type: DataType) -> str | None:
    """Build a predicate for values that don't fit the target type (false for null), or None if all values fit."""
    fits = _fits_target_type(value, column, stored_type)
    return None if fits is None else f"(({fits}) IS FALSE)"


def reported_type_violation(
    value: str, column: ColumnSpec, stored_type: DataType
) -> str | None:
    """Build the :func:`type_violation` predicate used in reports.

    ``timestamp`` and ``numeric`` values always fit, and ``time`` values may not have fractional seconds.
    """
    if column.declaration.base == "time":
        return type_violation(value, replace(column, declared="time"), stored_type)
    return (
        None
        if column.declaration.base in ("timestamp", "numeric")
        else type_violation(value, column, stored_type)
    )


def enum_violation(value: str, members: tuple[str, ...]) -> str:
    """Build a predicate for values that don't exactly match any enum member; false for null."""
    return f"({is_in(f'string({value})', members)} IS FALSE)"


def converted(
    value: str, column: ColumnSpec, stored_type: DataType, target_type: DataType
) -> str:
    """Convert a value to the target type. Bit values become binary digit strings and zero dates become null."""
    if (
        column.declaration.base == "bit"
        and isinstance(stored_type, NumericType)
        and isinstance(target_type, StringType)
    ):
        return (
            f"bin({value})"
            if isinstance(stored_type, IntegralType)
            else f"conv(string({value}), 10, 2)"
        )
    if may_be_zero_date(column, stored_type):
        return f"if({temporal.is_zero_date(value)}, NULL, try_cast({value} AS {target_type.simpleString()}))"
    return (
        value
        if stored_type == target_type
        else f"try_cast({value} AS {target_type.simpleString()})"
    )


def cast_may_fail(
    column: ColumnSpec, stored_type: DataType, target_type: DataType
) -> bool:
    """Check whether :func:`converted` can lose a value with no :func:`type_violation`, e.g. on rounding overflow."""
    if stored_type == target_type or isinstance(target_type, StringType):
        return False
    if target_type != target_spark_type(column, stored_type):
        return True
    if isinstance(target_type, DecimalType):
        return not (
            isinstance(stored_type, DecimalType)
            and stored_type.scale <= target_type.scale
        )
    return _fits_target_type("value", column, stored_type) is None


def default_value(column: ColumnSpec, target_type: DataType) -> str:
    """Cast the declared default to the target type; null if there is no default or the cast fails."""
    default = column.default
    if default is None or default in NULL_DEFAULTS:
        value = "NULL"
    elif default in UTC_CLOCK_DEFAULTS or re.fullmatch(LOCAL_CLOCK_DEFAULTS, default):
        value = _current_time_text(default)
    elif column.declaration.base == "bit" and (
        bit_match := re.fullmatch(BIT_DEFAULT_PATTERN, default)
    ):
        value = literal(bit_match[1])
    elif column.declaration.value_class == "binary":
        value = f"unhex({literal(default)})"
    else:
        value = literal(default)
    return f"try_cast({value} AS {target_type.simpleString()})"


def _current_time_text(keyword: str) -> str:
    """Return the query start time as a string. Spark uses the same value for every row in the query."""
    now = (
        "convert_timezone('UTC', localtimestamp())"
        if keyword in UTC_CLOCK_DEFAULTS
        else "localtimestamp()"
    )
    if keyword.endswith("DATE"):
        return f"string(date({now}))"
    return (
        f"substring(string({now}), 12, 8)"
        if keyword.endswith("TIME")
        else f"string({now})"
    )


def _fits_target_type(
    value: str, column: ColumnSpec, stored_type: DataType
) -> str | None:
    source = column.declaration
    target = TypeDeclaration(column.target_type or "")
    is_text = isinstance(stored_type, StringType)
    is_number = isinstance(stored_type, NumericType)
    if bits := _INTEGER_BITS.get(SPARK_TYPES.get(target.base)):
        if is_text:
            return f"{value} IS NULL OR try_cast({value} AS {target.base}) IS NOT NULL"
        is_narrowing = is_number and _INTEGER_BITS.get(stored_type, bits + 1) > bits
        return (
            f"{value} BETWEEN {-(2 ** (bits - 1))} AND {2 ** (bits - 1) - 1}"
            if is_narrowing
            else None
        )
    match target.base:
        case "decimal" | "numeric" if target.sizes and (is_text or is_number):
            precision, scale = _precision_and_scale(target)
            return _below_power_of_ten(value, precision - scale, is_text)
        case "character" if target.sizes:
            return f"length({value}) <= {(source.sizes or target.sizes)[0]}"
        case "bit" if target.sizes and is_number:
            return f"{value} BETWEEN 0 AND {2 ** target.sizes[0] - 1}"
        case "time" if is_text:
            return temporal.is_time_of_day(value, fractions=any(target.sizes))
        case "date" if is_text:
            return f"{temporal.is_date(value)} OR {temporal.is_zero_date(value)}"
        case "timestamp" if is_text:
            return f"{temporal.is_timestamp(value)} OR {temporal.is_zero_date(value)}"
    return None


def _below_power_of_ten(value: str, digits: int, is_text: bool) -> str:
    if is_text:
        return numbers.fits_integer_digits(value, digits)
    bound = 10**digits if digits < numbers.MAX_DECIMAL_DIGITS else f"1e{digits}"
    return f"{value} > -{bound} AND {value} < {bound}"


def _precision_and_scale(declaration: TypeDeclaration) -> tuple[int, int]:
    precision, *scale = declaration.sizes
    return precision, scale[0] if scale else 0
