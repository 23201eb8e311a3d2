"""Encode and decode fields in the target's bulk-load format, ``COPY ... (FORMAT text)``."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions import binary, temporal
from tableferry.functions.sql import literal, matches
from tableferry.functions.text import is_keyword, replace_each

FIELD_SEPARATOR = "\t"
LINE_END = "\n"
NULL_MARKER = r"\N"

# Maps special characters to their escape sequences. The backslash must be replaced first.
ESCAPE_SEQUENCES = {
    "\\": r"\\",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\v": r"\v",
}

# Temporary placeholders for unescaped characters that later replacements would misinterpret.
# They start with a tab, which never appears in an escaped field.
_PLACEHOLDERS = {"\\": "\t1", "\t": "\t0"}

_FLOAT_PATTERN = r"-?(?:\d++(?:\.\d++)?(?:[eE][-+]?\d++)?|Infinity)|NaN"


def escape(text: str, keep_nul: bool = False) -> str:
    """Escape backslashes and control characters that would corrupt a row. Drop NULs unless ``keep_nul`` is set."""
    return replace_each(
        text, (ESCAPE_SEQUENCES if keep_nul else {**ESCAPE_SEQUENCES, "\0": ""}).items()
    )


def encode_null(field: str) -> str:
    """Replace null with the null marker."""
    return f"coalesce({field}, {literal(NULL_MARKER)})"


def encode_binary_field(value: str) -> str:
    """Encode bytes as a hex field with the leading backslash escaped."""
    return binary.to_hex_text(value, prefix="\\" + binary.HEX_PREFIX)


def unescape(field: str) -> str:
    """Unescape a field from left to right. The null marker becomes null; unknown escapes lose their backslash."""
    replacements = [
        (escaped, _PLACEHOLDERS.get(char, char))
        for char, escaped in ESCAPE_SEQUENCES.items()
    ]
    replacements.append(("\\", ""))
    replacements.extend(
        (placeholder, char) for char, placeholder in _PLACEHOLDERS.items()
    )
    backslash = literal("\\")
    return f"""CASE
        WHEN NOT contains({field}, {backslash}) THEN {field}
        WHEN {field} <> {literal(NULL_MARKER)} THEN {replace_each(field, replacements)}
    END"""


def is_minus_infinity(text: str) -> str:
    """Check whether unescaped text is ``-INFINITY``, which represents a zero date; false for null."""
    return f"coalesce({is_keyword(text, temporal.MINUS_INFINITY)}, false)"


def parse(text: str, data_type: DataType) -> str:
    """Strictly parse unescaped text as ``data_type``; null unless it is well formed and fits without rounding."""
    match data_type:
        case StringType():
            return text
        case BinaryType():
            return binary.from_hex_text(text)
        case IntegralType():
            well_formed = matches(text, r"-?\d++")
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(?:\.\d{{1,{scale}}})?" if scale else ""
            well_formed = matches(
                text, rf"-?\d{{1,{max(precision - scale, 1)}}}{fraction}"
            )
        case FloatType() | DoubleType():
            well_formed = matches(text, _FLOAT_PATTERN)
        case BooleanType():
            well_formed = matches(text, "t|f|true|false")
        case DateType():
            well_formed = temporal.is_date(text)
        case TimestampNTZType() | TimestampType():
            well_formed = temporal.is_timestamp(text)
        case _:
            raise TypeError(
                f"bulk-load text has no form for {data_type.simpleString()}"
            )
    return f"if({well_formed}, try_cast({text} AS {data_type.simpleString()}), NULL)"
