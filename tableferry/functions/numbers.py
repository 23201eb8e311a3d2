"""Validate and format numeric strings, including decimals that exceed Spark's maximum precision."""

from __future__ import annotations

from tableferry.functions.sql import first_matching_label, matches

MAX_DECIMAL_DIGITS = 38
BYTES_PER_MEGABYTE = 1048576

_DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"


def is_decimal_text(text: str) -> str:
    """Check whether the text consists of digits with an optional minus sign and an optional fractional part."""
    return matches(text, _DECIMAL_PATTERN)


def fits_integer_digits(text: str, digits: int) -> str:
    """Check whether the text is a decimal with magnitude below ``10 ** digits``. Supports input of any length."""
    return matches(text, rf"-?(?=\d)0*+\d{{0,{digits}}}(?:\.\d++)?")


def classify_decimal_cast(text: str, precision: int, scale: int) -> str:
    """Classify a string-to-decimal cast as exact, null, malformed, too_large or too_precise."""
    within_scale = matches(text, rf"-?\d++(?:\.\d{{0,{scale}}}+0*+)?")
    return first_matching_label(
        {
            "null": f"{text} IS NULL",
            "malformed": f"NOT {is_decimal_text(text)}",
            "too_large": f"NOT {fits_integer_digits(text, precision - scale)}",
            "too_precise": f"NOT {within_scale}",
        },
        otherwise="exact",
    )


def to_megabytes(size_bytes: str) -> str:
    """Convert bytes to megabytes, rounded half up to two decimal places."""
    return f"CAST(CAST({size_bytes} AS decimal(26,0)) / {BYTES_PER_MEGABYTE} AS decimal(20,2))"


def to_plain_string(number: str) -> str:
    """Convert a number to a string. Unlike ``cast``, this formats decimals without an exponent in any session mode."""
    return f"try_cast({number} AS string)"


def to_fixed_point_string(number: str, scale: int) -> str:
    """Format a double's shortest decimal form as fixed-point, rounded half away from zero to ``scale`` places."""
    fits_decimal = f"abs({number}) < 1e{min(15, MAX_DECIMAL_DIGITS - scale - 1)}"
    rounded = to_plain_string(
        f"CAST({number} AS decimal({MAX_DECIMAL_DIGITS},{scale}))"
    )
    return f"""CASE
        WHEN {fits_decimal} THEN {rounded}
        WHEN isnan({number}) OR abs({number}) = double('Infinity') THEN string({number})
        WHEN {number} IS NOT NULL THEN concat(if({number} < 0, '-', ''), {_format_large_double(f"abs({number})", scale)})
    END"""


def _format_large_double(magnitude: str, scale: int) -> str:
    """Format a double that may overflow every decimal type, using the fewest significant digits that round-trip."""
    sci_15, sci_16, sci_17 = (
        f"format_string('%.{digits - 1}e', double({magnitude}))"
        for digits in (15, 16, 17)
    )
    shortest = f"CASE {magnitude} WHEN double({sci_15}) THEN {sci_15} WHEN double({sci_16}) THEN {sci_16} ELSE {sci_17} END"
    integer_digits = f"int(substring_index({shortest}, 'e', -1)) + 1"
    digits = f"rpad(replace(substring_index({shortest}, 'e', 1), '.', ''), {integer_digits} + {scale}, '0')"
    return f"regexp_replace({digits}, '.{{{scale}}}$', '.$0')" if scale else digits
