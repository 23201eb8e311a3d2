"""Parse declared column types and defaults, and translate them to the target dialect."""

from __future__ import annotations

from tableferry import typemap
from tableferry.functions import temporal
from tableferry.functions.binary import HEX_PAIRS_PATTERN, HEX_PREFIX
from tableferry.functions.json_text import is_json
from tableferry.functions.sql import (
    any_of,
    array_of,
    first_matching_label,
    is_in,
    literal,
    map_lookup,
    matches,
)
from tableferry.functions.text import ascii_lower, replace_each, target_literal
from tableferry.typemap import TypeMap

# Defaults that are source SQL keywords rather than literals, with their target equivalents.
NULL_DEFAULTS = ("NULL", "null")
LOCAL_CLOCK_DEFAULTS = r"CURRENT_DATE|CURRENT_TIME|CURRENT_TIMESTAMP(?:\([0-9]\))?|LOCALTIME|LOCALTIMESTAMP"
UTC_CLOCK_DEFAULTS = {
    "UTC_DATE": "(CURRENT_DATE AT TIME ZONE 'UTC')",
    "UTC_TIME": "(CURRENT_TIME AT TIME ZONE 'UTC')",
    "UTC_TIMESTAMP": "(NOW() AT TIME ZONE 'UTC')",
}
BIT_DEFAULT_PATTERN = "b'([01]+)'"

_INTEGER_TARGETS = ("smallint", "int", "bigint")


def base_type(declared_type: str) -> str:
    """Extract the base type: the leading letters of the declaration, lower-cased."""
    return ascii_lower(
        f"regexp_extract({declared_type}, {literal(typemap.BASE_PATTERN)}, 1)"
    )


def value_class(base: str) -> str:
    """Map a base type to its normalisation class: numeric, bit, datetime, binary, spatial or text."""
    return f"coalesce({map_lookup(base, typemap.VALUE_CLASS_OF_BASE)}, 'text')"


def target_type(declared_type: str, base: str, type_map: TypeMap) -> str:
    """Translate a declared type to the target type; null if the base type is not in ``type_map``."""
    needs_widening = f"arrays_overlap(split({declared_type}, ' '), {array_of(typemap.WIDENING_MODIFIERS)})"
    mapped_type = map_lookup(
        base, {name: rule.target for name, rule in type_map.items()}
    )
    widened_type = map_lookup(
        base, {name: rule.widened or rule.target for name, rule in type_map.items()}
    )
    keeps_arguments = is_in(
        base, [name for name, rule in type_map.items() if rule.keeps_arguments]
    )
    arguments = f"regexp_extract({declared_type}, {literal(typemap.BASE_PATTERN)}, 2)"
    target = f"concat(if({needs_widening}, {widened_type}, {mapped_type}), if({keeps_arguments}, {arguments}, ''))"
    return replace_each(target, typemap.ZERO_LENGTH_TYPES.items())


def quoted_members(declared_type: str) -> str:
    """Extract enum or set members as an array, keeping their quotes. Parsing stops at an unterminated string."""
    pattern = rf"\G[^']*+('{typemap.ENUM_MEMBER_PATTERN}')"
    return f"regexp_extract_all({declared_type}, {literal(pattern)}, 1)"


def unquote_member(member: str) -> str:
    """Unquote and unescape a member returned by :func:`quoted_members`."""
    return replace_each(f"substring({member}, 2, length({member}) - 2)", [("''", "'")])


def target_default(default: str, base: str) -> str:
    """Translate a declared default to an expression in the target dialect; never null."""
    special_defaults = {
        **dict.fromkeys(NULL_DEFAULTS, "NULL"),
        **dict.fromkeys(temporal.ZERO_DATES, f"'{temporal.MINUS_INFINITY}'"),
        **UTC_CLOCK_DEFAULTS,
    }
    binary_literal = target_literal(f"concat({literal(HEX_PREFIX)}, {default})")
    return f"""CASE
        WHEN {default} IS NULL THEN 'NULL'
        WHEN {is_in(default, special_defaults)} THEN {map_lookup(default, special_defaults)}
        WHEN {matches(default, LOCAL_CLOCK_DEFAULTS)} OR {base} = 'bit' THEN {default}
        WHEN {is_in(base, typemap.VALUE_CLASSES["binary"])} THEN {binary_literal}
        ELSE {target_literal(default)}
    END"""


def classify_default(default: str, declared_type: str, base: str, target: str) -> str:
    """Return the reason the ``target`` type would reject a :func:`target_default` or a row using it, or ``ok``."""
    length = (
        f"try_cast(regexp_extract({declared_type}, '^[A-Za-z]+[(]([0-9]+)', 1) AS int)"
    )
    scale = f"coalesce(try_cast(regexp_extract({declared_type}, '^[A-Za-z]+[(][0-9]+, *([0-9]+)', 1) AS int), 0)"
    is_member = (
        f"array_contains({quoted_members(declared_type)}, {target_literal(default)})"
    )
    is_time_keyword = any_of(
        [is_in(default, UTC_CLOCK_DEFAULTS), matches(default, LOCAL_CLOCK_DEFAULTS)]
    )
    is_date = any_of(
        [
            temporal.is_zero_date(default),
            f"{temporal.classify_date(default)} = 'valid'",
            is_time_keyword,
        ]
    )
    is_number = matches(default, r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?")
    bits = f"regexp_extract({default}, {literal(BIT_DEFAULT_PATTERN)}, 1)"
    overflow_checks = [
        f"{target} = '{name}' AND try_cast({default} AS {name}) IS NULL"
        for name in _INTEGER_TARGETS
    ]
    overflow_checks.append(
        f"{base} IN ('decimal', 'numeric') AND {_overflows(default, length, scale)}"
    )
    overflow_checks.append(
        f"{target} = 'real' AND abs(try_cast({default} AS float)) = float('inf')"
    )
    overflow_checks.append(
        f"{target} = 'double precision' AND abs(try_cast({default} AS double)) = double('inf')"
    )
    conditions = {
        "ok": is_in(default, NULL_DEFAULTS),
        "not_a_number": f"({value_class(base)} = 'numeric' OR {base} = 'year') AND NOT {is_number}",
        "not_an_integer": f"{is_in(target, _INTEGER_TARGETS)} AND NOT {matches(default, '[-+]?[0-9]+')}",
        "out_of_range": any_of(overflow_checks),
        "not_a_date": f"{value_class(base)} = 'datetime' AND NOT {is_date}",
        "not_a_time": f"{base} = 'time' AND NOT ({temporal.is_time_of_day(default, fractions=True)} OR {is_time_keyword})",
        "not_json": f"{base} = 'json' AND NOT {is_json(default)}",
        "not_hex": f"{value_class(base)} = 'binary' AND NOT {matches(default, HEX_PAIRS_PATTERN)}",
        "not_bits": f"{base} = 'bit' AND NOT {matches(default, BIT_DEFAULT_PATTERN)}",
        "not_a_member": f"{base} = 'enum' AND NOT {is_member}",
        "too_long": f"""{base} IN ('char', 'varchar') AND length({default}) > if({length} = 0, 1, {length})
            OR {base} = 'bit' AND length({bits}) > {length}""",
    }
    return first_matching_label(conditions, otherwise="ok")


def _overflows(number: str, precision: str, scale: str) -> str:
    """Check whether a numeric string has too many integer digits after rounding. Exact unless it has an exponent."""
    int_part, frac_part = (
        f"regexp_extract({number}, '^[-+]?0*([0-9]*)[.]?([0-9]*)', {group})"
        for group in (1, 2)
    )
    rounds_up = f"length({int_part}) = {precision} - {scale} AND {int_part} || {frac_part} >= repeat('9', {precision}) || '5'"
    return f"""CASE
        WHEN {number} RLIKE '[eE]' THEN abs(try_cast({number} AS double)) >= power(10, {precision} - {scale})
        ELSE length({int_part}) > {precision} - {scale} OR {rounds_up}
    END"""
