"""Strict JSON validation (RFC 8259).

Spark's variant parser is the fast path for most input, but it rejects some valid JSON: duplicate keys, very long
numbers and very deep nesting. Rejected input is therefore validated against the grammar, with three checks
that take roughly linear time at any depth: token syntax, token order and bracket balance.
All regex quantifiers are possessive, so long input causes neither backtracking nor stack growth.
"""

from __future__ import annotations

from tableferry.functions.sql import is_in, literal, map_lookup, matches
from tableferry.functions.text import replace_each

INVALID = "invalid"

_WHITE_SPACE = " \t\n\r"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_UNQUOTED_VALUE_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?|true|false|null"
)
_TOKENS_PATTERN = (
    rf"(?:[{_WHITE_SPACE}\[\]{{}},:]++|{_STRING_PATTERN}|{_UNQUOTED_VALUE_PATTERN})*+"
)

# Reduce JSON to its structure: scalars and empty containers become 0, and each key merges with the preceding
# delimiter. For example, {"a":[1,"x"],"b":{}} becomes <[0,0];0}.
_STRUCTURE_REWRITES = (
    (_STRING_PATTERN, '"'),
    (_UNQUOTED_VALUE_PATTERN, "0"),
    (f"[{_WHITE_SPACE}]++", ""),
    (r"\[\]|\{\}", "0"),
    (r'\{":', "<"),
    (',":', ";"),
    ('"', "0"),
)
_STRUCTURE_VALUE_PATTERN = r"[\[<]*+0[\]}]*+"
_STRUCTURE_PATTERN = f"{_STRUCTURE_VALUE_PATTERN}(?:[,;]{_STRUCTURE_VALUE_PATTERN})*+"

# Maps the first character of a valid value to its JSON type; any other character starts a number.
_KIND_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def json_kind(text: str) -> str:
    """Return the top-level JSON type (object, array, string, number, boolean, null), or ``invalid``."""
    first_character = (
        f"substring(trim(LEADING {literal(_WHITE_SPACE)} FROM {text}), 1, 1)"
    )
    kind = f"coalesce({map_lookup(first_character, _KIND_BY_FIRST_CHAR)}, 'number')"
    return f"CASE WHEN {is_json(text)} THEN {kind} WHEN {text} IS NOT NULL THEN {literal(INVALID)} END"


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value."""
    structure = text
    for pattern, replacement in _STRUCTURE_REWRITES:
        structure = (
            f"regexp_replace({structure}, {literal(pattern)}, {literal(replacement)})"
        )
    well_formed = f"exists(array({structure}), outline -> {matches('outline', _STRUCTURE_PATTERN)} AND {_has_balanced_brackets('outline')})"
    return f"({parses_as_variant(text)} OR {matches(text, _TOKENS_PATTERN)} AND {well_formed})"


def parses_as_variant(text: str) -> str:
    """Check whether the variant parser accepts the text. Some valid JSON fails, but invalid JSON never passes.

    The parser ignores trailing text, so the value is wrapped in an array and followed by its hash as a sentinel.
    It also accepts some non-ASCII letters as hex digits in Unicode escapes, so potentially affected input is skipped.
    """
    unicode_escape = literal(r"\u")
    safe_to_parse = f"(NOT contains({text}, {unicode_escape}) OR octet_length({text}) = length({text}))"
    wrapped = f"concat('[', {text}, ',', xxhash64({text}), ']')"
    return f"({safe_to_parse} AND try_variant_get(try_parse_json({wrapped}), '$[1]', 'bigint') <=> xxhash64({text}))"


def _has_balanced_brackets(structure: str) -> str:
    """Check whether brackets are balanced, treating each separator as closing and reopening its container.

    At each nesting level, the n-th closing bracket matches the n-th opening one. A bracket's level is derived from
    its position and its rank among the opening (or closing) brackets, so no stack is needed.
    """
    brackets = replace_each(structure, {"0": "", ",": "][", ";": "}<"}.items())
    indexed = f"transform(split({brackets}, ''), (mark, place) -> struct(place, mark))"

    def sort_by_level(chars: str, level: str, output_level: str) -> str:
        filtered = f"filter({indexed}, bracket -> {is_in('bracket.mark', chars)})"
        ranked = f"transform({filtered}, (bracket, rank) -> struct({level} AS level, bracket))"
        return f"transform(sort_array({ranked}), found -> array({output_level}, instr('{chars}', found.bracket.mark)))"

    # Only closing brackets can output a negative level, so negative levels never match.
    opening = sort_by_level(
        "[<", "2 * rank - bracket.place", output_level="abs(found.level)"
    )
    closing = sort_by_level(
        "]}", "bracket.place - 2 * rank - 1", output_level="found.level"
    )
    return f"{opening} = {closing}"
