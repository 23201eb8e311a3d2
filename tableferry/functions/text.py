"""String cleaning, case folding and quoting for the target dialect."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from tableferry.functions.sql import any_of, array_of, literal, matches

NUL = "chr(0)"


def strip_nul(text: str) -> str:
    """Remove NUL characters, which the target's text types cannot store. Checking for them first is twice as fast."""
    return f"if(contains({text}, {NUL}), replace({text}, {NUL}, ''), {text})"


def contains_any(text: str, characters: Iterable[str]) -> str:
    """Check whether the text contains any of the characters. Byte searches are much faster than a regex class."""
    return any_of(f"contains({text}, {literal(character)})" for character in characters)


def replace_each(text: str, replacements: Iterable[tuple[str, str]]) -> str:
    """Apply literal string replacements in order."""
    for old, new in replacements:
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def ascii_lower(text: str) -> str:
    """Lower-case ASCII letters only."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def upper_keyword(text: str) -> str:
    """Upper-case text with a fast path for typical ASCII input; the JVM takes seconds to load Unicode case tables."""
    ascii_upper = f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"if(octet_length({text}) = length({text}), {ascii_upper}, upper({text}))"


def is_keyword(text: str, keyword: str) -> str:
    """Check whether the text matches the keyword, ignoring case."""
    return matches(text, f"(?i){keyword}")


def target_identifier(*parts: str) -> str:
    """Build a quoted identifier in the target dialect, such as ``"schema"."table"``; null if any part is null."""
    quoted_parts = (f"""'"', replace({part}, '"', '""'), '"'""" for part in parts)
    return "concat(" + ", '.', ".join(quoted_parts) + ")"


def target_literal(text: str) -> str:
    """Build a string literal in the target dialect. Single quotes are doubled and nothing else is escaped."""
    quote, escaped_quote = literal("'"), literal("''")
    return f"concat({quote}, replace({text}, {quote}, {escaped_quote}), {quote})"


def truncate_to_bytes(text: str, max_bytes: int) -> str:
    """Truncate text to at most ``max_bytes`` bytes of UTF-8 without splitting a code point."""
    candidates = (
        f"try_validate_utf8(string(substring(binary({text}), 1, {max_bytes - i})))"
        for i in range(4)
    )
    return f"if(octet_length({text}) <= {max_bytes}, {text}, coalesce({', '.join(candidates)}))"


def extract_words(text: str) -> str:
    """Tokenise text into an array of maximal runs of Unicode letters and decimal digits."""
    pattern = literal(r"\p{javaLetterOrDigit}+")
    return f"regexp_extract_all({text}, {pattern}, 0)"


def declared_set_members(value: str, members: Sequence[str]) -> str:
    """Return the distinct declared members in a comma-separated SET value, in declaration order."""
    return f"array_intersect({array_of(members)}, {_split_set_value(value)})"


def unknown_set_members(value: str, members: Sequence[str]) -> str:
    """Return the distinct undeclared members in a SET value, sorted."""
    return f"sort_array(array_except({_split_set_value(value)}, {array_of(members)}))"


def _split_set_value(value: str) -> str:
    return f"if({value} = '', array(), split({value}, ','))"
