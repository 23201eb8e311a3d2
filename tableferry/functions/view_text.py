"""Regex patterns for view definitions in the source's format: ``CREATE ... VIEW `name` AS select ...``.

The source quotes every identifier with backticks, so identifiers can be extracted without parsing the query.
The patterns behave the same in Python and Spark.
"""

from __future__ import annotations

from tableferry.functions.sql import literal

IDENTIFIER_PATTERN = r"`(?:[^`]++|``)*+`"
STRING_LITERAL_PATTERN = r"'(?:[^'\\]++|\\[\s\S]|'')*+'"

# Matches the FROM or JOIN that precedes a referenced relation.
RELATION_PREFIX_PATTERN = r"(?i:from|join)[\s(]*+"

# Separates the header of a view definition from its query.
QUERY_DELIMITER = "` AS "


def extract_view_query(definition: str) -> str:
    """Return SQL that extracts the query from a view definition, or null if it has none."""
    position = f"nullif(instr({definition}, {literal(QUERY_DELIMITER)}), 0)"
    return f"substring({definition}, {position} + {len(QUERY_DELIMITER)})"


def extract_referenced_relations(definition: str) -> str:
    """Return SQL for the array of relations after ``from`` or ``join``, as written: ``name`` or ``database.name``."""
    pattern = rf"(?<![\p{{L}}\p{{Nd}}_]){RELATION_PREFIX_PATTERN}({IDENTIFIER_PATTERN}(?:\.{IDENTIFIER_PATTERN})?)"
    return f"regexp_extract_all({definition}, {literal(pattern)}, 1)"


def extract_identifiers(text: str) -> str:
    """Return SQL for the array of backtick-quoted identifiers in ``text``, with the quoting removed."""
    quoted_identifiers = f"regexp_extract_all({text}, {literal(IDENTIFIER_PATTERN)}, 0)"
    return f"transform({quoted_identifiers}, name -> replace(substring(name, 2, length(name) - 2), '``', '`'))"
