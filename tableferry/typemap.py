"""Parse source (MySQL) types and map them to target (PostgreSQL) types.

The type map and the index map are configurable: every function that uses one accepts an override.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple


class TypeRule(NamedTuple):
    """The mapping rule for one source type. ``widened`` is used for unsigned or zerofill declarations."""

    target: str
    widened: str | None = None
    keeps_arguments: bool = False


TypeMap = Mapping[str, TypeRule]

# Maps source base types to target types.
DEFAULT_TYPE_MAP: TypeMap = {
    "tinyint": TypeRule("smallint", "int"),
    "smallint": TypeRule("smallint", "int"),
    "mediumint": TypeRule("int", "bigint"),
    "int": TypeRule("int", "bigint"),
    "bigint": TypeRule("bigint"),
    "float": TypeRule("real", "double precision"),
    "double": TypeRule("double precision"),
    "decimal": TypeRule("decimal", keeps_arguments=True),
    "numeric": TypeRule("numeric", keeps_arguments=True),
    "bit": TypeRule("bit varying", keeps_arguments=True),
    "year": TypeRule("smallint", "int"),
    "date": TypeRule("date"),
    "time": TypeRule("time", keeps_arguments=True),
    "datetime": TypeRule("timestamp", keeps_arguments=True),
    "timestamp": TypeRule("timestamp", keeps_arguments=True),
    "char": TypeRule("character", keeps_arguments=True),
    "varchar": TypeRule("character varying", keeps_arguments=True),
    "enum": TypeRule("character varying(255)"),
    "set": TypeRule("character varying(255)"),
    "tinytext": TypeRule("text"),
    "text": TypeRule("text"),
    "mediumtext": TypeRule("text"),
    "longtext": TypeRule("text"),
    "json": TypeRule("json"),
    "binary": TypeRule("bytea"),
    "varbinary": TypeRule("bytea"),
    "tinyblob": TypeRule("bytea"),
    "blob": TypeRule("bytea"),
    "mediumblob": TypeRule("bytea"),
    "longblob": TypeRule("bytea"),
    "geometry": TypeRule("geometry"),
    "point": TypeRule("geometry"),
    "linestring": TypeRule("geometry"),
    "polygon": TypeRule("geometry"),
}

# PostgreSQL does not support zero-length character types.
ZERO_LENGTH_TYPES = {
    "character(0)": "character(1)",
    "character varying(0)": "character varying(1)",
}

# Maps source index types to target index methods.
DEFAULT_INDEX_MAP: Mapping[str, str] = {
    "BTREE": "BTREE",
    "HASH": "HASH",
    "SPATIAL": "GIST",
    "FULLTEXT": "GIN",
}
FALLBACK_INDEX_METHOD = "BTREE"

# Source base types grouped by the normalisation their values need. All others are treated as text.
VALUE_CLASSES = {
    "numeric": (
        "tinyint",
        "smallint",
        "mediumint",
        "int",
        "bigint",
        "decimal",
        "numeric",
        "float",
        "double",
    ),
    "bit": ("bit",),
    "datetime": ("date", "datetime", "timestamp"),
    "binary": ("binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob"),
    "spatial": (
        "geometry",
        "point",
        "linestring",
        "polygon",
        "multipoint",
        "multilinestring",
        "multipolygon",
        "geometrycollection",
        "geomcollection",
    ),
}
VALUE_CLASS_OF_BASE = {
    base: value_class for value_class, bases in VALUE_CLASSES.items() for base in bases
}

# Source charset names for UTF-8.
UTF8_CHARSETS = ("utf-8", "utf8", "utf8mb3", "utf8mb4")

# The parts of a declaration such as "int(10) unsigned". These patterns behave the same in Python and Spark.
BASE_PATTERN = r"^([A-Za-z]*)(\([^)]*\))?"
WIDENING_MODIFIERS = ("unsigned", "zerofill")
ENUM_MEMBER_PATTERN = r"(?:[^']++|'')*+"


class TypeDeclaration(NamedTuple):
    """A parsed type declaration. ``functions.declarations`` applies the same parsing to a whole catalog."""

    text: str

    @property
    def base(self) -> str:
        """The lower-cased base type, taken from the leading letters. Words inside enum members are ignored."""
        return re.match(BASE_PATTERN, self.text)[1].lower()

    @property
    def arguments(self) -> str:
        """The parenthesised arguments after the base type, as written, or an empty string if there are none."""
        return re.match(BASE_PATTERN, self.text)[2] or ""

    @property
    def sizes(self) -> tuple[int, ...]:
        """The length, or the precision and scale, also after two words as in ``bit varying(12)``."""
        size_match = re.match(r"[A-Za-z ]+\(([0-9, ]+)\)", self.text)
        return (
            tuple(map(int, re.findall("[0-9]+", size_match[1]))) if size_match else ()
        )

    @property
    def members(self) -> tuple[str, ...]:
        """The allowed values of an enum or set."""
        matches = re.findall(f"'({ENUM_MEMBER_PATTERN})('?)", self.text)
        return tuple(
            member.replace("''", "'")
            for member, closing_quote in matches
            if closing_quote
        )

    @property
    def value_class(self) -> str:
        """The type category that determines how values are normalised."""
        return VALUE_CLASS_OF_BASE.get(self.base, "text")

    def target_type(self, type_map: TypeMap = DEFAULT_TYPE_MAP) -> str | None:
        """Return the target type declaration, or None if the base type is not in ``type_map``."""
        rule = type_map.get(self.base)
        if rule is None:
            return None
        needs_widening = any(
            token in WIDENING_MODIFIERS for token in self.text.split(" ")
        )
        target = rule.widened if needs_widening and rule.widened else rule.target
        target += self.arguments if rule.keeps_arguments else ""
        return ZERO_LENGTH_TYPES.get(target, target)
