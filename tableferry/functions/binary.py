"""Hex encoding and decoding of binary values."""

from __future__ import annotations

from tableferry.functions.sql import literal, matches

HEX_PREFIX = "\\x"
HEX_PAIRS_PATTERN = "(?:[0-9a-fA-F]{2})*+"


def to_hex_text(value: str, prefix: str = HEX_PREFIX) -> str:
    """Encode bytes as upper-case hex with the given prefix, preserving nulls."""
    return f"concat({literal(prefix)}, hex({value}))"


def from_hex_text(text: str) -> str:
    r"""Decode ``\x`` followed by pairs of hex digits to bytes; null for any other input."""
    return _decode_hex(text, r"\\x")


def from_stored_hex(value: str) -> str:
    r"""Decode hex text stored as bytes by a faulty load, with an optional ``\x`` or ``x`` prefix; null if invalid."""
    return _decode_hex(f"string({value})", r"(?:\\?x)?")


def _decode_hex(text: str, prefix_pattern: str) -> str:
    digits = f"substring({text}, instr({text}, 'x') + 1)"
    return f"if({matches(text, prefix_pattern + HEX_PAIRS_PATTERN)}, unhex({digits}), NULL)"
