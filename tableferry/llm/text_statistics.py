"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import operator
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from tableferry.llm.batches import as_bytes, map_texts

# Standard prose punctuation and sentence terminators. Other ASCII punctuation counts as symbols.
_PUNCTUATION = ".,;:?'\"()-"
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')


class TextStatistics(NamedTuple):
    """Statistics for one text. Sizes are in bytes; each share is a fraction of the text's bytes, words or lines."""

    size: float
    words: float
    mean_word_size: float
    mean_line_words: float
    capital_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    non_ascii_share: float
    distinct_word_share: float
    top_word_share: float
    doubled_word_share: float
    distinct_line_share: float
    finished_line_share: float


def text_statistics(text: Column) -> Column:
    """Return a struct column with the fields of :class:`TextStatistics`. All fields are 0 for null or empty text."""
    return map_texts(
        _compute_statistics_batch,
        text,
        ", ".join(f"{name} double" for name in TextStatistics._fields),
    )


def compute_statistics(text: bytes) -> TextStatistics:
    """Compute the statistics for a single text."""
    byte_classes = text.translate(_BYTE_CLASSES)
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_frequencies = Counter(words)
    size = len(text) or 1
    word_count = len(words) or 1
    line_count = len(lines) or 1
    return TextStatistics(
        size=len(text),
        words=len(words),
        mean_word_size=(len(text) - byte_classes.count(b" ")) / word_count,
        mean_line_words=len(words) / line_count,
        capital_share=byte_classes.count(b"A") / size,
        digit_share=byte_classes.count(b"0") / size,
        punctuation_share=byte_classes.count(b".") / size,
        symbol_share=byte_classes.count(b"#") / size,
        non_ascii_share=byte_classes.count(b"u") / size,
        distinct_word_share=len(word_frequencies) / word_count,
        top_word_share=max(word_frequencies.values(), default=0) / word_count,
        doubled_word_share=sum(map(operator.eq, words, words[1:])) / word_count,
        distinct_line_share=len(set(lines)) / line_count,
        finished_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / line_count,
    )


def _compute_statistics_batch(texts: pa.Array) -> pa.Array:
    struct_type = pa.struct(dict.fromkeys(TextStatistics._fields, pa.float64()))
    return pa.array(
        [tuple(compute_statistics(text)) for text in as_bytes(texts)], struct_type
    )


def _classify_character(character: str) -> str:
    """Return the single-character code for the character's class."""
    class_matches = {
        "u": not character.isascii(),
        "A": character.isupper(),
        "a": character.islower(),
        "0": character.isdigit(),
        " ": character.encode().isspace(),
        ".": character in _PUNCTUATION,
    }
    return next(
        (class_code for class_code, matches in class_matches.items() if matches), "#"
    )


_BYTE_CLASSES = "".join(_classify_character(chr(code)) for code in range(256)).encode()
