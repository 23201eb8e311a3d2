"""Build an inverted index table to replace a full-text index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.frames import aggregate, with_sql_columns
from tableferry.functions.sql import quoted
from tableferry.functions.text import extract_words


def build_word_postings(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Count the ``occurrences`` of each lowercased ``word`` per row. Values in ``id_column`` must be unique.

    Each row's words are sorted and run-length encoded, which avoids both a shuffle and a hash table.
    """
    sorted_words = df.selectExpr(
        f"{quoted(id_column)} AS row_id",
        f"sort_array(transform({extract_words(quoted(text_column))}, word -> lower(word))) AS words",
    )
    run_boundaries = with_sql_columns(
        sorted_words,
        edges="filter(sequence(0, size(words)), at -> NOT get(words, at) <=> get(words, at - 1))",
    )
    run_length_lambda = "(end, run) -> struct(words[end - 1] AS word, bigint(end - edges[run]) AS occurrences)"
    postings = run_boundaries.selectExpr(
        "row_id", f"inline(transform(array_remove(edges, 0), {run_length_lambda}))"
    )
    return postings.select("word", "row_id", "occurrences")


def build_vocabulary(postings: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``row_frequency``, the number of rows that contain it."""
    return aggregate(postings, ["word"], row_frequency="count(*)")
