"""Deduplicate lines, paragraphs and passages across a corpus, keeping the first occurrence of each.

Only digests and positions are aggregated. A count over digests alone first identifies the duplicated units. The first
occurrence is then found with partial aggregation, so a line present in every document does not skew a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import aggregate, keeping_only_its_result, lookup_join
from tableferry.llm.corpus import shuffle_cleanup, with_document_key, checkpoint_step
from tableferry.llm.units import DedupUnits, cut_units, hash_units


def remove_duplicate_spans(
    docs: DataFrame,
    units: DedupUnits = DedupUnits(),
    *,
    rank_by: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the spans ``removed`` from the original for each input row.

    Spans are zero-based, half-open ``start, end`` code point offsets; the text is the original minus those spans.
    Occurrences are ordered by the ``rank_by`` columns, then id (nulls last), then position, so duplicates within a text
    are also removed. Null and empty texts are unchanged. Rows with the same id and text count as one document.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _deduplicate_spans(docs, units, rank_by, id_column, text_column).selectExpr(
        "key.id AS doc_id", "text", "removed"
    )


def deduplicate_passages(
    docs: DataFrame,
    units: DedupUnits = DedupUnits(),
    *,
    rank_by: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each row's text as in :func:`remove_duplicate_spans`, dropping rows whose entire text is removed."""
    deduped_df = _deduplicate_spans(
        docs, units, rank_by, id_column, text_column
    ).filter("size(removed) = 0 OR text <> ''")
    output_columns = {name: deduped_df["row"][name] for name in docs.columns} | {
        text_column: deduped_df["text"]
    }
    return deduped_df.select(
        [value.alias(name) for name, value in output_columns.items()]
    )


def _deduplicate_spans(
    docs: DataFrame,
    units: DedupUnits,
    rank_by: Sequence[str],
    id_column: str,
    text_column: str,
) -> DataFrame:
    rows = with_document_key(docs, id_column, text_column, rank_by)
    with shuffle_cleanup(docs.sparkSession):
        duplicate_ranges = _later_occurrences(rows, units)
    # The row struct already contains the text, so drop the top-level copy before the join.
    joined_df = lookup_join(rows.drop("text"), duplicate_ranges, ["key"])
    joined_df = joined_df.withColumn(
        "text", F.make_valid_utf8(F.col("row")[text_column].cast("string"))
    )
    remove_spans_udf = F.arrow_udf(
        cut_units, "text string, spans array<struct<start: long, end: long>>"
    ).asNondeterministic()
    result_df = joined_df.withColumn(
        "cut", remove_spans_udf(F.expr("if(ranges IS NULL, NULL, text)"), "ranges")
    )
    return result_df.selectExpr(
        "key",
        "row",
        "coalesce(cut.text, text) AS text",
        "coalesce(cut.spans, array()) AS removed",
    )


@keeping_only_its_result
def _later_occurrences(rows: DataFrame, units: DedupUnits) -> DataFrame:
    """Return ``key, ranges`` for each document with duplicate word ranges to remove."""
    schema = f"digest long, check int, key {rows.schema['key'].dataType.simpleString()}, first int, end int"
    # Hashing the corpus twice is cheaper than persisting all of its units.
    hashed_units = rows.select("key", "text").mapInArrow(
        partial(hash_units, units=units), schema
    )
    duplicate_digests = (
        aggregate(hashed_units, ["digest"], times="count(*)")
        .filter("times > 1")
        .select("digest")
    )
    candidates = checkpoint_step(
        lookup_join(
            hashed_units,
            checkpoint_step(duplicate_digests, "repeated-digests"),
            ["digest"],
            "semi",
        ),
        "repeated-units",
    )
    first_occurrences = aggregate(
        candidates, ["digest", "check"], earliest="min(struct(key, first))"
    )
    duplicates = lookup_join(candidates, first_occurrences, ["digest", "check"]).filter(
        "struct(key, first) <> earliest"
    )
    return aggregate(
        duplicates, ["key"], ranges="sort_array(collect_set(struct(first, end)))"
    )
