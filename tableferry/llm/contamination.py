"""Detect benchmark contamination in a corpus and remove contaminated documents.

The patterns are sent to each task, so the corpus is scanned without a shuffle. A benchmark larger than
``portion_bytes`` is searched one chunk per scan, and matches from earlier chunks are joined to the final scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import aggregate, with_sql_columns, lookup_join, union_all
from tableferry.llm.batches import map_texts
from tableferry.llm.corpus import with_document_key, checkpoint_step
from tableferry.llm.wu_manber import WindowMatcher

_SPANS_TYPE = "array<struct<start: long, end: long>>"

_MERGE_SPANS_SQL = f"""aggregate(
    sort_array(concat(spans, coalesce(more_spans, array()))),
    CAST(array() AS {_SPANS_TYPE}),
    (merged, span) -> if(
        span.start <= try_element_at(merged, -1).end,
        array_append(
            slice(merged, 1, size(merged) - 1),
            named_struct('start', element_at(merged, -1).start, 'end', greatest(element_at(merged, -1).end, span.end))),
        array_append(merged, span)))"""


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for detecting contamination by n-gram overlap.

    A document is contaminated if at least ``percent`` percent of its words, and at least one word, are covered by
    ``window``-word n-grams from benchmark items.

    ``portion_bytes`` limits the benchmark text per task; the matcher's lookup tables use about ten times as much memory.
    """

    window: int = 13
    percent: int = 5
    portion_bytes: int = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report benchmark overlap for each input row: ``doc_id, n_words, n_hit, spans, items, contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are sequences of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Items shorter than the window must match in full; items with no words are skipped.

    ``spans`` holds the sorted ``start, end`` positions of matched words, and ``items`` the matched item IDs, sorted as
    strings. An item with a null ID still matches but isn't listed.

    Null text has no words, and duplicate rows each get a result. Text is never truncated, and other columns are
    ignored. An empty corpus produces no rows, and an empty benchmark produces no matches.
    """
    flagged_df = _flag_contaminated(
        with_document_key(docs, id_column, text_column), benchmark, rule
    )
    return flagged_df.selectExpr(
        "key.id AS doc_id", "n_words", "n_hit", "spans", "items", "contaminated"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    return (
        _flag_contaminated(
            with_document_key(docs, id_column, text_column), benchmark, rule
        )
        .filter("NOT contaminated")
        .select("row.*")
    )


def _flag_contaminated(
    keyed_df: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    scan_df, previous_matches = None, []
    for chunk in _chunk_benchmark(benchmark, rule.portion_bytes):
        if scan_df is not None:
            previous_matches.append(
                checkpoint_step(
                    scan_df.filter("size(spans) > 0").select("key", "spans", "items"),
                    "hits",
                )
            )
        matcher = WindowMatcher(chunk, rule.window)
        match_column = map_texts(
            matcher,
            F.col("text"),
            f"n_words long, spans {_SPANS_TYPE}, items array<string>",
        )
        scan_df = keyed_df.select("key", "row", match_column.alias("found")).select(
            "key", "row", "found.*"
        )
    if previous_matches:
        agg_exprs = {
            f"more_{name}": f"flatten(collect_set({name}))"
            for name in ("spans", "items")
        }
        scan_df = with_sql_columns(
            lookup_join(
                scan_df,
                aggregate(union_all(previous_matches), ["key"], **agg_exprs),
                ["key"],
            ),
            spans=_MERGE_SPANS_SQL,
            items="array_union(items, coalesce(more_items, array()))",
        )
    hit_counts_df = with_sql_columns(
        scan_df,
        items="sort_array(items)",
        n_hit="aggregate(spans, 0L, (n, s) -> n + s.end - s.start)",
    )
    return with_sql_columns(
        hit_counts_df,
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {rule.percent} * n_words",
    )


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield benchmark items in chunks of at most ``max_bytes`` bytes.

    An oversized item gets its own chunk. At least one chunk is always yielded, even if it is empty.
    """
    items_df = benchmark.selectExpr(
        "string(item_id) AS id", "binary(make_valid_utf8(string(text))) AS text"
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in checkpoint_step(
        items_df.filter("length(text) > 0").distinct(), "items"
    ).toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += len(text)
    yield chunk
