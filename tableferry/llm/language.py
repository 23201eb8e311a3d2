"""Identify languages by compression: predict the language whose context tree encodes the text in the fewest bits."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import aggregate, with_sql_columns
from tableferry.functions.sql import map_lookup
from tableferry.llm.batches import as_bytes, map_texts
from tableferry.llm.corpus import column, checkpoint_step
from tableferry.llm.ppm import MAX_ORDER, ContextTree, compute_code_lengths, count_grams

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

LanguageModel = Mapping[str, ContextTree]


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 4,
    max_grams: int = 1_000_000,
    lang_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train one context tree per language from byte n-gram counts, using up to ``order`` bytes of context.

    The model is shipped to every task, so it is capped at ``max_grams`` n-grams, split equally between languages.
    A language over its budget keeps its most frequent n-grams. Rows without a label or text are ignored; duplicate rows
    are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    labelled = docs.select(
        column(lang_column).cast("string"), column(text_column).cast("string")
    ).toDF("lang", "text")
    partial_counts = labelled.dropna().mapInArrow(
        partial(count_grams, order=order), "lang string, gram long, n long"
    )
    length_markers = ", ".join(f"{1 << 8 * length}L" for length in range(1, order + 2))
    suffixes = (
        with_sql_columns(
            aggregate(partial_counts, ["lang", "gram"], n="sum(n)"),
            mark=f"explode(array({length_markers}))",
        )
        .where("gram >= mark")
        .selectExpr("lang", "gram & (mark - 1) | mark AS gram", "n")
    )
    counts = checkpoint_step(aggregate(suffixes, ["lang", "gram"], n="sum(n)"), "grams")
    frequent_grams = (
        counts.where(
            f"n >= {map_lookup('lang', _min_count_thresholds(counts, max_grams))}"
        )
        .toArrow()
        .sort_by("gram")
    )
    return {
        language: ContextTree(rows["gram"].to_numpy(), rows["n"].to_numpy(), order)
        for language, rows in frequent_grams.to_pandas().groupby("lang")
    }


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``bits``, the text's total code length in the predicted language.

    The score is the posterior probability under a uniform prior; ties go to the language name that sorts first.
    If the text is null or has no letters, or the model is empty, the result is ``und`` with score 0 and null bits.
    """
    undetermined = F.expr(
        f"named_struct('lang_pred', '{UNDETERMINED}', 'score', 0D, 'bits', double(NULL))"
    )
    if not model:
        return undetermined
    prediction = map_texts(
        partial(_predict_batch, dict(model)),
        text,
        "lang_pred string, score double, bits double",
    )
    return F.when(text.rlike(r"\p{L}"), prediction).otherwise(undetermined)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    *,
    min_score: float = 0.65,
    max_bits_per_byte: float = 16,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` (default: any in the model) with at least ``min_score``.

    Texts that need more than ``max_bits_per_byte``, such as those in an unseen script, are dropped regardless of score.
    An empty model cannot reject any language, so it drops only texts without letters.
    Rows, including duplicates, are evaluated independently and returned unchanged. Empty input yields empty output.
    """
    text = column(text_column)
    if not model:
        return docs.where(text.rlike(r"\p{L}"))
    scored = docs.select(
        F.struct("*").alias("row"),
        detect_language(text, model).alias("found"),
        text.alias("text"),
    )
    is_target_language = F.col("found.lang_pred").isin(
        list(model if languages is None else languages)
    )
    is_known_language = F.col("found.bits") <= float(
        max_bits_per_byte
    ) * F.octet_length("text")
    return scored.where(
        is_target_language & is_known_language & (F.col("found.score") >= min_score)
    ).select("row.*")


def _min_count_thresholds(counts: DataFrame, max_grams: int) -> dict[str, int]:
    """Return, per language, the lowest power-of-two count threshold that keeps it within its n-gram budget."""
    buckets = aggregate(
        with_sql_columns(counts, least="shiftleft(1L, length(bin(n)) - 1)"),
        ["lang", "least"],
        grams="count(*)",
    )
    buckets = with_sql_columns(
        buckets, grams="sum(grams) OVER (PARTITION BY lang ORDER BY least DESC)"
    )
    languages = aggregate(
        buckets, ["lang"], levels="collect_list(struct(least, grams))"
    ).take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    budget = max_grams // max(len(languages), 1)
    valid_thresholds = {
        row.lang: [
            min_count for min_count, num_grams in row.levels if num_grams <= budget
        ]
        for row in languages
    }
    if not all(valid_thresholds.values()):
        raise ValueError(
            f"{max_grams} grams are too few for {len(languages)} languages"
        )
    return {
        language: min(thresholds) for language, thresholds in valid_thresholds.items()
    }


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    languages = sorted(model)
    bits = compute_code_lengths(
        [model[language] for language in languages], as_bytes(texts)
    )
    min_bits = bits.min(axis=1)
    score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    predictions = pa.array(languages).take(bits.argmin(axis=1))
    return pa.StructArray.from_arrays(
        [predictions, score, min_bits], ["lang_pred", "score", "bits"]
    )
