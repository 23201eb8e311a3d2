"""Forecast table load times from previous runs.

Load time is modelled as a fixed overhead plus per-row and per-byte costs, so forecasts extrapolate beyond
the observed sizes. Spark aggregates the examples into a few size buckets, and the three rates are fitted
to those buckets using relative error, so that small and large tables are weighted equally.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from tableferry.catalog.model import BASE_TABLE, TABLE_KEY
from tableferry.frames import aggregate, with_sql_columns, lookup_join, materialise
from tableferry.functions.sql import literal

# Row and byte counts use log2 buckets, so 64-bit sizes give at most 65 x 65 buckets, including unknown sizes.
_SIZE_CLASS = "floor(log2({size}))"
_FIT_STEPS = 2000
# Each bucket's natural-log error is clipped to this magnitude to limit the influence of outliers.
_OUTLIER_ERROR = 0.5


@dataclass(frozen=True)
class LoadTimeModel:
    """Fitted load time model.

    A missing row or byte count is imputed from the other. If both are missing, the median time is used.
    """

    overhead_seconds: float
    seconds_per_row: float
    seconds_per_byte: float
    bytes_per_row: float
    median_seconds: float

    def predict(self, tables: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` from ``table_rows`` and ``data_length``."""
        n_rows = _clamped_size_expr("table_rows")
        n_bytes = _clamped_size_expr("data_length")
        row_width = literal(self.bytes_per_row)
        row_cost = f"{literal(self.seconds_per_row)} * coalesce({n_rows}, {n_bytes} / {row_width})"
        byte_cost = f"{literal(self.seconds_per_byte)} * coalesce({n_bytes}, {n_rows} * {row_width})"
        seconds = f"{literal(self.overhead_seconds)} + {row_cost} + {byte_cost}"
        return with_sql_columns(
            tables,
            predicted_seconds=f"coalesce({seconds}, {literal(self.median_seconds)})",
        )

    def evaluate(self, examples: DataFrame) -> DataFrame:
        """Return one row with the mean absolute log error of the model and of a median baseline."""
        return self.predict(examples).selectExpr(
            "count(*) AS test_examples",
            "avg(abs(ln(predicted_seconds) - ln(elapsed_seconds))) AS model_error",
            f"avg(abs(ln({literal(self.median_seconds)}) - ln(elapsed_seconds))) AS median_error",
        )


def split_examples(
    ledger: DataFrame, tables: DataFrame, test_from: date
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the completed loads of known tables and split them into train and test sets at ``test_from``."""
    completed_df = ledger.filter(
        "stage = 'load' AND status = 'done' AND elapsed_seconds > 0 AND elapsed_seconds < double('Infinity')"
    )
    loads_df = completed_df.select(
        "entry_id", *TABLE_KEY, "logged_at", "elapsed_seconds"
    ).distinct()
    sizes_df = tables.filter(BASE_TABLE).select(*TABLE_KEY, "table_rows", "data_length")
    examples = materialise(
        lookup_join(loads_df, sizes_df, TABLE_KEY, "inner"), "load-times"
    )
    train_filter = f"logged_at < TIMESTAMP_NTZ '{test_from.isoformat()}'"
    return examples.filter(train_filter), examples.filter(f"NOT {train_filter}")


def fit(examples: DataFrame) -> LoadTimeModel | None:
    """Fit the model, or return None if there are no examples."""
    sizes_df = with_sql_columns(
        examples,
        row_count=_clamped_size_expr("table_rows"),
        byte_count=_clamped_size_expr("data_length"),
    )
    bucketed_df = with_sql_columns(
        sizes_df,
        row_class=_SIZE_CLASS.format(size="row_count"),
        byte_class=_SIZE_CLASS.format(size="byte_count"),
    )
    buckets = aggregate(
        bucketed_df,
        ["row_class", "byte_class"],
        weight="count(*)",
        row_count=_geometric_mean_expr("row_count"),
        byte_count=_geometric_mean_expr("byte_count"),
        seconds=_geometric_mean_expr("elapsed_seconds"),
    ).collect()
    if not buckets:
        return None
    weights, n_rows, n_bytes, seconds = np.array(
        [row[2:] for row in sorted(buckets, key=str)], dtype=float
    ).T
    both_known = ~np.isnan(n_bytes / n_rows)
    row_width = (
        _weighted_median((n_bytes / n_rows)[both_known], weights[both_known])
        if both_known.any()
        else 1.0
    )
    n_rows, n_bytes = np.where(np.isnan(n_rows), n_bytes / row_width, n_rows), np.where(
        np.isnan(n_bytes), n_rows * row_width, n_bytes
    )
    median = _median_seconds(examples)
    has_size = ~np.isnan(n_rows)
    if not has_size.any():
        return LoadTimeModel(median, 0.0, 0.0, row_width, median)
    features = np.column_stack(
        [np.ones(has_size.sum()), n_rows[has_size], n_bytes[has_size]]
    )
    return LoadTimeModel(
        *_fit_rates(features, seconds[has_size], weights[has_size]), row_width, median
    )


def _fit_rates(
    features: np.ndarray, seconds: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the rates with multiplicative updates, which keep them positive.

    Each update uses the buckets' log errors, weighted by the rate's contribution to each bucket.
    """
    rates = (
        np.array(
            [_weighted_median(seconds / feature, weights) for feature in features.T]
        )
        / features.shape[1]
    )
    for _ in range(_FIT_STEPS):
        predicted = features @ rates
        error = np.clip(np.log(seconds / predicted), -_OUTLIER_ERROR, _OUTLIER_ERROR)
        influence = features * (weights / predicted)[:, None]
        rates = np.maximum(
            rates * np.exp(error @ influence / influence.sum(axis=0)), 1e-30
        )
    return rates.tolist()


def _median_seconds(examples: DataFrame) -> float:
    """Approximate the median load time to within 0.5%, using a histogram that is independent of partitioning."""
    binned_df = with_sql_columns(examples, step="round(ln(elapsed_seconds), 2)")
    bins, weights = np.array(
        aggregate(binned_df, ["step"], weight="count(*)").collect(), dtype=float
    ).T
    return float(np.exp(_weighted_median(bins, weights)))


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return float(
        values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
    )


def _clamped_size_expr(column: str) -> str:
    """Build an expression that adds 1 to a size so it is at least 1. Null and negative sizes become null."""
    return f"if({column} >= 0, double({column}) + 1, NULL)"


def _geometric_mean_expr(expr: str) -> str:
    """Build a geometric mean aggregate. Decimal sums are order-independent, which keeps the model deterministic."""
    return f"exp(avg(CAST(ln({expr}) AS decimal(18,9))))"
