"""Tests for estimates and forecasts, checked against exact results and held-out runs."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

import pytest

from tableferry.jobs import profiling, progress
from tableferry.operators import forecast, profiles
from tests.support import to_multiset, connect_duckdb, plain, read_records


def read_non_null_values(data_dir, table, column):
    return [
        plain(value)
        for (value,) in connect_duckdb(data_dir).table(table).select(column).fetchall()
        if value is not None
    ]


def test_distinct_estimates_are_within_tolerance(spark, awkward_dir):
    result = profiling.approx_distinct_profile(spark, awkward_dir).collect()
    assert len(result) == 44
    for row in result:
        values = read_non_null_values(awkward_dir, row.table_name, row.column_name)
        assert row.distinct_estimate <= row.filled == len(values)
        assert abs(row.distinct_estimate - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )


def test_size_quantiles_match_nearest_rank_percentiles(spark, awkward_dir):
    result = profiling.approx_value_sizes(spark, awkward_dir).collect()
    assert len(result) == 22
    for row in result:
        values = read_non_null_values(awkward_dir, row.table_name, row.column_name)
        sizes = sorted(
            len(value.encode() if isinstance(value, str) else value) for value in values
        )
        assert row[2:] == (
            len(sizes),
            *(
                sizes[math.ceil(len(sizes) * percentile / 100) - 1]
                for percentile in (50, 90, 99, 100)
            ),
        )


def test_detects_all_hot_keys(spark, awkward_dir):
    result = profiling.approx_hot_keys(spark, awkward_dir).collect()
    for table, columns in profiling.FOREIGN_KEY_COLUMNS.items():
        for column in columns:
            counts = Counter(read_non_null_values(awkward_dir, table, column))
            hot_keys = {
                row.key_value: row
                for row in result
                if (row.table_name, row.column_name) == (table, column)
            }
            assert hot_keys.keys() >= {
                value
                for value, count in counts.items()
                if count >= 0.01 * counts.total()
            }
            for value, row in hot_keys.items():
                assert (
                    row.filled == counts.total() and counts[value] >= 0.005 * row.filled
                )
                assert abs(row.row_estimate - counts[value]) <= 0.002 * row.filled


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS k"
    )
    keys_df = spark.range(0, 500_000, 1, 4).selectExpr(key_expr)
    (row,) = profiles.find_hot_keys(keys_df, ["k"]).collect()
    assert row.key_value == -1 and abs(row.row_estimate - 5000) <= 1000


def assert_balanced_ranges(ranges, values):
    non_null_values = sorted(value for value in values if value is not None)
    if null_count := len(values) - len(non_null_values):
        assert ranges.pop(0) == (0, None, None, null_count)
    assert [range_id for range_id, *_ in ranges] == list(
        range(1, len(ranges) + 1)
    ) and len(ranges) <= 32
    start = 0
    for _, low, high, row_count in ranges:
        assert (
            bisect_left(non_null_values, low),
            bisect_right(non_null_values, high),
        ) == (start, start + row_count)
        value_counts = Counter(non_null_values[start : start + row_count])
        assert low in value_counts and high in value_counts
        assert row_count <= 1.25 * len(non_null_values) / 32 + max(
            value_counts.values()
        )
        start += row_count
    assert start == len(non_null_values)


def test_read_ranges_are_balanced_and_cover_every_row(spark, awkward_dir):
    result = profiling.plan_read_ranges(spark, awkward_dir).collect()
    for column in ("payment_id", "merchant_id"):
        ranges = sorted(row[1:] for row in result if row.column_name == column)
        assert_balanced_ranges(
            ranges, [row[column] for row in read_records(awkward_dir, "payments")]
        )


def test_forecast_error_is_at_most_half_of_median_baseline(spark, medium_dir, output):
    predictions = {
        row[:2]: row[2]
        for row in progress.forecast_load_time(spark, medium_dir, output.path).collect()
    }
    assert len(predictions) == sum(
        row["table_type"] == "BASE TABLE"
        for row in read_records(medium_dir, "catalog_tables")
    )
    assert all(0 < seconds < math.inf for seconds in predictions.values())
    loads = {
        row["entry_id"]: (
            row["logged_at"] >= datetime(2025, 3, 15),
            row["elapsed_seconds"],
            predictions[table_key],
        )
        for row in read_records(medium_dir, "run_ledger")
        if (row["stage"], row["status"]) == ("load", "done")
        and (table_key := (row["db_name"], row["table_name"])) in predictions
        and row["elapsed_seconds"]
    }.values()
    median = statistics.median(
        seconds for held_out, seconds, _ in loads if not held_out
    )
    error = statistics.mean(
        abs(math.log(prediction / seconds))
        for held_out, seconds, prediction in loads
        if held_out
    )
    assert (
        error
        <= statistics.mean(
            abs(math.log(median / seconds))
            for held_out, seconds, _ in loads
            if held_out
        )
        / 2
    )

    model_table = output.table("load_time_model")
    assert model_table.read().first().model_error == pytest.approx(error)
    tables_df = spark.read.parquet(f"{medium_dir}/catalog_tables.parquet").filter(
        "table_type = 'BASE TABLE'"
    )
    recomputed_df = forecast.LoadTimeModel(**model_table.properties["model"]).predict(
        tables_df
    )
    assert to_multiset(recomputed_df.select("predicted_seconds")) == to_multiset(
        zip(predictions.values())
    )


def test_held_out_entries_do_not_leak_into_training(spark, medium_dir):
    ledger_df, tables_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("run_ledger", "catalog_tables")
    )
    full_ledger_model, pre_cutoff_model = (
        forecast.fit(
            forecast.split_examples(entries_df, tables_df, progress.TEST_PERIOD_START)[
                0
            ]
        )
        for entries_df in (
            ledger_df,
            ledger_df.filter("logged_at < '2025-03-15'").repartition(3),
        )
    )
    assert full_ledger_model == pre_cutoff_model


@pytest.mark.parametrize(
    "examples",
    [[(None, None, 2.0)], [(0, None, 2.0)], [(-1, 5, 2.0), (None, None, 2.0)]],
)
def test_forecasts_are_positive_with_degenerate_training_data(frame, examples):
    model = forecast.fit(
        frame(
            "table_rows bigint, data_length bigint, elapsed_seconds double", *examples
        )
    )
    tables_df = frame(
        "table_rows bigint, data_length bigint",
        (None, None),
        (0, 0),
        (2**63 - 1, None),
        (-5, 2**63 - 1),
    )
    assert all(
        0 < row.predicted_seconds < math.inf
        for row in model.predict(tables_df).collect()
    )


def test_fit_recovers_coefficients_despite_outliers(frame):
    sizes = [
        (4**power, 4**power * width)
        for power in range(1, 13)
        for width in (20, 200, 2000)
    ]
    examples = [
        (row_count, size_bytes, 0.3 + row_count * 2e-5 + size_bytes * 3e-8)
        for row_count, size_bytes in sizes
    ] + [(7, 700, 9e4)]
    model = forecast.fit(
        frame(
            "table_rows bigint, data_length bigint, elapsed_seconds double", *examples
        )
    )
    coefficients = model.overhead_seconds, model.seconds_per_row, model.seconds_per_byte
    assert coefficients == pytest.approx((0.3, 2e-5, 3e-8), rel=0.1)
