"""Test that jobs match their reference SQL, where available, and handle empty tables."""

import pytest

from tableferry.cli import JOBS
from tableferry.jobs.expected import load_sql_files
from tests.support import assert_matches_sql, to_multiset

STATEMENTS = load_sql_files()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize(
    "name, row_count",
    [
        ("apply_table_constraints", 18),
        ("apply_foreign_keys", 5),
        ("apply_indexes", 11),
        ("approx_distinct_profile", 44),
        ("approx_hot_keys", 0),
        ("approx_value_sizes", 22),
        ("assign_identity", 0),
        ("column_profile", 33),
        ("conformance_report", 11),
        ("delete_cascade", 0),
        ("deliver_copy_files", 0),
        ("fit_violations", 33),
        ("forecast_load_time", 3),
        ("load_batches_atomically", 0),
        ("load_copy_text", 0),
        ("load_parents_first", 0),
        ("migrate_table_folder", 9),
        ("plan_read_ranges", 0),
        ("repair_target", 0),
        ("replay_quarantine", 0),
        ("row_insert_order", 0),
        ("text_hazard_audit", 19),
        ("update_cascade", 0),
        ("write_bucketed", 0),
        ("write_clustered", 0),
    ],
)
def test_job_returns_expected_row_count_for_empty_tables(
    spark, empty_dir, name, row_count
):
    assert len(JOBS[name](spark, empty_dir).collect()) == row_count


def test_empty_tables_have_size_zero(spark, empty_dir):
    assert to_multiset(JOBS["table_sizes"](spark, empty_dir).drop("table_name")) == {
        (0, 0, 0, 0): 4
    }


def test_empty_database_migrates(spark, empty_dir):
    report = JOBS["migrate_database"](spark, empty_dir).drop(
        "table_name", "target_table"
    )
    assert to_multiset(report) == {(0, 0, 0, 0, 0, None): 3}
