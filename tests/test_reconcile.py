"""Tests for reconciliation checksums, diffs and repairs."""

import pytest

from tableferry.errors import ReconciliationError
from tableferry.jobs import repair
from tableferry.jobs.expected import expand_subqueries
from tableferry.operators import reconcile
from tableferry.plans import merge
from tableferry.sources.store import StoredTable
from tests.support import assert_matches_sql, to_multiset

SCHEMA = "id int, a string, b string, x double"
ROWS = [(1, "p", None, 0.0), (2, "q", "r", float("nan"))]


@pytest.mark.parametrize(
    "target, matches",
    [
        pytest.param(
            [ROWS[1], (1, "p", None, -0.0)], True, id="other order, and a negative zero"
        ),
        pytest.param([*ROWS, ROWS[0], ROWS[0]], False, id="a row three times"),
        pytest.param(
            [(1, None, "p", 0.0), ROWS[1]], False, id="a value moved past a null"
        ),
        pytest.param([(1, "p", "", 0.0), ROWS[1]], False, id="empty text for null"),
        pytest.param(
            [ROWS[0], (2, "qr", "", float("nan"))],
            False,
            id="text moved between columns",
        ),
        pytest.param(
            [(1, "q", None, 0.0), (2, "p", "r", float("nan"))],
            False,
            id="values swapped between rows",
        ),
        pytest.param([], False, id="no rows"),
    ],
)
def test_checksums_match_if_and_only_if_rows_match(frame, target, matches):
    result = reconcile.compare_ranges(
        frame(SCHEMA, *ROWS), frame(SCHEMA, *target), "id", 10
    ).first()
    assert (
        result.matches == (result.source_checksum == result.target_checksum) == matches
    )
    assert result.source_checksum == reconcile.table_checksum(frame(SCHEMA, *ROWS))[1]


def test_range_checksums_agree_with_full_row_comparison(spark, awkward_dir):
    result_df = repair.reconcile_checksums(spark, awkward_dir)
    assert result_df.filter(
        "(source_checksum = target_checksum) IS DISTINCT FROM matches"
    ).isEmpty()
    expected_sql = """
        SELECT id - (id % 1000 + 1000) % 1000 AS range_start, sum(in_source) AS source_rows,
            sum(in_target) AS target_rows, bool_and(in_source = in_target) AS matches
        FROM {{row_tallies}} GROUP BY 1"""
    assert_matches_sql(
        result_df.drop("source_checksum", "target_checksum"),
        expand_subqueries(expected_sql),
        awkward_dir,
    )


def test_repair_backs_up_displaced_rows_and_is_idempotent(frame, output):
    source_df = frame(
        "id int, v string",
        (1, "same"),
        (2, "new"),
        (3, "twice"),
        (3, "twice"),
        (4, "missing"),
    )
    mismatched_rows = (2, "old"), (3, "twice"), (5, "gone"), (None, "no id")
    target = output.working_copy(
        frame("id int, v string", (1, "same"), *mismatched_rows), "t"
    )
    changes_df = merge.repair(source_df, target, output.table("displaced"), ["id"])
    assert dict(changes_df.collect()) == {
        2: "replaced",
        3: "replaced",
        4: "inserted",
        5: "deleted",
        None: "deleted",
    }
    assert merge.repair(source_df, target, output.table("displaced"), ["id"]).isEmpty()
    assert to_multiset(target.read()) == to_multiset(source_df)
    assert to_multiset(output.table("displaced").read()) == to_multiset(mismatched_rows)


class LossyTable(StoredTable):
    def draft(self, rows, **options):
        return super().draft(rows.limit(1), **options)


def test_failed_repair_leaves_target_unchanged(spark, frame, output):
    output.working_copy(frame("id int", (9,)), "t")
    with pytest.raises(ReconciliationError):
        merge.repair(
            frame("id int", (1,), (2,)),
            LossyTable(spark, output.location("t")),
            output.table("d"),
            ["id"],
        )
    assert to_multiset(output.table("t").read()) == {(9,): 1}


def test_hex_like_bytes_are_not_double_decoded(frame, output):
    table = output.working_copy(
        frame("a binary, b binary", (b"\\x34313432", b"zz")), "t"
    )
    for _ in range(2):
        assert to_multiset(merge.decode_binary_columns(table)) == {
            (b"4142", b"zz", "decoded", "not_hex"): 1
        }


def test_resumed_load_is_idempotent_and_append_only(spark, small_dir, output):
    first_run_df = repair.resume_partial_table(spark, small_dir, output.path)
    target = output.table("tables", "payments")
    original_paths = target.data_paths()
    assert (
        repair.resume_partial_table(spark, small_dir, output.path)
        .filter("appended")
        .isEmpty()
    )
    assert target.data_paths()[: len(original_paths)] == original_paths
    assert to_multiset(target.read()) == to_multiset(first_run_df.drop("appended"))
    assert not output.table("quarantine", "payments").read().isEmpty()
