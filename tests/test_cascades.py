"""Tests for cascading deletes and insert order, checked against a step-by-step simulation."""

import itertools
import random

import pytest
from pyspark.errors import PySparkException

from tableferry.jobs import paydesk, referential
from tableferry.operators import cascades, references
from tableferry.specs import ForeignKey
from tests.support import to_multiset, read_records

COLUMNS = ("id", "part", "left_id", "right_id", "doomed")
SCHEMA = "id int, part int, left_id int, right_id int, doomed boolean"

FOREIGN_KEY_CASES = {
    "a table that refers to itself and to another": [
        ForeignKey("own", "a", ("left_id",), "a", ("id",)),
        ForeignKey("up", "a", ("right_id",), "b", ("id",)),
    ],
    "a composite reference to itself": [
        ForeignKey("own", "a", ("left_id", "part"), "a", ("id", "part"))
    ],
    "a parent key that repeats": [
        ForeignKey("up", "a", ("left_id",), "b", ("right_id",)),
        ForeignKey("own", "b", ("left_id",), "b", ("id",)),
    ],
    "tables that refer to each other": [
        ForeignKey("up", "a", ("right_id",), "b", ("id",)),
        ForeignKey("back", "b", ("right_id",), "a", ("id",)),
    ],
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)

    def make_row(row_id):
        left_id = rng.choice([row_id + 1] * 9 + [None, rng.randrange(90)])
        return (
            row_id,
            rng.choice([0] * 12 + [1]),
            left_id,
            rng.choice([None, rng.randrange(90)]),
            rng.random() < 0.08,
        )

    return {name: [make_row(row_id) for row_id in range(80)] for name in "ab"}


def get_key(row, columns):
    return tuple(row[COLUMNS.index(name)] for name in columns)


def simulate_cascade(rows, foreign_keys, removal_steps, should_remove):
    """Iteratively mark rows for removal when any foreign key satisfies ``should_remove(removed_parents, total_parents)``."""
    for step in itertools.count(1):
        to_remove = {}
        for foreign_key in foreign_keys:
            for row in rows[foreign_key.child]:
                child_key = get_key(row, foreign_key.child_columns)
                parent_rows = (
                    parent_row
                    for parent_row in rows[foreign_key.parent]
                    if get_key(parent_row, foreign_key.parent_columns) == child_key
                )
                parents = [
                    (foreign_key.parent, parent_row) for parent_row in parent_rows
                ]
                if None not in child_key and should_remove(
                    sum(parent in removal_steps for parent in parents), len(parents)
                ):
                    to_remove[foreign_key.child, row] = step
        if to_remove.keys() <= removal_steps.keys():
            return {
                name: to_multiset(
                    (*row, removal_steps.get((name, row))) for row in table_rows
                )
                for name, table_rows in rows.items()
            }
        removal_steps = to_remove | removal_steps


@pytest.mark.parametrize("keys", FOREIGN_KEY_CASES.values(), ids=FOREIGN_KEY_CASES)
def test_cascade_delete_matches_simulation(frame, rows, keys):
    tables = {name: frame(SCHEMA, *table_rows) for name, table_rows in rows.items()}
    marked = cascades.cascade_delete(tables, keys, {"a": "doomed", "b": "doomed"})
    initial_deletes = {
        (name, row): 0
        for name, table_rows in rows.items()
        for row in table_rows
        if row[-1]
    }
    expected = simulate_cascade(
        rows, keys, initial_deletes, lambda removed_parents, _: removed_parents > 0
    )
    assert {name: to_multiset(df) for name, df in marked.items()} == expected


@pytest.mark.parametrize("keys", FOREIGN_KEY_CASES.values(), ids=FOREIGN_KEY_CASES)
def test_prune_orphans_matches_simulation(frame, rows, keys):
    marked = cascades.prune_orphans(
        {name: frame(SCHEMA, *table_rows) for name, table_rows in rows.items()}, keys
    )
    expected = simulate_cascade(
        rows,
        keys,
        {},
        lambda removed_parents, total_parents: removed_parents == total_parents,
    )
    assert {name: to_multiset(df) for name, df in marked.items()} == expected


def test_rejects_duplicate_key_in_self_referencing_table(frame):
    tables = {"a": frame(SCHEMA, (1, 0, 2, None, False), (1, 0, 3, None, False))}
    with pytest.raises(PySparkException, match="not unique"):
        cascades.prune_orphans(
            tables, [ForeignKey("own", "a", ("left_id",), "a", ("id",))]
        )


@pytest.mark.parametrize("depth", [3, 4, 5, 16, 3000])
def test_insert_order_handles_chains_of_any_depth(frame, depth):
    rooted = [(i, i - 1 if i else None) for i in range(depth)]
    orphaned = [(10000 + i, 10000 + i - 1) for i in range(depth)]
    cycle = [(20000 + i, 20000 + (i + 1) % 6) for i in range(6)]
    cycle_descendants = [(20006 + i, 20005 + i) for i in range(70)]
    order_df = cascades.compute_insert_order(
        frame("id int, parent int", *rooted, *orphaned, *cycle, *cycle_descendants),
        "id",
        "parent",
    )
    unorderable = {
        "orphaned": orphaned,
        "on_cycle": cycle,
        "behind_cycle": cycle_descendants,
    }
    expected = [(row_id, "ordered", 0, row_id) for row_id, _ in rooted]
    expected += [
        (row_id, placement, None, None)
        for placement, edges in unorderable.items()
        for row_id, _ in edges
    ]
    assert to_multiset(order_df) == to_multiset(expected)


def read_output_tables(output, group):
    return {name: output.table(group, name).read() for name in paydesk.TABLE_NAMES}


def test_pruning_satisfies_foreign_keys_and_quarantines_all_removed_rows(
    spark, awkward_dir, output
):
    referential.prune_orphans(spark, awkward_dir, output.path)
    remaining = read_output_tables(output, "tables")
    removed = read_output_tables(output, "quarantine")
    for foreign_key in set(paydesk.FOREIGN_KEYS) - {paydesk.PAYMENT_REFERRER}:
        assert references.count_orphans(remaining, foreign_key).first().orphan_rows == 0
    for name in paydesk.TABLE_NAMES:
        source = to_multiset(
            tuple(row.values()) for row in read_records(awkward_dir, name)
        )
        assert (
            to_multiset(remaining[name])
            + to_multiset(removed[name].drop(cascades.REMOVAL_STEP_COLUMN))
            == source
        )


def test_deleted_and_remaining_counts_sum_to_source_count(spark, small_dir, output):
    deleted_counts = to_multiset(
        referential.delete_cascade(spark, small_dir, output.path).select("table_name")
    )
    for name, remaining_df in read_output_tables(output, "tables").items():
        assert remaining_df.count() + deleted_counts[name,] == len(
            read_records(small_dir, name)
        )


def test_delete_set_null_writes_parent_and_child_tables(spark, small_dir, output):
    result_df = referential.delete_set_null(spark, small_dir, output.path)
    assert (
        output.table("tables", "merchants").read().filter("status = 'closed'").isEmpty()
    )
    payments_df = output.table("tables", "payments").read()
    assert to_multiset(
        payments_df.select("payment_id", "merchant_id", "referrer_id")
    ) == to_multiset(result_df.drop("cleared"))


def test_update_cascade_writes_old_to_new_id_mapping(spark, small_dir, output):
    referential.update_cascade(spark, small_dir, output.path)
    id_mapping = dict(output.table("key_map").read().collect())
    expected = [
        (id_mapping[row["merchant_id"]], row["email"])
        for row in read_records(small_dir, "merchants")
    ]
    assert to_multiset(
        output.table("tables", "merchants").read().select("merchant_id", "email")
    ) == to_multiset(expected)
