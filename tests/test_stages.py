"""Tests for index builds, COPY file export, loading in foreign key order, and quarantine replay."""

import re
import struct
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tableferry.catalog.model import SCHEMAS
from tableferry.errors import TargetError
from tableferry.jobs import bulk_text, loading, paydesk, stages
from tableferry.plans import layout
from tableferry.plans.parents_first import plan_load_waves
from tableferry.sources.store import StoredTable
from tableferry.specs import ForeignKey
from tests.support import to_multiset, read_records

POINT_WKB = struct.pack("<BIdd", 1, 1, 2.5, -1)


def make_merchant(merchant_id, **overrides):
    defaults = {
        "trade_name": "Shop",
        "status": "active",
        "created_at": "2020-01-01 00:00:00",
    }
    return {"merchant_id": merchant_id, **defaults, **overrides}


def make_agreement(merchant_id, agreement_no, **overrides):
    return {
        "merchant_id": merchant_id,
        "agreement_no": agreement_no,
        "title": "Deal",
        **overrides,
    }


def make_payment(payment_id, merchant_id, **overrides):
    return {
        "payment_id": payment_id,
        "merchant_id": merchant_id,
        "amount": Decimal(5),
        "currency": "EUR",
        **overrides,
    }


@pytest.fixture
def paydesk_with(tables, small_dir):
    """Return a factory for data directories containing the paydesk catalog and test rows, which may be invalid."""

    def make_data_dir(settings=None, **rows_by_table):
        catalog = {
            name: [
                row
                for row in read_records(small_dir, name)
                if row["db_name"] == "paydesk"
            ]
            for name in SCHEMAS
        }
        catalog["job_configs"][0].update(settings or {})
        return tables(**catalog | rows_by_table)

    return make_data_dir


def test_index_is_sorted_and_partitioned_according_to_its_own_size(
    spark, paydesk_with, output, monkeypatch
):
    monkeypatch.setattr(layout, "SORT_BYTES", 200_000)
    about = " ".join(f"word{i}" for i in range(100))
    data_dir = paydesk_with(
        merchants=[
            make_merchant(merchant_id, about=about) for merchant_id in range(1, 101)
        ],
        catalog_indexes=[
            ("paydesk", "merchants", "words", 1, 1, "about", None, None, 1, "FULLTEXT")
        ],
    )
    assert [
        row[4:] for row in stages.apply_indexes(spark, data_dir, output.path).collect()
    ] == [(10_000, 100, 100)]
    (index_metadata,) = output.table("tables", "public", "merchants").properties[
        "indexes"
    ]
    entries_df = output.table(
        "indexes", "merchants", "entries", index_metadata["stored_as"]
    ).read()
    entries_in_file_order = sorted(
        entries_df.select(
            "_metadata.file_name", "_metadata.row_index", "word"
        ).collect()
    )
    assert [entry.word for entry in entries_in_file_order] == sorted(
        about.split() * 100
    )
    assert (
        max(Counter(entry.file_name for entry in entries_in_file_order).values()) < 2500
    )


def test_only_valid_indexes_are_built_and_entries_point_to_table_rows(
    spark, paydesk_with, output
):
    indexes = [
        ("PRIMARY", "merchant_id", None, 0, "BTREE"),
        ("same_start", "email", 2, 0, "BTREE"),
        ("start", "email", 2, 1, "HASH"),
        ("created", "created_at", None, 1, "BTREE"),
        ("words", "about", None, 1, "FULLTEXT"),
        ("boxes", "site", 32, 1, "SPATIAL"),
        ("words_of_a_number", "parent_id", None, 1, "FULLTEXT"),
        ("boxes_of_a_text", "email", None, 1, "SPATIAL"),
        ("absent", "fax", None, 1, "BTREE"),
        ("expression", None, None, 1, "BTREE"),
    ]
    data_dir = paydesk_with(
        merchants=[
            make_merchant(
                3,
                email="ab1",
                about="Tea, TEA and cake",
                site=POINT_WKB,
                created_at="0000-00-00",
            ),
            make_merchant(1, email="ab2", about="tea", site=POINT_WKB),
            make_merchant(2, email="Ab", site=POINT_WKB[:-1]),
            make_merchant(4, status="refused", about="coffee"),
        ],
        catalog_indexes=[
            ("paydesk", "merchants", spec[0], 1, i, *spec[1:3], None, *spec[3:])
            for i, spec in enumerate(indexes)
        ],
    )
    index_stats = {
        "PRIMARY": (3, 3, 1),
        "start": (3, 2, 2),
        "created": (3, 2, 2),
        "words": (4, 3, 2),
        "boxes": (2, 1, 2),
    }
    expected = {
        name: (name in index_stats, *index_stats.get(name, [None] * 3))
        for name, *_ in indexes
    }
    for _ in range(2):
        assert {
            row.key_name: row[3:]
            for row in stages.apply_indexes(spark, data_dir, output.path).collect()
        } == expected

    merchants_df = output.table("tables", "public", "merchants").read()
    assert [row.merchant_id for row in merchants_df.collect()] == [1, 2, 3]
    locations_df = merchants_df.selectExpr(
        "merchant_id",
        "_metadata.file_name AS row_file",
        "_metadata.row_index AS row_no",
    )
    postings_df = output.table(
        "indexes", "merchants", "entries", "public_merchants_profile_text4_idx"
    ).read()
    joined_df = postings_df.join(locations_df, ["row_file", "row_no"]).select(
        "word", "merchant_id"
    )
    assert to_multiset(joined_df) == to_multiset(
        [("tea", 1), ("tea", 3), ("and", 3), ("cake", 3)]
    )


@pytest.mark.parametrize(
    "charset, nul_reasons", [("utf8mb4", []), ("latin1", ["nul:memo"])]
)
def test_rejects_rows_that_would_make_a_copy_file_invalid(
    spark, paydesk_with, charset, nul_reasons
):
    data_dir = paydesk_with(
        {"source_charset": charset},
        merchants=[
            make_merchant(1, site=POINT_WKB[:-1], status="?"),
            make_merchant(2, site=struct.pack("<BI", 1, 7)),
        ],
        payments=[
            make_payment(1, 3, details="{oops"),
            make_payment(2, 4, memo="a\0\tb", fx_rate=1.0, details="[1]"),
        ],
    )
    rows_by_merchant = {
        row.merchant_id: row
        for row in stages.deliver_copy_files(spark, data_dir).collect()
    }
    expected_reasons = [
        ["enum:status", "geometry:site"],
        [],
        ["json:details"],
        nul_reasons,
    ]
    assert [
        rows_by_merchant[merchant_id].reasons for merchant_id in (1, 2, 3, 4)
    ] == expected_reasons
    expected_line = r"2 4 \N \N 5.00 EUR \N 1.000000 \N \N \N \N \N a\tb [1]".replace(
        " ", "\t"
    )
    assert rows_by_merchant[4][:6] == (
        "payments",
        "payments",
        2,
        4,
        2,
        None if nul_reasons else expected_line,
    )


def test_copy_export_accounts_for_all_rows_and_orders_parents_first(
    spark, awkward_dir, output
):
    report_rows = stages.deliver_copy_files(spark, awkward_dir, output.path).collect()
    assert Counter(row.table_name for row in report_rows) == {
        t: len(read_records(awkward_dir, t)) for t in paydesk.TABLE_NAMES
    }
    exported_lines = to_multiset(
        (row.table_name, row.line) for row in report_rows if not row.reasons
    )
    assert exported_lines and exported_lines <= to_multiset(
        bulk_text.export_copy_text(spark, awkward_dir)
    )

    script_rows = sorted(output.table("control", "copy_statements").read().collect())
    assert list(dict.fromkeys(row.target_table for row in script_rows)) == [
        "merchants",
        "merchant_deals",
        "payments",
    ]
    copy_pattern = r"""COPY "public"\."\w+" \(.*\) FROM '(.*)' WITH \(FORMAT text, DELIMITER E'\\t', ENCODING 'UTF8'\);"""
    file_contents = (
        Path(re.fullmatch(copy_pattern, row.statement)[1]).read_bytes().decode()
        for row in script_rows
    )
    assert Counter("".join(file_contents).split("\n")[:-1]) == Counter(
        line for _, line in exported_lines.elements()
    )


def test_children_of_unloaded_parents_are_marked_orphaned(spark, paydesk_with, output):
    parent_ids = {1: None, 2: 3, 3: 2, 4: 4, 6: 5, 7: 6, 8: 99}
    data_dir = paydesk_with(
        merchants=[
            make_merchant(5, status="?"),
            *(
                make_merchant(merchant_id, parent_id=parent_id)
                for merchant_id, parent_id in parent_ids.items()
            ),
        ],
        agreements=[
            make_agreement(1, 1),
            make_agreement(1, 1),
            make_agreement(7, 1),
            make_agreement(2, 1, title=None),
        ],
        payments=[
            make_payment(1, 1, agreement_no=1),
            make_payment(2, 2, agreement_no=1),
            make_payment(3, 4, referrer_id=8),
            make_payment(4, 3),
        ],
    )
    outcomes = {
        ("merchants", "loaded", 1): [(1, None), (2, None), (3, None), (4, None)],
        ("merchants", "rejected", None): [(5, None)],
        ("merchants", "orphaned", None): [(6, None), (7, None), (8, None)],
        ("agreements", "loaded", 2): [(1, 1), (1, 1)],
        ("agreements", "rejected", None): [(2, 1)],
        ("agreements", "orphaned", None): [(7, 1)],
        ("payments", "loaded", 3): [(1, 1), (3, 4)],
        ("payments", "orphaned", None): [(2, 2), (4, 3)],
    }
    expected = to_multiset(
        (table, *row, *outcome)
        for (table, *outcome), rows in outcomes.items()
        for row in rows
    )
    for _ in range(2):
        assert (
            to_multiset(stages.load_parents_first(spark, data_dir, output.path))
            == expected
        )
    fk_violations = dict(
        output.table("orphans", "payments")
        .read()
        .select("payment_id", "broken_keys")
        .collect()
    )
    assert (
        len(fk_violations[2]) == len(fk_violations[3]) == 1
        and fk_violations[2] != fk_violations[3]
    )
    assert (
        output.table("tables", "public", "merchants").properties["identity_value"] == 4
    )


def test_loads_largest_subset_satisfying_all_foreign_keys(spark, awkward_dir, output):
    loading.quarantine_rows(spark, awkward_dir, output.location("split"))
    valid_rows = {
        name: output.table("split", "tables", name).read().collect()
        for name in paydesk.TABLE_NAMES
    }
    row_counts = None
    while row_counts != (row_counts := list(map(len, valid_rows.values()))):
        for fk in paydesk.FOREIGN_KEYS:
            parent_keys = {
                tuple(row[name] for name in fk.parent_columns)
                for row in valid_rows[fk.parent]
            }
            keyed_children = (
                (row, tuple(row[name] for name in fk.child_columns))
                for row in valid_rows[fk.child]
            )
            valid_rows[fk.child] = [
                row for row, key in keyed_children if None in key or key in parent_keys
            ]
    loaded_df = stages.load_parents_first(spark, awkward_dir).filter(
        "outcome = 'loaded'"
    )
    expected = (
        (name, row.merchant_id) for name, rows in valid_rows.items() for row in rows
    )
    assert to_multiset(loaded_df.select("table_name", "merchant_id")) == to_multiset(
        expected
    )


def test_existing_target_with_wrong_column_count_fails_before_writing_rows(
    spark, paydesk_with, output
):
    output.table("tables", "public", "payments").create(spark.range(0).schema)
    with pytest.raises(TargetError, match="preset target has 1"):
        stages.load_parents_first(
            spark, paydesk_with(merchants=[make_merchant(1)]), output.path
        )
    assert not list(Path(output.path).rglob("*.parquet"))


def test_tables_with_circular_references_share_a_load_wave(spark):
    foreign_keys = [
        ForeignKey("k", child, (), parent, ())
        for child, parent in ("ab", "bc", "cb", "cd", "dd", "dz")
    ]
    assert plan_load_waves(spark, "abcde", foreign_keys) == [
        ["d", "e"],
        ["b", "c"],
        ["a"],
    ]


def test_interrupted_replay_resumes_without_data_loss_or_duplicates(
    spark, paydesk_with, output, monkeypatch
):
    max_uint64 = Decimal(2**64 - 1)
    data_dir = paydesk_with(
        merchants=[
            make_merchant(1, trade_name="n" * 61, status=" ACTIVE"),
            make_merchant(2, trade_name=None, status="Closed"),
        ],
        payments=[
            make_payment(1, 1, trace_no=Decimal(7)),
            *[make_payment(9, 1, trace_no=max_uint64)] * 2,
            make_payment(3, 1, flags=-1),
        ],
    )
    original_publish = StoredTable.publish

    def fail_on_quarantine_overwrite(table, staged_write, **kwargs):
        if "quarantine" in table.path and kwargs["replace"]:
            raise OSError("stopped")
        original_publish(table, staged_write, **kwargs)

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(StoredTable, "publish", fail_on_quarantine_overwrite)
        stages.replay_quarantine(spark, data_dir, output.path)
    expected = [
        ("merchants", 1, None, True, []),
        ("merchants", 2, None, False, ["not_null:trade_name"]),
        *[("payments", 1, 9, True, [])] * 2,
        ("payments", 1, 3, False, ["fit:flags"]),
    ]
    for _ in range(2):
        assert to_multiset(
            stages.replay_quarantine(spark, paydesk_with(), output.path)
        ) == to_multiset(expected)
    payments = output.table("tables", "public", "payments")
    assert to_multiset(payments.read().select("trace_no")) == {
        (7,): 1,
        (max_uint64,): 2,
    }
    assert payments.properties["identity_value"] == 9
    assert (
        output.table("tables", "public", "merchants").read().first().status == "active"
    )
    assert output.table("quarantine", "merchants").read().first().status == "Closed"


def test_replay_without_fixes_preserves_rejection_reasons(spark, awkward_dir):
    replayed_df = stages.replay_quarantine(
        spark, awkward_dir, widenings={}, corrections=()
    )
    assert to_multiset(replayed_df.drop("recovered")) == to_multiset(
        loading.quarantine_rows(spark, awkward_dir)
    )
