"""Test single-table loads: stored output, rejected rows and reruns."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tableferry.errors import ReconciliationError, TargetError
from tableferry.jobs import constraints, loading, paydesk
from tableferry.operators import conform, identity, keys
from tableferry.operators.checks import NotNull
from tableferry.plans import load
from tableferry.sources.store import StoredTable
from tableferry.specs import ColumnSpec, TableSpec
from tests.support import to_multiset, read_records

TABLE = TableSpec(
    "t",
    (
        ColumnSpec(
            "the.id", "smallint", nullable=False, auto_increment=True, renamed_to="id"
        ),
        ColumnSpec("day", "date", comment="when"),
    ),
)


@pytest.fixture
def source(frame):
    rows = (
        (1, "2024-02-29", "a\0"),
        (2, "0000-00-00", None),
        (None, "2023-02-29", "b\0"),
        (40000, None, ""),
    )
    return frame("`the.id` int, day string, undeclared string", *rows)


def test_rows_are_converted_or_quarantined_unchanged(source, output):
    target = output.table("t")
    quarantine = output.table("q")
    for _ in range(2):
        load.load_table(source, TABLE, target, quarantine, verify_content=True)
    assert (
        target.schema.simpleString()
        == "struct<id:smallint,day:date,undeclared:string,day_zero:boolean>"
    )
    assert to_multiset(target.read()) == to_multiset(
        [(1, date(2024, 2, 29), "a", False), (2, None, None, True)]
    )
    rejected = (None, "2023-02-29", "b\0", ["fit:day", "not_null:the.id"]), (
        40000,
        None,
        "",
        ["fit:the.id"],
    )
    assert to_multiset(quarantine.read()) == to_multiset(rejected)
    counts = {"source_rows": 4, "loaded_rows": 2, "rejected_rows": 2}
    assert target.properties == counts | {"identity_column": "id", "identity_value": 2}


def test_table_without_rules_loads_all_rows_despite_reasons_column_collision(
    frame, output
):
    load.load_table(
        frame("reasons string", ("none",)),
        TableSpec("t"),
        output.table("t"),
        output.table("q"),
    )
    assert to_multiset(output.table("t").read()) == {("none",): 1}
    assert output.table("q").schema.names == ["reasons", "quarantine_reasons"]


class CorruptingTable(StoredTable):
    def draft(self, rows, **options):
        return super().draft(rows.fillna("garbled"), **options)


def test_corrupted_write_is_not_published(spark, source, output):
    target = CorruptingTable(spark, output.location("t"))
    quarantine = output.table("q")
    with pytest.raises(ReconciliationError):
        load.load_table(source, TABLE, target, quarantine, verify_content=True)
    assert not target.exists() and not quarantine.exists()


def test_load_with_row_count_mismatch_is_not_published(source, output, monkeypatch):
    monkeypatch.setattr(conform.Conversion, "rejected", lambda _: source.limit(1))
    with pytest.raises(ReconciliationError, match="4 rows"):
        load.load_table(source, TABLE, output.table("t"), output.table("q"))
    assert not output.table("t").exists()


def test_data_only_rejects_missing_or_incompatible_target_before_writing(
    source, output
):
    target = output.table("t")
    quarantine = output.table("q")
    with pytest.raises(TargetError, match="no table"):
        load.load_data_only(source, TABLE, target, quarantine)
    target.create(StructType.fromDDL("a int, b date"))
    with pytest.raises(TargetError, match="3 columns"):
        load.load_data_only(source, TABLE, target, quarantine)
    assert (
        not target.data_paths()
        and not target.unused_paths()
        and not quarantine.exists()
    )


def test_data_only_quarantines_rows_that_overflow_target_types(frame, output):
    target = output.table("t")
    quarantine = output.table("q")
    target.replace(frame("day tinyint, id date", (99, None)))
    df = frame("`the.id` int, day string", (5, "0000-00-00"), (200, None))
    assert load.load_data_only(df, TABLE, target, quarantine) == 99
    assert to_multiset(target.read()) == to_multiset([(99, None), (5, None)])
    assert to_multiset(quarantine.read()) == to_multiset([(200, None, ["fit:the.id"])])


def test_data_only_job_is_idempotent(spark, small_dir, output):
    first_result = to_multiset(loading.migrate_data_only(spark, small_dir, output.path))
    assert (
        to_multiset(loading.migrate_data_only(spark, small_dir, output.path))
        == first_result
    )
    target = output.table("tables", "payments")
    assert (
        target.schema
        == spark.read.parquet(f"{small_dir}/target_payments.parquet").schema
    )
    assert target.properties["identity_value"] == max(row[0] for row in first_result)


def test_value_that_overflows_after_rounding_is_rejected(frame):
    table = TableSpec("t", (ColumnSpec("n", "decimal(3,1)"),))
    conversion = conform.Conversion(
        frame("n decimal(6,3)", (Decimal("99.990"),), (Decimal("99.900"),)), table
    )
    assert to_multiset(conversion.accepted()) == to_multiset([(Decimal("99.9"),)])
    assert conversion.rejected().first().reasons == ["fit:n"]


def test_comments_are_stored_with_the_conformed_table(spark, small_dir, output):
    loading.conform_table(spark, small_dir, output.path)
    table = output.table("tables", "merchant_deals")
    parquet_schema = spark.read.parquet(*table.data_paths()).schema
    assert table.properties["comment"] == "Signed fee terms"
    assert {
        column.name: column.metadata["comment"]
        for column in parquet_schema
        if "comment" in column.metadata
    } == {
        "deal_no": "counts from 1 within a merchant",
        "fee": "a month's fee",
    }


def test_missing_columns_are_filled_with_defaults(spark, awkward_dir):
    result = loading.apply_defaults(spark, awkward_dir).collect()
    input_columns = ("payment_id", "merchant_id", "amount", "pay_method")
    defaults = "EUR", 1.0, "101", "00:00:00", None
    expected = (
        (*map(row.get, input_columns), *defaults)
        for row in read_records(awkward_dir, "payments")
    )
    assert to_multiset(row[:-1] for row in result) == to_multiset(expected)
    (loaded_at,) = {row.paid_at for row in result}
    assert isinstance(loaded_at, datetime)


@pytest.mark.parametrize(
    "declared, default, data_type, value",
    [
        ("varchar(9)", "it's", "string", "it's"),
        ("varchar(9)", "NULL", "string", None),
        ("double", "none", "double", None),
        ("date", "0000-00-00", "date", None),
        ("bit(4)", "b'0110'", "string", "0110"),
        ("varbinary(2)", "00ab", "binary", b"\0\xab"),
    ],
)
def test_defaults_are_cast_to_column_type(frame, declared, default, data_type, value):
    table = TableSpec("t", (ColumnSpec("c", declared, default=default),))
    assert (
        conform.apply_defaults(
            frame("n int", (1,)), table, StructType.fromDDL(f"c {data_type}")
        )
        .first()
        .c
        == value
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 3000, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN -id END AS k"
    )
    numbered = sorted(
        (row.n, row.k) for row in identity.number_rows(df, ["k"], "n").collect()
    )
    assert numbered == list(
        enumerate([*range(-2998, 0, 3), *[7] * 1000, *[None] * 1000], 1)
    )


def test_identity_starts_at_one_when_all_ids_are_null(frame):
    numbered = identity.assign_identity(
        frame("id int, k string", (None, "b"), (None, "a")), "id", ["k"]
    )
    assert to_multiset(numbered) == to_multiset([(1, "a", True), (2, "b", True)])


def test_new_high_water_mark_is_stored(spark, small_dir, output):
    max_id = max(
        row.payment_id
        for row in loading.assign_identity(spark, small_dir, output.path).collect()
    )
    assert output.table("tables", "payments").properties["identity_value"] == max_id


def test_deduplicate_accounts_for_every_input_row(spark, awkward_dir):
    df = spark.read.parquet(f"{awkward_dir}/agreements.parquet").repartition(5)
    deduplicated, rejected = keys.deduplicate(df, paydesk.AGREEMENT_KEY, ["starts_on"])
    assert to_multiset(deduplicated.drop("dropped_rows")) + to_multiset(
        rejected.drop("reason")
    ) == to_multiset(df)
    assert (
        sum(row.dropped_rows for row in deduplicated.collect())
        == rejected.filter("reason = 'duplicate'").count()
    )


def test_orphan_rows_are_stored_with_all_columns(spark, small_dir, output):
    missing_keys = constraints.foreign_key_orphans(
        spark, small_dir, output.path
    ).collect()
    for key in paydesk.FOREIGN_KEYS:
        orphans = to_multiset(output.table("orphans", key.name).read())
        assert orphans.total() == sum(
            row.orphan_rows for row in missing_keys if row.reference_name == key.name
        )
        assert orphans <= to_multiset(
            tuple(row.values()) for row in read_records(small_dir, key.child)
        )


def test_foreign_keys_are_stored_with_referential_actions(spark, small_dir, output):
    constraints.apply_foreign_keys(spark, small_dir, output.path)
    stored = {
        row.constraint_name: row
        for row in output.table("foreign_keys").read().collect()
    }
    assert stored["fk_payment_agreement"].referenced_columns == [
        "merchant_id",
        "deal_no",
    ]
    extra_key = stored["fk_payment_merchant"]
    assert (extra_key.origin, extra_key.update_rule, extra_key.delete_rule) == (
        "extra",
        "CASCADE",
        "RESTRICT",
    )


def test_conformance_rules_can_be_overridden(spark, small_dir):
    report = constraints.conformance_report(
        spark, small_dir, [NotNull("nation", "n_name")]
    )
    assert to_multiset(report) == to_multiset([("nation", "not_null", "n_name", 0)])
