"""Test audits, checks and reports on small synthetic datasets against hand-computed results."""

import math
from datetime import datetime
from decimal import Decimal

import pytest

from tableferry.cli import JOBS
from tableferry.operators.conform import Conversion, with_infinite_dates
from tableferry.specs import ColumnSpec, TableSpec
from tests.support import to_multiset


@pytest.fixture
def run(spark, tables):
    return lambda job, **rows_by_table: JOBS[job](spark, tables(**rows_by_table))


def make_merchant_rows(column, values):
    return [
        {"merchant_id": merchant_id, column: value}
        for merchant_id, value in enumerate(values, 1)
    ]


def declared(table, **column_types):
    return [
        ("paydesk", table, position, *column, "YES")
        for position, column in enumerate(column_types.items(), 1)
    ]


def make_settings_rows(**overrides):
    return [{"db_name": "paydesk", "enable_extra_config": True, **overrides}]


def make_catalog_table_rows(*names, kind="BASE TABLE", size=None):
    return [("paydesk", name, kind, None, size) for name in names]


def test_zero_date_audit(run):
    dates = {
        "valid": ["2000-02-29", "2024-12-31 23:59:59.123456"],
        "zero": ["0000-00-00", "0000-00-00 00:00:00"],
        "half_zero": ["0000-00-00 00:00:00.0", "2023-00-45"],
        "impossible": ["1900-02-29", "2023-01-01 24:00:00"],
        "malformed": [" 2023-01-01", "2023-1-1"],
        "null": [None, None],
    }
    result = run(
        "zero_date_audit",
        payments=make_merchant_rows("paid_at", sum(dates.values(), [])),
    )
    assert to_multiset(result) == to_multiset(
        ("payments", "paid_at", verdict, 2, *bounds)
        for verdict, bounds in dates.items()
    )


def test_text_hazard_audit(run):
    result = run(
        "text_hazard_audit",
        payments=make_merchant_rows(
            "memo", [None, "", "\0a\0", "\\N", "\\N\r", "é\t😀"]
        ),
    )
    assert to_multiset(result.filter("filled > 0")) == {
        ("payments", "memo", 5, 1, 2, 2, 2, 1, 1): 1
    }


def test_narrow_wide_decimals(run):
    rates = {
        None: ("null", None),
        "1e3": ("malformed", None),
        ".5": ("malformed", None),
        "1" + "0" * 20: ("too_large", None),
        "0." + "0" * 18 + "1": ("too_precise", None),
        "-" + "0" * 30 + "7.25" + "0" * 30: ("exact", Decimal("-7.25")),
    }
    assert {
        row.rate: row[3:]
        for row in run(
            "narrow_wide_decimals", agreements=make_merchant_rows("rate", rates)
        ).collect()
    } == rates


def test_convert_long_times(run):
    times = {
        "24:00:00": (86400, "time_of_day"),
        "-00:30:00": (-1800, "duration_only"),
        "838:59:59": (3020399, "duration_only"),
        "839:00:00": (None, "malformed"),
        "1:00:00": (None, "malformed"),
    }
    result = run(
        "convert_long_times", payments=make_merchant_rows("hold_time", [*times, None])
    )
    assert {row.hold_time: row[2:] for row in result.collect()} == times


def test_split_set_values(run):
    result = run(
        "split_set_values",
        merchants=make_merchant_rows(
            "channels", ["phone,web,phone,Web", "web,", "", None]
        ),
    )
    assert to_multiset(result) == to_multiset(
        [
            (1, ["web", "phone"], ["Web"]),
            (2, ["web"], [""]),
            (3, [], []),
            (4, None, None),
        ]
    )


def test_check_enum_values(run):
    merchants = make_merchant_rows("status", ["it's", "o\0n", " ON", " ON", "", None])
    columns = declared("merchants", status="enum('on','it''s')")
    result = run("check_enum_values", merchants=merchants, catalog_columns=columns)
    assert to_multiset(result.drop("table_name", "column_name")) == to_multiset(
        [(" ON", 2, "on"), ("", 1, None)]
    )


def test_primary_key_violations(run):
    agreements = [(1, 1, "a"), (1, 1, "a"), (1, 1, "A"), (1, 2, "a"), (1, None, "a")]
    result = run(
        "primary_key_violations",
        agreements=agreements,
        payments=[{"payment_id": 5, "fx_rate": math.nan}] * 2,
    )
    expected = [
        (1, 1, "duplicate", 3, 2),
        (1, None, "null_key", 1, 1),
        (5, None, "duplicate", 2, 1),
    ]
    assert to_multiset(result.drop("table_name")) == to_multiset(expected)


def test_unique_key_violations(run):
    merchants = make_merchant_rows(
        "email", ["😀" * 32 + "a", "😀" * 32 + "b", "x", "x\0", "X", None, None]
    )
    result = run("unique_key_violations", merchants=merchants)
    assert to_multiset(result) == to_multiset(
        [("😀" * 32, 2, 2, 1, True), ("x", 2, 1, 3, False)]
    )


def test_delete_restrict(run):
    closed = [
        {"merchant_id": merchant_id, "parent_id": parent_id, "status": "closed"}
        for merchant_id, parent_id in ((1, 1), (2, 3), (3, 9))
    ]
    result = run(
        "delete_restrict",
        merchants=[*closed, (4,)],
        agreements=[(2,), (4,)],
        payments=[(7, 2, None, 1)] * 2,
    )
    assert to_multiset(result) == to_multiset(
        [(1, 0, 0, 0, True), (2, 2, 1, 0, False), (3, 0, 0, 1, False)]
    )


def test_reconcile_rows(run):
    def make_rows(*ids, currency="EUR"):
        return [(payment_id, 1, None, None, Decimal(5), currency) for payment_id in ids]

    result = run(
        "reconcile_rows",
        payments=make_rows(1, 2, 3, 4),
        target_payments=make_rows(1, 4, 4, 5) + make_rows(3, currency="eur"),
    )
    expected = {
        2: ("missing", 1, 0, []),
        3: ("changed", 1, 1, ["currency_code"]),
        4: ("repeated", 1, 2, []),
    }
    assert {row.id: row[1:] for row in result.collect()} == expected | {
        5: ("extra", 0, 1, [])
    }


def test_column_profile(run):
    values = {
        "fx_rate": [math.nan, math.nan, -1.5],
        "memo": ["Z", "é😀", None],
        "token": [b"abc", b"abc", b""],
    }
    result = run(
        "column_profile",
        payments=[dict(zip(values, row)) for row in zip(*values.values())],
    )
    assert {
        row.column_name: row[2:]
        for row in result.filter("distinct_count > 0").collect()
    } == {
        "fx_rate": (3, 0, 2, -1.5, -1.5, None, None, None),
        "memo": (3, 1, 2, None, None, "Z", "é😀", 2),
        "token": (3, 0, 2, None, None, None, None, 3),
    }


def test_suggest_foreign_keys(run):
    events = [{"event_id": i + 1, "user_id": min(i, 19)} for i in range(22)]
    result = run("suggest_foreign_keys", part=list(zip(range(19))), events=events)
    assert to_multiset(result) == {("events", "user_id", "part", 20, 19, 19, 3): 1}


def test_foreign_key_preflight(run):
    foreign_keys = {
        "child_not_selected": ("skipped", "id", "paydesk", "t", "id"),
        "other_database": ("t", "id", "archive", "t", "id"),
        "parent_missing": ("t", "id", "paydesk", "T", "id"),
        "parent_not_selected": ("t", "id", "paydesk", "skipped", "id"),
        "column_missing": ("t", "fax", "paydesk", "t", "id"),
        "no_unique_key": ("t", "code", "paydesk", "t", "code"),
        "type_mismatch": ("t", "code", "paydesk", "t", "id"),
        "ok": ("t", "up", "paydesk", "t", "id"),
    }
    result = run(
        "foreign_key_preflight",
        job_configs=make_settings_rows(exclude_tables=["skipped"]),
        catalog_tables=make_catalog_table_rows("t", "skipped"),
        catalog_columns=declared("t", id="int", up="bigint", code="char(3)"),
        catalog_indexes=[
            ("paydesk", "t", "PRIMARY", 1, 1, "id", None, None, 0, "BTREE")
        ],
        catalog_key_usage=[
            ("paydesk", table, name, 1, *rest)
            for name, (table, *rest) in foreign_keys.items()
        ],
    )
    assert to_multiset(result.select("constraint_name", "verdict")) == to_multiset(
        zip(foreign_keys, foreign_keys)
    )


def test_identifier_collisions(run):
    result = run(
        "identifier_collisions",
        job_configs=make_settings_rows(renames=[{"old_name": "old", "new_name": "t"}]),
        catalog_tables=make_catalog_table_rows("t", "T", "old", "ö" * 32, "ö" * 33)
        + make_catalog_table_rows("t_id_seq", kind="VIEW"),
        catalog_columns=[(*declared("t", id="int")[0], None, "auto_increment")],
    )
    assert to_multiset(result.drop("db_name")) == to_multiset(
        [("t", 2, 0, 0), ("ö" * 31, 2, 0, 0), ("t_id_seq", 1, 0, 1)]
    )


def test_column_collisions(run):
    renames = [
        {"old_name": "t", "column_renames": [{"old_name": "a", "new_name": "b"}]}
    ]
    columns = declared("t", a="int", b="int", B="int")
    result = run(
        "column_collisions",
        job_configs=make_settings_rows(renames=renames),
        catalog_columns=columns,
    )
    assert to_multiset(result) == to_multiset([("paydesk", "t", "b", ["a", "b"])])


def test_fleet_readiness(run):
    result = run(
        "fleet_readiness",
        job_configs=make_settings_rows(exclude_tables=["skipped"]),
        catalog_tables=make_catalog_table_rows("t", "bare", "skipped", size=2**16)
        + make_catalog_table_rows("v", kind="VIEW", size=2**30),
        catalog_columns=declared("t", id="int", area="multipolygon"),
        catalog_indexes=[
            ("paydesk", "t", "primary", 1, 1, "id", None, None, 0, "BTREE")
        ],
    )
    assert to_multiset(result) == {
        ("paydesk", 3, 1, 2, 1, Decimal("0.13"), 1, 1, 1, False): 1
    }


def test_ledger_state(run):
    def make_entry(entry_id, run_id, status, day):
        step = {"db_name": "shop", "stage": "views", "status": status}
        return {
            "entry_id": entry_id,
            "run_id": run_id,
            **step,
            "logged_at": datetime(2025, 3, day),
        }

    entries = [
        make_entry(3, 2, "started", 2),
        make_entry(2, 1, "done", 2),
        make_entry(9, 1, "failed", 1),
        make_entry(1, 1, "started", 1),
    ]
    expected = "shop", None, "views", "started", 2, datetime(2025, 3, 2), 2, 1
    assert to_multiset(run("ledger_state", run_ledger=entries * 2)) == {expected: 1}


def test_identity_high_water(run):
    id_columns = declared("payments", payment_id="bigint") + declared(
        "merchants", merchant_id="bigint"
    )
    columns = [(*column, None, "auto_increment") for column in id_columns]
    result = run(
        "identity_high_water",
        catalog_columns=columns,
        payments=[(40,), (None,), (7,), (None,)],
    )
    assert to_multiset(result) == to_multiset(
        [
            ("payments", "payment_id", 40, 41, 2),
            ("merchants", "merchant_id", None, 1, 0),
        ]
    )


def test_fit_violations(run):
    cases = {
        "agreement_no": ("smallint", [32767, 32768, -32768], 1),
        "amount": ("decimal(4,2)", [Decimal("99.99"), Decimal(100), Decimal(-100)], 2),
        "currency": ("char(3)", ["😀😀😀", "EU\0R", "EUR "], 1),
        "flags": ("bit(2)", [3, 4, -1], 2),
        "hold_time": ("time(3)", ["24:00:00", "10:00:00.5", "25:00:00"], 2),
        "paid_at": ("timestamp", ["never", "2023-02-30 00:00:00", "0000-00-00"], 0),
        "memo": ("datetime", ["never", "2023-02-30 00:00:00", "0000-00-00"], 2),
    }
    result = run(
        "fit_violations",
        catalog_columns=declared(
            "payments", **{name: case[0] for name, case in cases.items()}
        ),
        payments=[{name: case[1][i] for name, case in cases.items()} for i in range(3)],
    )
    assert to_multiset(result) == to_multiset(
        ("payments", name, 3, case[2]) for name, case in cases.items()
    )


def test_default_preflight(run):
    cases = {
        "not_a_number": [("int", "abc"), ("year", "abc")],
        "not_an_integer": [("int", "1.5"), ("bigint", "1e3")],
        "out_of_range": [
            ("tinyint", "99999"),
            ("decimal(4,2)", "12345"),
            ("decimal(2)", "-99.5"),
            ("float", "1e39"),
        ],
        "not_a_time": [("time", "abc"), ("time", "838:59:59")],
        "not_a_date": [("date", "2023-02-30")],
        "not_json": [("json", "{oops")],
        "not_a_member": [("enum('a')", "A")],
        "too_long": [("bit(2)", "b'1111'"), ("char(2)", "abc")],
        "ok": [
            ("tinyint unsigned", "99999"),
            ("decimal(4,2)", "099.994"),
            ("decimal", "1e9"),
            ("time", "UTC_TIME"),
        ],
    }
    expected = [
        (*case, verdict)
        for verdict, verdict_cases in cases.items()
        for case in verdict_cases
    ]
    columns = [
        ("shop", "t", 1, str(i), column_type, "YES", default)
        for i, (column_type, default, _) in enumerate(expected)
    ]
    assert to_multiset(
        row[3:] for row in run("default_preflight", catalog_columns=columns).collect()
    ) == to_multiset(expected)


def test_zero_date_flag_avoids_column_name_collision(frame, output):
    df = frame(
        "due string, DUE_zero boolean", ("0000-00-00", False), ("2020-01-02", True)
    )
    stored = output.table("t").replace(
        Conversion(df, TableSpec("t", (ColumnSpec("due", "date"),))).accepted()
    )
    assert stored.columns == ["due", "DUE_zero", "due_zero_"]
    assert to_multiset(with_infinite_dates(output.table("t").read())) == to_multiset(
        [("-INFINITY", False), ("2020-01-02", True)]
    )
