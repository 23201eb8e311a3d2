"""Tests for the SQL statements that build the target schema."""

import re
from contextlib import suppress

import duckdb
import pytest

from tableferry.catalog import view_pieces
from tableferry.catalog.script import migration_script
from tableferry.catalog.statements import EXECUTION_ORDER
from tableferry.jobs import fleet
from tests import shop
from tests.support import to_multiset

SHOP_SCRIPT = """
CREATE SCHEMA IF NOT EXISTS "sales";
CREATE TABLE IF NOT EXISTS "sales"."clients"("client_id" int,"tier" character varying(255));
CREATE TABLE IF NOT EXISTS "sales"."sales"("id" int,"buyer" int,"payer" int);
ALTER TABLE "sales"."clients" ADD CHECK ("tier" IN ('gold','it''s new'));
ALTER TABLE "sales"."clients" ALTER COLUMN "client_id" SET NOT NULL;
ALTER TABLE "sales"."sales" ALTER COLUMN "id" SET NOT NULL;
ALTER TABLE "sales"."clients" ALTER COLUMN "tier" SET DEFAULT 'it''s new';
ALTER TABLE "sales"."clients" ALTER COLUMN "client_id" ADD GENERATED BY DEFAULT AS IDENTITY;
SELECT setval(pg_get_serial_sequence('"sales"."clients"', 'client_id'), max("client_id")) FROM "sales"."clients";
ALTER TABLE "sales"."clients" ADD PRIMARY KEY("client_id");
CREATE UNIQUE INDEX "sales_clients_tier1_idx" ON "sales"."clients" USING BTREE (substr("tier",1,3),(lower("tier")));
CREATE INDEX "sales_clients_tier2_idx" ON "sales"."clients" USING GIN (to_tsvector('simple',"tier"));
COMMENT ON TABLE "sales"."clients" IS 'who buys';
COMMENT ON COLUMN "sales"."clients"."tier" IS 'a buyer''s rank';
COMMENT ON TABLE "sales"."sales" IS '';
ALTER TABLE "sales"."sales" ADD FOREIGN KEY ("buyer") REFERENCES "sales"."clients"("client_id") \
ON UPDATE RESTRICT ON DELETE CASCADE;
"""


def collect_ordered_statements(script_df):
    return [row.statement for row in script_df.orderBy(*EXECUTION_ORDER).collect()]


def test_views_translated_in_separate_tasks_keep_dependency_order(spark, monkeypatch):
    monkeypatch.setattr(view_pieces, "TASK_BYTES", 16)
    dependencies = {"c": "sales", "b": "c", "a": "b"}
    definitions = {
        name: f"CREATE VIEW `{name}` AS select `id` from `{source}`"
        for name, source in dependencies.items()
    }
    views = [
        (name, "VIEW", None, None, None, definition)
        for name, definition in definitions.items()
    ]
    catalog = shop.catalog(spark)
    tables = catalog.tables.filter("table_type <> 'VIEW'").union(
        shop.create_catalog_df(spark, "catalog_tables", views)
    )
    assert collect_ordered_statements(
        migration_script(catalog._replace(tables=tables)).filter("kind = 'view'")
    ) == [
        f'CREATE OR REPLACE VIEW "sales"."{name}" AS select "id" from "sales"."{source}";'
        for name, source in dependencies.items()
    ]


def test_generates_expected_script_for_small_database(spark):
    indexes = [
        ("buyers", "PRIMARY", 1, 1, "id", None, None, 0, "BTREE"),
        ("buyers", "start", 1, 2, "tier", 3, None, 0, "HASH"),
        ("buyers", "start", 2, 3, None, None, "lower(`tier`)", 0, "HASH"),
        ("buyers", "words", 1, 4, "tier", None, None, 1, "FULLTEXT"),
    ]
    catalog = shop.catalog(spark, include_tables=["buyers", "sales"])
    catalog = catalog._replace(
        indexes=shop.create_catalog_df(spark, "catalog_indexes", indexes),
        key_usage=catalog.key_usage.filter("constraint_name = 'sold_to'"),
    )
    assert (
        collect_ordered_statements(migration_script(catalog))
        == SHOP_SCRIPT.strip().splitlines()
    )


def test_data_only_mode_only_sets_sequences(spark):
    (statement,) = collect_ordered_statements(
        migration_script(shop.catalog(spark, migrate_only_data=True))
    )
    assert statement.startswith("SELECT setval(")


def test_each_fleet_script_entry_parses_as_a_single_statement(spark, medium_dir):
    script_rows = (
        fleet.migration_script(spark, medium_dir)
        .filter("statement IS NOT NULL")
        .collect()
    )
    # DuckDB parses the target dialect, except for identity columns, time precision and referential actions.
    # Some configs map two columns to the same name; the syntax is valid, but DuckDB rejects it after parsing.
    for statement in (row.statement for row in script_rows if row.kind != "identity"):
        duckdb_sql = re.sub(
            "ON (UPDATE|DELETE) (CASCADE|SET NULL)", "", statement
        ).replace(" time(3)", " time")
        with suppress(duckdb.CatalogException):
            assert len(duckdb.extract_statements(duckdb_sql)) == 1
    ddl_df = (
        fleet.migrate_structure(spark, medium_dir)
        .filter("ddl IS NOT NULL")
        .select("ddl")
    )
    assert to_multiset(
        (row.statement,) for row in script_rows if row.kind == "table"
    ) == to_multiset(ddl_df)


QUOTED_IDENTIFIER_PATTERN = r'"(?:[^"]|"")*"'


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_unblocked_statements_only_reference_previously_created_objects(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    script_rows = (
        fleet.migration_script(spark, data_dir).orderBy(*EXECUTION_ORDER).collect()
    )
    rejected_fks = {
        row[:3]
        for row in fleet.foreign_key_preflight(spark, data_dir)
        .filter("verdict <> 'ok'")
        .collect()
    }
    relations_by_db = {}
    for row in (row for row in script_rows if not row.blocked_by):
        if row.kind == "schema":
            relations_by_db[row.db_name] = {}
        if (
            row.kind == "schema"
            or row.db_name not in relations_by_db
            and row.kind == "identity_value"
        ):
            continue
        columns_by_relation = relations_by_db[row.db_name]
        identifiers = re.findall(
            rf"'[^']*'|({QUOTED_IDENTIFIER_PATTERN}(?:\.{QUOTED_IDENTIFIER_PATTERN})*)",
            row.statement,
        )
        name_parts = [
            re.findall(QUOTED_IDENTIFIER_PATTERN, identifier)
            for identifier in identifiers
            if identifier
        ]
        relations = [
            parts[1]
            for parts in name_parts
            if parts[1:] and parts[0] == name_parts[row.kind in ("unique", "index")][0]
        ]
        columns = {parts[0] for parts in name_parts[1:] if len(parts) == 1}
        if row.kind in ("table", "view"):
            assert relations[0] not in columns_by_relation
            columns_by_relation[relations[0]] = columns
        assert columns_by_relation.keys() >= set(relations), row
        assert columns <= set().union(*map(columns_by_relation.get, relations)), row
        assert not re.search(
            rf"USING HASH \({QUOTED_IDENTIFIER_PATTERN},", row.statement
        )
    assert rejected_fks & {
        (row.db_name, row.table_name, row.object_name)
        for row in script_rows
        if row.blocked_by
    }
    assert {"no_table", "no_unique_key", "relation_missing"} <= {
        row.blocked_by for row in script_rows
    }


def test_views_follow_dependency_order_and_invalid_views_are_blocked(spark):
    views_df = (
        migration_script(shop.catalog(spark))
        .filter("kind = 'view'")
        .orderBy(*EXECUTION_ORDER)
    )
    actual = [
        tuple(row) for row in views_df.select("table_name", "blocked_by").collect()
    ]
    assert actual == [("broken", "relation_missing"), ("gold", None), ("a_count", None)]


@pytest.fixture
def shop_folder(tables):
    def make_data_dir(settings=None, **overrides):
        rows_by_table = {
            name: [("shop", *row) for row in rows]
            for name, rows in (shop.CATALOG_ROWS | overrides).items()
        }
        return tables(job_configs=[shop.SETTINGS | (settings or {})], **rows_by_table)

    return make_data_dir


def test_index_ddl_uses_first_matching_rule(spark, shop_folder):
    indexes = [
        ("buyers", "PRIMARY", 1, 1, "tier", 3, None, 0, "BTREE"),
        ("buyers", "pair", 2, 3, "id", None, None, 1, "HASH"),
        ("buyers", "pair", 1, 2, "tier", 2, None, 1, "HASH"),
        (
            "buyers",
            "formula",
            1,
            4,
            None,
            None,
            "concat(`id`,'`id`\\'',`other`)",
            1,
            "HASH",
        ),
        ("buyers", "box", 1, 5, "tier", 32, None, 1, "SPATIAL"),
        ("buyers", "unknown", 1, 6, "fax", None, None, 1, "BTREE"),
        ("buyers", "empty", 1, 7, None, None, None, 1, "BTREE"),
        ("sales", "PRIMARY", 1, 1, None, None, "`id`", 0, "BTREE"),
        ("scratch", "PRIMARY", 1, 1, "id", None, None, 0, "BTREE"),
    ]
    on_clause = 'ON "sales"."clients" USING'
    ddl_df = fleet.index_statements(spark, shop_folder(catalog_indexes=indexes))
    assert {row[1:3]: row[3] for row in ddl_df.collect()} == {
        ("buyers", "PRIMARY"): 'ALTER TABLE "sales"."clients" ADD PRIMARY KEY("tier");',
        (
            "buyers",
            "pair",
        ): f'CREATE INDEX "sales_clients_tier1_idx" {on_clause} BTREE (substr("tier",1,2),"client_id");',
        ("buyers", "formula"): (
            f"""CREATE INDEX "sales_clients_expr2_idx" {on_clause} HASH ((concat("client_id",'`id`\\'',"other")));"""
        ),
        (
            "buyers",
            "box",
        ): f'CREATE INDEX "sales_clients_tier3_idx" {on_clause} GIST ("tier");',
        ("buyers", "unknown"): None,
        ("buyers", "empty"): None,
        ("sales", "PRIMARY"): None,
    }


def test_constraint_ddl_is_generated_without_validating_constraints(spark, shop_folder):
    base_fk = {
        "table_name": "clients",
        "column_name": "client_id",
        "referenced_column_name": "id",
    }
    extra_fk = base_fk | {
        "constraint_name": "own",
        "referenced_table_name": "sales",
        "delete_rule": "cascade",
    }
    data_dir = shop_folder(
        {"extra_keys": [extra_fk, base_fk | {"constraint_name": "blank"}]}
    )
    statements = {
        row[1:4]: row[4]
        for row in fleet.constraint_statements(spark, data_dir).collect()
    }
    expected_counts = {
        "enum": 1,
        "not_null": 2,
        "default": 5,
        "identity": 1,
        "catalog_key": 3,
        "extra_key": 2,
    }
    assert to_multiset(kind for _, kind, _ in statements) == expected_counts
    assert (
        statements["sales", "default", "buyer"]
        == 'ALTER TABLE "sales"."sales" ALTER COLUMN "buyer" SET DEFAULT NULL;'
    )
    assert statements["buyers", "extra_key", "blank"] is None
    assert statements["buyers", "extra_key", "own"] == (
        'ALTER TABLE "sales"."clients" ADD FOREIGN KEY ("client_id") REFERENCES "sales"."sales"("id") '
        "ON UPDATE NO ACTION ON DELETE CASCADE;"
    )


def test_migrate_structure_writes_schema_ddl_first_and_records_unmapped_columns(
    spark, medium_dir, output
):
    definitions = fleet.migrate_structure(spark, medium_dir, output.path).collect()
    stored_statements = output.table("structure", "statements").read().collect()
    first_kind_by_db = {row.db_name: row.kind for row in reversed(stored_statements)}
    assert first_kind_by_db == {row.db_name: "schema" for row in definitions}
    unmapped_df = output.table("structure", "unmapped_columns").read()
    assert unmapped_df.count() == sum(row.unmapped_columns for row in definitions)
    assert ("multipolygon",) in to_multiset(unmapped_df.select("column_type"))
