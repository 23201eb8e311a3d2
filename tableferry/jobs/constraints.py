"""Validate constraints against table data and report violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog.describe import describe_foreign_keys
from tableferry.catalog.model import of_database
from tableferry.catalog.naming import rename_frames
from tableferry.concurrency import map_concurrently, run_concurrently
from tableferry.frames import with_sql_columns, union_with_label
from tableferry.jobs import paydesk
from tableferry.jobs.inputs import read_by_name, read_table, read_tables
from tableferry.operators import checks, keys, references
from tableferry.operators.checks import Check, FitsType, UniqueKey, NotNull, OneOf
from tableferry.operators.conform import strip_nul_characters
from tableferry.sources.store import Workspace
from tableferry.specs import ForeignKey, KeySpec

STAR_SCHEMA_CHECKS: Sequence[Check] = (
    NotNull("customer", "c_name"),
    NotNull("orders", "o_custkey"),
    NotNull("lineitem", "l_partkey"),
    OneOf("orders", "o_orderpriority", ("1-URGENT", "2-HIGH", "3-MEDIUM")),
    FitsType("orders", "o_totalprice", "decimal(7,2)"),
    FitsType("customer", "c_name", "varchar(25)"),
    UniqueKey("customer", KeySpec("PRIMARY", ("c_custkey",), primary=True)),
    UniqueKey("orders", KeySpec("PRIMARY", ("o_orderkey",), primary=True)),
    UniqueKey(
        "lineitem", KeySpec("PRIMARY", ("l_orderkey", "l_linenumber"), primary=True)
    ),
    ForeignKey("order_customer", "orders", ("o_custkey",), "customer", ("c_custkey",)),
    ForeignKey("item_order", "lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
)

EMAIL_PREFIX_LENGTH = 32


def conformance_report(
    spark: SparkSession, data_dir: str, rules: Sequence[Check] = STAR_SCHEMA_CHECKS
) -> DataFrame:
    """Count the rows that violate each rule across the tables in ``data_dir``."""
    tables = read_by_name(spark, data_dir, *checks.get_checked_tables(rules))
    return checks.run_checks(spark, tables, rules).drop("constraint_name")


def apply_table_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each not-null, enum, primary key and unique constraint declared in paydesk."""
    tables = paydesk.read_tables_with_specs(spark, data_dir, with_keys=True)
    constraints = [
        check
        for table, df in tables.items()
        for check in checks.declared_checks(table, df.columns)
    ]
    counts = checks.run_checks(
        spark,
        {table.name: strip_nul_characters(df) for table, df in tables.items()},
        constraints,
    )
    results = with_sql_columns(counts, accepted="violations = 0")
    return (
        Workspace(spark, output_dir)
        .table("constraints")
        .replace(results)
        .drop("column_list")
    )


def apply_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each catalog or manually declared foreign key in paydesk, and store it with its rules."""
    metadata_names = (
        "job_configs",
        "catalog_columns",
        "catalog_key_usage",
        "catalog_ref_rules",
    )
    input_dfs = read_by_name(spark, data_dir, *metadata_names, *paydesk.TABLE_NAMES)
    configs, *catalog = (
        of_database(input_dfs[name], paydesk.DB_NAME) for name in metadata_names
    )
    cleaned = {
        name: strip_nul_characters(input_dfs[name]) for name in paydesk.TABLE_NAMES
    }
    foreign_keys, tables = run_concurrently(
        spark,
        lambda: describe_foreign_keys(configs, *catalog),
        lambda: rename_frames(cleaned, configs, paydesk.DB_NAME),
    )
    results = checks.validate_foreign_keys(spark, tables, foreign_keys)
    stored = Workspace(spark, output_dir).table("foreign_keys").replace(results)
    return stored.drop(
        "target_table",
        "key_columns",
        "referenced_columns",
        "update_rule",
        "delete_rule",
    )


def check_enum_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid enum values in paydesk, each with the member that was most likely intended."""
    tables = paydesk.read_tables_with_specs(spark, data_dir)
    return union_with_label(
        {
            table.name: checks.find_invalid_enum_values(df, table)
            for table, df in tables.items()
        }
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List primary key violations, distinguishing exact duplicates from conflicting versions."""
    agreements, payments = read_tables(spark, data_dir, "agreements", "payments")
    report_columns = "problem", "row_count", "versions"
    return union_with_label(
        {
            "agreements": keys.primary_key_violations(
                agreements, paydesk.AGREEMENT_KEY
            ).selectExpr(
                "merchant_id AS key_1", "bigint(agreement_no) AS key_2", *report_columns
            ),
            "payments": keys.primary_key_violations(
                payments, ["payment_id"]
            ).selectExpr(
                "payment_id AS key_1", "bigint(NULL) AS key_2", *report_columns
            ),
        }
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the emails that violate the unique key on their first 32 characters."""
    merchants = strip_nul_characters(read_table(spark, data_dir, "merchants"))
    violations = keys.find_prefix_violations(
        merchants, "email", EMAIL_PREFIX_LENGTH, row_id="merchant_id"
    )
    return violations.toDF(
        "email_prefix",
        "row_count",
        "distinct_emails",
        "first_merchant_id",
        "prefix_only",
    )


def deduplicate_primary_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate agreements by key, keeping the row with the latest start date and quarantining the rest."""
    order_by = "starts_on", "fee", "title", "rate", "terms", "seal"
    dedup_result = keys.deduplicate(
        read_table(spark, data_dir, "agreements"), paydesk.AGREEMENT_KEY, order_by
    )
    workspace = Workspace(spark, output_dir)
    deduplicated, _ = run_concurrently(
        spark,
        lambda: workspace.table("tables", "agreements").replace(dedup_result.kept),
        lambda: workspace.table("quarantine", "agreements").replace(
            dedup_result.set_aside
        ),
    )
    return deduplicated


def foreign_key_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the missing parent keys for paydesk's five foreign keys, and store the orphan rows."""
    tables = read_by_name(spark, data_dir, *paydesk.TABLE_NAMES)
    workspace = Workspace(spark, output_dir)

    def check_foreign_key(key: ForeignKey) -> DataFrame:
        missing_keys = workspace.table("missing_keys", key.name).replace(
            references.find_missing_keys(tables, key)
        )
        _, orphans = references.split_orphans(tables[key.child], key, missing_keys)
        workspace.table("orphans", key.name).replace(orphans)
        second_key_expr = "key_2" if len(key.child_columns) > 1 else "NULL"
        return missing_keys.selectExpr(
            "key_1", f"bigint({second_key_expr}) AS key_2", "orphan_rows"
        )

    results = map_concurrently(spark, check_foreign_key, paydesk.FOREIGN_KEYS)
    return union_with_label(
        {key.name: missing_keys for key, missing_keys in results.items()},
        label="reference_name",
    )
