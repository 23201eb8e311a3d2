"""Jobs that apply foreign key ON DELETE and ON UPDATE actions to the paydesk tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tableferry.concurrency import map_concurrently
from tableferry.frames import union_with_label
from tableferry.jobs import paydesk
from tableferry.jobs.inputs import read_by_name, read_table, read_tables
from tableferry.operators import cascades, identity, references
from tableferry.sources.store import Workspace


def delete_set_null(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete closed merchants and set ``referrer_id`` to null on the payments they referred."""
    merchants_df, payments_df = read_tables(spark, data_dir, "merchants", "payments")
    updated_df = references.set_null(
        payments_df,
        merchants_df.filter(paydesk.CLOSED_MERCHANT),
        paydesk.PAYMENT_REFERRER,
    )
    output = Workspace(spark, output_dir)
    target = output.table("tables", "payments")
    draft = target.draft(updated_df)
    target.publish(draft._replace(rows=draft.rows.drop("cleared")), replace=True)
    output.table("tables", "merchants").replace(
        merchants_df.filter(f"NOT {paydesk.CLOSED_MERCHANT}")
    )
    return draft.rows.select("payment_id", "merchant_id", "referrer_id", "cleared")


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which closed merchants can be deleted under RESTRICT, and which references block the rest."""
    tables = read_by_name(spark, data_dir, *paydesk.TABLE_NAMES)
    foreign_keys = {
        "payment_rows": paydesk.PAYMENT_MERCHANT,
        "agreement_rows": paydesk.AGREEMENT_MERCHANT,
        "child_merchants": paydesk.MERCHANT_PARENT,
    }
    to_delete_df = (
        tables["merchants"].filter(paydesk.CLOSED_MERCHANT).select("merchant_id")
    )
    return references.restrict_deletes(tables, to_delete_df, foreign_keys)


def delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete closed merchants and their dependent rows, and list each deleted row with its cascade depth."""
    marked_tables = cascades.cascade_delete(
        read_by_name(spark, data_dir, *paydesk.TABLE_NAMES),
        [
            paydesk.MERCHANT_PARENT,
            paydesk.AGREEMENT_MERCHANT,
            paydesk.PAYMENT_AGREEMENT,
        ],
        doomed={"merchants": paydesk.CLOSED_MERCHANT},
    )
    return _union_deleted_rows(
        _write_remaining_rows(marked_tables, Workspace(spark, output_dir)), "depth"
    )


def prune_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove orphan rows until all foreign keys are satisfied, and list each with the iteration that removed it."""
    marked_tables = cascades.prune_orphans(
        read_by_name(spark, data_dir, *paydesk.TABLE_NAMES),
        [
            paydesk.MERCHANT_PARENT,
            paydesk.AGREEMENT_MERCHANT,
            paydesk.PAYMENT_MERCHANT,
            paydesk.PAYMENT_AGREEMENT,
        ],
    )
    output = Workspace(spark, output_dir)
    return _union_deleted_rows(
        output.store_all("quarantine", _write_remaining_rows(marked_tables, output)),
        "round_no",
    )


def update_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign new merchant IDs above the high-water mark and cascade them to every referencing column."""
    tables = read_by_name(spark, data_dir, *paydesk.TABLE_NAMES)
    output = Workspace(spark, output_dir)
    id_columns = {
        "merchants": ["merchant_id", "parent_id"],
        "agreements": ["merchant_id"],
        "payments": ["merchant_id", "referrer_id"],
    }
    max_id = identity.get_high_water_mark(
        (tables[name], columns) for name, columns in id_columns.items()
    )
    key_map_df = output.table("key_map").replace(
        identity.build_id_mapping(tables["merchants"], "merchant_id", max_id or 0)
    )
    rekeyed_tables = {
        name: references.rekey(tables[name], columns, key_map_df)
        for name, columns in id_columns.items()
    }
    other_id_exprs = {
        "merchants": "parent_id",
        "agreements": "bigint(NULL)",
        "payments": "referrer_id",
    }
    return union_with_label(
        {
            name: df.selectExpr(
                "merchant_id",
                paydesk.ROW_KEYS[name],
                f"{other_id_exprs[name]} AS other_id",
            )
            for name, df in output.store_all("tables", rekeyed_tables).items()
        }
    )


def row_insert_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a topological insert order for merchants, parents first, and flag rows that cannot be ordered."""
    return cascades.compute_insert_order(
        read_table(spark, data_dir, "merchants"), "merchant_id", "parent_id"
    )


def _write_remaining_rows(
    marked_tables: Mapping[str, DataFrame], output: Workspace
) -> dict[str, DataFrame]:
    """Write each table's unmarked rows and return the rows marked for deletion."""

    def write_table(name: str) -> DataFrame:
        return output.table("tables", name).replace_with_unmarked(
            marked_tables[name], cascades.REMOVAL_STEP_COLUMN
        )

    return map_concurrently(output.spark, write_table, marked_tables)


def _union_deleted_rows(
    deleted_by_table: Mapping[str, DataFrame], step_alias: str
) -> DataFrame:
    return union_with_label(
        {
            name: df.selectExpr(
                "merchant_id",
                paydesk.ROW_KEYS[name],
                f"{cascades.REMOVAL_STEP_COLUMN} AS {step_alias}",
            )
            for name, df in deleted_by_table.items()
        }
    )
