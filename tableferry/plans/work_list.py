"""Persistent work list with one item per table to load, stored as an ID and a JSON document."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.catalog.naming import select_base_tables
from tableferry.frames import aggregate, create_local_df, lookup_join
from tableferry.functions.numbers import to_megabytes
from tableferry.sources.store import StoredTable

STORED_SCHEMA = "id bigint, document string"
DOCUMENT_SCHEMA = """
    table_name string, target_table string, field_list array<string>, rows_cnt bigint, table_data_size decimal(20,2)"""


def plan_work_items(
    configs: DataFrame,
    tables: DataFrame,
    columns: DataFrame,
    row_counts: Mapping[str, int],
    work_list: StoredTable,
) -> None:
    """Append a work item for each selected table in ``row_counts`` that lacks one. Handles a single database.

    Counts must come from the tables, as the catalog only has estimates. IDs are assigned in ``row_counts`` order.
    """
    work_list.create(StructType.fromDDL(STORED_SCHEMA), last_id=0)
    last_id = work_list.properties["last_id"]
    count_rows = [
        (name, count, item_id)
        for item_id, (name, count) in enumerate(row_counts.items(), last_id + 1)
    ]
    counts_df = create_local_df(
        work_list.spark, count_rows, "table_name string, rows_cnt bigint, id bigint"
    )
    fields_df = aggregate(
        columns,
        ["table_name"],
        names="sort_array(collect_list(struct(ordinal_position, column_name))).column_name",
    )
    items_df = lookup_join(
        select_base_tables(configs, tables),
        read_work_items(work_list).select("table_name"),
        ["table_name"],
        "anti",
    )
    items_df = lookup_join(
        lookup_join(items_df, counts_df, ["table_name"], "inner"),
        fields_df,
        ["table_name"],
    )
    document_expr = f"""to_json(struct(
        table_name, target_table, coalesce(names, array()) AS field_list, rows_cnt,
        {to_megabytes("data_length")} AS table_data_size))"""
    work_list.append(
        items_df.selectExpr("id", f"{document_expr} AS document"),
        last_id=last_id + len(count_rows),
    )


def read_work_items(work_list: StoredTable) -> DataFrame:
    """Return the work items with their ``id`` and the columns of ``DOCUMENT_SCHEMA``."""
    items_df = work_list.read().selectExpr(
        "id", f"from_json(document, '{DOCUMENT_SCHEMA}') AS item"
    )
    return items_df.select("id", "item.*")
