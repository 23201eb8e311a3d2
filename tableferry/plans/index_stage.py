"""Index stage: cluster a loaded table by its key and build the indexes declared in the catalog.

Each index entry maps its key columns to a row pointer (``row_file``, ``row_no``). Entries are range-partitioned into
evenly sized files, even when a key is heavily skewed. Indexes must be rebuilt after the table changes.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tableferry.concurrency import map_concurrently
from tableferry.frames import aggregate
from tableferry.functions.geometry import geometry_bounds
from tableferry.functions.sql import aliased, name_list, quoted
from tableferry.functions.text import extract_words
from tableferry.operators.conform import columns_of_type
from tableferry.plans.layout import estimate_file_count, write_clustered
from tableferry.sources.store import StoredTable, Workspace
from tableferry.specs import IndexSpec, TableSpec

HASH_BUCKETS = 4096

_ROW_POINTER_EXPRS = "_metadata.file_name AS row_file", "_metadata.row_index AS row_no"
_BOUNDING_BOX_COLUMNS = ["min_x", "min_y", "max_x", "max_y"]
_REQUIRED_VALUE_CLASS = {"GIN": "text", "GIST": "spatial"}


def build_indexes(
    table: TableSpec,
    target: StoredTable,
    violated_keys: Collection[str],
    workspace: Workspace,
) -> None:
    """Cluster the table, write its indexes to ``workspace`` and record their metadata in its ``indexes`` property.

    The table is clustered by its primary key, even if that is in ``violated_keys``, or else by its first B-tree
    index, and acts as the clustered index itself. An index is skipped if its key constraint is violated or if it
    uses an expression, a missing column or a column of an unsupported type.
    """
    column_names = set(target.schema.names)
    eligible = [
        index for index in table.indexes if column_names.issuperset(index.columns)
    ]
    cluster_candidates = sorted(
        (index for index in eligible if index.primary or index.method == "BTREE"),
        key=lambda i: -i.primary,
    )
    if cluster_candidates:
        df = target.read()
        write_clustered(
            df,
            cluster_candidates[0].columns,
            estimate_file_count(df),
            target,
            workspace.table("key_ranges"),
        )
    value_classes = {
        column.target_name: column.declaration.value_class for column in table.columns
    }

    def build_index(index: IndexSpec) -> dict[str, Any]:
        metadata = {
            "name": index.name,
            "method": index.method,
            "columns": index.columns,
            "built": False,
        }
        required_class = _REQUIRED_VALUE_CLASS.get(index.method)
        if (
            index not in eligible
            or index.name in violated_keys
            or required_class
            and {*map(value_classes.get, index.columns)} != {required_class}
        ):
            return metadata
        if (
            [index] == cluster_candidates[:1]
            and index.method == "BTREE"
            and set(index.prefix_lengths) <= {None}
        ):
            return metadata | {"built": True, "stored_as": None, "key": index.columns}
        entries_df = index_entries(target.read(), index)
        name = index.target_name or index.name
        sort_cols = [F.expr(quoted(column)) for column in entries_df.columns]
        sorted_df = entries_df.repartitionByRange(
            estimate_file_count(entries_df), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        workspace.table("entries", name).replace(sorted_df)
        return metadata | {
            "built": True,
            "stored_as": name,
            "key": entries_df.columns[: -len(_ROW_POINTER_EXPRS)],
        }

    target.set_properties(
        indexes=list(
            map_concurrently(target.spark, build_index, table.indexes).values()
        )
    )


def index_entries(df: DataFrame, index: IndexSpec) -> DataFrame:
    """Return the index entries for a file-backed DataFrame.

    GIN entries hold words, GIST entries hold bounding boxes, and all others hold the column values.
    HASH entries also have a leading bucket number.
    """
    if index.method == "GIN":
        words_expr = extract_words(f"concat_ws(' ', {name_list(index.columns)})")
        return df.selectExpr(
            f"explode(array_distinct(transform({words_expr}, word -> lower(word)))) AS word",
            *_ROW_POINTER_EXPRS,
        )
    if index.method == "GIST":
        shapes_df = df.selectExpr(
            f"explode(array_compact(array({name_list(index.columns)}))) AS shape",
            *_ROW_POINTER_EXPRS,
        )
        bounds_df = shapes_df.select(
            F.inline(F.array(geometry_bounds("shape"))), "row_file", "row_no"
        )
        return bounds_df.filter("min_x IS NOT NULL").select(
            *_BOUNDING_BOX_COLUMNS, "row_file", "row_no"
        )
    truncatable_cols = columns_of_type(df, StringType, BinaryType)
    key_exprs = {}
    for name, length in zip(index.columns, index.prefix_lengths, strict=True):
        use_prefix = name in truncatable_cols and length is not None
        key_exprs[name] = aliased(
            f"substring({quoted(name)}, 1, {length})" if use_prefix else quoted(name),
            name,
        )
    entries_df = df.selectExpr(*key_exprs.values(), *_ROW_POINTER_EXPRS)
    bucket_expr = f"pmod(hash({name_list(key_exprs)}), {HASH_BUCKETS}) AS hash_bucket"
    return (
        entries_df.selectExpr(bucket_expr, "*")
        if index.method == "HASH"
        else entries_df
    )


def compute_index_stats(
    metadata: dict[str, Any], target: StoredTable, workspace: Workspace
) -> DataFrame:
    """Return one row with the ``entries``, ``distinct_keys`` and ``largest_key_entries`` of a stored index."""
    entries_df = (
        workspace.table("entries", metadata["stored_as"])
        if metadata["stored_as"]
        else target
    ).read()
    key_counts_df = aggregate(
        entries_df, list(dict.fromkeys(metadata["key"])), _size="count(*)"
    )
    return key_counts_df.selectExpr(
        "coalesce(sum(_size), 0) AS entries",
        "count(*) AS distinct_keys",
        "coalesce(max(_size), 0) largest_key_entries",
    )
