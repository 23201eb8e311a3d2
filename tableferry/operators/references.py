"""Check foreign keys for orphan rows and apply single-level referential actions.

A child row with a null in any key column references no parent and is always valid. Parent keys are
deduplicated before every join, so duplicate parent rows never fan out child rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tableferry.frames import (
    aggregate,
    with_sql_columns,
    lookup_join,
    lookup_join_nullable_keys,
    materialise,
    summary_rows,
    union_all,
)
from tableferry.functions.sql import aliased, all_not_null, all_of, literal, quoted
from tableferry.specs import ForeignKey

ORPHAN_SCHEMA = (
    "key_no int, checked_rows bigint, orphan_rows bigint, orphan_keys bigint"
)

Tables = Mapping[str, DataFrame]


def is_resolvable(tables: Tables, fk: ForeignKey) -> bool:
    """Return whether the child and parent tables are both present and have all the key's columns."""
    sides = ((fk.child, fk.child_columns), (fk.parent, fk.parent_columns))
    return all(
        table in tables and set(columns) <= set(tables[table].columns)
        for table, columns in sides
    )


def key_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the fully non-null keys as ``key_1``, ``key_2`` and so on, keeping duplicates."""
    key_exprs = (
        aliased(quoted(name), f"key_{index}") for index, name in enumerate(columns, 1)
    )
    return df.filter(all_not_null(columns)).selectExpr(*key_exprs)


def count_orphans(tables: Tables, *foreign_keys: ForeignKey) -> DataFrame:
    """Count ``checked_rows``, ``orphan_rows`` and ``orphan_keys`` for each foreign key, identified by ``key_no``.

    Foreign keys that reference the same parent columns share one aggregation, so those columns are shuffled once.
    """
    fks_by_parent, results = defaultdict(dict), []
    for key_no, fk in enumerate(foreign_keys):
        fks_by_parent[
            fk.parent, fk.parent_columns, tuple(_compared_as_text(tables, fk))
        ][key_no] = fk
    for fk_group in fks_by_parent.values():
        summaries = (
            (
                str(key_no),
                f"coalesce(sum(children[{index}]), 0)",
                f"coalesce(sum(children[{index}]) FILTER (WHERE orphaned), 0)",
                f"count_if(orphaned AND children[{index}] > 0)",
            )
            for index, key_no in enumerate(fk_group)
        )
        results.append(
            summary_rows(
                _count_key_occurrences(tables, *fk_group.values()),
                summaries,
                ORPHAN_SCHEMA,
            )
        )
    return union_all(results)


def find_missing_keys(tables: Tables, fk: ForeignKey) -> DataFrame:
    """Return the child's :func:`key_values` that have no parent row, each with its ``orphan_rows`` count."""
    orphan_keys = _count_key_occurrences(tables, fk).filter("orphaned")
    return orphan_keys.selectExpr(
        "* EXCEPT (children, orphaned)", "children[0] AS orphan_rows"
    )


def split_orphans(
    child_df: DataFrame, fk: ForeignKey, missing_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split child rows into valid rows and orphans, given the result of :func:`find_missing_keys`.

    Materialise the missing keys first. When Spark knows they are small, it broadcasts them and avoids a shuffle.
    """
    keys_df = missing_keys.drop("orphan_rows")
    return lookup_join(child_df, keys_df, fk.child_columns, "anti"), lookup_join(
        child_df, keys_df, fk.child_columns, "semi"
    )


def _count_key_occurrences(tables: Tables, *foreign_keys: ForeignKey) -> DataFrame:
    """Aggregate child and parent keys together, which avoids a join and combines hot keys before the shuffle."""
    key_dfs = [key_values(tables[fk.child], fk.child_columns) for fk in foreign_keys]
    key_dfs.append(
        key_values(tables[foreign_keys[0].parent], foreign_keys[0].parent_columns)
    )
    string_casts = {
        name: f"string({name})" for name in _compared_as_text(tables, foreign_keys[0])
    }
    combined_df = union_all(
        with_sql_columns(df, **string_casts, side=str(index))
        for index, df in enumerate(key_dfs)
    )
    count_exprs = ", ".join(
        f"count_if(side = {index})" for index in range(len(foreign_keys))
    )
    return aggregate(
        combined_df,
        key_dfs[0].columns,
        children=f"array({count_exprs})",
        orphaned=f"max(side) < {len(foreign_keys)}",
    )


def _compared_as_text(tables: Tables, fk: ForeignKey) -> list[str]:
    """Return the key columns that are strings on only one side.

    These are compared as strings, since casting the string to the other type could fail.
    """
    child_types = dict(tables[fk.child].dtypes)
    parent_types = dict(tables[fk.parent].dtypes)
    type_pairs = (
        (child_types[child_col], parent_types[parent_col])
        for child_col, parent_col in zip(
            fk.child_columns, fk.parent_columns, strict=True
        )
    )
    return [
        f"key_{index}"
        for index, pair in enumerate(type_pairs, 1)
        if pair.count("string") == 1
    ]


def restrict_deletes(
    tables: Tables, requested_deletes: DataFrame, foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Apply ON DELETE RESTRICT, checking each requested parent row independently against the current tables.

    All ``foreign_keys`` must reference the same parent columns. Adds a count of blocking rows under each key's
    label, and a ``deletable`` flag. A row's reference to itself does not block its deletion.
    """
    (parent_columns,) = {fk.parent_columns for fk in foreign_keys.values()}
    reference_dfs = []
    for label, fk in foreign_keys.items():
        child_df = tables[fk.child]
        if fk.child == fk.parent:
            column_pairs = zip(fk.child_columns, parent_columns)
            child_df = child_df.filter(
                f"NOT {all_of(f'{quoted(child_col)} <=> {quoted(parent_col)}' for child_col, parent_col in column_pairs)}"
            )
        reference_dfs.append(
            key_values(child_df, fk.child_columns).selectExpr(
                "*", f"{literal(label)} AS label"
            )
        )
    combined_df = union_all(reference_dfs)
    count_exprs = {
        label: f"count_if(label = {literal(label)})" for label in foreign_keys
    }
    joined_df = lookup_join(
        requested_deletes,
        aggregate(combined_df, combined_df.columns[:-1], **count_exprs),
        parent_columns,
    )
    joined_df = with_sql_columns(
        joined_df, **{label: f"coalesce({quoted(label)}, 0)" for label in foreign_keys}
    )
    return with_sql_columns(
        joined_df, deletable=all_of(f"{quoted(label)} = 0" for label in foreign_keys)
    )


def set_null(
    child_df: DataFrame, deleted_parents: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Apply ON DELETE SET NULL: null out references to deleted parents and flag those rows as ``cleared``."""
    deleted_keys = materialise(
        key_values(deleted_parents, fk.parent_columns).distinct(), "deleted-keys"
    )
    flagged_df = lookup_join_nullable_keys(
        child_df, with_sql_columns(deleted_keys, cleared="true"), fk.child_columns
    )
    update_exprs = {
        name: f"if(cleared, NULL, {quoted(name)})" for name in fk.child_columns
    }
    return with_sql_columns(flagged_df, **update_exprs, cleared="cleared IS NOT NULL")


def rekey(df: DataFrame, columns: Sequence[str], key_map: DataFrame) -> DataFrame:
    """Apply ON UPDATE CASCADE: remap each column from ``old_id`` to ``new_id``, leaving unmapped values unchanged."""
    joined_df = follow_references(
        df,
        [([name], key_map.select("old_id", "new_id")) for name in columns],
        "_new_ids",
    )
    update_exprs = {
        name: f"coalesce(_new_ids[{index}], {quoted(name)})"
        for index, name in enumerate(columns)
    }
    return with_sql_columns(joined_df, **update_exprs).drop("_new_ids")


def follow_references(
    df: DataFrame,
    lookups: Sequence[tuple[Sequence[str], DataFrame]],
    output_column: str,
) -> DataFrame:
    """Add an array column with one value per lookup. Each lookup pairs join keys with a ``key..., value`` table.

    A row is joined once per non-null reference. Null keys bypass the join, which splits the plan into two branches,
    so the DataFrame is materialised after every second lookup to keep the number of scans from growing exponentially.
    """
    value_columns = [f"_found_{index}" for index in range(len(lookups))]
    for index, (join_keys, lookup_df) in enumerate(lookups):
        if index and index % 2 == 0:
            df = materialise(df, "references")
        df = lookup_join_nullable_keys(
            df,
            lookup_df.withColumnRenamed(lookup_df.columns[-1], value_columns[index]),
            join_keys,
        )
    return with_sql_columns(
        df, **{output_column: f"array({', '.join(value_columns)})"}
    ).drop(*value_columns)
