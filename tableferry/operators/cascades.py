"""Cascading deletes along foreign keys, supporting arbitrary depth and cycles.

Propagation uses only key columns and computes the removal step of each referenced key. Parents are resolved
before their children, and self-references are resolved by pointer jumping, so one pass over the tables is
usually enough. Tables with circular references are iterated to a fixed point. Full rows are joined once,
at the end, and only to the deleted keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame

from tableferry.concurrency import map_concurrently
from tableferry.frames import (
    aggregate,
    with_sql_columns,
    lookup_join,
    materialise,
    materialise_measuring,
)
from tableferry.functions.sql import all_not_null, literal, quoted
from tableferry.graphs import chains
from tableferry.operators.references import Tables, follow_references, find_missing_keys
from tableferry.specs import ForeignKey

REMOVAL_STEP_COLUMN = "removal_step"

_ParentKey = tuple[str, tuple[str, ...]]


def cascade_delete(
    tables: Tables, keys: Sequence[ForeignKey], doomed: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Emulate ON DELETE CASCADE, starting from rows that match their table's SQL predicate in ``doomed``.

    Adds ``removal_step``: the minimum number of foreign key hops to a matching row, or null for retained rows.
    """
    return _DeletePropagator(tables, keys, doomed, orphans_go=False).marked_tables()


def prune_orphans(tables: Tables, keys: Sequence[ForeignKey]) -> dict[str, DataFrame]:
    """Recursively mark orphaned rows for removal until all foreign keys are satisfied.

    Adds ``removal_step``: the 1-based pass that would remove the row, or null for retained rows.
    """
    return _DeletePropagator(tables, keys, {}, orphans_go=True).marked_tables()


def get_remaining_rows(marked: Tables) -> dict[str, DataFrame]:
    """Return each table's retained rows, without the ``removal_step`` column."""
    return {
        name: df.filter(f"{REMOVAL_STEP_COLUMN} IS NULL").drop(REMOVAL_STEP_COLUMN)
        for name, df in marked.items()
    }


def removed(marked: Tables) -> dict[str, DataFrame]:
    """Return each table's removed rows, with their ``removal_step``."""
    return {
        name: df.filter(f"{REMOVAL_STEP_COLUMN} IS NOT NULL")
        for name, df in marked.items()
    }


@dataclass
class _DeletePropagator:
    """Propagates deletes from parent rows to child rows.

    A child is deleted when any parent row with its key is deleted or, with ``orphans_go``, when none remains.
    """

    tables: Tables
    keys: Sequence[ForeignKey]
    doomed: Mapping[str, str]
    orphans_go: bool

    def __post_init__(self) -> None:
        self._fates: dict[_ParentKey, DataFrame] = {}
        self._missing: dict[ForeignKey, DataFrame] = {}

    def marked_tables(self) -> dict[str, DataFrame]:
        order, is_acyclic = self._sweep_order()
        previous_metrics = None
        metrics = [self._settle(parent_key) for parent_key in order]
        while not is_acyclic and metrics != previous_metrics:
            previous_metrics = metrics
            metrics = [self._settle(parent_key) for parent_key in order]
        return {name: self._marked(name) for name in self.tables}

    def _sweep_order(self) -> tuple[list[_ParentKey], bool]:
        """Return the referenced keys, topologically sorted if possible, and whether their graph is acyclic."""
        dependencies = {}
        for parent_key in dict.fromkeys(
            (key.parent, key.parent_columns) for key in self.keys
        ):
            outgoing_keys = (
                key
                for key in self.keys
                if key.child == parent_key[0] and key != self._chain(parent_key)
            )
            dependencies[parent_key] = [
                (key.parent, key.parent_columns) for key in outgoing_keys
            ]
        try:
            return list(TopologicalSorter(dependencies).static_order()), True
        except CycleError:
            return list(dependencies), False

    def _chain(self, parent_key: _ParentKey) -> ForeignKey | None:
        self_references = (key for key in self.keys if key.child == key.parent)
        return next(
            (
                key
                for key in self_references
                if (key.parent, key.parent_columns) == parent_key
            ),
            None,
        )

    def _marked(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Add the removal steps known so far, optionally projecting the table to ``columns`` and its foreign keys."""
        keys = [
            key
            for key in self.keys
            if key.child == table and (key.parent, key.parent_columns) in self._fates
        ]
        df = with_sql_columns(
            self.tables[table],
            **{REMOVAL_STEP_COLUMN: f"if({self.doomed.get(table, 'false')}, 0, NULL)"},
        )
        if columns:
            fk_columns = (
                name
                for key in self.keys
                if key.child == table
                for name in key.child_columns
            )
            df = df.selectExpr(
                *map(quoted, dict.fromkeys([*columns, *fk_columns])),
                REMOVAL_STEP_COLUMN,
            )
        deleted_keys = map_concurrently(df.sparkSession, self._gone, keys)
        joined_df = follow_references(
            df,
            [(key.child_columns, values) for key, values in deleted_keys.items()],
            "_fates",
        )
        return with_sql_columns(
            joined_df,
            **{
                REMOVAL_STEP_COLUMN: f"least({REMOVAL_STEP_COLUMN}, int(array_min(_fates)) + 1)"
            },
        ).drop("_fates")

    def _gone(self, key: ForeignKey) -> DataFrame:
        """Return the deleted parent keys with their removal step (``_fate``).

        When pruning orphans, missing parents count as deleted at step 0.
        """
        steps_df = self._fates[key.parent, key.parent_columns]
        if not self.orphans_go:
            return steps_df
        if key not in self._missing:
            self._missing[key] = materialise(
                find_missing_keys(self.tables, key).drop("orphan_rows"), "missing-keys"
            )
        return steps_df.union(with_sql_columns(self._missing[key], _fate="0"))

    def _settle(self, parent_key: _ParentKey) -> dict[str, int]:
        """Compute the removal step of each key value and return convergence metrics.

        Steps are only ever added or decreased, so their count and sum are enough to detect a change.
        """
        table, columns = parent_key
        df = self._marked(table, columns)
        if self_reference := self._chain(parent_key):
            steps_df = self._along_chain(df, self_reference)
        else:
            last_removal_expr = f"if(count({REMOVAL_STEP_COLUMN}) = count(*), max({REMOVAL_STEP_COLUMN}), NULL)"
            step_expr = (
                last_removal_expr if self.orphans_go else f"min({REMOVAL_STEP_COLUMN})"
            )
            steps_df = aggregate(
                df.filter(all_not_null(columns)), columns, _fate=step_expr
            )
        self._fates[parent_key], metrics = materialise_measuring(
            steps_df.filter("_fate IS NOT NULL"),
            "fates",
            gone="count(*)",
            steps="sum(_fate)",
        )
        return metrics

    def _along_chain(self, df: DataFrame, key: ForeignKey) -> DataFrame:
        links_df = df.filter(all_not_null(key.parent_columns)).selectExpr(
            f"{_composite_key_expr(key.parent_columns)} AS node",
            f"{_composite_key_expr(key.child_columns)} AS parent",
            f"{REMOVAL_STEP_COLUMN} AS mark",
        )
        resolved_df = chains.resolve_ancestors(
            _require_unique_links(links_df, key.parent), 0 if self.orphans_go else None
        )
        return resolved_df.selectExpr(
            "node.*" if len(key.parent_columns) > 1 else "node",
            "int(distance) AS _fate",
        )


def compute_insert_order(
    df: DataFrame, id_column: str, parent_column: str
) -> DataFrame:
    """Compute a parents-first insert order for a self-referencing table; ``id_column`` must be unique.

    Rows that reach a root (a row with no parent other than itself) get the ``placement`` value ``ordered``,
    a ``root_id`` and an ``insert_level``. The others are ``orphaned``, ``on_cycle`` or ``behind_cycle``.
    """
    id_expr = quoted(id_column)
    parent_expr = quoted(parent_column)
    links_df = df.selectExpr(
        f"{id_expr} AS node",
        f"nullif({parent_expr}, {id_expr}) AS parent",
        "int(NULL) AS mark",
    )
    resolved_df = chains.resolve_ancestors(links_df, missing_mark=0)
    reaches_root = "ancestor IS NULL AND distance IS NULL"
    return lookup_join(
        resolved_df,
        chains.find_cycle_nodes(resolved_df).selectExpr("node", "true AS on_cycle"),
        ["node"],
    ).selectExpr(
        f"node AS {id_expr}",
        f"""CASE
            WHEN {reaches_root} THEN 'ordered'
            WHEN ancestor IS NULL THEN 'orphaned'
            WHEN on_cycle THEN 'on_cycle'
            ELSE 'behind_cycle'
        END AS placement""",
        f"if({reaches_root}, last, NULL) AS root_id",
        f"if({reaches_root}, int(covered - 1), NULL) AS insert_level",
    )


def _composite_key_expr(columns: Sequence[str]) -> str:
    """Build an expression that combines key columns into one value, which is null if any column is null."""
    if len(columns) == 1:
        return quoted(columns[0])
    fields = ", ".join(
        f"{quoted(name)} AS part_{index}" for index, name in enumerate(columns)
    )
    return f"if({all_not_null(columns)}, struct({fields}), NULL)"


def _require_unique_links(links_df: DataFrame, table: str) -> DataFrame:
    """Fail on duplicate keys, which could reference different parents and make the ancestor chain ambiguous."""
    error_message = literal(
        f"{table} refers to itself by a key that is not unique; deduplicate it first"
    )
    parent_expr = f"if(count(*) = 1, min(parent), raise_error({error_message}))"
    return materialise(
        aggregate(links_df, ["node"], parent=parent_expr, mark="min(mark)"), "links"
    )
