"""Load tables in dependency order into a target that already enforces foreign keys."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tableferry.concurrency import map_concurrently, run_concurrently
from tableferry.errors import TargetError
from tableferry.frames import with_sql_columns, create_local_df, materialise
from tableferry.functions.sql import all_matching_labels
from tableferry.graphs.dependencies import dependency_order
from tableferry.operators import cascades
from tableferry.operators.conform import Conversion
from tableferry.operators.references import (
    Tables,
    follow_references,
    is_resolvable,
    find_missing_keys,
)
from tableferry.plans.load import identity_column, store_identity_value
from tableferry.sources.store import IdempotencyKey, StoredTable
from tableferry.specs import ForeignKey, TableSpec

ORDERED_LOAD = IdempotencyKey("load with foreign keys")


class Destination(NamedTuple):
    """An existing target table and its quarantines for rejected rows and orphans (rows with no loaded parent)."""

    preset: StoredTable
    rejected: StoredTable
    orphaned: StoredTable


def plan_load_waves(
    spark: SparkSession, tables: Collection[str], foreign_keys: Iterable[ForeignKey]
) -> list[list[str]]:
    """The tables in groups, each after those that it refers to. Tables that refer to each other share a group."""
    edges = {("", fk.child, fk.parent) for fk in foreign_keys if fk.child != fk.parent}
    levels = {}
    if edges := [edge for edge in edges if edge[1] in tables and edge[2] in tables]:
        edges_df = create_local_df(
            spark, edges, "graph string, child string, parent string"
        )
        levels = dict(dependency_order(edges_df).select("node", "level").collect())
    sorted_tables = sorted((levels.get(name, 0), name) for name in tables)
    return [
        [name for _, name in wave]
        for _, wave in groupby(sorted_tables, lambda pair: pair[0])
    ]


def load_parents_first(
    sources: Mapping[TableSpec, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    destinations: Mapping[str, Destination],
) -> None:
    """Load existing empty tables, by column position, with the largest set of valid rows satisfying all foreign keys.

    ``foreign_keys`` and ``destinations`` use target names; foreign keys on missing tables or columns are ignored.
    Waves are published in order, and each table stores its wave number in the ``commit_no`` property. Each table is
    committed atomically, so rows that reference each other become visible together. A rerun loads only the tables
    that have not been committed.
    """
    tables = {table.target_name: table for table in sources}
    targets = {name: destinations[name].preset for name in tables}
    conversions = {
        name: Conversion(sources[table], table, targets[name].schema)
        for name, table in tables.items()
    }
    pending = [name for name in tables if not targets[name].holds(ORDERED_LOAD)]
    if non_empty := [name for name in pending if not targets[name].read().isEmpty()]:
        raise TargetError(f"these tables already hold rows: {non_empty}")
    if pending:
        _load(conversions, foreign_keys, destinations, pending)
    for name, table in tables.items():
        store_identity_value(
            targets[name],
            identity_column(table, sources[table].columns, targets[name].schema.names),
        )


def _load(
    conversions: Mapping[str, Conversion],
    foreign_keys: Sequence[ForeignKey],
    destinations: Mapping[str, Destination],
    pending: Sequence[str],
) -> None:
    spark = destinations[pending[0]].preset.spark
    accepted_dfs = map_concurrently(
        spark,
        lambda name: materialise(conversions[name].accepted(), "accepted"),
        conversions,
    )
    foreign_keys = [fk for fk in foreign_keys if is_resolvable(accepted_dfs, fk)]
    flagged_dfs, waves = run_concurrently(
        spark,
        lambda: cascades.prune_orphans(accepted_dfs, foreign_keys),
        lambda: plan_load_waves(spark, accepted_dfs, foreign_keys),
    )
    valid_dfs = cascades.get_remaining_rows(flagged_dfs)
    removed_dfs = cascades.removed(flagged_dfs)
    staged = map_concurrently(
        spark, lambda name: destinations[name].preset.draft(valid_dfs[name]), pending
    )
    loaded_dfs = {
        name: staged[name].rows if name in staged else destinations[name].preset.read()
        for name in accepted_dfs
    }

    def quarantine_rows(name: str) -> None:
        destinations[name].rejected.replace(conversions[name].rejected())
        orphans_df = materialise(
            removed_dfs[name].drop(cascades.REMOVAL_STEP_COLUMN), "orphans"
        )
        destinations[name].orphaned.replace(
            _with_broken_keys(
                orphans_df, [fk for fk in foreign_keys if fk.child == name], loaded_dfs
            )
        )

    map_concurrently(spark, quarantine_rows, pending)
    for wave_no, wave in enumerate(waves, 1):
        for name in filter(staged.__contains__, wave):
            destinations[name].preset.publish(
                staged[name], replace=False, delivery=ORDERED_LOAD, commit_no=wave_no
            )


def _with_broken_keys(
    orphans_df: DataFrame, foreign_keys: Sequence[ForeignKey], loaded_dfs: Tables
) -> DataFrame:
    lookups = []
    for fk in foreign_keys:
        join_inputs = {"orphans": orphans_df, "loaded": loaded_dfs[fk.parent]}
        orphan_fk = ForeignKey(
            fk.name, "orphans", fk.child_columns, "loaded", fk.parent_columns
        )
        lookups.append((fk.child_columns, find_missing_keys(join_inputs, orphan_fk)))
    violations_expr = all_matching_labels(
        {fk.name: f"_misses[{i}] > 0" for i, fk in enumerate(foreign_keys)}
    )
    return with_sql_columns(
        follow_references(orphans_df, lookups, "_misses"), broken_keys=violations_expr
    ).drop("_misses")
