"""Count the constraint violations that the target would find when adding the constraints.

All value checks on a table share one scan. Each key check needs one shuffle of its key columns.
Counts are pre-aggregated before the shuffle, so skewed keys are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType

from tableferry.frames import (
    aggregate,
    with_sql_columns,
    create_local_df,
    summary_rows,
    union_all,
)
from tableferry.functions import conversion
from tableferry.functions.sql import array_of, literal, quoted
from tableferry.functions.text import ascii_lower
from tableferry.operators import keys, references
from tableferry.operators.conform import columns_of_type, strip_nul_characters
from tableferry.specs import ColumnSpec, ForeignKey, KeySpec, TableSpec

CHECK_SCHEMA = "table_name string, kind string, constraint_name string, column_list string, violations bigint"
FOREIGN_KEY_SCHEMA = """
    origin string, declared_on string, constraint_name string, target_table string, key_columns array<string>,
    referenced_table string, referenced_columns array<string>, update_rule string, delete_rule string"""


@dataclass(frozen=True)
class NotNull:
    """The column must not contain nulls."""

    table: str
    column: str
    kind: ClassVar[str] = "not_null"

    def violation(self, stored_type: DataType) -> str:
        return f"{quoted(self.column)} IS NULL"


@dataclass(frozen=True)
class OneOf:
    """Every non-null value must exactly match an enum member."""

    table: str
    column: str
    members: tuple[str, ...]
    kind: ClassVar[str] = "enum"

    def violation(self, stored_type: DataType) -> str:
        return conversion.enum_violation(quoted(self.column), self.members)


@dataclass(frozen=True)
class FitsType:
    """Every value must fit the target equivalent of the ``declared`` source type, such as ``varchar(25)``."""

    table: str
    column: str
    declared: str
    kind: ClassVar[str] = "fit"

    def violation(self, stored_type: DataType) -> str:
        return (
            conversion.type_violation(
                quoted(self.column), ColumnSpec(self.column, self.declared), stored_type
            )
            or "false"
        )


@dataclass(frozen=True)
class UniqueKey:
    """Key values must be unique. Nulls violate a primary key but exempt a row from a unique constraint."""

    table: str
    key: KeySpec

    @property
    def kind(self) -> str:
        return "primary_key" if self.key.primary else "unique"


# Checks on individual values. Each ``violation`` method returns a SQL predicate for a column of the stored type.
ValueCheck = NotNull | OneOf | FitsType
Check = ValueCheck | UniqueKey | ForeignKey


def declared_checks(table: TableSpec, available_columns: list[str]) -> list[Check]:
    """Return a table's enum, not-null and key checks, skipping those on columns not in ``available_columns``."""
    columns = table.declared_among(available_columns)
    return [
        *(
            OneOf(table.name, c.name, c.declaration.members)
            for c in columns
            if c.declaration.base == "enum"
        ),
        *(NotNull(table.name, c.name) for c in columns if not c.nullable),
        *(
            UniqueKey(table.name, key)
            for key in table.keys
            if set(key.columns) <= set(available_columns)
        ),
    ]


def get_checked_tables(checks: Iterable[Check]) -> list[str]:
    """Return the sorted names of the tables that the checks read."""
    names_per_check = (
        (check.child, check.parent) if isinstance(check, ForeignKey) else (check.table,)
        for check in checks
    )
    return sorted({name for names in names_per_check for name in names})


def run_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Iterable[Check]
) -> DataFrame:
    """Run the checks on the tables as given and return one ``CHECK_SCHEMA`` row per check."""
    value_checks: dict[str, list[ValueCheck]] = {}
    results, foreign_keys = [], []
    for check in checks:
        match check:
            case UniqueKey(table=table, key=key):
                labels = _label_exprs(table, check.kind, key.name, key.columns)
                results.append(
                    keys.count_violations(tables[table], key).selectExpr(
                        *labels, "violations"
                    )
                )
            case ForeignKey():
                foreign_keys.append(check)
            case _:
                value_checks.setdefault(check.table, []).append(check)
    if foreign_keys:
        labels = (
            _label_exprs(key.child, "foreign_key", key.name, key.child_columns)
            for key in foreign_keys
        )
        counts_df = with_sql_columns(
            references.count_orphans(tables, *foreign_keys),
            labels=_select_by_key_no(labels),
        )
        results.append(counts_df.selectExpr("labels.*", "orphan_rows AS violations"))
    results.extend(
        _count_in_one_scan(tables[name], table_checks)
        for name, table_checks in value_checks.items()
    )
    return union_all(results) if results else create_local_df(spark, [], CHECK_SCHEMA)


def validate_foreign_keys(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    foreign_keys: Iterable[ForeignKey],
) -> DataFrame:
    """Return each foreign key's counts and ``accepted`` flag. Counts are null if a table or column is missing."""
    foreign_keys = list(foreign_keys)
    resolvable_keys = [
        key for key in foreign_keys if references.is_resolvable(tables, key)
    ]
    ordered_keys = resolvable_keys + [
        key for key in foreign_keys if key not in resolvable_keys
    ]
    placeholder_rows = (
        (key_no, None, None, None)
        for key_no in range(len(resolvable_keys), len(ordered_keys))
    )
    counts_df = create_local_df(spark, placeholder_rows, references.ORPHAN_SCHEMA)
    if resolvable_keys:
        counts_df = references.count_orphans(tables, *resolvable_keys).union(counts_df)
    definitions = (
        [
            *map(literal, (key.origin, key.declared_on, key.name, key.child)),
            array_of(key.child_columns),
            literal(key.parent),
            array_of(key.parent_columns),
            *map(literal, (key.update_rule, key.delete_rule)),
        ]
        for key in ordered_keys
    )
    report_df = with_sql_columns(
        counts_df,
        definition=f"CAST({_select_by_key_no(definitions)} AS struct<{FOREIGN_KEY_SCHEMA}>)",
    )
    return report_df.selectExpr(
        "definition.*", *counts_df.columns[1:], "orphan_rows <=> 0 AS accepted"
    )


def find_invalid_enum_values(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return each invalid enum value with its row count and a suggested replacement.

    The suggestion is the first enum member that matches after trimming spaces and ignoring ASCII case.
    """
    string_columns = table.declared_among(columns_of_type(df, StringType))
    members = {
        column.name: column.declaration.members
        for column in string_columns
        if column.declaration.base == "enum"
    }
    if not members:
        schema = "column_name string, bad_value string, row_count bigint, likely_member string"
        return create_local_df(df.sparkSession, [], schema)
    stack_args = ", ".join(
        f"{literal(name)}, if({conversion.enum_violation(quoted(name), allowed)}, {quoted(name)}, NULL)"
        for name, allowed in members.items()
    )
    values_df = strip_nul_characters(df).selectExpr(
        f"stack({len(members)}, {stack_args}) AS (column_name, bad_value)"
    )
    counts_df = aggregate(
        values_df.filter("bad_value IS NOT NULL"),
        ["column_name", "bad_value"],
        row_count="count(*)",
    )
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {array_of(allowed)}"
        for name, allowed in members.items()
    )
    match_expr = f"{ascii_lower('trim(member)')} = {ascii_lower('trim(bad_value)')}"
    candidates = f"CAST(CASE column_name {when_clauses} END AS array<string>)"
    return with_sql_columns(
        counts_df, likely_member=f"get(filter({candidates}, member -> {match_expr}), 0)"
    )


def _count_in_one_scan(df: DataFrame, checks: Sequence[ValueCheck]) -> DataFrame:
    summaries = (
        [
            *_label_exprs(check.table, check.kind, check.column, [check.column]),
            f"count_if({check.violation(df.schema[check.column].dataType)})",
        ]
        for check in checks
    )
    return summary_rows(df, summaries, CHECK_SCHEMA)


def _select_by_key_no(entries: Iterable[Sequence[str]]) -> str:
    structs = (f"struct({', '.join(entry)})" for entry in entries)
    return f"array({', '.join(structs)})[key_no]"


def _label_exprs(table: str, kind: str, name: str, columns: Sequence[str]) -> list[str]:
    values = {
        "table_name": table,
        "kind": kind,
        "constraint_name": name,
        "column_list": ",".join(columns),
    }
    return [f"{literal(value)} AS {label}" for label, value in values.items()]
