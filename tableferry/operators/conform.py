"""Validate source rows and convert them to the target schema. Each operator is a single scan with no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tableferry.errors import TargetError
from tableferry.frames import with_sql_columns, summary_rows
from tableferry.functions import conversion, temporal
from tableferry.functions.sql import (
    aliased,
    all_matching_labels,
    any_of,
    literal,
    quoted,
)
from tableferry.functions.text import strip_nul
from tableferry.specs import ColumnSpec, TableSpec

ZERO_FLAG_OF = "zero_flag_of"

# Takes a column spec and its SQL expression, and returns the expression to validate and load instead.
Correction = Callable[[ColumnSpec, str], str]


def columns_of_type(rows: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns whose Spark type is one of ``types``."""
    return [column.name for column in rows.schema if isinstance(column.dataType, types)]


def strip_nul_characters(rows: DataFrame) -> DataFrame:
    """Remove NUL characters from every string column."""
    string_columns = columns_of_type(rows, StringType)
    return rows.selectExpr(
        *(
            (
                aliased(strip_nul(quoted(name)), name)
                if name in string_columns
                else quoted(name)
            )
            for name in rows.columns
        )
    )


def reasons_column(rows: DataFrame) -> str:
    """Return the column name for quarantine reasons, avoiding a collision with an existing ``reasons`` column."""
    return (
        "quarantine_reasons" if "reasons" in map(str.lower, rows.columns) else "reasons"
    )


@dataclass(frozen=True)
class _ColumnMapping:
    """Mapping from a source column to a target column."""

    column: ColumnSpec
    stored: DataType
    target_name: str
    target_type: DataType
    corrections: Sequence[Correction]

    @property
    def value(self) -> str:
        name = quoted(self.column.name)
        expr = strip_nul(name) if isinstance(self.stored, StringType) else name
        for correction in self.corrections:
            expr = correction(self.column, expr)
        return expr

    @property
    def converted(self) -> str:
        return conversion.converted(
            self.value, self.column, self.stored, self.target_type
        )

    @property
    def is_zero_date(self) -> str | None:
        return (
            temporal.is_zero_date(self.value)
            if conversion.may_be_zero_date(self.column, self.stored)
            else None
        )

    @property
    def lost(self) -> str | None:
        """SQL predicate matching values the target column can't store, or None if every value fits."""
        type_violation = conversion.type_violation(self.value, self.column, self.stored)
        if not conversion.cast_may_fail(self.column, self.stored, self.target_type):
            return type_violation
        cast_failed = f"{self.converted} IS NULL AND {self.value} IS NOT NULL AND NOT {self.is_zero_date or 'false'}"
        return any_of(filter(None, [type_violation, cast_failed]))

    @property
    def refusals(self) -> dict[str, str]:
        declaration = self.column.declaration
        input_expr = self.value if self.corrections else quoted(self.column.name)
        conditions = {
            "enum": (
                conversion.enum_violation(self.value, declaration.members)
                if declaration.base == "enum"
                else None
            ),
            "fit": self.lost,
            "not_null": None if self.column.nullable else f"{input_expr} IS NULL",
        }
        return {
            f"{rule}:{self.column.name}": condition
            for rule, condition in conditions.items()
            if condition
        }


class Conversion:
    """Validates the rows of a source table and converts them to the target schema.

    NUL characters are removed from strings first; values are never trimmed or truncated. Zero dates become null
    and are flagged in a ``<column>_zero`` column. With a ``preset`` target schema, columns are matched by position
    instead, and none are added. ``refusals`` maps each rejection reason to its SQL predicate.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: TableSpec,
        preset: StructType | None = None,
        corrections: Sequence[Correction] = (),
    ) -> None:
        self._rows = rows
        self._is_preset = preset is not None
        sources = [(table.column(field.name), field.dataType) for field in rows.schema]
        if preset is None:
            targets = [
                (spec.target_name, conversion.target_spark_type(spec, dtype))
                for spec, dtype in sources
            ]
        elif len(preset) == len(sources):
            targets = [(column.name, column.dataType) for column in preset]
        else:
            raise TargetError(
                f"{table.name} has {len(sources)} columns, but its preset target has {len(preset)}"
            )
        self._routes = [
            _ColumnMapping(*source, *target, corrections)
            for source, target in zip(sources, targets)
        ]
        self.refusals = dict(
            sorted(
                item for mapping in self._routes for item in mapping.refusals.items()
            )
        )

    def accepted(self) -> DataFrame:
        """Return the valid rows, converted to the target column names and types."""
        columns = (
            self._target_column(mapping, mapping.converted) for mapping in self._routes
        )
        return self._rows.filter(f"NOT {any_of(self.refusals.values())}").select(
            *columns, *self._flags(self._routes)
        )

    def rejected(self) -> DataFrame:
        """Return the invalid rows unchanged, with all their rejection reasons (e.g. ``not_null:amount``) sorted."""
        rejected_df = self._rows.filter(any_of(self.refusals.values()))
        return rejected_df.selectExpr(
            "*", aliased(all_matching_labels(self.refusals), reasons_column(self._rows))
        )

    def forced(self) -> DataFrame:
        """Convert every row, setting unconvertible values to null and listing their columns in ``failed_columns``."""
        columns = []
        for mapping in self._routes:
            columns.append(
                self._target_column(
                    mapping, f"if({mapping.lost or 'false'}, NULL, {mapping.converted})"
                )
            )
            columns.extend(self._flags([mapping]))
        failures = {
            mapping.target_name: mapping.lost
            for mapping in self._routes
            if mapping.lost
        }
        return self._rows.select(
            *columns, F.expr(f"{all_matching_labels(failures)} AS failed_columns")
        )

    def _flags(self, mappings: Iterable[_ColumnMapping]) -> list[Column]:
        """Build the zero-date flag columns, appending underscores to avoid name collisions.

        Each flag's metadata identifies its date column.
        """
        used_names = {mapping.target_name.lower() for mapping in self._routes}
        flags = []
        for mapping in mappings:
            if mapping.is_zero_date and not self._is_preset:
                name = temporal.zero_date_flag_name(mapping.target_name)
                while name.lower() in used_names:
                    name += "_"
                flags.append(
                    F.expr(mapping.is_zero_date).alias(
                        name, metadata={ZERO_FLAG_OF: mapping.target_name}
                    )
                )
        return flags

    def _target_column(self, mapping: _ColumnMapping, expr: str) -> Column:
        """Build a target column, storing the source comment and default as metadata, which Parquet preserves."""
        properties = {
            "comment": mapping.column.comment or None,
            "source_default": mapping.column.default,
        }
        metadata = {
            key: value for key, value in properties.items() if value is not None
        }
        if metadata and not self._is_preset:
            return F.expr(expr).alias(mapping.target_name, metadata=metadata)
        return F.expr(aliased(expr, mapping.target_name))


def zero_flags(schema: StructType) -> dict[str, str]:
    """Map each converted date column that has a zero-date flag to the name of its flag column."""
    return {
        column.metadata[ZERO_FLAG_OF]: column.name
        for column in schema
        if ZERO_FLAG_OF in column.metadata
    }


def with_infinite_dates(rows: DataFrame) -> DataFrame:
    """Replace flagged zero dates with the target's ``-INFINITY`` string and drop the :func:`zero_flags` columns."""
    flags = zero_flags(rows.schema)
    date_exprs = {
        name: f"if({quoted(flag)}, {literal(temporal.MINUS_INFINITY)}, string({quoted(name)}))"
        for name, flag in flags.items()
    }
    return with_sql_columns(rows, **date_exprs).drop(*flags.values()) if flags else rows


def count_type_violations(rows: DataFrame, table: TableSpec) -> DataFrame:
    """For each declared column, count the non-null values and those that don't fit the target type."""
    summaries = []
    for column in table.declared_among(rows.columns):
        expr = quoted(column.name)
        violation = conversion.reported_type_violation(
            expr, column, rows.schema[column.name].dataType
        )
        summaries.append(
            (
                literal(column.name),
                f"count({expr})",
                f"count_if({violation})" if violation else "0",
            )
        )
    return summary_rows(
        strip_nul_characters(rows),
        summaries,
        "column_name string, filled bigint, misfits bigint",
    )


def apply_defaults(
    feed_df: DataFrame, table: TableSpec, target_schema: StructType
) -> DataFrame:
    """Add the target columns missing from a feed, filled with their defaults. Existing nulls are preserved."""
    defaults = {
        column.name: conversion.default_value(
            table.column(column.name), column.dataType
        )
        for column in target_schema
        if column.name not in feed_df.columns
    }
    return with_sql_columns(feed_df, **defaults)
