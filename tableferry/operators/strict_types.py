"""Quarantine rows that can be written to files but would fail a target database's stricter type checks."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tableferry.functions.geometry import geometry_bounds
from tableferry.functions.json_text import is_json
from tableferry.functions.sql import quoted
from tableferry.functions.text import NUL, strip_nul
from tableferry.operators.conform import columns_of_type, reasons_column
from tableferry.specs import ColumnSpec


def split_by_type_validity(
    df: DataFrame,
    column_specs: Mapping[str, ColumnSpec],
    rejection_rules: Mapping[str, str] | None = None,
    nul_preserving_columns: Collection[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rejected rows with a sorted array of reasons. Values are left unchanged.

    ``column_specs`` is keyed by the column names in ``df``. In addition to ``rejection_rules``, rows are rejected
    for invalid ``json``, malformed ``geometry``, or ``nul`` in a column whose NUL characters are not stripped.
    """
    string_columns = columns_of_type(df, StringType)
    binary_columns = columns_of_type(df, BinaryType)
    conditions = {
        reason: F.expr(condition)
        for reason, condition in (rejection_rules or {}).items()
    }
    for name, spec in column_specs.items():
        column_expr = quoted(name)
        if name in string_columns and spec.declaration.base == "json":
            conditions[f"json:{spec.name}"] = F.expr(
                f"{column_expr} IS NOT NULL AND NOT {is_json(strip_nul(column_expr))}"
            )
        if name in string_columns and name in nul_preserving_columns:
            conditions[f"nul:{spec.name}"] = F.expr(f"contains({column_expr}, {NUL})")
        if name in binary_columns and spec.declaration.value_class == "spatial":
            is_malformed = geometry_bounds(F.expr(column_expr))["shape"] == "malformed"
            conditions[f"geometry:{spec.name}"] = (
                F.expr(column_expr).isNotNull() & is_malformed
            )
    reasons = F.array(
        *(F.when(conditions[reason], reason) for reason in sorted(conditions))
    ).cast("array<string>")
    # Using a generator (explode) computes the reasons once, rather than re-evaluating them in the filters.
    validated_df = df.select(
        F.struct("*").alias("row"),
        F.explode(F.array(F.array_compact(reasons))).alias("reasons"),
    )
    rejected_df = validated_df.filter("size(reasons) > 0").select(
        "row.*", F.col("reasons").alias(reasons_column(df))
    )
    return validated_df.filter("size(reasons) = 0").select("row.*"), rejected_df
