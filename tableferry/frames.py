"""DataFrame building blocks shared by all operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextvars import ContextVar
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.functions.sql import aliased, all_not_null, all_of, literal, quoted
from tableferry.session import scratch_path

_materialised_paths: ContextVar[list[str]] = ContextVar("steps_written")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """A few rows of settings or results as a DataFrame that needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by name. Pairing the frames keeps analysis cheap when there are hundreds of them."""
    frames = list(frames)
    if not frames:
        raise ValueError("there is nothing to union")
    if len(frames) == 1:
        return frames[0]
    middle = len(frames) // 2
    return union_all(frames[:middle]).unionByName(union_all(frames[middle:]))


def union_with_label(
    frames: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union frames of one shape, with each frame's key in a leading column."""
    return union_all(
        rows.selectExpr(aliased(literal(name), label), "*")
        for name, rows in frames.items()
    )


def with_sql_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL text."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the named columns and compute aggregates given as SQL text."""
    grouped = rows.groupBy(*(F.expr(quoted(key)) for key in keys))
    return grouped.agg(
        *(F.expr(aliased(expression, name)) for name, expression in measures.items())
    )


def summary_rows(
    rows: DataFrame, summaries: Iterable[Sequence[str]], schema: str
) -> DataFrame:
    """Compute many aggregates in one scan, and return each sequence of them as a row of ``schema``."""
    listed = ", ".join(
        f"CAST(struct({', '.join(summary)}) AS struct<{schema}>)"
        for summary in summaries
    )
    if not listed:
        return create_local_df(rows.sparkSession, [], schema)
    return rows.selectExpr(f"array({listed}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, however frequent a key is among the rows.

    The leading columns of ``table`` pair with ``keys``; its other columns are attached. Null matches null.
    Spark broadcasts a table that looks small, unless it is :func:`shuffled`. Otherwise the null-safe condition gives
    each side a shuffle of its own, even where ``table`` was just grouped by the key, and that is the one
    plan shape in which adaptive execution splits the partition of a hot key.
    """
    key_names = [f"_lookup_key_{position}" for position in range(len(keys))]
    condition = all_of(
        f"{quoted(key)} <=> {name}" for key, name in zip(keys, key_names)
    )
    joined = rows.join(
        table.toDF(*key_names, *table.columns[len(keys) :]), F.expr(condition), how
    )
    return joined if how in ("semi", "anti") else joined.drop(*key_names)


def with_shuffle_hint(table: DataFrame) -> DataFrame:
    """Have the next join deal ``table`` out by its key, so that no task holds more than a share of it.

    Spark would choose a broadcast by the size of the compressed files. Names repeat so often in a catalog that its
    rows take tens of times that in memory, and a broadcast can't spill.
    """
    return table.hint("merge")


def lookup_join_nullable_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """A left :func:`lookup` in which a row with a null in its key refers to nothing, and goes around the join."""
    joined = lookup_join(rows.where(all_not_null(keys)), table, keys)
    return joined.unionByName(
        rows.where(f"NOT {all_not_null(keys)}"), allowMissingColumns=True
    )


def observe_metrics(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, Observation]:
    """Have aggregates computed along the way by the next action on the returned frame."""
    observation = Observation()
    columns = (
        F.expr(aliased(expression, name)) for name, expression in measures.items()
    )
    return rows.observe(observation, *columns), observation


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into the shared folder and read them from there.

    The result outlives any executor, has no lineage, and has a measured size for the planning of joins.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    _materialised_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_measuring(
    rows: DataFrame, label: str, /, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialise`, with aggregates of the rows taken in the same pass."""
    watched, observation = observe_metrics(rows, **measures)
    return materialise(watched, label), observation.get


class OwnSteps:
    """Notes the steps that are materialised within its block, to remove them once they have served."""

    def __enter__(self) -> OwnSteps:
        self._paths: list[str] = []
        self._outer = _materialised_paths.set(self._paths)
        return self

    def __exit__(self, *failure: object) -> None:
        _materialised_paths.reset(self._outer)

    def remove(self, spark: SparkSession) -> None:
        """Remove those steps and nothing else. Frames that read them can't be used afterwards."""
        hadoop_settings = spark._jsparkSession.sessionState().newHadoopConf()
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), self._paths):
            path.getFileSystem(hadoop_settings).delete(path, True)


def keeping_only_its_result(
    compute: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Have a function's result materialised, and then remove the steps that this very call materialised on the way."""

    @wraps(compute)
    def tidily(*arguments: Any, **named: Any) -> DataFrame:
        with OwnSteps() as steps:
            rows = compute(*arguments, **named)
        result = materialise(rows, compute.__name__.strip("_"))
        steps.remove(rows.sparkSession)
        return result

    return tidily
