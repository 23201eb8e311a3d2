"""Specifications of tables and their constraints, used by the row-level jobs to build their plans."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tableferry.typemap import DEFAULT_TYPE_MAP, TypeDeclaration, TypeMap


@dataclass(frozen=True)
class ColumnSpec:
    """A source column definition, such as ``ColumnSpec("amount", "decimal(10,2)", nullable=False)``."""

    name: str
    declared: str
    nullable: bool = True
    default: str | None = None
    auto_increment: bool = False
    comment: str | None = None
    renamed_to: str | None = None
    type_map: TypeMap = field(
        default_factory=lambda: DEFAULT_TYPE_MAP, compare=False, repr=False
    )

    @property
    def declaration(self) -> TypeDeclaration:
        return TypeDeclaration(self.declared)

    @property
    def target_name(self) -> str:
        return self.name if self.renamed_to is None else self.renamed_to

    @property
    def target_type(self) -> str | None:
        """The target type declaration, or None if the source type is not in the type map."""
        return self.declaration.target_type(self.type_map)


@dataclass(frozen=True)
class KeySpec:
    """A primary or unique key. ``prefix_lengths`` maps each prefix-indexed column to its prefix length."""

    name: str
    columns: tuple[str, ...]
    primary: bool = False
    prefix_lengths: Mapping[str, int] = field(default_factory=dict, hash=False)


@dataclass(frozen=True)
class IndexSpec:
    """An index to create in the target. ``name`` is the source index name; ``columns`` uses target names.

    The column is None for an expression, and the prefix length is None for a fully indexed column.
    """

    name: str
    target_name: str | None
    method: str
    columns: tuple[str | None, ...]
    prefix_lengths: tuple[int | None, ...]
    primary: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A source table definition. Its keys use source column names."""

    name: str
    columns: tuple[ColumnSpec, ...] = ()
    keys: tuple[KeySpec, ...] = ()
    indexes: tuple[IndexSpec, ...] = ()
    comment: str | None = None
    renamed_to: str | None = None

    @property
    def target_name(self) -> str:
        return self.name if self.renamed_to is None else self.renamed_to

    @property
    def identity(self) -> ColumnSpec | None:
        """The first auto-increment column; the target allows only one sequence per table."""
        return next((column for column in self.columns if column.auto_increment), None)

    def column(self, name: str) -> ColumnSpec:
        """Return a column's spec. An undeclared column has no type or constraints, so it passes through unchanged."""
        return next(
            (column for column in self.columns if column.name == name),
            ColumnSpec(name, ""),
        )

    def declared_among(self, column_names: list[str]) -> list[ColumnSpec]:
        """Return the declared columns that appear in ``column_names``."""
        return [column for column in self.columns if column.name in column_names]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint. The child columns must reference a parent row unless one of them is null."""

    name: str
    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    update_rule: str | None = None
    delete_rule: str | None = None
    origin: str = "extra"
    declared_on: str | None = None


@dataclass(frozen=True)
class DatabaseSpec:
    """The objects selected from one database. Foreign keys use target names; ``views`` maps names to definitions."""

    name: str
    target_schema: str
    tables: tuple[TableSpec, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    views: Mapping[str, str | None] = field(default_factory=dict, hash=False)
    data_only: bool = False
