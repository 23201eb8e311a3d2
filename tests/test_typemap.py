"""Tests for type and index mappings, on single columns and whole catalogs."""

import pytest

from tableferry.jobs import fleet
from tableferry.operators.conform import Conversion
from tableferry.specs import ColumnSpec, TableSpec
from tableferry.typemap import DEFAULT_TYPE_MAP, TypeDeclaration, TypeRule
from tests.support import to_multiset, read_records


@pytest.mark.parametrize(
    "declared, target",
    [
        ("int(10) unsigned", "bigint"),
        ("TINYINT(1) zerofill", "int"),
        ("decimal(19,2)", "decimal(19,2)"),
        ("decimal unsigned", "decimal"),
        ("char(0)", "character(1)"),
        ("enum('point','bit')", "character varying(255)"),
        ("double precision", "double precision"),
        ("datetime(6)", "timestamp(6)"),
        ("multipolygon", None),
    ],
)
def test_maps_declared_type_to_target_type(declared, target):
    assert TypeDeclaration(declared).target_type() == target


def test_parses_sizes_after_one_or_two_word_type_names():
    declarations = "decimal(8, 2)", "bit varying(12)", "enum('5')", "text"
    assert [TypeDeclaration(text).sizes for text in declarations] == [
        (8, 2),
        (12,),
        (),
        (),
    ]


def test_type_declaration_parsing_matches_catalog_jobs(spark, awkward_dir):
    declarations = [
        (
            (row["db_name"], row["table_name"], row["column_name"]),
            TypeDeclaration(row["column_type"]),
        )
        for row in read_records(awkward_dir, "catalog_columns")
    ]
    assert to_multiset(fleet.map_column_types(spark, awkward_dir)) == to_multiset(
        (*key, decl.target_type()) for key, decl in declarations
    )
    classes_df = fleet.classify_columns(spark, awkward_dir).drop(
        "needs_decoding", "strips_nul"
    )
    assert to_multiset(classes_df) == to_multiset(
        (*key, decl.value_class) for key, decl in declarations
    )
    enums = [
        (key, decl)
        for key, decl in declarations
        if decl.text.lower().startswith(("enum(", "set("))
    ]
    members_df = fleet.enum_members(spark, awkward_dir).drop("member_no", "kind")
    assert to_multiset(members_df) == to_multiset(
        (*key, member) for key, decl in enums for member in decl.members
    )


def test_type_and_index_maps_can_be_overridden(spark, small_dir):
    types_df = fleet.map_column_types(spark, small_dir, {"json": TypeRule("jsonb")})
    assert {row.target_type for row in types_df.collect()} == {"jsonb", None}
    indexes_df = fleet.index_specs(spark, small_dir, {"HASH": "BRIN"})
    assert {row.index_method for row in indexes_df.collect()} == {"BRIN", "BTREE"}


def test_conversion_uses_custom_type_map(frame):
    df = frame("n int", (40000,))
    widened_type_map = {**DEFAULT_TYPE_MAP, "smallint": TypeRule("bigint")}
    assert (
        Conversion(df, TableSpec("t", (ColumnSpec("n", "smallint"),)))
        .accepted()
        .isEmpty()
    )
    accepted_df = Conversion(
        df, TableSpec("t", (ColumnSpec("n", "smallint", type_map=widened_type_map),))
    ).accepted()
    assert (accepted_df.dtypes, accepted_df.first().n) == ([("n", "bigint")], 40000)
