"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest

from tableferry.catalog import foreign_keys, script, statements
from tableferry.catalog.model import Catalog
from tableferry.frames import lookup_join, materialise
from tableferry.jobs import constraints, paydesk
from tableferry.operators import cascades, references
from tableferry.operators.conform import Conversion
from tableferry.operators.postings import build_word_postings
from tableferry.session import fork_session
from tableferry.sources.copy_files import decode_lines, encode_rows, get_valid_rows
from tableferry.specs import ForeignKey
from tests import shop
from tests.support import physical_plan, count_shuffled_rows


@pytest.fixture(scope="module")
def stored_catalog(spark):
    return Catalog(*(materialise(df, "catalog") for df in shop.catalog(spark)))


def find_subplans(df, operator_pattern):
    """Yield the plan text below each operator whose line matches the pattern."""
    lines = [
        (len(line) - len(line.lstrip(" :+-")), line)
        for line in physical_plan(df).splitlines()
    ]
    for index, (depth, line) in enumerate(lines):
        if re.search(operator_pattern, line):
            end = next(
                (i for i in range(index + 1, len(lines)) if lines[i][0] <= depth), None
            )
            yield "\n".join(text for _, text in lines[index + 1 : end])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_splits_skewed_partitions_when_lookup_cannot_be_broadcast(
    spark, how
):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    session = fork_session(spark, skew_conf)
    skewed_df = session.range(0, 90000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 1, id) AS k"
    )
    joined_df = lookup_join(
        skewed_df,
        session.range(5000).selectExpr("id % 999 AS k").distinct(),
        ["k"],
        how,
    )
    joined_df.toArrow()
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(
    "rule", ["set_null", "rekey", "cascade_delete", "prune_orphans"]
)
def test_referential_rules_join_once_and_do_not_shuffle_null_foreign_keys(spark, rule):
    session = fork_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    parent_df = session.range(10)
    child_df = session.range(5000).selectExpr("id", "if(id < 100, id, NULL) AS up")
    tables = {"parents": parent_df, "children": child_df}
    fk = ForeignKey("up", "children", ("up",), "parents", ("id",))
    result_df = {
        "set_null": lambda: references.set_null(child_df, parent_df, fk),
        "rekey": lambda: references.rekey(
            child_df, ["up"], parent_df.selectExpr("id AS old_id", "-id AS new_id")
        ),
        "cascade_delete": lambda: cascades.cascade_delete(
            tables, [fk], {"parents": "id < 5"}
        )["children"],
        "prune_orphans": lambda: cascades.prune_orphans(tables, [fk])["children"],
    }[rule]()
    assert physical_plan(result_df).count("Join") == 1
    assert 100 <= count_shuffled_rows(spark, result_df.collect) <= 200


def test_migration_script_never_broadcasts_table_column_or_key_metadata(
    stored_catalog, monkeypatch
):
    captured_dfs = []

    def materialise_spy(df, label):
        captured_dfs.append(df)
        return materialise(df, label)

    monkeypatch.setattr(script, "materialise", materialise_spy)
    captured_dfs.append(script.migration_script(stored_catalog))
    broadcast_lines = [
        line
        for df in captured_dfs
        for subplan in find_subplans(df, "BroadcastExchange")
        for line in subplan.splitlines()
    ]
    scans = [
        line
        for line in broadcast_lines
        if "FileScan" in line and "= VIEW)]" not in line
    ]
    assert scans and not [
        line for line in scans if re.search("(table|constraint)_name#", line)
    ]


def test_columns_and_index_parts_are_shuffled_before_collect_aggregations(
    stored_catalog,
):
    configs, tables, columns, indexes, key_usage, _ = stored_catalog
    target_columns_df = materialise(
        statements.target_columns(configs, tables, columns), "target-columns"
    )
    preflight_df = foreign_keys.preflight_foreign_keys(
        configs, tables, columns, indexes, key_usage
    )
    for df in (statements.table_definitions(target_columns_df), preflight_df):
        subplans = list(find_subplans(df, "partial_collect_"))
        assert subplans and all(
            "Exchange hashpartitioning" in subplan for subplan in subplans
        )


def test_conversion_and_encoding_use_whole_stage_codegen_without_shuffle(
    spark, small_dir
):
    payments_df = spark.read.parquet(f"{small_dir}/payments.parquet")
    for df in (
        Conversion(payments_df, paydesk.PAYMENTS).accepted(),
        encode_rows(payments_df, paydesk.PAYMENTS),
    ):
        assert physical_plan(df).startswith(
            "*(1) Project"
        ) and "Exchange" not in physical_plan(df)


def test_decode_lines_splits_each_line_once(spark, small_dir):
    decoded_df = decode_lines(
        spark.read.parquet(f"{small_dir}/copy_lines.parquet"),
        paydesk.AGREEMENT_LINE_SCHEMA,
    )
    assert physical_plan(get_valid_rows(decoded_df)).count("split(") == 1


def test_build_word_postings_tokenises_once_without_shuffle(spark, small_dir):
    plan = physical_plan(
        build_word_postings(
            spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    assert plan.count("regexp_extract_all(") == 1 and "Exchange" not in plan


def test_conformance_report_prunes_unused_columns(spark, small_dir):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        physical_plan(constraints.conformance_report(spark, small_dir)),
    )
    assert read_schemas and max(schema.count(":") for schema in read_schemas) <= 3
