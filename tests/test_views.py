"""Tests for creating views in Spark and translating them to the target SQL dialect."""

import duckdb
import pytest

from tableferry.catalog.view_pieces import parse_queries
from tableferry.catalog.view_translation import translate_views
from tableferry.jobs import fleet, migration, stages
from tableferry.operators.views import (
    create_views,
    extract_view_queries,
    create_view_session,
)
from tableferry.plans.view_stage import open_target
from tests import shop
from tests.support import to_multiset, connect_duckdb, read_records


def test_view_failure_only_affects_dependent_views(spark, small_dir):
    session = create_view_session(spark)
    session.range(3).createTempView("base")
    session.range(1).createTempView("stale")
    valid_queries = {
        "top": "select * from (`a.b` `x` join `base` `y` using (id))",
        "unquoted": "select * from base, `a.b` as other(other_id)",
        "a.b": "select id from `last`",
        "last": "select id, id / 0 AS ratio from `base`",
        "hen": "select id AS `egg` from `base`",
        "egg": "select * from `hen`",
    }
    invalid_queries = {
        "stale": "select fax from `base`",
        "behind": "select * from `stale`",
        "ping": "select * from `pong`",
        "pong": "select * from `ping`",
        "undefined": None,
        "command": "DROP VIEW base",
        "files": f"select * from parquet.`{small_dir}/region.parquet`",
        "reflecting": "select `JAVA_METHOD`('java.lang.System', 'getProperty', 'user.name') AS `who`",
        "scripted": "select transform(id) using 'cat' as (line) from `base`",
    }
    results = create_views(session, invalid_queries | valid_queries)
    assert {
        name for name, result in results.items() if result.error
    } == invalid_queries.keys()
    assert session.table("top").count() == 3
    assert session.table("last").first().ratio is None
    assert not spark.catalog.tableExists("top")


def test_view_and_table_names_are_case_sensitive(spark, tables):
    queries = {
        "Payments": "select count(0) AS `n` from `payments`",
        "v": "select `payment_id` from `payments`",
        "V": "select `payment_id` from `payments` where false",
        "fails_when_run": "select (select `payment_id` from `payments`) AS `one`",
        "behind": "select 1 AS `one` from `fails_when_run`",
    }
    views = [
        ("paydesk", name, "VIEW", None, None, None, f"CREATE VIEW `{name}` AS {q}")
        for name, q in queries.items()
    ]
    report_df = migration.migrate_views(
        spark, tables(catalog_tables=views, payments=[(1,), (2,), (3,)])
    )
    row_counts = dict(report_df.select("view_name", "row_count").collect())
    assert row_counts == {
        "Payments": 1,
        "v": 3,
        "V": 0,
        "fails_when_run": None,
        "behind": None,
    }


def test_extract_view_queries_strips_only_current_database_qualifier():
    query = "select `db`.`t`.`c`, `db`.`c`, 'from `db`.`t`' from (`db`.`t` join `other`.`t` `db`)"
    assert extract_view_queries(
        {"v": f"CREATE VIEW `LAST_ASK` AS {query}", "none": None, "odd": "nonsense"},
        "db",
    ) == {
        "v": "select `t`.`c`, `db`.`c`, 'from `db`.`t`' from (`t` join `other`.`t` `db`)",
        "none": None,
        "odd": None,
    }


def test_view_row_counts_match_duckdb(spark, awkward_dir, output):
    catalog_rows = (
        row
        for row in read_records(awkward_dir, "catalog_tables")
        if row["db_name"] == "paydesk"
    )
    definitions = {
        row["table_name"]: row["create_view"]
        for row in catalog_rows
        if row["table_type"] == "VIEW"
    }
    conn = connect_duckdb(awkward_dir)
    expected_counts = dict.fromkeys(definitions)
    for name in [*definitions] * len(definitions):
        try:
            conn.sql(
                definitions[name].partition("` AS ")[2].replace("`", '"')
            ).create_view(name)
            expected_counts[name] = len(conn.table(name).fetchall())
        except duckdb.Error:
            continue
    result = migration.migrate_views(spark, awkward_dir, output.path).collect()
    assert {row.view_name: row.row_count for row in result} == expected_counts
    assert all(
        row.created == (row.row_count is not None) == (not row.error) for row in result
    )
    failed_df = output.table("failed_views").read().select("view_name", "definition")
    assert to_multiset(failed_df) == to_multiset(
        (name, definitions[name])
        for name, count in expected_counts.items()
        if count is None
    )


TRANSLATIONS = {
    "select `b`.`id` AS `id` from `buyers` `b`": 'select "b"."client_id" AS "id" from "sales"."clients" "b"',
    "select `shop`.`buyers`.`id` FROM\n `shop`.`buyers`": (
        'select "buyers"."client_id" AS "id" FROM\n "sales"."clients" "buyers"'
    ),
    'select 1 from ((`a"``` AS `x` LEFT JOIN `old`.`buyers` USING (`k`)))': (
        'select 1 from (("sales"."a""`" "x" LEFT JOIN "old"."buyers" USING ("k")))'
    ),
    "select 'from `t`', _utf8mb4'it\\'s\\\\', 'a''b' AS `valid_from`": (
        "select 'from `t`', 'it''s\\', 'a''b' AS \"valid_from\""
    ),
    "select IFNULL(`t`.`id`,0), extract(year from `t`.`d`) from `t`": (
        'select coalesce("t"."id",0), extract(year from "t"."d") from "sales"."t"'
    ),
    "select 1 from (`t` join `u` `x`) join `v` on(1) natural left join `w`": (
        'select 1 from ("sales"."t" join "sales"."u" "x" ON true) join "sales"."v" on(1) natural left join "sales"."w"'
    ),
    "select 1 from (select `id` from `buyers`) `a`": (
        'select 1 from (select "buyers"."client_id" AS "id" from "sales"."clients" "buyers") "a"'
    ),
    "select `a`.`id` from `buyers` `a` union all select `a`.`id` from `sales` `a`": (
        'select "a"."client_id" AS "id" from "sales"."clients" "a" union all select "a"."id" from "sales"."sales" "a"'
    ),
    "select 1 from `t` `a` join `u` `b` on `a`.`k` in (1,2),`buyers` where `id` > 0": (
        'select 1 from "sales"."t" "a" join "sales"."u" "b" on "a"."k" in (1,2),"sales"."clients" "buyers"'
        ' where "buyers"."client_id" > 0'
    ),
    "select `id`,`tier` from `t` straight_join `buyers` `b` order by `id` limit 1,5": (
        'select "b"."client_id" AS "id","tier" from "sales"."t" join "sales"."clients" "b" ON true'
        ' order by "id" limit 5 offset 1'
    ),
    "select 1 from (`t`,(`u`,`buyers`)) where exists(select (`buyers`.`id`) from `v` where (`id`))": (
        'select 1 from ("sales"."t",("sales"."u","sales"."clients" "buyers"))'
        ' where exists(select ("buyers"."client_id") from "sales"."v" where ("id"))'
    ),
    "select if(`a`<=>`b`,1,`a`/2) AS `x`,concat('#',`a`) `y` from `t`": (
        'select (case when "a" is not distinct from "b" then 1 else "a"* 1.0 /2 end) AS "x",'
        """('' || ('#') || ("a")) "y" from "sales"."t\""""
    ),
}

UNSUPPORTED_VIEWS = {
    "select group_concat(`a` separator ',') from `t`": "group_concat",
    "select DATE_FORMAT(`a`,'%Y') from `t`": "DATE_FORMAT",
    "select * from `buyers`": "*",
    "select 1 from `buyers` join `t` using (`id`)": "id",
    "select `nobody`.`a` from `t`": "a",
    "select 1; drop table `t`": ";",
    "select (1": "(",
}


@pytest.fixture(scope="module")
def translated(spark):
    definitions = {
        query: f"CREATE DEFINER=`ASA`@`%` VIEW `v` AS {query}"
        for query in TRANSLATIONS | UNSUPPORTED_VIEWS
    }
    definitions |= {"unknown": None, "cut off": "CREATE VIEW `v`"}
    views = [
        (str(index), "VIEW", None, None, None, ddl)
        for index, ddl in enumerate(definitions.values())
    ]
    rows = translate_views(
        shop.configs(spark), shop.create_catalog_df(spark, "catalog_tables", views)
    ).collect()
    return {list(definitions)[int(row.view_name)]: row for row in rows}


@pytest.mark.parametrize("query", TRANSLATIONS)
def test_translates_queries_to_target_dialect(translated, query):
    row = translated[query]
    assert (
        row.view_sql
        == f'CREATE OR REPLACE VIEW "sales"."{row.view_name}" AS {TRANSLATIONS[query]};'
    )


@pytest.mark.parametrize("query", UNSUPPORTED_VIEWS)
def test_translation_reports_unsupported_token(translated, query):
    assert translated[query][-2:] == (None, f"untranslated: {UNSUPPORTED_VIEWS[query]}")


def test_translation_does_not_use_python_udfs(spark, capsys):
    views = [
        ("v", "VIEW", None, None, None, "CREATE VIEW `v` AS select `id` from `buyers`")
    ]
    translate_views(
        shop.configs(spark), shop.create_catalog_df(spark, "catalog_tables", views)
    ).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "EvalPython" not in plan


def test_parse_queries_limits_partition_size_for_highly_compressible_input(spark):
    views_df = spark.range(1000).selectExpr(
        "id", "concat('select `', repeat('a', 4000), '` from `t`') AS query"
    )
    tokens = (
        parse_queries(views_df)
        .selectExpr("spark_partition_id() AS task", "kind")
        .collect()
    )
    partition_sizes = to_multiset(
        (token.task,) for token in tokens if token.kind == "relation"
    ).values()
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 200


def test_translation_reports_missing_definition_or_query(translated):
    assert translated["unknown"][-2:] == (None, "no_definition")
    assert translated["cut off"][-2:] == (None, "no_query")


def test_translated_views_run_against_renamed_tables(spark, medium_dir):
    views = fleet.translate_view_definitions(spark, medium_dir).collect()
    assert (
        len(views)
        == fleet.select_relations(spark, medium_dir)
        .filter("table_type = 'VIEW'")
        .count()
    )
    assert all(
        len(duckdb.extract_statements(row.view_sql)) == 1
        for row in views
        if not row.problem
    )

    conn = connect_duckdb(medium_dir)
    conn.execute("CREATE SCHEMA public")
    for source, target in {
        "merchants": "merchants",
        "agreements": "merchant_deals",
        "payments": "payments",
    }.items():
        conn.execute(f"CREATE TABLE public.{target} AS FROM {source}")
    statements = {
        row.view_name: row.view_sql for row in views if row.db_name == "paydesk"
    }
    expected_counts = dict(
        migration.migrate_views(spark, medium_dir)
        .select("view_name", "row_count")
        .collect()
    )
    for name in (
        "v_unsigned",
        "v_totals",
        "v_open_merchants",
        "v_active_totals",
        "v_active_large",
    ):
        conn.execute(statements[name])
        assert conn.sql(f"SELECT count(*) FROM public.{name}").fetchall() == [
            (expected_counts[name],)
        ]


def test_published_views_preserve_semantics_and_reflect_target_updates(
    spark, medium_dir, output
):
    view_rows = stages.publish_views(spark, medium_dir, output.path).collect()
    failed_views = {
        "r_titles",
        "r_titled",
        "r_months",
        "r_old_payments",
        "v_disputes",
        "v_disputed_amounts",
        "v_fax_list",
    }
    assert to_multiset(row for row in view_rows if not row.stored) == to_multiset(
        (name, False, None, None) for name in failed_views
    )
    assert {
        row.view_name
        for row in output.table("control", "failed_views").read().collect()
    } == failed_views

    deals_table = output.table("tables", "public", "merchant_deals")
    expected_df = (
        deals_table.read()
        .filter("deal_no > 1 AND wording IS NOT NULL")
        .select("merchant_id", "deal_no", "title")
    )
    later_deal_rows = [row for row in view_rows if row.view_name == "r_later_deals"]
    assert later_deal_rows[0].column_names == ["merchant_id", "agreement_no", "title"]
    assert to_multiset(row.row_values for row in later_deal_rows) == to_multiset(
        tuple(map(str, row)) for row in expected_df.collect()
    )
    assert {row.row_values[2] for row in view_rows if row.view_name == "Payments"} == {
        "D:\\till"
    }
    assert {
        row.row_values[1] for row in view_rows if row.view_name == "r_blank_profiles"
    } == {"taken from `about`"}

    deals_table.replace(deals_table.read().limit(0))
    assert open_target(spark, output.path).table("r_deal_counts").isEmpty()
    assert ("r_deal_counts", True, None, None) in to_multiset(
        stages.publish_views(spark, medium_dir, output.path)
    )
