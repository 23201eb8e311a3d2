"""Test end-to-end migrations: stored output and failure recovery."""

import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tableferry import cli
from tableferry.errors import MigrationError
from tableferry.jobs import migration as jobs
from tableferry.operators.history import remaining_work
from tableferry.plans import folder_copy, layout, load
from tableferry.plans.migration import Migration
from tableferry.plans.view_stage import open_target
from tableferry.sources.table_folder import TableFolder
from tests import shop
from tests.support import to_multiset, read_records


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    shop.export_tables(spark, folder)
    for name, rows in shop.CATALOG_ROWS.items():
        shop.create_catalog_df(spark, name, rows).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def new_run(spark, exports, output):
    return lambda **settings: Migration(
        shop.catalog(spark, **settings), "shop", TableFolder(spark, exports), output
    )


def test_migrates_database_with_constraints_and_views(spark, new_run, output):
    migration = new_run()
    assert to_multiset(migration.run()) == to_multiset(shop.EXPECTED_REPORT)

    clients = output.table("tables", "sales", "clients")
    assert to_multiset(clients.read()) == to_multiset(
        [(1, "gold"), (2, "it's new"), (7, "it's new")]
    )
    assert clients.schema["tier"].metadata == {
        "comment": "a buyer's rank",
        "source_default": "it's new",
    }
    assert (clients.properties["comment"], clients.properties["identity_column"]) == (
        "who buys",
        "client_id",
    )
    assert clients.properties["indexes"][0]["columns"] == ["client_id"]
    assert to_multiset(output.table("quarantine", "buyers").read()) == to_multiset(
        [(9, "tin", ["enum:tier"])]
    )
    rejected = (
        output.table("control", "verdicts")
        .read()
        .filter("NOT accepted")
        .select("constraint_name", "violations")
    )
    assert dict(rejected.collect()) == {"one_each": 2, "paid_by": 1, "noted_in": None}
    assert to_multiset(
        output.table("control", "failed_views").read().select("view_name")
    ) == {("broken",): 1}
    session = open_target(spark, output.path)
    assert (session.table("a_count").first().n, session.table("gold").columns) == (
        1,
        ["id"],
    )
    key_ranges = output.table("indexes", "clients", "key_ranges").read()
    assert to_multiset(key_ranges.select("first_key.*", "last_key.*", "row_count")) == {
        (1, 7, 3): 1
    }

    run = output.table("control", "runs").read().first()
    assert (run.tables_loaded, run.total_rows, run.steps_failed, run.steps_open) == (
        2,
        6,
        0,
        0,
    )
    assert remaining_work(
        migration.catalog.configs, migration.catalog.tables, migration.history()
    ).isEmpty()


def test_restart_clusters_loaded_table_into_bounded_files_with_key_ranges(
    new_run, output, monkeypatch
):
    monkeypatch.setattr(layout, "SORT_BYTES", 100)
    new_run(include_tables=["buyers"]).load_tables()
    new_run(include_tables=["buyers"]).run()
    key_ranges = output.table("indexes", "clients", "key_ranges").read()
    assert key_ranges.columns == [
        "file_no",
        "file_path",
        "first_key",
        "last_key",
        "row_count",
    ]
    bounds = key_ranges.select("file_no", "first_key.*", "last_key.*", "row_count")
    assert to_multiset(bounds) == to_multiset(
        [(0, 1, 1, 1), (1, 2, 2, 1), (2, 7, 7, 1)]
    )
    stored = (
        output.table("tables", "sales", "clients")
        .read()
        .select("_metadata.file_path", "client_id")
    )
    assert to_multiset(key_ranges.select("file_path", "first_key.*")) == to_multiset(
        stored
    )


def test_restart_reloads_only_the_failed_table(new_run, output, monkeypatch):
    write_verified = load.write_verified

    def fail_clients_write(df, table):
        if table.path.endswith("clients"):
            table.draft(df.limit(1))
            raise OSError("connection lost")
        return write_verified(df, table)

    with monkeypatch.context() as patched, pytest.raises(
        MigrationError, match="buyers.*connection lost"
    ):
        patched.setattr(load, "write_verified", fail_clients_write)
        new_run().run()
    clients, sales = (
        output.table("tables", "sales", name) for name in ("clients", "sales")
    )
    assert clients.read().isEmpty() and clients.unused_paths()
    sales_paths = sales.data_paths(), sales.unused_paths()

    with pytest.raises(MigrationError, match="selection"):
        new_run(include_tables=["sales"]).run()
    assert to_multiset(new_run().run()) == to_multiset(shop.EXPECTED_REPORT)
    assert (sales.data_paths(), sales.unused_paths(), clients.read().count()) == (
        *sales_paths,
        3,
    )
    loads = (
        new_run()
        .history()
        .filter("stage = 'load' AND status <> 'started'")
        .select("run_id", "table_name", "status")
    )
    assert to_multiset(loads) == to_multiset(
        [(1, "buyers", "failed"), (1, "sales", "done"), (2, "buyers", "done")]
    )

    files = set(Path(output.path).rglob("*"))
    assert to_multiset(new_run().run()) == to_multiset(shop.EXPECTED_REPORT)
    assert set(Path(output.path).rglob("*")) == files


def test_multi_file_table_resumes_from_failed_batch(
    spark, frame, tmp_path, output, monkeypatch
):
    schema, rows = shop.ROWS["sales"]
    frame(schema, *rows).write.partitionBy("payer").parquet(
        str(tmp_path / "50% done" / "sales")
    )
    source = TableFolder(spark, str(tmp_path / "50% done"), files_per_portion=1)
    catalog = shop.catalog(spark, include_tables=["sales"])
    write_verified = load.write_verified
    attempts = []

    def fail_second_write(df, table):
        attempts.append(df.first().id)
        if len(attempts) == 2:
            raise OSError("connection lost")
        return write_verified(df, table)

    monkeypatch.setattr(load, "write_verified", fail_second_write)
    with pytest.raises(MigrationError):
        Migration(catalog, "shop", source, output).run()
    Migration(catalog, "shop", source, output).run()
    assert attempts == [1, 3, 3, 2]
    assert to_multiset(output.table("tables", "sales", "sales").read()) == to_multiset(
        rows
    )


@pytest.mark.parametrize("stage", ["before", "during"])
def test_table_is_fully_reloaded_when_source_changes(
    spark, frame, tmp_path, output, monkeypatch, stage
):
    schema, rows = shop.ROWS["sales"]
    shop.export_tables(spark, tmp_path, ["sales"])
    catalog = shop.catalog(spark, include_tables=["sales"])
    load_table = load.load_table

    def fail_load(*args, **kwargs):
        if stage == "during":
            load_table(*args, **kwargs)
        raise OSError("connection lost")

    with monkeypatch.context() as patched, pytest.raises(MigrationError):
        patched.setattr(load, "load_table", fail_load)
        Migration(catalog, "shop", TableFolder(spark, str(tmp_path)), output).run()
    frame(schema, (4, 1, 1), (None, 1, 1)).write.mode("append").parquet(
        str(tmp_path / "sales")
    )
    report = (
        Migration(catalog, "shop", TableFolder(spark, str(tmp_path)), output)
        .run()
        .first()
    )
    assert (report.source_rows, report.loaded_rows, report.rejected_rows) == (5, 4, 1)
    assert to_multiset(output.table("tables", "sales", "sales").read()) == to_multiset(
        [*rows, (4, 1, 1)]
    )


def test_load_is_rolled_back_on_source_row_count_mismatch(new_run, output, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(
        MigrationError, match="9 rows, but 4 were read"
    ):
        patched.setattr(TableFolder, "count", lambda self, name: 9)
        new_run(include_tables=["buyers"]).run()
    assert output.table("tables", "sales", "clients").read().isEmpty()
    assert to_multiset(new_run(include_tables=["buyers"]).run()) == to_multiset(
        shop.EXPECTED_REPORT[:1]
    )
    assert output.table("quarantine", "buyers").read().count() == 1


def test_data_only_mode_loads_by_position_and_skips_foreign_keys_and_views(
    new_run, output
):
    migration = new_run(migrate_only_data=True, include_tables=["buyers"])
    target = output.table("tables", "sales", "clients")
    target.create(StructType.fromDDL("tier bigint, id string"))
    assert to_multiset(migration.run()) == to_multiset(shop.EXPECTED_REPORT[:1])
    assert target.read().filter("tier = 1").first().id == "gold"
    assert migration.history().filter("stage IN ('foreign_keys', 'views')").isEmpty()


def test_rename_collisions_are_rejected_before_loading(new_run, output):
    with pytest.raises(MigrationError, match="same name"):
        new_run(renames=[{"old_name": "buyers", "new_name": "sales"}]).run()
    assert not Path(output.location("tables")).exists()


def test_plan_work_list_is_idempotent(spark, small_dir, output):
    first_result = to_multiset(jobs.plan_work_list(spark, small_dir, output.path))
    assert (
        to_multiset(jobs.plan_work_list(spark, small_dir, output.path)) == first_result
    )
    items = dict(output.table("work_list").read().collect())
    assert [json.loads(items[item_id])["table_name"] for item_id in (1, 2, 3)] == [
        "merchants",
        "agreements",
        "payments",
    ]


def test_discover_tables_reports_empty_and_missing_tables(spark, small_dir, empty_dir):
    for data_dir, has_rows in ((small_dir, True), (empty_dir, False)):
        result = to_multiset(jobs.discover_tables(spark, data_dir))
        assert len({row[0] for row in result}) == 11
        assert ("archive", None, None, None, False, False) in result
        assert ("embeddings", 2, "embedding", "array<float>", True, has_rows) in result
        assert ("orders", 5, "o_orderdate", "timestamp_ntz", True, has_rows) in result


def test_folder_copy_strips_nul_characters(spark, awkward_dir, output):
    report = jobs.migrate_table_folder(spark, awkward_dir, output.path).collect()
    assert {row.target_table for row in report} == {
        *jobs.STAR_TABLES,
        "documents",
        "order_heads",
    } - {"orders"}
    for row in report:
        source = [
            list(record.values())
            for record in read_records(awkward_dir, row.table_name)
        ]
        nul_value_count = sum(
            isinstance(value, str) and "\0" in value
            for values in source
            for value in values
        )
        assert row[2:] == (
            len(source[0]),
            len(source),
            len(source),
            nul_value_count,
            True,
        )
        cleaned = (
            [v.replace("\0", "") if isinstance(v, str) else v for v in values]
            for values in source
        )
        assert to_multiset(
            output.table("tables", row.target_table).read()
        ) == to_multiset(cleaned)


def test_failed_table_does_not_block_others_and_is_retried(spark, tmp_path, output):
    source = tmp_path / "source"
    shop.export_tables(spark, source, ["sales"])
    (source / "buyers").mkdir()
    first_report = folder_copy.copy_folder(TableFolder(spark, str(source)), output)
    assert dict(first_report.select("table_name", "reconciled").collect()) == {
        "buyers": False,
        "sales": True,
    }
    spark.range(2).write.mode("append").parquet(str(source / "buyers"))
    second_report = folder_copy.copy_folder(TableFolder(spark, str(source)), output)
    assert dict(second_report.select("table_name", "loaded_rows").collect()) == {
        "buyers": 2,
        "sales": 3,
    }
    assert output.table("tables", "sales").version == 1


def test_cli_migrates_from_config_file(exports, output, tmp_path, capsys):
    config_path = tmp_path / "shop.json"
    settings = {
        **shop.SETTINGS,
        "source": {"folder": exports},
        "target": {"folder": output.path},
    }
    config_path.write_text(json.dumps({**settings, "exclude_table": []}))
    assert cli.main(["migrate", str(config_path)]) == 1
    config_path.write_text(
        json.dumps({**settings, "type_map": {"int": {"target": "bigint"}}})
    )
    assert cli.main(["migrate", str(config_path)]) == 0
    assert output.table("tables", "sales", "clients").read().dtypes[0] == (
        "client_id",
        "bigint",
    )
    assert cli.main(["show", output.location("quarantine", "buyers")]) == 0
    assert "enum:tier" in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(small_dir, output, capsys):
    assert cli.main(["jobs"]) == 0
    assert "conformance_report" in capsys.readouterr().out
    assert cli.main(["run", "run_report", small_dir, "--output", output.path]) == 0
    assert to_multiset(output.table("result").read()) == to_multiset(
        output.table("runs").read()
    )
