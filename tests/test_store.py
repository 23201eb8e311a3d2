"""Tests for stored tables, workspaces and the helpers shared by all jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tableferry.concurrency import run_concurrently
from tableferry.errors import MigrationError, TargetError
from tableferry.frames import keeping_only_its_result, materialise
from tableferry.session import fork_session, shared_folder
from tableferry.sources.files import Folder, folder_name
from tableferry.sources.store import (
    Change,
    IdempotencyKey,
    StagedWrite,
    Workspace,
    write_and_publish_changes,
)
from tests.support import to_multiset


def test_staged_write_is_not_visible_until_published(output, frame):
    table = output.table("t")
    table.replace(frame("n int", (1,)))
    snapshot_df = table.read()
    staged_write = table.draft(frame("n int", (2,)))
    assert to_multiset(output.table("t").read()) == {(1,): 1}
    assert table.unused_paths() == [f"{table.path}/{staged_write.folder}"]
    table.publish(staged_write, replace=True, note="new")
    assert (to_multiset(snapshot_df), to_multiset(table.read()), table.properties) == (
        {(1,): 1},
        {(2,): 1},
        {"note": "new"},
    )


def test_append_is_applied_once_per_idempotency_key(output, frame):
    table = output.table("t")
    for key in (
        IdempotencyKey("a", 0),
        IdempotencyKey("a", 1),
        IdempotencyKey("a", 1),
        IdempotencyKey("a", 0),
        IdempotencyKey("b", 0),
    ):
        table.append(frame("n int", (1,)), key)
    assert table.read().count() == 3


def test_retry_completes_partial_multi_table_write(output, frame):
    first_table = output.table("first")
    second_table = output.table("second")
    df = frame("n int", (1,))
    first_table.append(df, IdempotencyKey("w"))
    write_and_publish_changes(
        IdempotencyKey("w"), Change(first_table, df), Change(second_table, df)
    )
    assert (first_table.read().count(), second_table.read().count()) == (1, 1)


def test_missing_table_and_schema_mismatch_raise_target_error(output, frame):
    table = output.table("t")
    with pytest.raises(TargetError, match="no table"):
        table.read()
    table.create(frame("n int").schema)
    with pytest.raises(TargetError, match="other columns"):
        table.append(frame("n string", ("1",)))
    assert table.read().isEmpty()


def test_names_are_escaped_to_unique_directories_inside_workspace(
    spark, tmp_path, frame
):
    names = ["..", "a/b", "_hidden", "a b", "a-20-b", "", "größe", "*"]
    assert len({folder_name(name) for name in names}) == len(names)
    workspace = Workspace(spark, str(tmp_path / "odd [path] {x}"))
    assert to_multiset(workspace.table("../*").replace(frame("n int", (1,)))) == {
        (1,): 1
    }
    assert Path(workspace.location("../*")).resolve().parent == Path(workspace.path)


def test_control_files_are_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("entry", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("entry", "second")
    assert folder.read_text("entry") == "first"


def test_intermediate_results_are_written_to_shared_folder(spark):
    files = materialise(spark.range(3), "test").inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_decorated_function_cleans_up_only_its_own_intermediate_results(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))

    @keeping_only_its_result
    def doubled(df):
        return materialise(df, "step").selectExpr("2 * id AS id")

    assert to_multiset(doubled(materialise(session.range(2), "given"))) == to_multiset(
        [(0,), (2,)]
    )
    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("*/*")) == [
        "doubled",
        "given",
    ]


def test_latest_version_lookup_needs_few_existence_checks(output, frame, monkeypatch):
    table = output.table("t")
    exists_calls = []
    original_exists = Folder.exists
    table.create(frame("n int").schema)
    for version in range(2, 101):
        table.set_properties(number=version)
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: exists_calls.append(name) or original_exists(folder, name),
    )
    assert output.table("t").properties == {"number": 100} and len(exists_calls) < 25


def test_manifest_io_stays_low_after_many_appends(output, frame, monkeypatch):
    table = output.table("t")
    df = frame("n int")
    names = [f"rows-{i}" for i in range(127)]
    for name in names:
        table.publish(StagedWrite(name, df), replace=False)
        table.set_properties(last=name.upper())
    entry_count = sum(
        path.read_text().count('"rows-')
        for path in Path(table.path.removeprefix("file:")).glob("manifest-*")
    )
    assert entry_count <= 4 * len(names)

    read_calls = []
    original_read_text = Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: read_calls.append(name)
        or original_read_text(folder, name),
    )
    assert [
        Path(path).name for path in output.table("t").data_paths()
    ] == names and len(read_calls) <= 8


def test_data_paths_from_earlier_manifests_can_be_replaced_and_restored(output, frame):
    table, df = output.table("t"), frame("n int")
    for name in "abcde":
        table.publish(StagedWrite(name, df), replace=False)
    table.publish(
        StagedWrite("f", df), replace={"b", "e"}, delivery=IdempotencyKey("late")
    )
    table.publish(
        StagedWrite("g", df), replace=False, delivery=IdempotencyKey("late", 1)
    )
    assert [Path(path).name for path in table.data_paths()] == list("acdfg")
    table.withdraw("late")
    assert [Path(path).name for path in table.data_paths()] == list("abcde")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MigrationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_forked_session_inherits_config_but_not_temp_views(spark):
    parent = fork_session(spark, {"spark.sql.shuffle.partitions": "3"})
    parent.range(1).createTempView("private")
    child = fork_session(parent, {})
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert not child.catalog.tableExists("private")


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("spark.jobGroup.id", "mine")
    try:
        assert run_concurrently(
            spark,
            lambda: 1,
            lambda: spark_context.getLocalProperty("spark.jobGroup.id"),
        ) == [1, "mine"]
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
