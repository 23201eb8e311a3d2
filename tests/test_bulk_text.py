"""Tests for bulk-load text files, typed decoding and reruns. The truncated and wrongly typed lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import StructType

from tableferry.jobs import bulk_text
from tableferry.plans import bulk_load
from tableferry.sources.copy_files import (
    CopyTextTable,
    decode_lines,
    encode_rows,
    get_valid_rows,
    read_lines,
)
from tableferry.specs import TableSpec
from tests.awkward_tables import TEXTS
from tests.support import to_multiset, read_records

TWO_COLUMN_SCHEMA = StructType().add("n", "integer").add("note", "string")


def test_all_types_round_trip_through_files(spark, frame, output):
    schema = "n bigint, line string, error double, b binary, d date, t timestamp_ntz, flag boolean, m decimal(20,10)"
    values = (
        1e-300,
        b"\\\t",
        date(1, 1, 1),
        datetime(2025, 3, 9, 2, 30, 0, 10),
        True,
        Decimal("-0.0000000001"),
    )
    df = frame(schema, *((-(2**63), text, *values) for text in TEXTS), (None,) * 8)
    lines_df = CopyTextTable(spark, output.location("t")).replace(
        encode_rows(df, TableSpec("t"), keep_nul=True)
    )
    assert to_multiset(
        get_valid_rows(decode_lines(lines_df, df.schema)).select(*df.columns)
    ) == to_multiset(df)


def test_export_writes_plain_text_and_overwrites_on_rerun(spark, awkward_dir, output):
    for _ in range(2):
        bulk_text.export_copy_text(spark, awkward_dir, output.path)
    (export_dir,) = CopyTextTable(spark, output.location("payments")).data_paths()
    lines = [
        line
        for path in Path(export_dir).glob("part-*")
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]
    assert len(lines) == len(read_records(awkward_dir, "payments"))
    assert {line.count("\t") for line in lines} == {14}


def test_loads_directory_and_quarantines_invalid_lines(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"1\tcarriage\rreturn\n2\n")
    (tmp_path / "in" / "b.txt").write_bytes(b"x\ty\n\\N\t\\N\n")
    bulk_load.load_lines(
        read_lines(spark, str(tmp_path / "in")),
        TWO_COLUMN_SCHEMA,
        output.table("t"),
        output.table("q"),
    )
    assert to_multiset(output.table("t").read()) == to_multiset(
        [(1, "carriage\rreturn"), (None, None)]
    )
    quarantined = [
        (Path(row.file_path).name, row.line, row.error)
        for row in output.table("q").read().collect()
    ]
    assert sorted(quarantined) == [
        ("a.txt", "2", "field_count"),
        ("b.txt", "x\ty", "n"),
    ]


def test_batch_load_is_idempotent_and_quarantines_rejected_batches_for_retry(
    frame, output
):
    target = output.table("t")
    quarantine = output.table("refused")

    def run_load(*lines):
        lines_df = frame("batch_id bigint, line_id bigint, line string", *lines)
        return to_multiset(
            bulk_load.load_batches(lines_df, TWO_COLUMN_SCHEMA, target, quarantine)
        )

    initial_lines = (
        (1, 1, "1\ta"),
        (1, 1, "1\ta"),
        (2, 2, "2\tb"),
        (2, 3, "torn"),
        (3, 4, "x\tc"),
    )
    expected = to_multiset(
        [(1, 1, 0, None, True, 1), (2, 2, 1, 3, False, 0), (3, 1, 1, 4, False, 0)]
    )
    assert run_load(*initial_lines) == expected
    assert run_load(*initial_lines) == expected
    assert to_multiset(quarantine.read().select("line_id")) == to_multiset(
        [(2,), (3,), (4,)]
    )
    assert run_load((2, 2, "2\tb"), (2, 3, "3\tmended")) == to_multiset(
        [(2, 2, 0, None, True, 2)]
    )
    assert to_multiset(target.read().select("n")) == to_multiset([(1,), (2,), (3,)])
    assert to_multiset(quarantine.read().select("line_id")) == to_multiset([(4,)])


def test_upsert_is_idempotent(spark, small_dir, output):
    first_result = to_multiset(
        bulk_text.upsert_copy_batches(spark, small_dir, output.path).drop("outcome")
    )
    assert (
        to_multiset(
            bulk_text.upsert_copy_batches(spark, small_dir, output.path).drop("outcome")
        )
        == first_result
    )
    errors_df = (
        bulk_text.load_copy_text(spark, small_dir)
        .filter("error IS NOT NULL")
        .select("line_id", "error")
    )
    assert to_multiset(
        output.table("quarantine").read().select("line_id", "error")
    ) == to_multiset(errors_df)
