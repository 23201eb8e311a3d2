"""Test column functions against plain Python references. Edge-case and corrupted values are synthetic."""

import json
import math
import random
import re
import struct
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pyarrow as pa
import pytest

from tableferry.functions import (
    binary,
    copy_text,
    geometry,
    json_text,
    numbers,
    sql,
    temporal,
    text,
)
from tableferry.jobs import audits
from tests.awkward_tables import JSON_TEXTS, TEXTS
from tests.support import to_multiset, evaluate, read_records


def test_literals_and_aliases_preserve_special_characters(spark):
    values = [value for value in TEXTS if value] + [
        "${env:HOME}",
        "`; DROP",
        "\\'",
        "a.b",
        "%_\\%",
    ]
    df = spark.range(1).selectExpr(
        *(sql.aliased(sql.literal(value), value) for value in values)
    )
    assert df.columns == values
    assert list(df.first()) == values


def test_is_date_matches_gregorian_calendar(spark):
    def is_valid_date(year, month, day):
        try:
            return bool(date(year, month, day))
        except ValueError:
            return False

    dates = [
        *product([0, 1, 2023, 2024], range(14), range(33)),
        *((year, 2, 29) for year in range(10000)),
    ]
    date_strings = [f"{year:04}-{month:02}-{day:02}" for year, month, day in dates]
    assert evaluate(spark, temporal.is_date("v"), date_strings) == [
        is_valid_date(*parts) for parts in dates
    ]


def test_format_duration_does_not_wrap_hours(spark):
    expression = temporal.format_duration("v")
    assert evaluate(spark, expression, [0, 3599, 363909], "bigint") == [
        "00:00:00",
        "00:59:59",
        "101:05:09",
    ]


def test_copy_text_escaping_round_trips(spark):
    values = [
        None,
        *(
            "".join(chars)
            for size in range(5)
            for chars in product("\\\t\nnN10\0", repeat=size)
        ),
    ]
    fields = evaluate(
        spark, copy_text.encode_null(copy_text.escape("v", keep_nul=True)), values
    )
    assert not any("\t" in field or "\n" in field for field in fields)
    assert evaluate(spark, copy_text.unescape("v"), fields) == values


def test_unescape_scans_left_to_right(spark):
    unescape_map = {
        escaped[1]: character
        for character, escaped in copy_text.ESCAPE_SEQUENCES.items()
    }
    fields = [
        "".join(chars) for size in range(6) for chars in product("\\tvN10", repeat=size)
    ]
    expected = [
        (
            None
            if field == "\\N"
            else re.sub(
                r"\\(.?)", lambda match: unescape_map.get(match[1], match[1]), field
            )
        )
        for field in fields
    ]
    assert evaluate(spark, copy_text.unescape("v"), fields) == expected


def test_hex_encoding_round_trips(spark):
    values = [None, b"", bytes(range(256)), b"\\x41", b"\xff" * 70000]
    assert (
        evaluate(spark, binary.from_hex_text(binary.to_hex_text("v")), values, "binary")
        == values
    )


@pytest.mark.parametrize("scale", [0, 6, 30])
def test_fixed_point_formatting_uses_shortest_double_repr(spark, scale):
    def to_fixed(value):
        with localcontext(prec=400):
            return f"{Decimal(repr(value)).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP) + 0:f}"

    rng = random.Random(scale)
    values = [
        0.0,
        -0.0,
        -4e-7,
        5e-7,
        2.0000005,
        0.5,
        1e15,
        2e23,
        1e23,
        2.82879384806159e17,
        -1.7976931348623157e308,
    ]
    values += [
        float(f"{rng.randint(-(10**14), 10**14)}e{rng.randint(-25, 290)}")
        for _ in range(1000)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 15) for _ in range(3000)]
    assert evaluate(
        spark, numbers.to_fixed_point_string("v", scale), values, "double"
    ) == [to_fixed(v) for v in values]


def test_truncate_to_bytes_respects_code_point_boundaries(spark):
    names = ["a" * size + tail * 3 for size in range(56, 65) for tail in "bé€😀"]
    expected = [name.encode()[:63].decode(errors="ignore") for name in names]
    assert evaluate(spark, text.truncate_to_bytes("v", 63), names) == expected


def strict_json_kind(value):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(value, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return "invalid"
    return {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
    }.get(type(parsed), "null")


def test_json_kind_matches_strict_parser(spark):
    rng = random.Random(1)
    samples = [
        '{"a":[1,{"b":"\\u00e9\\n"}],"a":-0.5e3}',
        ' [true, false,\n[null, {}], ""] ',
        '"x"',
        "10",
    ]
    values = [value for value in JSON_TEXTS if value is not None] + [
        '"' + "\\n" * 50000,
        f"[{'[0],' * 50000}0]",
    ]
    values += [
        '[{"a":' * 400 + "0" + "}]" * 399 + suffix
        for suffix in ("}]", "]}", "}", "}],0")
    ]
    values += [
        "".join(tokens)
        for size in range(6)
        for tokens in product([*"[]{},0", '"":'], repeat=size)
    ]
    for _ in range(5000):
        sample = rng.choice(samples)
        pos = rng.randrange(len(sample))
        values.append(
            sample[:pos]
            + rng.choice(["", *"{}[],:\"\\'0-e. \t"])
            + sample[pos + rng.randint(0, 2) :]
        )
    assert evaluate(spark, json_text.json_kind("v"), values) == [
        strict_json_kind(value) for value in values
    ]


def test_json_kind_handles_deep_nesting(spark):
    prefix = '[{"a":' * 50000 + "0"
    suffix = "}]" * 50000
    assert evaluate(
        spark, json_text.json_kind("v"), [prefix + suffix, prefix + suffix[::-1]]
    ) == ["array", "invalid"]


def test_check_json_values_reports_all_values_and_quarantines_invalid_rows(
    spark, awkward_dir, output
):
    payments = (
        row
        for row in read_records(awkward_dir, "payments")
        if row["details"] is not None
    )
    classified = [
        (row, strict_json_kind(row["details"].replace("\0", ""))) for row in payments
    ]
    result = audits.check_json_values(spark, awkward_dir, output.path)
    assert to_multiset(result) == to_multiset(
        (row["payment_id"], kind) for row, kind in classified
    )
    quarantined = output.table("quarantine", "payments").read()
    assert to_multiset(quarantined) == to_multiset(
        tuple(row.values()) for row, kind in classified if kind == "invalid"
    )


def measure_geometry(wkb):
    """Parse a WKB geometry sequentially and return its shape, point count and bounding box."""
    null_metrics = (None,) * 5
    if len(wkb) < 5 or wkb[0] > 1:
        return "malformed", *null_metrics
    offset = 1

    def read_value(format_code):
        nonlocal offset
        (value,) = struct.unpack_from("><"[wkb[0]] + format_code, wkb, offset)
        offset += struct.calcsize(format_code)
        return value

    wkb_type = read_value("I")
    if wkb_type not in (1, 2, 3):
        return "unsupported", *null_metrics
    try:
        rings = range(read_value("I") if wkb_type == 3 else 1)
        points = [
            (read_value("d"), read_value("d"))
            for _ in rings
            for _ in range(1 if wkb_type == 1 else read_value("I"))
        ]
    except struct.error:
        return "malformed", *null_metrics
    if offset != len(wkb) or not all(
        math.isfinite(value) for point in points for value in point
    ):
        return "malformed", *null_metrics
    bounds = (
        agg((point[axis] for point in points), default=None)
        for agg in (min, max)
        for axis in (0, 1)
    )
    return ("point", "linestring", "polygon")[wkb_type - 1], len(points), *bounds


def test_geometry_bounds_match_reference_parser(spark, awkward_dir):
    merchants = (
        row for row in read_records(awkward_dir, "merchants") if row["site"] is not None
    )
    expected = (
        (row["merchant_id"], *measure_geometry(row["site"])) for row in merchants
    )
    assert to_multiset(audits.geometry_bounds(spark, awkward_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("values", [[], [b""], [None], [b"\1\3\0\0\0\xff\xff\xff\xff"]])
def test_measure_batch_handles_batches_without_points(values):
    result = geometry.measure_batch(pa.array(values, pa.binary()))
    assert result.field("shape").to_pylist() == ["malformed"] * len(values)
