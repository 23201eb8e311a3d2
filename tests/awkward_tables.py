"""Extend the small test tables with edge-case rows: nulls, duplicates, boundary values and name collisions.

All added rows are synthetic, including the corrupted text. They are sampled with a fixed seed
from short lists of values, so that collisions of every kind are frequent.
"""

import random
import struct
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "\\N",
    "\\",
    "a\\n",
    "a\n\\",
    "\\\\\\n",
    "\t\r\n\b\f\v",
    "a\0b",
    "\0",
    "\\\0N",
    "ünï",
    "😀",
    "\ufffd",
    "ΟΔΟΣ İß e\u0301 ٣٤",
    "it's",
    "${x}",
    "\t1",
    "x" * 60,
    "😀" * 60 + "\0",
    "y" * 81,
    "z" * 256,
]
DATES = [
    None,
    "",
    "0000-00-00",
    "0000-00-00 00:00:00",
    "0000-00-00\0",
    "0000-00-00 00:00:00.0",
    "0000-01-01",
    "2023-00-00",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "1900-02-29",
    "2000-02-29",
    "2023-04-31",
    "2023-13-01",
    "2023-1-01",
    "2024-02-29\n",
    " 2024-02-29",
    "２０２４-02-29",
    "2024-02-29T10:00:00",
    "2024-02-29 24:00:00",
    "2024-02-29 23:59:60",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59.999999",
    "2025-03-09 02:30:00.5",
    "2024-01-01 10:00:00.1234567",
]
TIMES = [
    None,
    "",
    "00:00:00",
    "23:59:59",
    "24:00:00",
    "24:00:01",
    "024:00:00",
    "-00:30:00",
    "-00:00:00",
    "838:59:59",
    "-838:59:59",
    "839:00:00",
    "99:00:00",
    "1:00:00",
    "10:60:00",
    "10:00:00.5",
    "10:00:00\n",
    "10:00\0:00",
]
RATES = [
    None,
    "",
    "0",
    "-0.0",
    ".5",
    "5.",
    "+1",
    "1e5",
    "1,5",
    "1\n",
    "٣",
    "1\0.5",
    "0" * 50 + "1." + "0" * 50,
    "9" * 20 + "." + "9" * 18,
    "1" + "0" * 20,
    "0." + "0" * 17 + "1",
    "-0." + "0" * 18 + "1",
    "9" * 35,
    "1" + "0" * 35,
]
JSON_TEXTS = [
    None,
    "",
    " ",
    "{}",
    " [ ] ",
    "null",
    "true",
    "-0.5e+10",
    '"a"',
    "1" * 1200,
    "1e999",
    '{"a":1,"a":[2,{"b":null}]}',
    "01",
    "1 2",
    "1,2",
    "1],[2",
    "[1,]",
    "{'a':1}",
    "NaN",
    '"a\tb"',
    '"\\x"',
    '"\\u00Ĺ0"',
    '"é\\u00e9"',
    "tr\0ue",
    '{"a":1} x',
    '{"a"}',
    "[" * 40 + "]" * 39,
    "[" * 1100 + "]" * 1100,
    '"\\ud800"',
    "\ufeff1",
    "\f1",
    "{1:2}",
    "[1}",
]
BYTES = [None, b"", b"\0", b"\xff\xfe", b"\x7f", b"\x80", b"4142", b"\\x41"]
HEX_TOKENS = [
    None,
    b"",
    b"x",
    b"\\x",
    b"\\",
    b"x4",
    b"xfFa0",
    b"\\x34313432",
    b"X41",
    b"41 42",
    b"4142\n",
    b"\xff",
    b"xx41",
]
EXCHANGE_RATES = [
    None,
    0.0,
    -0.0,
    1.0,
    5e-7,
    -4e-7,
    2.0000005,
    1e15,
    2e23,
    -1.5e300,
    NAN,
    INFINITY,
    -INFINITY,
]
NAMES = [
    "a",
    "A",
    "b",
    "c",
    "d",
    "a ",
    'q"',
    "t`k",
    "v.1",
    "größe",
    "ö" * 31 + "x",
    "ö" * 31 + "xy",
    "ö" * 30 + "😀",
]
COLUMNS = ["id", "ID", "k", "x y", 'n"']
TYPES = [
    "int",
    "INT(11) unsigned",
    "int UNSIGNED",
    "tinyint(1) zerofill",
    "decimal unsigned",
    "decimal(19,2)",
    "char(0)",
    "varchar(0)",
    "varchar (5)",
    "varchar(",
    "bit(0)",
    "time(3)",
    "double precision",
    "point",
    "multipoint",
    "blob",
    "",
    "9lives",
    "enum()",
    "ENUM('a''b','(,)','','x\\')",
    "enum('open','b''",
    "set('x unsigned y','x')",
    "enum ('a')",
]
DEFAULTS = [
    None,
    "",
    "NULL",
    "Null",
    "it's",
    "0000-00-00",
    "b'1'",
    "CURRENT_TIMESTAMP(6)",
    "CURRENT_TIMESTAMP(10)",
    "CURRENT_DATE\n",
    "current_date",
    "UTC_TIME",
    "C:\\x",
]
DATABASES = ["one", "One", "two", "three", "four", "five", "six", "unconfigured"]


def write(source_dir, output_dir, seed=1):
    """Copy the ``source_dir`` tables with edge-case rows appended. Star schema tables get values replaced instead."""
    rng = _RandomDataGenerator(seed)
    generated_rows = {
        **_fleet(rng),
        **_generate_paydesk_tables(rng),
        "run_ledger": _generate_ledger_entries(rng),
    }
    for path in sorted(source_dir.glob("*.parquet")):
        source_table = pq.read_table(path)
        if path.stem in generated_rows:
            output_table = pa.concat_tables(
                [
                    source_table,
                    pa.table(
                        list(zip(*generated_rows[path.stem])),
                        schema=source_table.schema,
                    ),
                ]
            )
        else:
            output_table = pa.Table.from_pylist(
                [rng.spoiled(row) for row in source_table.to_pylist()],
                source_table.schema,
            )
        pq.write_table(output_table, output_dir / path.name, row_group_size=300)
    return str(output_dir)


def write_empty_tables(source_dir, output_dir):
    """Write an empty copy of every table, keeping only the paydesk catalog rows."""
    for path in source_dir.glob("*.parquet"):
        source_table = pq.read_table(path)
        paydesk_rows = [
            row for row in source_table.to_pylist() if row.get("db_name") == "paydesk"
        ]
        pq.write_table(
            pa.Table.from_pylist(paydesk_rows, source_table.schema),
            output_dir / path.name,
        )
    return str(output_dir)


class _RandomDataGenerator(random.Random):
    def usually(self, value, alternatives, probability=0.9):
        return value if self.random() < probability else self.choice(alternatives)

    def some(self, generate_value, max_length):
        """Return a list of up to ``max_length`` generated values. The list or its elements are occasionally null."""
        return self.usually(
            [
                self.usually(generate_value(), [None])
                for _ in range(self.randint(0, max_length))
            ],
            [None],
        )

    def spoiled(self, row):
        """Return the row with some values replaced by edge cases, leaving the first column unchanged."""
        edge_cases = {str: TEXTS, float: [None, NAN, 99999.999, -100000.0]}
        (key, key_value), *other_fields = row.items()
        return {
            key: key_value,
            **{
                name: self.usually(value, edge_cases.get(type(value), [None]))
                for name, value in other_fields
            },
        }

    def geometry(self):
        byte_order = self.choice("<>")

        def generate_ring(num_points):
            coordinates = [
                self.usually(self.uniform(-90, 90), [NAN, INFINITY, 5e-324], 0.98)
                for _ in range(2 * num_points)
            ]
            return struct.pack(
                f"{byte_order}I{2 * num_points}d", num_points, *coordinates
            )

        geometry_type = self.choice([1, 2, 3, 3, 4])
        rings = [generate_ring(self.randint(0, 4)) for _ in range(self.randint(0, 3))]
        polygon = struct.pack(f"{byte_order}I", len(rings)) + b"".join(rings)
        payload = {1: generate_ring(1)[4:], 2: generate_ring(len(rings))}.get(
            geometry_type, polygon
        )
        wkb = struct.pack(f"{byte_order}BI", byte_order == "<", geometry_type) + payload
        malformed_values = [
            None,
            b"",
            wkb[:4],
            wkb[:5],
            wkb[:-1],
            wkb + b"\0",
            b"\2" + wkb[1:],
        ]
        malformed_values.append(wkb[:5] + b"\xff" * 20)
        return self.usually(wkb, malformed_values, 0.7)


def _generate_paydesk_tables(rng):
    choice, usually = rng.choice, rng.usually
    merchant_ids = [-2, -1, *range(9000, 9140), 2**62]

    def sample_merchant_id():
        return usually(
            choice([9007, choice(merchant_ids), choice(merchant_ids)]), [None, 500, 501]
        )

    # A chain of 70 merchants that ends in a missing parent, and a cycle of three. Unlisted parents are random.
    parent_ids = {merchant_id: merchant_id + 1 for merchant_id in range(9070, 9140)} | {
        9060: 9061,
        9061: 9062,
        9062: 9060,
        9063: 9060,
        9064: 9063,
    }
    merchants = [
        (
            merchant_id,
            parent_ids.get(
                merchant_id,
                choice(
                    [
                        None,
                        None,
                        merchant_id,
                        500,
                        choice(merchant_ids),
                        choice(merchant_ids),
                        merchant_id - 1,
                    ]
                ),
            ),
            usually("shop", TEXTS, 0.8),
            choice(
                [
                    None,
                    "",
                    "\0",
                    "e" * 32 + str(merchant_id),
                    "é" * 31 + "\0😀a",
                    "é" * 31 + "😀b",
                    "A@x",
                    "a@x",
                    f"{merchant_id}@x",
                ]
            ),
            usually(
                "active",
                [
                    None,
                    "",
                    "closed",
                    "closed",
                    "closed\0",
                    " CLOSED ",
                    "won't renew",
                    "actİve",
                ],
                0.8,
            ),
            choice(
                [
                    None,
                    "",
                    ",",
                    "web,",
                    "mail order,web,web",
                    "Web,😀,\ufffd,x,x",
                    "web\0",
                    "phone",
                ]
            ),
            usually(2000, [None, 32767, 32768, -32769]),
            usually("2020-02-29 10:00:00", DATES, 0.7),
            rng.geometry(),
            choice(TEXTS),
        )
        for merchant_id in merchant_ids
    ]
    agreements = [
        (
            sample_merchant_id(),
            usually(choice([1, 2]), [None, -32768, 32768]),
            usually("title", TEXTS),
            usually(
                Decimal("0.50"),
                [None, Decimal("999999.99"), Decimal("-1000000.00")],
                0.7,
            ),
            usually("0.1", RATES, 0.6),
            usually("2020-02-29", DATES, 0.6),
            usually("terms", TEXTS),
            choice(BYTES),
        )
        for _ in range(400)
    ]
    payments = [
        (
            usually(rng.randrange(-1200, 2500), [None, None, 0, 5]),
            sample_merchant_id(),
            usually(choice([1, 2]), [None, None, 3, 32767, -32769]),
            choice([None, sample_merchant_id()]),
            usually(
                Decimal("1.00"),
                [None, Decimal("99999999.99"), Decimal("-100000000.00")],
            ),
            usually("EUR", [None, "", "eur", "EU\0R", "😀😀😀", "EURO"]),
            usually("card", [None, "", "Card", "ca\0sh", "wire "]),
            choice(EXCHANGE_RATES),
            usually(
                Decimal(rng.randrange(50)),
                [None, Decimal(2**63 - 1), Decimal(2**63), Decimal(-(2**63) - 1)],
            ),
            usually(choice([0, 4095]), [None, -1, 4096]),
            usually("2024-02-29 10:00:00", DATES, 0.75),
            usually(None, TIMES, 0.75),
            choice(BYTES),
            choice(TEXTS),
            choice(JSON_TEXTS),
        )
        for _ in range(900)
    ]
    return {
        "merchants": merchants,
        "agreements": agreements + agreements[:30],
        "payments": payments + payments[:40],
        "target_payments": _generate_drifted_target(rng, payments),
        "copy_lines": _generate_copy_lines(rng),
    }


def _generate_drifted_target(rng, payments):
    rows = []
    for payment in rng.choices(payments, k=700):
        token = (
            None
            if payment[12] is None
            else rng.choice([b"", b"x", b"\\x"]) + payment[12].hex().encode()
        )
        converted = (
            int(payment[8] or 0) % 2**63,
            f"{payment[9] or 0:b}",
            datetime(2024, 2, 29, 10),
            payment[11],
        )
        row = [*payment[:8], *converted, rng.usually(token, HEX_TOKENS), *payment[13:]]
        rows.append([rng.usually(value, [None], 0.99) for value in row])
    return rows


def _generate_copy_lines(rng):
    texts = [
        "\\N",
        "",
        "\\\\N",
        "\\\\n",
        "\\\\\\n",
        "a\\",
        "\\q\\t1\\\\t0",
        "\\b\\f\\r\\v",
        "\0😀",
        "\\N ",
    ]
    fields = [
        (
            ["9007", "8", "-2"],
            [
                "\\N",
                "",
                "007",
                "\\7",
                "+7",
                "7.0",
                " 7",
                "7\\n",
                str(2**63 - 1),
                str(2**63),
            ],
        ),
        (["1", "2", "3"], ["\\N", "-0", str(-(2**31)), str(2**31), "１"]),
        (texts, ["torn\tin two"]),
        (
            ["1", "-0.5", "\\N"],
            ["9999999999.99", "00000000001", "1.234", "1.", ".5", "1e2", ""],
        ),
        (texts, ["x"]),
        (
            ["2024-02-29", "-INFINITY", "\\N"],
            ["-Infinity", "infinity", "0001-01-01", "0000-00-00", "2023-02-29"],
        ),
        (texts, ["x"]),
        (
            ["\\\\x", "\\\\x0aFF", "\\N"],
            ["\\x41", "\\\\X41", "\\\\x4", "\\\\xGG", "41", ""],
        ),
    ]

    def generate_line(fields):
        return "\t".join(
            rng.usually(rng.choice(valid_values), edge_cases, 0.93)
            for valid_values, edge_cases in fields
        )

    lines = [
        (
            line_id,
            rng.choice([1, line_id // 3]),
            datetime(2025, 3, 1) + timedelta(microseconds=rng.randrange(5)),
            generate_line(rng.usually(fields, [fields[:7], []], 0.97)),
        )
        for line_id in range(90000, 90600)
    ]
    return lines + lines[::7]


def _generate_ledger_entries(rng):
    choice = rng.choice
    minute_offsets = [0, 15, 30, 45, 60, 75, 90, 6070, 6100]
    entries = [
        (
            entry_id,
            choice([1, 2, 3]),
            choice(DATABASES[:4]),
            choice([None, "", "a", "A"]),
            choice(["load", "load", "constraints", "structure", "views", "Load"]),
            choice(["started", "started", "done", "failed", "DONE"]),
            datetime(2025, 3, 9, 1)
            + timedelta(
                minutes=choice(minute_offsets), microseconds=choice([0, 0, 1, -1])
            ),
            choice([None, 0, 10, 2**40]),
            choice([None, 0.0, -1.0, 2.5, NAN, INFINITY]),
            None,
        )
        for entry_id in range(90000, 92000)
    ]
    return entries + entries[::9]


def _fleet(rng):
    choice = rng.choice
    usually = rng.usually
    generate_list = rng.some

    def sample_name(names=NAMES):
        return usually(choice(names), [None, "nowhere"])

    def generate_view_definition(db_name):
        def generate_table_reference():
            return (
                usually("", [f"`{db_name}`.", "`two`."], 0.7)
                + "`"
                + choice(NAMES).replace("`", "``")
                + "`"
            )

        clauses = [
            f"from {generate_table_reference()}",
            f"FROM\n (({generate_table_reference()} `x` JOIN{generate_table_reference()}))",
            "valid_from `nowhere`",
            "",
        ]
        return usually(f"CREATE VIEW `v` AS select 1 AS `id` {choice(clauses)}", [None])

    def generate_extra_foreign_key():
        rules = rng.sample(["cascade", "SET NULL", None, "réstrict"], 2)
        return (
            sample_name(["k", "e"]),
            sample_name(NAMES[:2]),
            sample_name(COLUMNS),
            sample_name(),
            sample_name(COLUMNS),
            *rules,
        )

    relations = [
        (db_name, table)
        for db_name, table in product(DATABASES, NAMES)
        if rng.random() < 0.9
    ]
    table_ids = rng.sample(list(product(DATABASES, NAMES)), 95)
    key_names = "PRIMARY", "primary", "k", "K"
    keys = [
        (*table_id, key_name, sample_name())
        for table_id, key_name in product(table_ids, key_names)
        if rng.random() < 0.5
    ]
    return {
        "job_configs": [
            (
                db_name,
                choice([None, "UTF-8", "utf8mb4", "utf8 ", "latin1"]),
                choice([None, "", 's"1', "public"]),
                choice([None, [], generate_list(sample_name, 25)]),
                generate_list(sample_name, 2),
                usually(False, [None, True], 0.7),
                usually(True, [None, False], 0.8),
                generate_list(
                    lambda: (
                        sample_name(),
                        sample_name(),
                        generate_list(
                            lambda: (sample_name(COLUMNS), sample_name(COLUMNS)), 4
                        ),
                    ),
                    14,
                ),
                generate_list(generate_extra_foreign_key, 7),
            )
            for db_name in [*DATABASES[:-1], "without tables"]
        ],
        "catalog_tables": [
            (
                *relation,
                usually(
                    choice(["BASE TABLE", "BASE TABLE", "VIEW"]),
                    ["SYSTEM VIEW", "view"],
                    0.95,
                ),
                choice([None, 0, 10]),
                choice([None, 0, 5242, 5243, 131072, 2**50]),
                choice(TEXTS),
                generate_view_definition(relation[0]),
            )
            for relation in relations
        ],
        "catalog_columns": [
            (
                *table_id,
                rng.randint(1, 3),
                column,
                usually("int", TYPES, 0.6),
                choice(["YES", "NO", "no"]),
                choice(DEFAULTS),
                choice([None, "", "auto_increment", "AUTO_INCREMENT"]),
                choice(TEXTS),
            )
            for table_id, column in product(table_ids, COLUMNS)
            if rng.random() < 0.9
        ],
        "catalog_indexes": [
            (
                *key[:3],
                position,
                rng.randint(1, 3),
                sample_name(COLUMNS[:2]),
                usually(None, [4]),
                choice([None, "lower(`k`)"]),
                usually(0, [1], 0.7),
                choice(["BTREE", "HASH", "hash", "SPATIAL", "FULLTEXT"]),
            )
            for key in keys
            for position in rng.sample([1, 2, 5], choice([1, 1, 2]))
        ],
        "catalog_key_usage": [
            (
                *key[:3],
                position,
                choice(COLUMNS),
                usually(key[0], [None, "two"]),
                usually(key[3], NAMES),
                sample_name(COLUMNS[:2]),
            )
            for key in keys
            for position in rng.sample([1, 2, 5], choice([1, 1, 2]))
        ],
        "catalog_ref_rules": [
            (db_name, "k", "restrict", "Set Null") for db_name in DATABASES[::2]
        ],
    }
