"""Sample data and catalog metadata for a small synthetic database, ``shop``."""

from tableferry.catalog.model import SCHEMAS, Catalog
from tableferry.frames import create_local_df

SETTINGS = {
    "db_name": "shop",
    "source_charset": "utf8mb4",
    "target_schema": "sales",
    "include_tables": None,
    "exclude_tables": ["scratch"],
    "migrate_only_data": False,
    "enable_extra_config": True,
    "renames": [
        {
            "old_name": "buyers",
            "new_name": "clients",
            "column_renames": [{"old_name": "id", "new_name": "client_id"}],
        }
    ],
    "extra_keys": None,
}

ROWS = {
    "buyers": (
        "id int, tier string",
        [(1, "gold"), (2, "it's new"), (7, "it's new"), (9, "tin")],
    ),
    "sales": ("id int, buyer int, payer int", [(1, 1, 1), (2, 1, 9), (3, None, 2)]),
}

VIEWS = {
    "a_count": "select count(*) AS `n` from `shop`.`gold`",
    "broken": "select `id` from `scratch`",
    "gold": "select `b`.`id` AS `id` from `buyers` `b` where `b`.`tier` = 'gold'",
}

CATALOG_ROWS = {
    "catalog_tables": [
        ("buyers", "BASE TABLE", 3, 2**20, "who buys", None),
        ("sales", "BASE TABLE", None, None, None, None),
        ("scratch", "BASE TABLE", None, None, None, None),
        *(
            (name, "VIEW", None, None, None, f"CREATE VIEW `{name}` AS {query}")
            for name, query in VIEWS.items()
        ),
    ],
    "catalog_columns": [
        ("buyers", 1, "id", "int(11)", "NO", None, "auto_increment", ""),
        (
            "buyers",
            2,
            "tier",
            "enum('gold','it''s new')",
            "YES",
            "it's new",
            "",
            "a buyer's rank",
        ),
        ("sales", 1, "id", "int(11)", "NO", None, "", ""),
        ("sales", 2, "buyer", "int(11)", "YES", None, "", ""),
        ("sales", 3, "payer", "int(11)", "YES", None, "", ""),
    ],
    "catalog_indexes": [
        ("buyers", "PRIMARY", 1, 1, "id", None, None, 0, "BTREE"),
        ("sales", "PRIMARY", 1, 1, "id", None, None, 0, "BTREE"),
        ("sales", "one_each", 1, 2, "buyer", None, None, 0, "BTREE"),
        ("sales", "by_payer", 1, 3, "payer", None, None, 1, "HASH"),
    ],
    "catalog_key_usage": [
        ("sales", "sold_to", 1, "buyer", "shop", "buyers", "id"),
        ("sales", "paid_by", 1, "payer", "shop", "buyers", "id"),
        ("sales", "noted_in", 1, "id", "shop", "scratch", "id"),
    ],
    "catalog_ref_rules": [("sold_to", "RESTRICT", "CASCADE")],
}

EXPECTED_REPORT = [
    ("buyers", "clients", 4, 3, 1, 0, 0, 7),
    ("sales", "sales", 3, 3, 0, 1, 2, None),
]


def configs(spark, **changes):
    return create_local_df(
        spark, [list({**SETTINGS, **changes}.values())], SCHEMAS["job_configs"]
    )


def create_catalog_df(spark, table_name, rows):
    return create_local_df(spark, [("shop", *row) for row in rows], SCHEMAS[table_name])


def catalog(spark, **changes):
    return Catalog(
        configs(spark, **changes),
        *(create_catalog_df(spark, *entry) for entry in CATALOG_ROWS.items()),
    )


def export_tables(spark, output_dir, table_names=ROWS):
    for name in table_names:
        schema, rows = ROWS[name]
        create_local_df(spark, rows, schema).write.parquet(f"{output_dir}/{name}")
