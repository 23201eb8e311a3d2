"""Test clustered and bucketed file layouts and inverted index postings."""

from collections import Counter

import regex

from tableferry.jobs import indexing, paydesk
from tableferry.plans import layout
from tests.support import to_multiset, physical_plan, read_records


def nulls_first_sort_key(*values):
    return [(value is not None, value) for value in values]


def test_clustered_files_are_sorted_balanced_and_complete(spark, awkward_dir, output):
    result = sorted(
        indexing.write_clustered(spark, awkward_dir, output.path).collect(),
        key=lambda row: row[:2],
    )
    stored = output.table("tables", "payments").read()
    assert to_multiset(stored) == to_multiset(
        tuple(row.values()) for row in read_records(awkward_dir, "payments")
    )
    assert to_multiset(row[2:] for row in result) == to_multiset(
        stored.select("payment_id", "merchant_id", "paid_at")
    )
    keys = [nulls_first_sort_key(row.merchant_id, row.paid_at) for row in result]
    assert keys == sorted(keys)
    files = sorted(
        output.table("key_ranges", "payments").read().collect(),
        key=lambda file: file.file_no,
    )
    assert [file.file_no for file in files] == list(range(layout.MIN_FILES))
    for file in files:
        rows = [row for row in result if row.file_no == file.file_no]
        assert [row.row_no for row in rows] == list(range(file.row_count))
        assert (file.first_key, file.last_key) == (rows[0][3:], rows[-1][3:])
        assert file.row_count <= 2 * len(result) / len(files)


def test_skewed_key_is_split_across_files(spark, output):
    df = spark.range(0, 4000, 1, 4).selectExpr("if(id < 100, id, 999) AS k", "id")
    result = layout.write_clustered(
        df, ["k"], 8, output.table("t"), output.table("ranges")
    )
    assert max(to_multiset(result.select("file_no")).values()) < 1000


def test_file_count_is_estimated_from_in_memory_row_size(spark):
    df = spark.range(1000).selectExpr(
        "repeat('a', 200000) AS `a.b`", "array(repeat('b', 100000))", "string(NULL)"
    )
    assert [
        layout.estimate_file_count(df),
        layout.estimate_file_count(df, 8),
        layout.estimate_file_count(df.limit(0)),
    ] == [3, 8, 1]


def test_join_key_maps_to_same_bucket_in_both_tables(spark, awkward_dir, output):
    result = indexing.write_bucketed(spark, awkward_dir, output.path).collect()
    buckets = {row[1:3]: row.bucket_no for row in result}
    assert all(buckets[row[1:3]] == row.bucket_no for row in result)
    assert set(buckets.values()) == set(range(16))
    assert max(Counter(buckets.values()).values()) <= len(buckets) / 8
    for table in ("agreements", "payments"):
        expected = Counter(
            tuple(map(row.get, paydesk.AGREEMENT_KEY))
            for row in read_records(awkward_dir, table)
        )
        assert {
            row[1:3]: row.row_count for row in result if row.table_name == table
        } == expected


def test_bucketed_tables_join_without_a_shuffle(spark, output):
    for name in ("bucketed_parent", "bucketed_child"):
        layout.write_bucketed(spark.range(100), ["id"], 4, name, output.location(name))
    joined = (
        spark.table("bucketed_child")
        .hint("merge")
        .join(spark.table("bucketed_parent"), "id")
    )
    assert "Exchange" not in physical_plan(joined)
    assert joined.count() == 100


def test_postings_report_term_and_document_frequencies(spark, awkward_dir):
    expected = []
    for table, (id_column, text_column) in indexing.INDEXED_TEXTS.items():
        term_freqs = Counter(
            (term.lower(), row[id_column])
            for row in read_records(awkward_dir, table)
            for term in regex.findall(r"[\p{L}\p{Nd}]+", row[text_column] or "")
        )
        doc_freqs = Counter(term for term, _ in term_freqs)
        expected += [
            (table, term, row_id, count, doc_freqs[term])
            for (term, row_id), count in term_freqs.items()
        ]
    assert to_multiset(indexing.text_postings(spark, awkward_dir)) == to_multiset(
        expected
    )
