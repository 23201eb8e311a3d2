"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tableferry.llm.__main__ import main
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_prose,
)
from tests.support import to_multiset

PASSAGE = generate_prose(60, "passage")
QUESTION = generate_prose(20, "question")
SAMPLE_DOCUMENTS = documents(
    (1, generate_prose(200, "clean")),
    (2, "12345 67890"),
    (3, generate_prose(200, "clean") + " One more."),
    (4, f"{generate_prose(100, 4)} {PASSAGE}"),
    (5, f"{PASSAGE} {generate_prose(100, 5)}"),
    (6, f"{generate_prose(100, 6)} {QUESTION}"),
)


@pytest.fixture
def corpus(frame, tmp_path):
    def write_corpus(rows):
        docs = frame(DOCUMENT_SCHEMA, *rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        frame("item_id long, text string", (1, QUESTION)).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_consumes_previous_stage_output(spark, corpus, output):
    data_dir = corpus(SAMPLE_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    plan = corpus_pipeline.run(spark, data_dir, output.path).collect()
    stage_outputs = {
        name: output.table(name).read() for name, _ in corpus_pipeline.STAGES
    }

    final_ids = [1, 4, 5, 904, 905, 906, 907, 908, 908, None]
    dropped_downstream = {
        "language_id": [3, 907, 6],
        "near_dedup": [6],
        "substring_dedup": [6],
        "decontamination": [],
    }
    for stage, extra_ids in dropped_downstream.items():
        assert (
            stage_outputs[stage].dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert to_multiset(stage_outputs[stage].select("doc_id")) == to_multiset(
            zip(final_ids + extra_ids)
        )
    expected_texts = {4: SAMPLE_DOCUMENTS[3][1], 5: generate_prose(100, 5)}
    result = (
        stage_outputs["decontamination"]
        .filter("doc_id IN (4, 5)")
        .select("doc_id", "text", "n_chars")
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )
    assert to_multiset((row.doc_id,) for row in plan if row.piece == 0) == to_multiset(
        zip(final_ids)
    )
    assert to_multiset(
        corpus_pipeline.run(spark, data_dir, output.path)
    ) == to_multiset(plan)
    assert {output.table(name).version for name in stage_outputs} == {1}


@pytest.mark.parametrize(
    "stage, rows",
    [("near_dedup", 11), ("substring_dedup", 12), ("decontamination", 12)],
)
def test_downstream_stage_preserves_null_and_empty_texts(spark, corpus, stage, rows):
    data_dir = corpus(EDGE_CASE_DOCUMENTS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = to_multiset(dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir))
    assert result.keys() == to_multiset(docs).keys() and result.total() == rows


def test_empty_corpus_produces_empty_plan(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []


def test_cli_writes_job_output(spark, corpus, tmp_path):
    main(["report_contamination", corpus(SAMPLE_DOCUMENTS), str(tmp_path / "report")])
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "report"))
        .filter("contaminated")
        .select("doc_id")
    ) == {(6,): 1}
