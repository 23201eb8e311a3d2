"""Tests comparing jobs with fully specified output against their reference SQL in DuckDB."""

import pytest

from tableferry.jobs.expected import load_sql_files
from tableferry.llm import jobs
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_prose
from tests.support import assert_matches_sql

STATEMENTS = load_sql_files(jobs.SQL_FOLDER)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, medium_dir), STATEMENTS[name], medium_dir
    )


def test_contamination_report_matches_reference_sql_on_edge_cases(spark, tables):
    data_dir = tables(
        documents=[row[:3] for row in EDGE_CASE_DOCUMENTS],
        benchmark=[
            (9, generate_prose(60, "twice")),
            (10, generate_prose(60, "twice")),
            (None, "cödé 😀"),
            (11, None),
            (12, "--"),
        ],
    )
    assert_matches_sql(
        jobs.report_contamination(spark, data_dir),
        STATEMENTS["report_contamination"],
        data_dir,
    )
