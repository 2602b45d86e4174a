"""Tests for the corpus jobs, covering parity with the reference SQL and the CLI."""

import duckdb
import pyarrow.parquet as pq
import pytest

from amparo.llm import jobs, sql
from amparo.llm.__main__ import main
from tests.llm.support import to_multiset, read_documents


@pytest.mark.parametrize(
    "name", ["documents_without_repeated_lines", "repeated_passage_report"]
)
def test_job_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(sql, name.upper()))
        actual = getattr(jobs, name)(spark, medium_dir)
        assert actual.columns == expected.columns
        assert to_multiset(actual.collect()) == to_multiset(expected.fetchall())


def test_job_runs_from_cli(spark, small_dir, out):
    main(["document_fingerprints", "--data", small_dir, "--output", out])
    output_table = pq.read_table(out)
    assert output_table.column_names == ["doc_id", "fingerprint"]
    assert len(output_table) == len(read_documents(small_dir))
