"""Cross-check the dedup jobs against reference SQL on sample documents and synthetic edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boomerang.llm import crosscheck, jobs
from tests.llm.support import generate_prose
from tests.support import assert_same_rows, read_sample_rows

CROSSCHECK_QUERIES = {
    jobs.substring_dedup: crosscheck.PASSAGE_DEDUP_SQL,
    jobs.suffix_array_dedup: crosscheck.SUBSTRING_DEDUP_SQL,
    jobs.minhash_dedup: crosscheck.NEAR_DUPLICATE_GROUPS_SQL,
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\v\r",
    "la " * 200,
    "é" * 200,
    f"да{generate_prose(1, 60, 'east')}",
    f"на{generate_prose(1, 70, 'east')}",
]


@pytest.mark.parametrize("job", CROSSCHECK_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, tmp_path, job):
    edge_case_rows = [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    documents = pa.Table.from_pylist(read_sample_rows("documents") + edge_case_rows)
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("documents", documents).sql(CROSSCHECK_QUERIES[job])
        )
    assert any(
        row.get("n_removed") or row.get("kept") is False for row in expected.to_pylist()
    )
    assert_same_rows(job(spark, str(tmp_path)), expected)
