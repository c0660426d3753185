"""Test the pipeline end to end on known cases, and every job on empty tables. All texts and PII are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from boomerang.cli import get_module_jobs
from boomerang.errors import MissingInputError, SchemaError
from boomerang.llm import jobs
from boomerang.llm.tables import SCHEMAS, read_table
from boomerang.llm.tokenization import resolve_tokenizer_path
from boomerang.session import materialize
from boomerang.sources.schemas import to_ddl
from tests.llm.support import (
    generate_gibberish,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_records

JOBS = list(get_module_jobs(jobs).values())


def write_corpus(spark, output_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), to_ddl(schema)).coalesce(
            2
        ).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


def test_each_stage_affects_only_the_expected_rows(spark, tmp_path):
    texts = {doc_id: generate_prose(doc_id, 600) for doc_id in range(30)}
    texts |= {
        31: "ka " * 200,
        32: generate_gibberish(2000),
        41: texts[1],
        42: f"{texts[2]} kaki",
    }
    texts |= {
        51: f"{generate_prose(51, 300)} {generate_prose(500, 25)}",
        61: f"{generate_prose(61, 900)} kaki [at] tuna [dot] test",
    }
    rows = [
        (doc_id, text, "north", None, len(text or ""))
        for doc_id, text in [*texts.items(), *make_edge_case_rows()]
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, generate_prose(500, 25))]
    )

    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage_fn), expected_dropped_ids in zip(
        filter_stages,
        [{31, 32, 1000, 1001, 1002, 1003, 1004, 1006}, {41, 42}, {51}, set()],
    ):
        input_df, docs_df = docs_df, materialize(stage_fn(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs_df.collect()
        } == expected_dropped_ids

    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert (
        docs_df.filter("doc_id = 1050").count() == 1
        and docs_df.filter("doc_id = 1051 OR doc_id IS NULL").count() == 3
    )
    assert (
        rows_by_id[0].text == texts[0]
        and rows_by_id[61].text == f"{generate_prose(61, 900)} [EMAIL]"
    )
    assert rows_by_id[61].n_chars == len(rows_by_id[61].text)
    token_bytes = b"".join(
        row["ids"]
        for row in collect_records(
            pack(spark, docs_df, data_dir).filter("doc_id = 61"), "piece"
        )
    )
    assert (
        Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER)).decode(
            np.frombuffer(token_bytes, "<u4")[:-1]
        )
        == rows_by_id[61].text
    )


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_give_empty_results(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_read_table_reports_missing_tables_and_columns(spark, tmp_path):
    spark.range(1).toDF("page_id").write.parquet(f"{tmp_path}/pages.parquet")
    with pytest.raises(MissingInputError, match="documents"):
        read_table(spark, tmp_path, "documents")
    with pytest.raises(SchemaError, match="url, html"):
        read_table(spark, tmp_path, "pages")
