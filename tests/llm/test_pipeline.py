import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from newsloom.llm import jobs
from newsloom.llm.tables import DOCUMENT_COLUMNS
from tests.llm import plain
from tests.llm.samples import (
    make_documents_df,
    in_order,
    make_edge_case_documents,
    read_parquet_tuples,
    rows,
)

STAGES = dict(corpus_pipeline.STAGES)
NULL_COLUMN_TYPES = {"lang": "string", "source": "string", "n_chars": "bigint"}


@pytest.fixture(scope="module")
def outcomes(side_by_side, spark, corpus_dir):
    """Compute each stage's output for edge-case documents and its row count for empty input."""

    def run_stage(name: str):
        session = spark.newSession()
        nulls = {
            column: lit(None).cast(dtype) for column, dtype in NULL_COLUMN_TYPES.items()
        }
        edge_case_df, empty_df = (
            STAGES[name](
                session, make_documents_df(session, docs).withColumns(nulls), corpus_dir
            )
            for docs in (make_edge_case_documents(), [])
        )
        return edge_case_df, empty_df.count()

    return side_by_side(run_stage)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(name, outcomes):
    (result_df, empty_count), docs = outcomes[name].result(), make_edge_case_documents()
    assert empty_count == 0
    if name == "byte_bpe":
        assert rows(result_df, "doc_id", "round_trips") == in_order(
            (i, True) for i, _ in docs
        )
        return
    assert result_df.columns == DOCUMENT_COLUMNS
    actual = rows(result_df, "doc_id", "text")
    if name == "simhash_near_dedup":
        assert len(set(actual)) == len(actual) == 13 and set(actual) <= set(docs)
    else:
        assert actual == in_order(docs)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, corpus):
    toxic = dict(rows(jobs.toxicity_scores(spark, corpus_dir), "doc_id", "predicted"))
    benchmark = read_parquet_tuples(
        f"{corpus_dir}/benchmark.parquet", "item_id", "text"
    )
    non_toxic = [doc for doc in corpus if not toxic[doc[0]]]
    line_deduped = [
        (doc_id, text) for doc_id, _, _, text in plain.common_lines(non_toxic, 5, 40)
    ]
    near_deduped = [
        doc
        for doc, (i, _, component_id) in zip(
            line_deduped, plain.find_near_duplicates(line_deduped)
        )
        if i == component_id
    ]
    decontaminated = [
        doc
        for doc, row in zip(
            near_deduped, plain.contamination(near_deduped, benchmark, 10)
        )
        if not row[2]
    ]
    assert (
        len(corpus) > len(non_toxic) > len(near_deduped) > len(decontaminated) > 0
        and line_deduped != non_toxic
    )
    encoding = plain.build_tiktoken_encoding()
    actual = rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "token_ids", "round_trips"
    )
    assert actual == in_order(
        (i, encoding.encode_ordinary(text), True) for i, text in decontaminated
    )
