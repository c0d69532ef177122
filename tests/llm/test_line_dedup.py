from newsloom.llm import jobs
from newsloom.llm.line_dedup import drop_common_lines
from tests.llm import plain
from tests.llm.samples import make_documents_df, in_order, rows

COLUMNS = ("doc_id", "n_lines", "dropped_lines", "kept_text")


def test_edge_case_rows_match_reference(spark, docs):
    result_df = drop_common_lines(
        make_documents_df(spark, docs), min_docs=2, min_chars=10
    )
    assert "extra" in result_df.columns
    assert rows(result_df, *COLUMNS) == in_order(plain.common_lines(docs, 2, 10))


def test_thresholds_count_documents_and_code_points(spark, limits):
    limits(broadcast_bytes=-1)
    common = "é" * 39 + "x"
    short = "😀" * 39
    rare = "r" * 40
    docs = [(i, f"{short}\n\t{common[:-1]}X \r\n{rare}\n{rare}") for i in range(4)]
    docs += [(9, f"{common}\n{short}\n{common}"), (5, common.upper())]
    actual = rows(drop_common_lines(make_documents_df(spark, docs)), *COLUMNS)
    assert actual == in_order(plain.common_lines(docs, 5, 40))
    assert [dropped for _, _, dropped, _ in actual] == [[1], [1], [1], [1], [], []]


def test_job_matches_reference(spark, corpus_dir, corpus):
    assert rows(jobs.common_lines(spark, corpus_dir)) == in_order(
        (doc_id, n_lines, len(dropped), plain.sha256(kept_text))
        for doc_id, n_lines, dropped, kept_text in plain.common_lines(corpus, 5, 40)
    )
