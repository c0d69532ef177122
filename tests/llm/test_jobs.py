"""Tests for behaviour shared by all corpus operators."""

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, size

from newsloom import cli
from newsloom.llm import bpe, jobs
from newsloom.llm.decontamination import find_contamination
from newsloom.llm.golay import GolayKeys
from newsloom.llm.induced_sort import sort_suffixes
from newsloom.llm.language_id import LanguageProfiles
from newsloom.llm.lattice import PieceModel
from newsloom.llm.line_dedup import drop_common_lines
from newsloom.llm.quality import text_statistics
from newsloom.llm.simhash import drop_near_copies
from newsloom.llm.substring_dedup import remove_repeated_words
from newsloom.llm.suffix_dedup import remove_repeated_bytes
from newsloom.llm.toxicity import ToxicityModel
from newsloom.sources.versions import read_published_table
from tests.llm.samples import make_documents_df, generate_text, rows

LINE = generate_text(0, 100).replace("\n", " ")
N_LINES = 3000


def test_task_code_unpickles_without_package_installed(tmp_path):
    task_objects = (
        jobs.load_byte_vocabulary(),
        GolayKeys,
        LanguageProfiles,
        PieceModel,
        ToxicityModel,
    )
    subprocess.run(
        [sys.executable, "-c", "import pickle, sys; pickle.load(sys.stdin.buffer)"],
        input=cloudpickle.dumps([*task_objects, sort_suffixes]),
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        check=True,
    )


def test_cli_exposes_all_jobs(spark, corpus_dir, corpus, tmp_path):
    assert len(cli.discover_jobs([jobs])) == 13
    cli.main(["common_lines", corpus_dir, str(tmp_path)], [jobs])
    assert read_published_table(spark, f"{tmp_path}/common_lines").count() == len(
        corpus
    )


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Synthetic malformed input: a lone continuation byte.
    docs_df = spark.range(1).select(lit(b"a\x80b").cast("string").alias("text"))
    vocabulary = jobs.load_byte_vocabulary()
    decoded_df = bpe.encode(docs_df, vocabulary).select(
        bpe.decode(col("token_ids"), vocabulary)
    )
    assert rows(decoded_df) == [("a�b".encode(),)]


@pytest.mark.parametrize("operator", [remove_repeated_words, drop_near_copies])
def test_preserves_input_columns_named_like_temporary_columns(spark, operator):
    names = ["_row_id", "_ROW_HASH", "_row_hash_", "_result"]
    docs_df = make_documents_df(spark, [(1, LINE)]).withColumns(
        {name: lit("mine") for name in names}
    )
    assert rows(operator(docs_df), *names) == [("mine",) * len(names)]


@pytest.fixture(scope="module")
def outcomes(side_by_side, spark):
    """Run each operator on a text that repeats one passage on every other line.

    The text is over 2 MB, so it spans multiple slices.
    """
    text = "\n".join(f"{LINE}\n{n} and {n}" for n in range(N_LINES))

    def run_operator(name: str) -> list[tuple]:
        session = spark.newSession()
        docs_df = make_documents_df(session, [(1, text), (2, LINE)])
        benchmark_df = docs_df.filter("doc_id = 2").withColumnRenamed(
            "doc_id", "item_id"
        )
        operator, match_count = {
            "bytes": (remove_repeated_bytes, size("removed_spans")),
            "words": (remove_repeated_words, size("removed_spans")),
            "lines": (
                lambda df: drop_common_lines(df, min_docs=2),
                size("dropped_lines"),
            ),
            "leaks": (
                lambda df: find_contamination(df, benchmark_df),
                size("hit_spans"),
            ),
            "windows": (text_statistics, col("n_repeat_words") / 100),
        }[name]
        return rows(operator(docs_df).filter("doc_id = 1").select(match_count))

    return side_by_side(run_operator)


@pytest.mark.parametrize("name", ["bytes", "words", "lines", "leaks", "windows"])
def test_finds_all_repeated_passages_in_very_long_text(name, outcomes):
    assert outcomes[name].result() == [(N_LINES,)]
