"""Preprocess and tokenize a directory of raw documents for model training.

The pipeline runs five stages in sequence. Each takes a SparkSession, the previous stage's output,
and the corpus directory, which contains the labels and the benchmark. Each result is written to
Parquet and read back, so losing an executor requires recomputing at most part of one stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUT_DIR

Every stage except the last returns only the columns of ``documents``. Nulls in ``doc_id``,
``lang``, ``source`` and ``n_chars`` pass through, texts are never truncated, and empty input
produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from newsloom.llm import bpe, jobs
from newsloom.llm.decontamination import find_contamination
from newsloom.llm.line_dedup import drop_common_lines
from newsloom.llm.rows import store_step
from newsloom.llm.simhash import drop_near_copies
from newsloom.llm.tables import DOCUMENT_COLUMNS, read_benchmark, read_documents
from newsloom.llm.toxicity import score_toxicity
from newsloom.scratch import release
from newsloom.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows get the same prediction. If the labels have
    only one class, no model is trained: all documents are kept and a warning is logged.
    """
    scored = score_toxicity(docs, jobs.train_toxicity_model(spark, sf_dir))
    return scored.filter(col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def without_common_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in many documents and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Texts with no removed lines are unchanged,
    so nulls are preserved. Rows with the same id count as one document.
    """
    is_changed = size("dropped_lines") > 0
    kept_text = col("kept_text")
    updates = {"text": kept_text, "n_chars": length(kept_text)}
    return (
        drop_common_lines(docs)
        .withColumns(
            {c: when(is_changed, v).otherwise(col(c)) for c, v in updates.items()}
        )
        .select(*DOCUMENT_COLUMNS)
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Null and empty texts form one group, and duplicate rows are reduced to one.
    """
    return drop_near_copies(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the benchmark in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    checked = find_contamination(docs, read_benchmark(spark, sf_dir))
    return checked.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row; ``round_trips`` is true if the ids decode back to the original text.

    Null and empty texts produce no tokens.
    """
    encoded = bpe.encode(docs, jobs.load_byte_vocabulary(), verify=True)
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, "round_trips"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_common_lines),
    ("simhash_near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents in ``sf_dir``, storing at most two outputs at a time."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = store_step(spark, partial(stage, spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("out_dir", help="new folder for the table of tokens")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
