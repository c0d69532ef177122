import random

import pytest

from newsloom.llm import decontamination, jobs
from newsloom.llm.decontamination import find_contamination
from tests.llm import plain
from tests.llm.samples import (
    make_documents_df,
    in_order,
    generate_text,
    read_parquet_tuples,
    rows,
)

COLUMNS = ("doc_id", "n_words", "hit_spans", "item_ids")
EDGE_CASE_ITEMS = [
    (10, generate_text(1, 90).replace(" ", ", ").replace("ka", "KA")),
    (9, generate_text(1, 10)),
    (9, generate_text(1, 10)),
    (9, "one"),
    (None, "AND again"),
    (3, None),
    (4, "?!"),
]


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, []], ids=["odd items", "no items"])
def test_edge_cases_match_reference(spark, docs, items):
    result_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert "extra" in result_df.columns
    assert rows(result_df, *COLUMNS) == in_order(plain.contamination(docs, items, 10))


def test_finds_all_shared_ngrams_with_tied_hashes_and_saturated_filter(spark, limits):
    limits(broadcast_bytes=-1)
    rng = random.Random(0)
    docs = [
        (i, " ".join(rng.choices("ab", [3, 1], k=rng.randrange(60)))) for i in range(80)
    ]
    items = [
        (n, "-".join(rng.choices("AB", [3, 1], k=n)))
        for n in (5, 6, 7, 9, 10, 11, 25, 40)
    ]
    result_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), filter_bits=1
    )
    assert rows(result_df, *COLUMNS) == in_order(plain.contamination(docs, items, 10))


def test_prefix_shared_by_many_items_is_matched_once(spark, monkeypatch):
    # Synthetic benchmark questions.
    prefix = " ".join(f"stem{n}" for n in range(30))
    owner_counts = []
    items = [(n, f"{prefix} ending{n}") for n in range(300)]
    docs = [
        (1, f"as in {prefix}"),
        (2, f"{prefix} ending7"),
        (3, f"{prefix[-60:]} but nothing more"),
    ]
    original_list_items = decontamination._list_items

    def list_items_spy(hits, members):
        owner_counts.extend(sorted(len(hit.owners) for hit in hits.collect()))
        return original_list_items(hits, members)

    monkeypatch.setattr(decontamination, "_list_items", list_items_spy)
    result_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert rows(result_df, *COLUMNS) == in_order(plain.contamination(docs, items, 10))
    assert owner_counts == [1, 2]


def test_job_matches_reference(spark, corpus_dir, corpus):
    items = read_parquet_tuples(f"{corpus_dir}/benchmark.parquet", "item_id", "text")
    assert rows(jobs.benchmark_overlap(spark, corpus_dir)) == in_order(
        (
            doc_id,
            n,
            sum(b - a for a, b in hits),
            len(ids),
            plain.sha256(",".join(ids)),
            bool(hits),
        )
        for doc_id, n, hits, ids in plain.contamination(corpus, items, 10)
    )
