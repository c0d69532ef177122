import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from newsloom.llm import jobs, source_audit
from newsloom.llm.definitions import SOURCE_DIVERGENCES_SQL
from newsloom.llm.source_audit import (
    AuditLimits,
    pair_divergences,
    profile_sources,
    top_distinctive_terms,
)
from tests.llm.samples import in_order, make_edge_case_documents, generate_text, rows
from tests.support.tables import assert_rows, run_sql

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def compute_reference_audit(
    docs: list[tuple], min_docs: int, n_terms: int
) -> tuple[list, list]:
    term_freq = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for text, lang, source in docs:
        tokens = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_freq[lang or ""][source or ""].update(tokens)
        doc_freq[lang or ""].update(set(tokens))

    def compute_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    def rank_items(group: tuple, scores: dict) -> list[tuple]:
        order = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group, item, scores[item], rank) for rank, item in enumerate(order, 1)
        ]

    pairs, terms = [], []
    for lang, sources in term_freq.items():
        vocabulary = [term for term, n in doc_freq[lang].items() if n >= min_docs]

        def compute_shares(counts: Counter) -> list[int]:
            total = sum(counts[term] + 2 for term in vocabulary)
            return [1 + 10**9 * (counts[term] + 2) // total for term in vocabulary]

        source_shares = {
            source: compute_shares(counts) for source, counts in sources.items()
        }
        overall_shares = compute_shares(sum(sources.values(), Counter()))
        for source, counts in sources.items():
            divergences = {
                name: sum(
                    map(compute_divergence, source_shares[source], source_shares[name])
                )
                for name in source_shares.keys() - {source}
            }
            pairs += rank_items((lang, source), divergences)
            term_shares = zip(vocabulary, source_shares[source], overall_shares)
            term_scores = {
                term.decode(): compute_divergence(p, q)
                for term, p, q in term_shares
                if counts[term] and p > q
            }
            terms += rank_items((lang, source), term_scores)[:n_terms]
    return in_order(pairs), in_order(terms)


def make_edge_case_corpus() -> list[tuple]:
    sources = [None, "", "web", "Web", "ﬁles", "😀", "books"]
    texts = [text for _, text in make_edge_case_documents()]
    return [
        *(
            (text, [None, "", "xx"][i % 3], sources[i % 7])
            for i, text in enumerate(texts * 2)
        ),
        *(("the same words", "tied", source) for source in sources),
        (f"{generate_text(1, 300_000)} {'z' * 2**21}", "xx", "long"),
        ("12 + 34", "xx", "no terms"),
        ("all rare", "bare", "one"),
        (None, "bare", "two"),
        ("alone alone", "single", "only"),
    ]


@pytest.mark.parametrize(
    "docs, bounds",
    [
        pytest.param([], AuditLimits(), id="empty"),
        pytest.param(make_edge_case_corpus(), AuditLimits(), id="odd"),
        pytest.param(
            make_edge_case_corpus(),
            AuditLimits(500, tile_terms=900, band_sources=3),
            id="divided",
        ),
    ],
)
def test_audit_matches_reference(spark, docs, bounds):
    session = spark.newSession()
    if bounds != AuditLimits():
        session.conf.set(ARROW_BATCH_ROWS, 101)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = session.createDataFrame(docs, "text STRING, lang STRING, source STRING")
    conflicting_cols = {
        name: lit("clash") for name in ("term", "count", "share", "number", "rank")
    }
    profiles = profile_sources(docs_df.withColumns(conflicting_cols), 2, bounds)
    expected_pairs, expected_terms = compute_reference_audit(docs, 2, 4)
    assert rows(pair_divergences(profiles, bounds)) == expected_pairs
    assert rows(top_distinctive_terms(profiles, 4)) == expected_terms


def test_shares_are_exact_for_trillions_of_occurrences(spark):
    count = 3 * 10**12 + 1
    total = 2 * 10**13 + 7
    n_terms = 10**8
    input_df = spark.createDataFrame([(total, n_terms)], "total LONG, n_terms LONG")
    expected = 1 + 10**9 * (count + 2) // (total + 2 * n_terms)
    assert rows(input_df.select(source_audit._share(lit(count), "total"))) == [
        (expected,)
    ]


def test_job_matches_reference_sql(spark, corpus_dir):
    result_df = jobs.source_divergences(spark, corpus_dir)
    columns, expected = run_sql(corpus_dir, SOURCE_DIVERGENCES_SQL)
    assert result_df.columns == columns
    assert result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_rows(result_df, expected)
