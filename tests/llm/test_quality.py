import random

from pyspark.sql.functions import col, floor, greatest, least, rand

from newsloom.llm import jobs
from newsloom.llm.decision_list import DecisionList, learn_decision_list
from newsloom.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    text_statistics,
)
from newsloom.llm.rows import store
from tests.llm import plain
from tests.llm.samples import make_documents_df, in_order, read_parquet_tuples, rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_rows(docs) -> list[tuple]:
    stats = [(doc_id, *plain.compute_text_stats(text)) for doc_id, text in docs]
    return in_order((*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in stats)


def test_handles_edge_case_rows_and_uninformative_labels(spark, docs):
    data = [(6, 1), (6, 1), (7, None), (None, 0)]
    labels_df = spark.createDataFrame(data, "doc_id INT, quality INT")
    stats_df = text_statistics(make_documents_df(spark, docs))
    rules = learn_quality_rules(stats_df, labels_df)
    assert rules == DecisionList()
    data = apply_quality_rules(stats_df, rules)
    actual = rows(data, "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "extra")
    assert [row[:7] for row in actual] == expected_rows(docs)
    assert all(row[7] != row[6] for row in actual)


def test_thresholds_and_repeat_counts_are_exact_without_python_udfs(spark, capsys):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(50)]
    texts = [words, words[1:], words[:25] + ["a"] * 25, words[:24] + ["a"] * 26]
    texts += [rng.choices(["a", "a\x01", "1", "#\n", "\n"], k=n) for n in range(40)]
    docs = list(enumerate(map(" ".join, texts)))
    result_df = apply_quality_rules(
        text_statistics(make_documents_df(spark, docs)), DecisionList()
    )
    assert rows(result_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected_rows(
        docs
    )
    assert rows(result_df.filter("kept"), "doc_id") == [(0,), (2,)]
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_sequential_covering_recovers_true_rules_from_noisy_labels(spark):
    features_df = spark.range(6000, numPartitions=2).select(
        *(
            floor(rand(seed) * 10).alias(name)
            for seed, name in zip((10, 20, 30, 40), "abcd")
        )
    )
    true_label = (col("a") >= 7) | ((col("b") < 3) & (col("c") >= 5))
    rules = learn_decision_list(
        features_df, list("abcd"), true_label != (rand(50) < 0.03)
    )
    assert [sorted(c.feature for c in rule.conditions) for rule in rules.rules] == [
        ["a"],
        ["b", "c"],
    ]
    assert features_df.filter(true_label != rules.first_match().isNotNull()).isEmpty()


def test_sequential_covering_learns_all_useful_rules_and_generalizes(spark):
    feature_names = [f"f{n}" for n in range(19)]
    feature_cols = (
        floor(rand(10 * n) * 20).alias(name) for n, name in enumerate(feature_names)
    )
    features_df = store(
        spark.range(20_000, numPartitions=1).select("id", *feature_cols)
    )
    true_label = (greatest(*feature_names[:14]) == 19) | (
        least(*feature_names[14:]) >= 12
    )
    rules = learn_decision_list(
        features_df.filter("id < 15000"), feature_names, true_label
    )
    assert sorted(len(rule.conditions) for rule in rules.rules) == [1] * 14 + [5]
    assert (
        features_df.filter("id >= 15000")
        .filter(true_label != rules.first_match().isNotNull())
        .isEmpty()
    )


def test_job_computes_exact_counts_and_keeps_high_quality_documents(
    spark, corpus_dir, corpus
):
    actual = rows(jobs.quality_verdicts(spark, corpus_dir))
    assert [row[:7] for row in actual] == expected_rows(corpus)
    quality = dict(
        read_parquet_tuples(f"{corpus_dir}/labels.parquet", "doc_id", "quality")
    )
    correct = [
        row[7] == quality[row[0]] for row in actual if row[0] in quality and not row[6]
    ]
    assert sum(correct) >= 0.98 * len(correct)
