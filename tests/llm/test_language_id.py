from collections import Counter

import pytest
import regex

from newsloom.llm import jobs
from newsloom.llm.language_id import identify_language, learn_profiles
from tests.llm import plain
from tests.llm.samples import (
    make_documents_df,
    generate_text,
    read_parquet_tuples,
    rows,
)

PROFILE_SIZE = 50
# Synthetic languages; the first two have identical training text, so they always tie.
TRAINING = [
    (generate_text(0, 300), "bb"),
    (generate_text(0, 300), "aa"),
    (generate_text(1, 300, ["a", "gain", "and", "one"]), "cc"),
    ("zzz", None),
    (None, "dd"),
]


def build_profile(text: str | None) -> dict[str, int]:
    words = [
        f" {w} "
        for w in regex.findall(r"\p{L}+", (text or "").replace("İ", "i").lower())
    ]
    counts = Counter(
        g for w in words for n in (1, 2, 3) for g in plain.windows(w, n) if g != " "
    )
    return {
        g: i
        for i, g in enumerate(
            sorted(counts, key=lambda g: (-counts[g], g))[:PROFILE_SIZE]
        )
    }


def predict(text: str | None) -> tuple[str, float]:
    if not (doc_profile := build_profile(text)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(lang_profile[g] - rank) if g in lang_profile else PROFILE_SIZE
                for g, rank in doc_profile.items()
            ),
            lang,
        )
        for lang_profile, lang in (
            (build_profile(sample), lang) for sample, lang in TRAINING[:3]
        )
    )
    return lang, pytest.approx(1 - distance / (PROFILE_SIZE * len(doc_profile)))


def train_profiles(spark, training_rows, **options):
    return learn_profiles(
        spark.createDataFrame(training_rows, "text STRING, lang STRING"), **options
    )


def test_edge_cases_are_assigned_to_nearest_profile(spark, docs):
    predictions_df = identify_language(
        make_documents_df(spark, docs),
        train_profiles(spark, TRAINING, size=PROFILE_SIZE),
    )
    actual = rows(predictions_df, "text", "lang_pred", "score", "extra")
    assert len(actual) == len(docs)
    assert [row[1:3] for row in actual] == [predict(row[0]) for row in actual]


def test_empty_training_set_predicts_undetermined(spark):
    predictions_df = identify_language(
        make_documents_df(spark, [(1, "word")]), train_profiles(spark, [])
    )
    assert rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_profiles(spark, TRAINING, size=PROFILE_SIZE, max_languages=2)


def test_job_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = dict(
        read_parquet_tuples(f"{corpus_dir}/documents.parquet", "doc_id", "lang")
    )
    actual = rows(jobs.languages(spark, corpus_dir))
    assert len(actual) == len(labels)
    assert all(
        held_out == (plain.assign_fold(i, 3) == 1) and 0 <= score <= 1
        for i, held_out, _, score in actual
    )
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in actual if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
