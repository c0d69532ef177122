"""Tests for the noun model, using a small synthetic archive and analyzer-labeled sample data."""

import re
from collections import Counter, defaultdict

import pytest

from newsloom.plans import cleaning, reports
from newsloom.sources.versions import read_published_table
from tests.support.builders import article, item, listing, result_page
from tests.support.tables import assert_rows, read_rows, write_tables

MIN_RATIOS = {
    "scored": 0.98,
    "unlisted_noun": 0.9,
    "unlisted_in_compound": 0.7,
    "keyword_with_particle": 0.9,
}


def test_saved_model_extracts_learned_names_and_compounds_from_new_text(
    spark, tmp_path
):
    classes = {
        "noun": "은행 금리 인상 고양이 대출 증권 정부 발표 시장 물가",
        "particle": "이 은 을 의 에 에서",
        "ending": "했다",
        "adverb": "매우",
    }
    lexicon = [
        {"word": w, "word_class": c}
        for c, words in classes.items()
        for w in words.split()
    ]
    summaries = [
        "가람은 가람을 가람의 가람에서 가람 금리를",
        "누리이 누리이은 누리이을 누리이의 누리이에",
        "금리인상은 금리인상을 금리인상의 금리 금리 인상 인상",
    ]
    articles = [
        article(n, snippet_raw=text, keyword="대출은행")
        for n, text in enumerate(summaries)
    ]
    train_dir = write_tables(
        tmp_path / "first", articles=articles, noun_lexicon=lexicon
    )
    cleaning.learned_nouns(spark, train_dir, str(tmp_path))

    expected = {
        "😀 가람증권에서 IBM의 금리인상을": (
            ["가람", "증권", "의", "금리", "인상"],
            [2, 4, 12, 14, 16],
        ),
        "고양이 매우 누리이,\n대출은행이 발표했다.": (
            ["고양이", "누리이", "대출은행", "발표"],
            [0, 7, 12, 18],
        ),
        "새벽별을": (["새벽별"], [0]),
        "은행금리" * 500: (["은행", "금리"] * 500, list(range(0, 2000, 2))),
        "no Hangul": ([], []),
        "": ([], []),
        None: ([], []),
    }
    inference_dir = write_tables(
        tmp_path / "later",
        articles=[article(n, snippet_raw=text) for n, text in enumerate(expected)] * 2,
        noun_lexicon=[],
        result_pages=[result_page(1, listing(item(summary="가람은행의 금리인상")))] * 2,
        directory_pages=[],
    )
    result_df = cleaning.learned_nouns(spark, inference_dir, str(tmp_path), reuse=True)
    assert_rows(
        result_df, [(1, n, *arrays) for n, arrays in enumerate(expected.values())]
    )
    report = reports.news_report(
        spark, inference_dir, noun_model=str(tmp_path / "noun_model")
    )
    assert_rows(report.select("nouns"), [(["가람", "은행", "금리", "인상"],)])


def compute_reference_metrics(
    data_dir: str, predictions: dict[tuple, list]
) -> list[tuple]:
    """Score predicted nouns at their summary offsets by brute-force segmentation of each word."""
    classes = defaultdict(set)
    for entry in read_rows(data_dir, "noun_lexicon"):
        classes[entry["word_class"]] |= {entry["word"]} - {""}
    analyzer_nouns = {
        noun for doc in read_rows(data_dir, "noun_docs") for noun in doc["nouns"] or ()
    }
    vocab = (classes["noun"] | analyzer_nouns) - {""}
    suffixes = {"", *classes["particle"], *classes["ending"]}
    totals, correct = Counter(), Counter()
    for key, row in {
        (r["spec_id"], r["seq"]): r for r in read_rows(data_dir, "articles")
    }.items():
        text, nouns = row["snippet_raw"] or "", dict(predictions.pop(key))
        assert all(noun and text.startswith(noun, pos) for pos, noun in nouns.items())
        for match in re.finditer("[가-힣]+", text):
            word, predicted = match[0], [
                nouns[pos] for pos in range(*match.span()) if pos in nouns
            ]
            stems = [
                word.removesuffix(suffix)
                for suffix in suffixes
                if word.endswith(suffix)
            ]
            pairs = [
                [stem[:n], stem[n:]] for stem in stems for n in range(1, len(stem))
            ]
            splits = [
                parts
                for parts in [*([stem] for stem in stems), *pairs]
                if vocab >= set(parts)
            ]
            expected = {"scored": splits[0]} if len(splits) == 1 else {}
            if expected and not classes["noun"] >= set(splits[0]):
                expected[
                    ["unlisted_noun", "unlisted_in_compound"][len(splits[0]) - 1]
                ] = splits[0]
            if any(
                word == row["keyword"] + particle for particle in classes["particle"]
            ):
                expected["keyword_with_particle"] = [row["keyword"]]
            totals.update(expected.keys())
            correct.update(
                metric for metric, parts in expected.items() if parts == predicted
            )
    assert not predictions
    return [
        (metric, n, correct[metric], correct[metric] / n)
        for metric, n in totals.items()
    ]


def test_published_accuracy_matches_reference_and_meets_thresholds(
    spark, sample_dir, tmp_path
):
    result_df = cleaning.learned_nouns(spark, sample_dir, str(tmp_path))
    assert result_df.dtypes[2:] == [
        ("nouns", "array<string>"),
        ("starts", "array<int>"),
    ]
    predictions = {
        row[:2]: list(zip(row.starts, row.nouns, strict=True))
        for row in result_df.collect()
    }
    assert all(pairs == sorted(pairs) for pairs in predictions.values())
    metrics = compute_reference_metrics(sample_dir, predictions)
    assert_rows(
        read_published_table(spark, str(tmp_path / "noun_model_accuracy")), metrics
    )
    assert all(
        accuracy >= MIN_RATIOS[metric] for metric, *_, accuracy in metrics
    ), metrics


def test_model_outperforms_rule_and_dictionary_on_held_out_nouns(spark, sample_dir):
    scores = {
        row[:2]: row.share
        for row in cleaning.noun_accuracy(spark, sample_dir).collect()
    }
    for metric, threshold in MIN_RATIOS.items():
        best_baseline = max(scores["rule", metric], scores["dictionary", metric])
        assert scores["model", metric] >= threshold, scores
        assert scores[
            "model", metric
        ] > best_baseline or best_baseline == pytest.approx(1), scores
