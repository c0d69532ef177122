"""Tests for dictionary-based and analyzer-based noun extraction."""

import unicodedata

import pytest

from newsloom.operators import nouns
from tests.support.tables import assert_rows, get_physical_plan


def summaries(spark, *texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "seq BIGINT, snippet_raw STRING"
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_lexicon_uses_longest_match_without_backtracking(
    spark, limits, broadcast_bytes
):
    limits(broadcast_bytes=broadcast_bytes)
    words = [
        (word, "noun")
        for word in ("은", "은행", "은행", "은행장", "장부", "금리", "", "abc")
    ]
    words += [("이", "particle"), ("부", None)]
    lexicon = spark.createDataFrame(words, ["word", "word_class"])
    articles = summaries(spark, "은행금리이금리 은행장부, x은", "이은행 abc", "", None)
    result_df = nouns.lexicon_nouns(articles, lexicon, ["seq"]).select("seq", "nouns")
    assert_rows(
        result_df, [(0, ["은행", "금리", "은행장", "은"]), (1, []), (2, []), (3, [])]
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_analyzer_is_loaded_once_per_task_and_receives_full_text(spark):
    load_count = spark.sparkContext.accumulator(0)

    def make_analyzer():
        load_count.add(1)
        return str.split

    articles = summaries(spark, "b a b", None, "b a b", "x " * 20_000).coalesce(1)
    result_df = nouns.analyzer_nouns(articles, make_analyzer).select("seq", "nouns")
    assert_rows(
        result_df, [(0, list("bab")), (1, []), (2, list("bab")), (3, ["x"] * 20_000)]
    )
    assert load_count.value == 1


def test_hangul_analyzer_normalizes_unicode_and_skips_other_scripts(spark):
    articles = summaries(spark, unicodedata.normalize("NFD", "은행에서 IBM을 조사했다"))
    assert nouns.analyzer_nouns(articles, nouns.hangul_analyzer).first().nouns == [
        "은행"
    ]
