"""Noun extraction, tokenization and n-grams for comparing stories."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
)

from newsloom.functions.text import HANGUL_SYLLABLE, WORD_CHARACTER, is_filled

# Common Korean particles, which attach to nouns, and endings, which mark a word as a predicate.
PARTICLES = tuple(
    "은 는 이 가 을 를 의 에 와 과 도 로 에서 으로 에게 까지 부터".split()
)
ENDINGS = tuple("했다 한다 됐다 이다 하며 하고 하는 했고 되는".split())


def _regex_alternation(suffixes: Sequence[str]) -> str:
    for suffix in suffixes:
        if not re.fullmatch(f"{HANGUL_SYLLABLE}+", suffix):
            raise ValueError(
                f"Particles and endings are Hangul syllables, not {suffix!r}."
            )
    return f"(?:{'|'.join(suffixes) or '(?!)'})"


def rule_nouns(
    text: Column | str,
    particles: Sequence[str] = PARTICLES,
    endings: Sequence[str] = ENDINGS,
) -> Column:
    """Extract nouns in order of appearance using a lightweight, dictionary-free heuristic.

    An all-Hangul word is dropped if it ends with one of ``endings``. Otherwise, the longest suffix
    in ``particles`` that leaves at least two syllables is stripped. Other words are unchanged.
    A single regex is used, so each text is scanned once. Null text returns an empty array.
    """
    word_start = f"(?<!{HANGUL_SYLLABLE})(?={WORD_CHARACTER})"
    word_end = f"(?!{WORD_CHARACTER})"
    predicate = f"{HANGUL_SYLLABLE}++(?<={_regex_alternation(endings)}){word_end}"
    stem = f"{HANGUL_SYLLABLE}{{2,}}?(?={_regex_alternation(particles)}{word_end})"
    noun_pattern = f"{word_start}(?!{predicate})(?:{stem}|{WORD_CHARACTER}+)"
    return regexp_extract_all(coalesce(text, lit("")), lit(noun_pattern), 0)


def non_empty_nouns(nouns: Column | str) -> Column:
    """Remove null and empty elements from a noun array."""
    return F.filter(nouns, is_filled)


def join_nouns(nouns: Column | str) -> Column:
    """Join the non-null nouns with single spaces."""
    return array_join(nouns, " ")


def tfidf_tokens(nouns: Column | str) -> Column:
    """Extract lowercase tokens of two or more word characters from a noun array."""
    return regexp_extract_all(
        lower(join_nouns(nouns)), lit(f"{WORD_CHARACTER}{{2,}}"), 0
    )


def word_ngrams(tokens: Column, min_n: int = 1, max_n: int = 5) -> Column:
    """Return all space-joined n-grams of ``min_n`` to ``max_n`` tokens, including duplicates."""

    def build_ngrams(n: int) -> Column:
        if n == 1:
            return tokens
        first_tokens = F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0)))
        return transform(
            first_tokens,
            lambda token, i: concat_ws(
                " ", token, *(tokens[i + k] for k in range(1, n))
            ),
        )

    return concat(*(build_ngrams(n) for n in range(min_n, max_n + 1)))
