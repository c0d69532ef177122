"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, SDAIR 1994).

A profile ranks the most frequent lowercase character n-grams of length one to three, treating word
boundaries as characters. Each document is assigned the language whose profile has the smallest
out-of-place distance to its own.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from newsloom.llm.batches import (
    SLICE_ROWS,
    Texts,
    annotate,
    run_start_mask,
    flat_map,
    owners,
)
from newsloom.llm.characters import letters, lower_case
from newsloom.llm.expressions import valid_text

UNDETERMINED = "und"

# Each n-gram is packed into an integer with one bit field per letter. The high bits hold a group ID.
_LETTER_BITS = 18
_GRAM_BITS = 3 * _LETTER_BITS
_WORD_BOUNDARY = 1
_CHARACTER_BLOCK = 2**17


def _alphabet() -> np.ndarray:
    """Map each code point to a case-insensitive letter ID, or `_WORD_BOUNDARY` for non-letters."""
    is_letter = letters()
    letter_ids = np.cumsum(is_letter) + _WORD_BOUNDARY
    assert letter_ids[-1] < 2**_LETTER_BITS and SLICE_ROWS <= 2 ** (64 - _GRAM_BITS)
    return np.where(is_letter, letter_ids[lower_case()], _WORD_BOUNDARY).astype(
        np.uint32
    )


def _count_grams(
    texts: Texts, groups: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return group IDs, n-grams and counts, sorted by group and n-gram.

    ``groups`` holds the group ID of each text.
    """
    code_points, byte_offsets = texts.code_points()
    offsets = np.searchsorted(byte_offsets, texts.offsets)
    letter_ids = np.append(
        np.insert(alphabet.take(code_points), offsets, _WORD_BOUNDARY),
        np.uint32(_WORD_BOUNDARY),
    )
    group_ids = np.repeat(groups.astype(np.uint16), np.diff(offsets) + 1)
    block_counts = []
    for start in range(0, len(group_ids), _CHARACTER_BLOCK):
        block = letter_ids[start : start + _CHARACTER_BLOCK + 2].astype(np.uint64)
        first = block[:-2]
        second = block[1:-1]
        third = block[2:]
        unigrams = group_ids[start : start + len(first)].astype(np.uint64) << _GRAM_BITS
        unigrams |= first << 2 * _LETTER_BITS
        bigrams = unigrams | second << _LETTER_BITS
        first_is_letter = first != _WORD_BOUNDARY
        second_is_letter = second != _WORD_BOUNDARY
        grams = np.concatenate(
            [
                unigrams[first_is_letter],
                bigrams[first_is_letter | second_is_letter],
                (bigrams | third)[second_is_letter],
            ]
        )
        block_counts.append(np.unique(grams, return_counts=True))
    keys, counts = map(np.concatenate, zip(*block_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    keys = keys[order[run_starts]]
    counts = np.add.reduceat(counts[order], run_starts)
    return (
        (keys >> _GRAM_BITS).view(np.int64),
        (keys & 2**_GRAM_BITS - 1).view(np.int64),
        counts,
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-gram profiles for a set of languages.

    ``ranks[i, j]`` is the zero-based rank of ``grams[j]`` in ``languages[i]``, or -1 if absent.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def distances(
        self, texts: Texts, alphabet: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return out-of-place distances by language and text, and each text's upper bound."""
        text_idx, grams, counts = _count_grams(texts, np.arange(len(texts)), alphabet)
        grams = grams[np.argsort((text_idx << 40) - counts, kind="stable")]
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        text_ranks = np.arange(len(text_idx)) - offsets[owners(offsets)]
        text_idx, grams, text_ranks = (
            array[text_ranks < self.size] for array in (text_idx, grams, text_ranks)
        )
        gram_idx = np.searchsorted(self.grams[:-1], grams)
        is_known = self.grams[gram_idx] == grams
        distances = np.empty((len(self.languages), len(texts)))
        for distance, ranks in zip(distances, self.ranks):
            lang_ranks = ranks[gram_idx]
            penalties = np.where(
                is_known & (lang_ranks >= 0), np.abs(lang_ranks - text_ranks), self.size
            )
            distance[:] = np.bincount(text_idx, penalties, len(texts))
        return distances, np.bincount(text_idx, minlength=len(texts)) * self.size


def learn_profiles(
    docs: DataFrame, size: int = 600, max_languages: int = 500
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams in ``text`` for each ``lang``.

    Ties are broken by code point order. Rows with a null language or no letters are ignored, and
    duplicate rows are counted each time. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    alphabet = _alphabet()

    def count_batch(texts: Texts, lang: pa.Array) -> dict:
        lang = lang.dictionary_encode()
        lang_idx, grams, counts = _count_grams(texts, lang.indices.to_numpy(), alphabet)
        return {"lang": lang.dictionary.take(lang_idx), "gram": grams, "n": counts}

    inputs = [valid_text(), col("lang").cast("string")]
    rank_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    top_grams = (
        flat_map(
            docs.filter("lang IS NOT NULL"),
            count_batch,
            inputs,
            "lang STRING, gram BIGINT, n BIGINT",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= size)
        .limit(size * max_languages + 1)
        .toArrow()
    )
    languages, row_idx = np.unique(top_grams["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    grams, col_idx = np.unique(top_grams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(grams)), -1, np.min_scalar_type(-size))
    ranks[row_idx, col_idx] = top_grams["rank"].to_numpy() - 1
    return LanguageProfiles(list(languages), grams, ranks, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``score`` between 0 and 1.

    The score is ``1 - distance / max_distance``. Only the text is used, without truncation. Ties
    resolve to the language that sorts first. Texts that are null, empty or have no letters get
    ``und`` with a score of 0, as do all texts if ``profiles`` is empty. Duplicate rows get
    identical results. Existing output columns are overwritten.
    """
    if not profiles.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    alphabet = _alphabet()
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict_batch(texts: Texts) -> dict:
        distances, max_distance = profiles.distances(texts, alphabet)
        return {
            "lang_pred": labels.take(
                np.where(max_distance > 0, distances.argmin(axis=0), len(distances))
            ),
            "score": (max_distance - distances.min(axis=0))
            / np.maximum(max_distance, 1),
        }

    return annotate(
        docs, predict_batch, [valid_text()], "lang_pred STRING, score DOUBLE"
    )
