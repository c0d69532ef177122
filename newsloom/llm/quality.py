"""Judging the quality of documents by fixed and by learned rules, in built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    flatten,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from newsloom.llm.decision_list import DecisionList, learn_decision_list
from newsloom.llm.expressions import WORD, let, text_or_empty
from newsloom.llm.rows import with_label

# Characters that mark leftover code, markup and tables.
_SYMBOL = r"[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"
_WINDOW = 3

_COUNTS = [
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_symbols",
    "n_capitals",
    "n_word_lines",
    "n_dup_lines",
]
# What rules may test beside the length: each is one count divided by another.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_word_lines"),
    "words_per_line": ("n_words", "n_word_lines"),
}
FEATURES = [*_RATIOS, "n_words"]


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has twice. Sorting brings such together."""

    def window_and_start(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + i] for i in range(_WINDOW)), start.cast("string")
        )

    def positions(entry: Column) -> Column:
        start = substring_index(entry, " ", -1).cast("int")
        return let(start, lambda first: array(*(first + i for i in range(_WINDOW))))

    def count(entries: Column) -> Column:
        def like_previous(i: Column) -> Column:
            window = concat(substring_index(entries[i], " ", _WINDOW), lit(" "))
            return entries[i - 1].startswith(window)

        again = F.filter(sequence(lit(1), size(entries) - 1), like_previous)
        both = transform(
            again, lambda i: concat(*(positions(entries[i - d]) for d in (0, 1)))
        )
        return size(array_distinct(flatten(both)))

    starts = sequence(lit(0), size(words) - _WINDOW)
    in_order = sort_array(transform(starts, window_and_start))
    return when(size(words) > _WINDOW, let(in_order, count)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts of words, characters and repeats, and the `FEATURES` made from them.

    Words lie between ASCII blanks. ``n_dup_lines`` counts the lines with a word that equal an
    earlier one, and ``n_repeat_words`` the words in any three-word window that occurs twice. All
    are 0 for a null or empty text.
    """
    text = text_or_empty()
    parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )

    def counts(of: Column) -> Column:
        words, lines = of["words"], of["lines"]
        values = [
            size(words),
            length(concat_ws("", words)),
            _count_repeated_words(words),
            regexp_count(text, lit(_SYMBOL)),
            regexp_count(text, lit(_CAPITAL)),
            size(lines),
            size(lines) - size(array_distinct(lines)),
        ]
        return struct(
            *(v.cast("bigint").alias(n) for n, v in zip(_COUNTS, values, strict=True))
        )

    # Behind a generator the counts are computed once, however many filters use them later.
    counted = docs.drop(*_COUNTS).select(
        "*", inline_outer(transform(array(parts), counts))
    )
    return counted.withColumns(
        {name: col(a) / greatest(b, lit(1)) for name, (a, b) in _RATIOS.items()}
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn when to reject a document, from all `text_statistics` that have a ``quality`` label."""
    examples = with_label(statistics.select("doc_id", *FEATURES), labels, "quality")
    return learn_decision_list(examples, FEATURES, col("label") == 0)


def apply_quality_rules(
    statistics: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add to `text_statistics` the verdicts ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` marks texts that are too short or too repetitive, null and empty ones included;
    one exactly at a limit passes. ``rejected_by`` words the first learned rule that objects. A
    document is kept if neither does. Texts of any length are judged whole, repeated rows alike,
    and columns of these names are replaced.
    """
    n_words = col("n_words")
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    return statistics.withColumns(
        {
            "base_failed": (n_words < min_words) | repetitive,
            "rejected_by": rules.first_match(),
        }
    ).withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
