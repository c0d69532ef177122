"""Add a ``nouns`` column using rules, a dictionary, or a user-supplied analyzer."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    least,
    left,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType

from newsloom.functions.terms import ENDINGS, PARTICLES, rule_nouns
from newsloom.functions.text import HANGUL_SYLLABLE
from newsloom.scratch import broadcast_if_small, materialize

Analyzer = Callable[[str], Sequence[str]]
AnalyzerFactory = Callable[[], Analyzer]

HANGUL_RUN = f"{HANGUL_SYLLABLE}+"
_MIN_STEM_LENGTH = 2


def extract_nouns(
    articles: DataFrame,
    text: str = "snippet_raw",
    particles: Sequence[str] = PARTICLES,
    endings: Sequence[str] = ENDINGS,
) -> DataFrame:
    """Extract nouns with `rule_nouns`, a native, shuffle-free approximation of a real analyzer."""
    return articles.withColumn("nouns", rule_nouns(text, particles, endings))


def analyzer_nouns(
    articles: DataFrame, make_analyzer: AnalyzerFactory, text: str = "snippet_raw"
) -> DataFrame:
    """Extract nouns with a morphological analyzer, such as ``lambda: Okt().nouns`` from KoNLPy.

    Analyzers are slow to load, so ``make_analyzer`` is called once per task, on the executor.
    Null and empty texts give an empty list, and duplicate texts within a batch are analyzed once.
    """

    @arrow_udf(ArrayType(StringType()))
    def analyze(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyzer = make_analyzer()
        for batch in batches:
            texts = batch.dictionary_encode()
            nouns = [
                list(analyzer(text)) if text else []
                for text in texts.dictionary.to_pylist()
            ]
            yield pa.array(nouns, pa.list_(pa.string())).take(texts.indices)

    return articles.withColumn("nouns", analyze(coalesce(text, lit(""))))


def hangul_analyzer() -> Analyzer:
    """Return a fallback for installations without a morphological analyzer.

    Like a real analyzer it normalizes syllables to NFC and returns only Hangul, but it
    distinguishes nouns from predicates using only the default particles and endings.
    """
    run_pattern = re.compile(HANGUL_RUN)
    particle_pattern = re.compile(f"(?<=..)(?:{'|'.join(PARTICLES)})$")

    def analyze(text: str) -> list[str]:
        words = run_pattern.findall(unicodedata.normalize("NFC", text))
        candidates = (
            word
            for word in words
            if not word.endswith(ENDINGS) and word not in PARTICLES
        )
        return [particle_pattern.sub("", word) for word in candidates]

    return analyze


def hangul_runs(text: str) -> Column:
    """Extract the maximal runs of Hangul syllables from a text column."""
    return regexp_extract_all(text, lit(HANGUL_RUN), 0)


def get_lexicon_words(lexicon: DataFrame, *word_classes: str) -> DataFrame:
    """Materialize the lexicon's distinct Hangul ``word`` values in the given word classes."""
    condition = col("word_class").isin(*word_classes) & col("word").rlike(
        rf"\A{HANGUL_RUN}\z"
    )
    return materialize(lexicon.filter(condition).select("word").distinct())


def _split_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Split each distinct ``run`` containing a dictionary word into ``pieces`` by longest match."""

    def consume_match(acc: Column, match: Column) -> Column:
        pieces = array_append(acc["pieces"], match["word"])
        length = F.length(match["word"])
        updated = struct((acc["next"] + length).alias("next"), pieces.alias("pieces"))
        return when(match["start"] == acc["next"], updated).otherwise(acc)

    max_word_length = words.select(F.max(F.length("word"))).scalar()
    length_limit = least(F.length("run") - col("start") + 1, col("longest"))
    initial = struct(
        lit(1).alias("next"), array().cast("array<string>").alias("pieces")
    )
    sorted_matches = sort_array(collect_list(struct("start", "word")))
    return (
        runs.select("run")
        .distinct()
        .withColumn("longest", coalesce(max_word_length, lit(1)))
        .withColumn("start", explode(sequence(lit(1), F.length("run"))))
        .withColumn("length", explode(sequence(lit(1), length_limit)))
        .withColumn("word", substr("run", "start", "length"))
        .join(broadcast_if_small(words), "word")
        .groupBy("run", "start")
        .agg(F.max("word").alias("word"))
        .groupBy("run")
        .agg(
            aggregate(sorted_matches, initial, consume_match)["pieces"].alias("pieces")
        )
    )


def lexicon_nouns(
    articles: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str],
    text: str = "snippet_raw",
) -> DataFrame:
    """Extract nouns by longest match against the lexicon, from the start of each Hangul run.

    Compounds are split into their parts. Matching stops at the first non-noun, which drops
    particles and endings. Each distinct run is split once. ``key`` identifies an article; rows
    with equal keys are treated as duplicates.
    """
    articles = materialize(articles)
    runs = articles.select(*key, posexplode(hangul_runs(text)).alias("run_pos", "run"))
    sorted_runs = sort_array(collect_set(struct("run_pos", "pieces")))
    nouns = (
        runs.join(
            broadcast_if_small(_split_runs(runs, get_lexicon_words(lexicon, "noun"))),
            "run",
        )
        .groupBy(*key)
        .agg(flatten(sorted_runs["pieces"]).alias("nouns"))
    )
    joined = articles.join(nouns, list(key), "left")
    return joined.withColumn("nouns", coalesce("nouns", array()))


def _extract_stems(runs: DataFrame, particles: DataFrame) -> DataFrame:
    """Split each distinct ``run`` at the longest ``particle`` that leaves a long enough ``stem``."""
    max_particle_length = particles.select(F.max(F.length("word"))).first()[0] or 0
    length_limit = least(
        greatest(F.length("run") - _MIN_STEM_LENGTH, lit(0)), lit(max_particle_length)
    )
    particle_length = zeroifnull(F.length("particle"))
    return (
        runs.select("run")
        .distinct()
        .withColumn("length", explode(sequence(lit(0), length_limit)))
        .join(
            broadcast_if_small(particles), right("run", "length") == col("word"), "left"
        )
        .groupBy("run")
        .agg(max_by("word", F.length("word")).alias("particle"))
        .withColumn("stem", left("run", F.length("run") - particle_length))
    )


def lexicon_gaps(
    articles: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str],
    min_articles: int = 5,
    min_particles: int = 3,
) -> DataFrame:
    """Find noun-like stems that are neither in the lexicon nor compounds of its nouns.

    A stem is a Hangul word from a summary without its trailing particle. It is noun-like if it
    occurs in at least ``min_articles`` articles, with at least ``min_particles`` distinct particles.
    """
    run = explode(array_distinct(hangul_runs("snippet_raw"))).alias("run")
    runs = articles.select(*key, "crawled_at", run)
    stems = materialize(_extract_stems(runs, get_lexicon_words(lexicon, "particle")))
    unlisted = materialize(
        stems.groupBy("stem")
        .agg(count("particle").cast("int").alias("n_particles"))
        .filter(col("n_particles") >= min_particles)
        .join(lexicon, col("stem") == col("word"), "left_anti")
    )
    splits = _split_runs(
        unlisted.withColumnRenamed("stem", "run"), get_lexicon_words(lexicon, "noun")
    )
    compounds = (
        splits.filter(array_join("pieces", "") == col("run")).select("run").toDF("stem")
    )
    surface_forms = stems.join(unlisted.join(compounds, "stem", "left_anti"), "stem")
    return (
        runs.join(broadcast_if_small(surface_forms), "run")
        .groupBy("stem", "n_particles")
        .agg(
            count_distinct(*key).alias("n_articles"),
            F.min("crawled_at").alias("first_seen"),
        )
        .filter(col("n_articles") >= min_articles)
        .select("stem", "n_articles", "n_particles", "first_seen")
    )
