"""Jobs that clean the dates, publishers, summaries and nouns of extracted articles."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from newsloom.functions import dates
from newsloom.functions.terms import ENDINGS, PARTICLES
from newsloom.functions.text import clean_snippet
from newsloom.operators import noun_model, nouns, press, quality
from newsloom.operators.noun_scores import build_ground_truth, score_nouns
from newsloom.operators.nouns import AnalyzerFactory, hangul_analyzer
from newsloom.plans import inputs
from newsloom.scratch import materialize
from newsloom.sources.schemas import ARTICLE_KEY
from newsloom.sources.tables import (
    has_table,
    read_articles,
    read_repartitioned,
    read_table,
)
from newsloom.sources.versions import resolve_output_path, publish_table, publish_tables


def _pub_dates(spark: SparkSession, data_dir: str, rule: dates.DateRule) -> DataFrame:
    return read_articles(spark, data_dir).select(
        *ARTICLE_KEY,
        dates.pick_date_label("info_spans").alias("date_label"),
        dates.item_pub_date(rule).alias("pub_date"),
    )


def pub_date_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each article's date label using the default elapsed-time rule."""
    return _pub_dates(spark, data_dir, dates.pub_date_elapsed)


def pub_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each article's date label using the calendar rule, as the monitor does."""
    return _pub_dates(spark, data_dir, dates.pub_date_calendar)


def pub_date_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile conflicting publication dates across crawls into one date per link."""
    return quality.reconcile_pub_dates(read_articles(spark, data_dir))


def press_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the publisher name-to-ID lookup table from snapshots of the directory page."""
    root = resolve_output_path(spark, out_dir, "press_directory")
    return publish_table(inputs.directory(spark, data_dir), root)


def press_lookup(spark: SparkSession, data_dir: str, trim: bool = False) -> DataFrame:
    """Clean each article's publisher name and look up its ID, defaulting to 999 if unknown."""
    articles = read_articles(spark, data_dir)
    directory = inputs.directory(spark, data_dir)
    enriched = press.press_lookup(articles, directory, trim)
    return enriched.select(*ARTICLE_KEY, "press_name", "press_id")


def press_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up publisher IDs in the directory snapshot that was current as of each run."""
    entries = press.directory_entries(read_table(spark, data_dir, "directory_pages"))
    articles = press.press_lookup_as_of(read_articles(spark, data_dir), entries)
    return articles.select(*ARTICLE_KEY, "press_name", "copy_id", "press_id")


def unknown_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List publisher names with no directory match, flagging those that match after trimming."""
    articles = read_articles(spark, data_dir)
    directory = inputs.directory(spark, data_dir)
    return press.unknown_publishers(articles, directory)


def clean_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leftover markup and related-article blocks from every summary."""
    snippet = clean_snippet("snippet_raw").alias("snippet")
    return read_articles(spark, data_dir).select(*ARTICLE_KEY, snippet)


def _summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_articles(spark, data_dir).select(*ARTICLE_KEY, "snippet_raw")


def extract_nouns(
    spark: SparkSession,
    data_dir: str,
    particles: Sequence[str] = PARTICLES,
    endings: Sequence[str] = ENDINGS,
) -> DataFrame:
    """Extract nouns from each summary using a lightweight rule that needs no lexicon."""
    extracted = nouns.extract_nouns(
        _summaries(spark, data_dir), particles=particles, endings=endings
    )
    return extracted.select(*ARTICLE_KEY, "nouns")


def lexicon_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nouns from each summary using an analyzer's lexicon, splitting compounds."""
    lexicon = read_table(spark, data_dir, "noun_lexicon")
    extracted = nouns.lexicon_nouns(_summaries(spark, data_dir), lexicon, ARTICLE_KEY)
    return extracted.select(*ARTICLE_KEY, "nouns")


def lexicon_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_articles: int = 5,
    min_particles: int = 3,
) -> DataFrame:
    """Detect out-of-vocabulary nouns, mostly names, from the particles attached to them.

    They are also published as ``entries`` with the lexicon's schema, ready to be appended to it.
    """
    articles = read_repartitioned(spark, data_dir, "articles")
    lexicon = read_table(spark, data_dir, "noun_lexicon")
    gaps = nouns.lexicon_gaps(
        articles, lexicon, ARTICLE_KEY, min_articles, min_particles
    )
    gaps = materialize(gaps)
    entries = gaps.select(col("stem").alias("word"), lit("noun").alias("word_class"))
    root = resolve_output_path(spark, out_dir, "lexicon_gaps")
    return publish_tables({"gaps": gaps, "entries": entries}, root)["gaps"]


def _analysed_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    if not has_table(spark, data_dir, "noun_docs"):
        return spark.createDataFrame([], "word STRING")
    return read_table(spark, data_dir, "noun_docs").select(
        explode("nouns").alias("word")
    )


def _load_noun_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the deduplicated summaries, their word counts and the search keywords' word counts."""
    articles = read_articles(spark, data_dir).select(
        *ARTICLE_KEY, "keyword", "snippet_raw"
    )
    articles = materialize(articles)
    return (
        articles,
        noun_model.count_words(articles),
        noun_model.count_words(articles, "keyword"),
    )


def learned_nouns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, reuse: bool = False
) -> DataFrame:
    """Train a model on the archive and extract nouns, including out-of-vocabulary names and compounds.

    The model is saved as ``noun_model`` for use by reports, then reloaded and applied. With
    ``reuse``, training is skipped and the saved model is applied. Accuracy against an external
    analyzer's nouns, which are not used in training, is published as ``noun_model_accuracy``.
    """
    articles, words, keyword_words = _load_noun_inputs(spark, data_dir)
    lexicon = read_table(spark, data_dir, "noun_lexicon")
    root = resolve_output_path(spark, out_dir, "noun_model")
    if not reuse:
        publish_tables(
            noun_model.learn_noun_model(words, lexicon, keyword_words)._asdict(), root
        )
    predictions = materialize(
        noun_model.read_words(words, inputs.saved_noun_model(spark, root))
    )
    metrics = score_nouns(
        predictions,
        build_ground_truth(articles, lexicon, _analysed_nouns(spark, data_dir)),
    )
    publish_table(metrics, resolve_output_path(spark, out_dir, "noun_model_accuracy"))
    extracted = noun_model.attach_nouns(articles, predictions, ARTICLE_KEY)
    return extracted.select(*ARTICLE_KEY, "nouns", "starts")


def noun_accuracy(
    spark: SparkSession, data_dir: str, withhold_one_in: int = 5
) -> DataFrame:
    """Evaluate rule-, lexicon- and model-based extraction on nouns held out from the lexicon.

    Held-out nouns count as out-of-vocabulary, like those found only by the external analyzer.
    """
    articles, words, keyword_words = _load_noun_inputs(spark, data_dir)
    lexicon = read_table(spark, data_dir, "noun_lexicon")
    is_sampled = pmod(xxhash64("word"), withhold_one_in) == 0
    is_holdout = is_sampled & col("word_class").eqNullSafe("noun")
    lexicon, holdout = lexicon.filter(~is_holdout), lexicon.filter(is_holdout).select(
        "word"
    )
    ground_truth = build_ground_truth(
        articles, lexicon, holdout.union(_analysed_nouns(spark, data_dir))
    )
    predictions_by_method = {
        "rule": nouns.extract_nouns(words, "word"),
        "dictionary": nouns.lexicon_nouns(words, lexicon, ["word"], "word"),
        "model": noun_model.read_words(
            words, noun_model.learn_noun_model(words, lexicon, keyword_words)
        ),
    }
    scores = (
        score_nouns(predictions, ground_truth).select(lit(method).alias("method"), "*")
        for method, predictions in predictions_by_method.items()
    )
    return reduce(DataFrame.union, scores)


def analyzer_nouns(
    spark: SparkSession, data_dir: str, analyzer: AnalyzerFactory = hangul_analyzer
) -> DataFrame:
    """Extract nouns from each raw summary using the given Korean morphological analyzer."""
    return nouns.analyzer_nouns(_summaries(spark, data_dir), analyzer).select(
        *ARTICLE_KEY, "nouns"
    )
