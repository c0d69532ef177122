"""Match many substring queries against many texts without a cross join.

A *query* is a set of required terms and a set of excluded terms; identical queries are evaluated
once. Each text is scanned once for the terms of all queries and is then dropped. Every query is
joined to the texts that contain its *anchor*, the required term with the lowest document
frequency, and its remaining terms are checked against each text's list of matched terms.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from importlib.util import find_spec

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    arrays_overlap,
    arrow_udf,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    md5,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    unhex,
)
from pyspark.sql.types import ArrayType, StringType

from newsloom.operators.ordering import first_row
from newsloom.scratch import broadcast_if_small, fits_broadcast, materialize, rebalance

NGRAM_WIDTHS = (0, 1, 2, 4, 8)


def build_query(required: Column | str, excluded: Column | str | None = None) -> Column:
    """Build a struct of normalized term lists, with a 128-bit ``id`` shared by equal queries."""

    def normalize(terms: Column | str) -> Column:
        return sort_array(array_distinct(transform(terms, lambda term: lower(term))))

    empty_terms = array().cast("array<string>")
    term_lists = (
        normalize(required).alias("required"),
        (empty_terms if excluded is None else normalize(excluded)).alias("excluded"),
    )
    return struct(unhex(md5(to_json(array(*term_lists)))).alias("id"), *term_lists)


class TermIndex:
    """Rows with their matched ``terms``, and the row ``counts`` per ``term``."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        exploded_terms = self.rows.select(explode("terms").alias("term"))
        self.counts = exploded_terms.groupBy("term").count()

    def match(self, queries: DataFrame) -> DataFrame:
        """Return each row once per matching query, with ``query_id`` and that query's columns.

        ``queries`` must have one row per value of ``query``.
        """
        anchored_queries = (
            queries.withColumn("term", explode("query.required"))
            .join(self.counts, "term", "left")
            .groupBy(*queries.columns)
            .agg(F.min(struct("count", "term"))["term"].alias("anchor"))
        )
        return (
            rebalance(self.rows)
            .withColumn("anchor", explode("terms"))
            .join(broadcast_if_small(anchored_queries), "anchor")
            .filter(
                (size("query.required") == 1) | _contains_all("terms", "query.required")
            )
            .filter(~arrays_overlap("query.excluded", "terms"))
            .withColumn("query_id", col("query.id"))
            .drop("anchor", "query", "terms")
        )


def _contains_all(terms: str, required: str) -> Column:
    return size(array_intersect(terms, required)) == size(required)


class Matcher(ABC):
    """Finds query terms in the ``text`` column of a corpus whose rows are identified by ``key``."""

    def __init__(self, queries: DataFrame):
        self._queries = queries

    @abstractmethod
    def _with_terms(self, corpus: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows that contain any query term, each with its list of matched ``terms``."""

    def index(
        self, corpus: DataFrame, key: Sequence[str], **derived_cols: Column
    ) -> TermIndex:
        """Replace each text with its matched terms and any ``derived_cols`` computed from the two.

        Rows are deduplicated by key. This is deferred until here, where the rows are narrow.
        """
        rows = self._with_terms(corpus, key).withColumns(derived_cols).drop("text")
        return TermIndex(rows.dropDuplicates(list(key)))

    def match(self, corpus: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``corpus`` without their text, once per matching ``query_id``."""
        return self.index(corpus, key).match(self._queries)


def _to_byte_chars(text: str) -> str:
    """Map each UTF-8 byte to a character. A byte trie has far lower fan-out than a syllable trie."""
    return text.encode().decode("latin-1")


class AutomatonMatcher(Matcher):
    """Aho-Corasick matcher for terms within the broadcast threshold. Never shuffles the text."""

    def __init__(self, queries: DataFrame, terms: DataFrame):
        super().__init__(queries)
        self._terms = terms.sparkSession.sparkContext.broadcast(
            {t for (t,) in terms.collect()}
        )

    def _with_terms(self, corpus: DataFrame, key: Sequence[str]) -> DataFrame:
        terms = self._terms

        @arrow_udf(ArrayType(StringType()))
        def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            from ahocorasick import Automaton

            automaton = Automaton()
            always_matched = terms.value & {""}
            for term in terms.value:
                automaton.add_word(_to_byte_chars(term), term)
            automaton.make_automaton()
            for batch in batches:
                texts = map(_to_byte_chars, batch.to_pylist())
                hits = (automaton.iter(text) if automaton else () for text in texts)
                matched_terms = [
                    list(always_matched.union(term for _, term in hit)) for hit in hits
                ]
                yield pa.array(matched_terms, pa.list_(pa.string()))

        # Marking the UDF nondeterministic stops filter pushdown from evaluating it twice.
        matched_terms = find_terms.asNondeterministic()("text")
        return corpus.withColumn("terms", matched_terms).filter(size("terms") > 0)


class JoinMatcher(Matcher):
    """Matcher for any number of terms, which joins texts to terms on character n-grams.

    Each term's join key is the one of its widest n-grams that the fewest other terms share.
    """

    def __init__(self, queries: DataFrame, terms: DataFrame):
        super().__init__(queries)
        length = F.length("term")
        width = array_max(
            F.filter(lit(list(NGRAM_WIDTHS)), lambda width: width <= length)
        )
        ngrams = materialize(
            terms.withColumn("width", width)
            .withColumn("start", explode(sequence(lit(1), length - col("width") + 1)))
            .select("term", substr("term", "start", "width").alias("piece"))
        )
        ngram_counts = ngrams.join(
            broadcast_if_small(ngrams.groupBy("piece").count()), "piece"
        )
        self._pieces = materialize(
            first_row(ngram_counts, ["term"], ["count", "piece"]).drop("count")
        )
        self._widths = self._pieces.select(collect_set(F.length("piece"))).first()[
            0
        ] or [0]

    def _with_terms(self, corpus: DataFrame, key: Sequence[str]) -> DataFrame:
        corpus = materialize(corpus)
        patterns = (lit(f"(?s)(?=(.{{{width}}}))") for width in self._widths)
        ngrams = concat(
            *(regexp_extract_all("text", pattern, 1) for pattern in patterns)
        )
        candidates = (
            rebalance(corpus)
            .select(*key, explode(array_distinct(ngrams)).alias("piece"))
            .join(broadcast_if_small(self._pieces), "piece")
            .groupBy(*key)
            .agg(collect_set("term").alias("terms"))
        )
        matched_terms = F.filter("terms", lambda term: col("text").contains(term))
        return corpus.join(candidates.hint("merge"), list(key)).withColumn(
            "terms", matched_terms
        )


def create_matcher(queries: DataFrame) -> Matcher:
    """Create the cheapest matcher for the distinct ``query`` values produced by `build_query`."""
    distinct_queries = queries.select("query").distinct()
    term = explode(concat("query.required", "query.excluded")).alias("term")
    terms = materialize(queries.select(term).distinct())
    use_automaton = fits_broadcast(terms) and find_spec("ahocorasick")
    return (AutomatonMatcher if use_automaton else JoinMatcher)(distinct_queries, terms)
