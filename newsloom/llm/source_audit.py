"""How far the sources of a language differ in their words, and which words set each apart.

Sources are compared by triangular discrimination (Topsøe, IEEE Trans. IT 2000) between smoothed
term shares. Shares are whole billionths, so every result is exact in any order of summation.

1. Arrow kernels lower-case, split, encode and count a slice of texts at a time. What is shuffled
   is one row per slice, language and term, however hot the term or one of its sources is.
2. Those rows are sorted and merged batch by batch, and rare terms are dropped.
3. The shares are dealt into tiles of some terms by two bands of sources. A tile is a small dense
   matrix that gives its part of each pair's sum.

Nothing goes to the driver, and no task holds a whole vocabulary or all pairs of a language.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.llm.batches import run_start_mask, lengths_to_offsets
from newsloom.llm.expressions import text_or_empty
from newsloom.llm.rows import materialize_lookup, store
from newsloom.operators.groups import map_groups
from newsloom.operators.ordering import number_rows, top_n
from newsloom.scratch import release, estimate_num_tasks

# Every ASCII character but the letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SHARE_SCALE = 10**9
PSEUDO_COUNT = 2

_GROUP = ["lang", "source"]
_TERM_SCHEMA = "lang BINARY, term BINARY, n_docs BIGINT, sources ARRAY<BINARY>, counts ARRAY<BIGINT>"


class AuditLimits(NamedTuple):
    """Bounds on what one task holds at a time. They never change the result."""

    slice_bytes: int = 16 * 2**20
    tile_terms: int = 1024
    band_sources: int = 128


class SourceProfiles(NamedTuple):
    """The smoothed share of every kept term in every source of its language.

    ``groups`` has each ``lang`` and ``source`` that occurs, its ``number`` within the language,
    that language's ``n_sources`` and ``n_terms``, and the ``share`` of a term that it never uses.
    ``shares`` has those it does use: ``term``, ``count``, ``share`` and the ``lang_share``.
    """

    groups: DataFrame
    shares: DataFrame


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The rows regrouped, so that each part ends with the text that fills ``slice_bytes``."""
    waiting, room = [], slice_bytes
    for batch in batches:
        # Each row costs some memory even if its text is empty.
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 16)
        start = 0
        while start < len(batch):
            end = min(np.searchsorted(offsets, offsets[start] + room), len(batch))
            waiting.append(batch[start:end])
            room = room - (offsets[end] - offsets[start])
            start = end
            if room <= 0:
                yield pa.concat_batches(waiting)
                waiting, room = [], slice_bytes
    if waiting:
        yield pa.concat_batches(waiting)


def _aggregate(table: pa.Table, keys: list[str], **results: tuple) -> pa.Table:
    grouped = table.group_by(keys, use_threads=False).aggregate(list(results.values()))
    return grouped.rename_columns([*keys, *results])


def _group_by_term(counts: pa.Table) -> pa.Table:
    listed = {"sources": ("source", "list"), "counts": ("count", "list")}
    return _aggregate(counts, ["lang", "term"], n_docs=("n_docs", "sum"), **listed)


def _count_slice(docs: pa.RecordBatch) -> pa.Table:
    texts = pc.ascii_lower(docs["text"]).cast(pa.large_binary())
    pieces = pc.split_pattern_regex(texts, SEPARATORS)
    terms = pieces.flatten().dictionary_encode()
    doc = pieces.value_parent_indices()
    langs, sources = (docs[name].dictionary_encode() for name in _GROUP)
    uses = pa.table({"doc": doc.cast(pa.int32()), "term": terms.indices})
    in_docs = _aggregate(uses, ["doc", "term"], count=([], "count_all"))
    for name, values in zip(_GROUP, (langs, sources)):
        in_docs = in_docs.append_column(name, values.indices.take(in_docs["doc"]))
    totals = {"count": ("count", "sum"), "n_docs": ([], "count_all")}
    rows = _group_by_term(_aggregate(in_docs, [*_GROUP, "term"], **totals))
    codes = rows["sources"].combine_chunks()
    names = sources.dictionary.take(codes.values)
    return pa.table(
        {
            "lang": langs.dictionary.take(rows["lang"]),
            "term": terms.dictionary.take(rows["term"]),
            "n_docs": rows["n_docs"],
            "sources": pa.ListArray.from_arrays(codes.offsets, names),
            "counts": rows["counts"],
        }
    )


def _merge_rows(rows: pa.Table) -> pa.Table:
    row = pc.list_parent_indices(rows["sources"]).to_numpy()
    flat = {name: rows[name].take(row) for name in ("lang", "term")}
    flat["source"], flat["count"] = map(
        pc.list_flatten, (rows["sources"], rows["counts"])
    )
    flat["n_docs"] = rows["n_docs"].to_numpy()[row] * run_start_mask(row)
    totals = {name: (name, "sum") for name in ("count", "n_docs")}
    return _group_by_term(_aggregate(pa.table(flat), [*_GROUP, "term"], **totals)).cast(
        rows.schema
    )


def _count_terms(docs: DataFrame, min_docs: int, slice_bytes: int) -> DataFrame:
    """One row per language and kept term. That of the empty term lists all its sources."""
    columns = StructType.fromDDL(_TERM_SCHEMA)
    schema = to_arrow_schema(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rebatch_by_size(batches, slice_bytes):
            yield from _count_slice(part).cast(schema).to_batches()
        pa.default_memory_pool().release_unused()

    def kept(rows: pa.Table) -> list[pa.RecordBatch]:
        wanted = pc.or_(
            pc.greater_equal(rows["n_docs"], min_docs), pc.equal(rows["term"], b"")
        )
        return rows.filter(wanted).to_batches()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = schema.empty_table()
        for batch in batches:
            rows = pa.concat_tables(
                [unfinished, pa.table(batch).cast(schema)]
            ).combine_chunks()
            rows = _merge_rows(rows)
            may_go_on = pc.and_(
                *(pc.equal(rows[n], batch[n][-1]) for n in ("lang", "term"))
            )
            unfinished = rows.filter(may_go_on)
            yield from kept(rows.filter(pc.invert(may_go_on)))
        yield from kept(unfinished)

    names = (
        coalesce(col(n).cast("string"), lit("")).cast("binary").alias(n) for n in _GROUP
    )
    # The final blank makes every text split off an empty term, even one that has no other.
    texts = docs.select(*names, concat(text_or_empty(), lit(" ")).alias("text"))
    partial = texts.mapInArrow(count, columns).repartition("lang", "term")
    return partial.sortWithinPartitions("term", "lang").mapInArrow(merge, columns)


def _quotient(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _share(count: Column, total: str) -> Column:
    """In billionths. The product is a decimal, as ten billion occurrences overflow a ``bigint``."""
    scaled = (count + PSEUDO_COUNT).cast("decimal(20, 0)") * SHARE_SCALE
    smoothed_total = col(total) + PSEUDO_COUNT * col("n_terms")
    return 1 + _quotient(scaled, greatest(smoothed_total, lit(1)))


def profile_sources(
    docs: DataFrame, min_docs: int = 10, limits: AuditLimits = AuditLimits()
) -> SourceProfiles:
    """Count the terms of ``text`` by ``lang`` and ``source``, and turn the counts into shares.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z in lower case. A language
    keeps the terms that ``min_docs`` of its documents have. Each count is raised by two.

    A null text, language or source is an empty one. A source without any kept term still has a
    profile, an even one. Texts of any length count whole, repeated rows count as documents of
    their own, other columns are ignored, and an empty table gives empty profiles.
    """
    counted = store(_count_terms(docs, min_docs, limits.slice_bytes))
    count = col("count")
    is_term = col("term") != ""
    terms = counted.select(
        *(col(name).cast("string") for name in ("lang", "term")),
        aggregate("counts", lit(0).cast("bigint"), lambda n, m: n + m).alias(
            "lang_count"
        ),
        arrays_zip(col("sources").cast("array<string>"), "counts").alias("uses"),
    )
    uses = terms.select("*", inline("uses").alias("source", "count")).drop("uses")
    langs = terms.groupBy("lang").agg(
        count_if(is_term).alias("n_terms"),
        F.max(size("uses")).alias("n_sources"),
        F.sum(when(is_term, col("lang_count"))).alias("lang_total"),
    )
    totals = uses.groupBy(*_GROUP).agg(
        zeroifnull(F.sum(when(is_term, count))).alias("total")
    )
    numbered = number_rows(
        totals.join(materialize_lookup(langs), "lang"),
        ["lang"],
        start=0,
        number=["source"],
    )
    groups = store(numbered.withColumn("share", _share(lit(0), "total")))
    about_group = [*_GROUP, "number", "n_sources", "n_terms"]
    own = _share(count, "total")
    overall = _share(col("lang_count"), "lang_total")
    shares = store(
        uses.where(is_term)
        .join(materialize_lookup(groups), _GROUP)
        .select(
            *about_group, "term", count, own.alias("share"), overall.alias("lang_share")
        )
    )
    release(counted)
    return SourceProfiles(groups.select(*about_group, "share"), shares)


def _compare_in_tile(tile: pa.Table, band_sources: int) -> Iterator[dict]:
    """The pairs of a tile's two bands: their sum over its terms, and what an unused term adds."""
    term = (
        tile["term"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
        + 1
    )
    numbers, source = np.unique(tile["number"].to_numpy(), return_inverse=True)
    shares = np.zeros((len(numbers), term.max() + 1), np.int64)
    shares[source, term] = tile["share"].to_numpy()
    shares = np.where(shares > 0, shares, shares[:, :1])
    left, right = (
        numbers // band_sources == tile[side][0].as_py() for side in ("left", "right")
    )
    one, other = np.nonzero(np.triu(left[:, None] & right, 1))
    used, unused = np.empty((2, len(one)), np.int64)
    for at in range(0, len(one), band_sources):
        some = slice(at, at + band_sources)
        p, q = shares[one[some]], shares[other[some]]
        gaps = (p - q) ** 2 // (p + q)
        used[some], unused[some] = gaps[:, 1:].sum(axis=1), gaps[:, 0]
    sums = {
        "used": used,
        "unused": unused,
        "n_used": np.full(len(one), term.max(), np.int64),
    }
    yield {"one": numbers[one], "other": numbers[other]} | sums


def pair_divergences(
    profiles: SourceProfiles, limits: AuditLimits = AuditLimits()
) -> DataFrame:
    """Each ``source`` with every ``other_source`` of its ``lang``, and their ``divergence``.

    That is the sum over all kept terms of ``(p - q)² // (p + q)``, and 0 if there are none.
    ``rank`` counts from the most different source, with ties by name.
    """
    n_parts = greatest(ceil(col("n_terms") / limits.tile_terms), lit(1))
    used = profiles.shares.withColumn("part", pmod(xxhash64("term"), n_parts))
    unused = profiles.groups.withColumn("part", explode(sequence(lit(0), n_parts - 1)))
    band = floor(col("number") / limits.band_sources)
    last_band = floor((col("n_sources") - 1) / limits.band_sources)
    tile = ["lang", "part", "left", "right"]
    tiles = (
        used.unionByName(unused, allowMissingColumns=True)
        .withColumn("met", explode(sequence(lit(0), last_band)))
        .withColumns({"left": least(band, "met"), "right": greatest(band, "met")})
        .select(*tile, "term", "number", "share")
        .repartition(estimate_num_tasks(profiles.shares), *tile)
    )
    parts = map_groups(
        tiles,
        tile,
        lambda rows: _compare_in_tile(rows, limits.band_sources),
        "one BIGINT, other BIGINT, used BIGINT, unused BIGINT, n_used BIGINT",
    )
    sums = parts.groupBy("lang", "one", "other", "unused").sum("used", "n_used")
    ways = (("one", "other"), ("other", "one"))
    both = array(
        *(struct(col(a).alias("number"), col(b).alias("met")) for a, b in ways)
    )
    names = materialize_lookup(profiles.groups)
    others = names.selectExpr("lang", "number AS met", "source AS other_source")
    rest = (col("n_terms") - col("sum(n_used)")) * col("unused")
    pairs = (
        sums.select("*", inline(both))
        .join(names, ["lang", "number"])
        .join(others, ["lang", "met"])
        .select(*_GROUP, "other_source", (col("sum(used)") + rest).alias("divergence"))
    )
    return number_rows(pairs, _GROUP, rank=[desc("divergence"), "other_source"])


def top_distinctive_terms(profiles: SourceProfiles, n_terms: int = 10) -> DataFrame:
    """Of the terms that a source uses more than its language does, the most telling by ``rank``.

    A term's ``divergence`` is ``(p - q)² // (p + q)`` of those two shares. Ties go by term.
    """
    own, overall = col("share"), col("lang_share")
    gap = _quotient((own - overall) * (own - overall), own + overall).alias(
        "divergence"
    )
    favoured = profiles.shares.where(own > overall).select(*_GROUP, "term", gap)
    return top_n(favoured, _GROUP, [desc("divergence"), "term"], n_terms, "rank")
