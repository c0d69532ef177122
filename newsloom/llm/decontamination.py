"""Detect benchmark contamination in training documents by winnowing.

In each window of words, the k-gram with the minimum hash is selected as a fingerprint (Schleimer,
Wilkerson and Aiken, SIGMOD 2003). Identical windows select the same k-gram, so joining on
fingerprints finds every shared window. Each match is then expanded to the few windows around it,
which are compared by their words with those around the benchmark's fingerprints. This eliminates
hash collisions, and its cost does not depend on how many items share a fingerprint.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from newsloom.llm.batches import (
    Texts,
    Words,
    annotate,
    run_start_mask,
    flat_map,
    lists,
    lengths_to_offsets,
)
from newsloom.llm.expressions import (
    total_span_length,
    merge_spans,
    span,
    spans_or_empty,
    text_bytes,
)
from newsloom.llm.rows import (
    KEY,
    join_on_row_key,
    with_row_key,
    materialize_lookup,
    store,
)
from newsloom.llm.windows import rolling_hash, window_minima, sliding_window_starts
from newsloom.operators.kernels import expand_ranges

# A word is a run of ASCII letters, ASCII digits and non-ASCII bytes.
_WORD_BYTES = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# ``context`` holds the words of all windows containing the k-gram, starting at ``position``.
_FINGERPRINT_SCHEMA = (
    "fingerprint BIGINT, width INT, position INT, context ARRAY<BINARY>"
)


def _winnow(words: Words, hashes: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Fingerprint windows of ``width`` words as rows of hash, width, word index and text index."""
    gram = min(gram, width)
    kgrams = rolling_hash(hashes, gram)
    starts, text_idx = sliding_window_starts(words.offsets, width)
    idx = window_minima(kgrams, width - gram + 1)[starts]
    is_new = run_start_mask(idx)
    idx = idx[is_new]
    return np.stack(
        [kgrams[idx].view(np.int64), np.full(len(idx), width), idx, text_idx[is_new]]
    )


def _fingerprints(
    df: DataFrame,
    key: list[str],
    widths: list[int],
    gram: int,
    mask_fn: Callable[..., np.ndarray],
) -> DataFrame:
    """Return the fingerprints selected by ``mask_fn``, each with its context words."""

    def fingerprint_batch(texts: Texts, *key_arrays: pa.Array) -> dict:
        words = Words(texts.lower(), _WORD_BYTES)
        hashes = words.hashes()[0]
        winnowed = np.hstack([_winnow(words, hashes, width, gram) for width in widths])
        winnowed = winnowed[
            :, mask_fn(winnowed[0], winnowed[1], np.diff(words.offsets)[winnowed[3]])
        ]
        fingerprint, width, word_idx, text_idx = winnowed
        position = word_idx - words.offsets[text_idx]
        lookahead = np.minimum(width, words.offsets[text_idx + 1] - word_idx)
        lookback = np.minimum(np.maximum(width - gram, 0), position)
        context_idx, _ = expand_ranges(word_idx - lookback, lookback + lookahead)
        return {
            "fingerprint": fingerprint,
            "width": width,
            "position": position - lookback,
            "context": lists(
                lengths_to_offsets(lookback + lookahead), words.spell(context_idx)
            ),
        } | {name: array.take(text_idx) for name, array in zip(key, key_arrays)}

    schema = f"{df.select(*key).schema.toNullable().toDDL()}, {_FINGERPRINT_SCHEMA}"
    return flat_map(df, fingerprint_batch, [text_bytes(), *key], schema)


def _build_bloom_filter(
    fingerprints: DataFrame, n_bits: int
) -> Callable[..., np.ndarray]:
    """Build a single-hash Bloom filter of ``n_bits`` bits and return its membership test."""
    bit = pmod("fingerprint", lit(n_bits))
    bitmasks = (
        fingerprints.groupBy(shiftright(bit, 6).alias("cell"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit % 64)).alias(
                "on"
            )
        )
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64 + 1, np.int64)
    bitset[bitmasks["cell"].to_numpy()] = bitmasks["on"].to_numpy()

    def might_contain(values: np.ndarray, *_) -> np.ndarray:
        bit_idx = values % n_bits
        return bitset[bit_idx >> 6] >> (bit_idx & 63) & 1 == 1

    return might_contain


def _count_words(texts: Texts) -> dict:
    return {"n_words": np.diff(Words(texts, _WORD_BYTES).offsets)}


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per enclosing window, with ``start`` and ``words``."""
    shift, width = col("shift"), col("width")
    words = F.slice(col("context").cast("array<string>"), shift + 1, width)
    shifts = explode(sequence(lit(0), size("context") - width))
    return fingerprints.withColumn("shift", shifts).withColumns(
        {"start": col("position") + shift, "words": array_join(words, " ")}
    )


def _distinct_windows(test_fps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated benchmark windows with ``owners``, and the ``owners``-to-item mapping.

    ``owners`` is a 128-bit hash of the set of items containing a window. All windows of a question
    stem share it, so a document quoting the stem joins to each item once, not once per window.
    """
    pairs = _expand_to_windows(test_fps).select("words", "item_id").distinct()
    hashes = (
        bit_xor(xxhash64(lit(salt), "item_id")).alias(salt) for salt in ("high", "low")
    )
    windows = store(pairs.groupBy("words").agg(struct(*hashes).alias("owners")))
    return (
        windows,
        pairs.join(materialize_lookup(windows), "words")
        .select("owners", "item_id")
        .distinct(),
    )


def _list_items(hits: DataFrame, members: DataFrame) -> DataFrame:
    """Replace each document's ``owners`` with sorted ``item_ids``, keeping its ``hit_spans``."""
    items_by_doc = (
        hits.select(*KEY, explode("owners").alias("owners"))
        .join(materialize_lookup(members), "owners")
        .groupBy(*KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return hits.drop("owners").join(items_by_doc.hint("merge"), KEY)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    filter_bits: int = 2**24,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``n_hit`` (in words), ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is a hit if it lies within a
    match of ``window`` consecutive words of an item, or of an entire shorter item. Matching ignores
    ASCII case and ASCII punctuation. ``item_ids`` lists the matched items as sorted strings.

    Document fingerprints pass through a Bloom filter of ``filter_bits`` bits before the join. A
    very large benchmark raises its false positive rate. Neither ``filter_bits`` nor ``gram``
    affects the result.

    Null and empty texts in either input have no words, and long texts are not truncated. Items
    with the same ID are listed once; items with a null ID produce hits but are not listed.
    Duplicate documents get identical results, and empty input gives empty output. Existing columns
    with the output names are overwritten.
    """
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be at least 1.")

    def is_max_width(_, width: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return width == np.minimum(n_words, window)

    items = benchmark.select(col("item_id").cast("string"), "text")
    test_fps = store(
        _fingerprints(
            items, ["item_id"], list(range(1, window + 1)), gram, is_max_width
        )
    )
    windows, members = _distinct_windows(test_fps)
    widths = test_fps.agg(collect_set("width")).first()[0] or [window]
    train_fps = _fingerprints(
        with_row_key(docs),
        KEY,
        widths,
        gram,
        _build_bloom_filter(test_fps, filter_bits),
    )
    spans = merge_spans(collect_set(span(col("start"), col("start") + col("width"))))
    candidates = train_fps.join(
        materialize_lookup(test_fps.select("fingerprint").distinct()),
        "fingerprint",
        "left_semi",
    )
    hits = store(
        _expand_to_windows(candidates)
        .join(materialize_lookup(windows), "words")
        .groupBy(*KEY)
        .agg(spans.alias("hit_spans"), collect_set("owners").alias("owners"))
    )
    docs_with_counts = annotate(docs, _count_words, [text_bytes()], "n_words BIGINT")
    return join_on_row_key(docs_with_counts, _list_items(hits, members)).withColumns(
        {
            "hit_spans": spans_or_empty("hit_spans"),
            "n_hit": total_span_length(spans_or_empty("hit_spans")),
            "item_ids": coalesce("item_ids", F.array().cast("array<string>")),
            "contaminated": col("hit_spans").isNotNull(),
        }
    )
