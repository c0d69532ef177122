"""Jobs that run each operator on a corpus directory with its production settings.

Most jobs return one row per document. They report counts and digests, which are small enough to
store and compare across runs. Call the operators directly for the full texts, spans and tokens.
"""

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from newsloom.llm import (
    bpe,
    language_id,
    language_model,
    quality,
    source_audit,
    toxicity,
)
from newsloom.llm.decontamination import find_contamination
from newsloom.llm.expressions import text_bytes
from newsloom.llm.lattice import PieceModel, read_piece_scores
from newsloom.llm.line_dedup import drop_common_lines
from newsloom.llm.prefix_trie import build_prefix_trie, node_report
from newsloom.llm.rows import in_fold, store
from newsloom.llm.sharding import assign_shards, text_shuffle_key, text_size
from newsloom.llm.simhash import group_near_duplicates
from newsloom.llm.substring_dedup import remove_repeated_words
from newsloom.llm.suffix_dedup import remove_repeated_bytes
from newsloom.llm.tables import (
    read_benchmark,
    read_conversations,
    read_documents,
    read_labels,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to the folder with {name}."
        )
    return os.path.join(directory, name)


_read_ranks = cache(bpe.ByteBpe.from_file)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> bpe.ByteBpe:
    """Load the multilingual byte-level BPE vocabulary, from ``$TOKENIZER_DIR`` by default."""
    return _read_ranks(_tokenizer_path(tokenizer_dir, RANK_FILE))


def train_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel | None:
    """Train a toxicity model on the corpus labels, holding out one fifth for testing."""
    labels = read_labels(spark, data_dir).filter(~in_fold(5, 0))
    return toxicity.learn_toxicity(read_documents(spark, data_dir), labels)


def _sha256(value: Column | str, alias: str) -> Column:
    return sha2(value, 256).alias(alias)


def _array_size(array_col: str, alias: str) -> Column:
    return size(array_col).cast("bigint").alias(alias)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and report digests of both results."""
    vocabulary = load_byte_vocabulary(tokenizer_dir)
    token_ids = col("token_ids")
    return bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        _array_size("token_ids", "n_tokens"),
        _sha256(bpe.pack(token_ids), "ids_sha256"),
        _sha256(bpe.decode(token_ids, vocabulary), "decoded_sha256"),
    )


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score all documents with subword lattice and unigram models trained on 90% of them."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(10, 0)
    counts = language_model.count_tokens(docs.filter(~held_out))
    pretrained = PieceModel(
        read_piece_scores(_tokenizer_path(tokenizer_dir, PIECE_FILE))
    )
    scored = language_model.lattice_score(
        docs, language_model.adapt_piece_model(pretrained, counts)
    )
    return language_model.unigram_score(scored, counts).select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and summarize each document's remaining text."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        *("doc_id", "n_bytes", "n_removed"),
        _array_size("removed_spans", "n_spans"),
        _sha256("kept_bytes", "kept_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by at least five documents and summarize the remaining text."""
    return drop_common_lines(read_documents(spark, data_dir)).select(
        *("doc_id", "n_lines"),
        _array_size("dropped_lines", "n_dropped"),
        _sha256("kept_text", "kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents sharing ten consecutive words with a benchmark item and report the matches."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return find_contamination(docs, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        _array_size("item_ids", "n_items"),
        _sha256(array_join("item_ids", ","), "items_sha256"),
        "contaminated",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster ID."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    grouped = group_near_duplicates(read_documents(spark, data_dir))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    predictions = language_id.identify_language(docs, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 80% of the labeled documents."""
    model = train_toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics, learn quality rules from the labels and flag documents to keep."""
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    statistics = store(quality.text_statistics(texts).drop("text"))
    rules = quality.learn_quality_rules(statistics, read_labels(spark, data_dir))
    return quality.apply_quality_rules(statistics, rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 35-word sequences and summarize each document's remaining text."""
    deduped = remove_repeated_words(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text", "kept_sha256")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts.

    The ``law`` column records that shards are balanced by bytes. Shard boundaries are recomputed
    when the shard count changes, so ``grown_shard`` (the assignment after adding a shard) is null.
    """
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        text_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        text_shuffle_key().alias("position"),
    )
    return assign_shards(doc_stats, n_shards, col("position"), col("size")).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank same-language sources and its ten most distinctive terms."""
    profiles = source_audit.profile_sources(read_documents(spark, data_dir))

    def format_part(part_name: str, df: DataFrame, item_col: str) -> DataFrame:
        return df.select(
            *(
                "lang",
                "source",
                lit(part_name).alias("part"),
                col(item_col).alias("item"),
            ),
            col("divergence").alias("value"),
            col("rank").cast("int"),
        )

    pairs = format_part("pair", source_audit.pair_divergences(profiles), "other_source")
    return pairs.union(
        format_part("term", source_audit.top_distinctive_terms(profiles), "term")
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix and the savings from sharing it."""
    return node_report(build_prefix_trie(read_conversations(spark, data_dir)))
