"""Naive reference implementations of the exact operators. Each takes ``(doc_id, text)`` pairs."""

import base64
import hashlib
import math
import os
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import tiktoken
import xxhash

from newsloom.llm.jobs import RANK_FILE

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list:
    return [items[i : i + width] for i in range(len(items) - width + 1)]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(p for p in positions if p - 1 not in positions)
    return list(zip(starts, sorted(p + 1 for p in positions if p + 1 not in positions)))


def build_tiktoken_encoding() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_repeated_positions(sequences: list, width: int) -> list[set[int]]:
    """Return, per sequence, the positions covered by a window that occurs at least twice overall."""
    counts = Counter(
        hash(w) for sequence in sequences for w in windows(sequence, width)
    )
    positions = []
    for sequence in sequences:
        starts = {
            i for i, w in enumerate(windows(sequence, width)) if counts[hash(w)] > 1
        }
        positions.append(
            {
                p
                for start, end in positions_to_spans(starts)
                for p in range(start, end + width - 1)
            }
        )
    return positions


def repeated_bytes(docs, width: int) -> list[tuple]:
    """Return each document's ID, byte length, removed spans and remaining bytes."""
    encoded_texts = [(text or "").encode() for _, text in docs]
    return [
        (
            doc_id,
            len(raw),
            positions_to_spans(removed),
            bytes(b for i, b in enumerate(raw) if i not in removed),
        )
        for (doc_id, _), raw, removed in zip(
            docs, encoded_texts, find_repeated_positions(encoded_texts, width)
        )
    ]


def repeated_words(docs, width: int) -> list[tuple]:
    """Return each document's ID, word count, removed spans and remaining text."""
    tokenized = [tuple(words(text)) for _, text in docs]
    return [
        (
            doc_id,
            len(tokens),
            positions_to_spans(removed),
            " ".join(w for i, w in enumerate(tokens) if i not in removed),
        )
        for (doc_id, _), tokens, removed in zip(
            docs, tokenized, find_repeated_positions(tokenized, width)
        )
    ]


def common_lines(docs, min_docs: int, min_chars: int) -> list[tuple]:
    """Return each document's ID, line count, dropped line indices and remaining text."""
    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, text in docs:
        for line in lower(text).split("\n"):
            if (
                doc_id is not None
                and len(key := line.strip(string.whitespace)) >= min_chars
            ):
                doc_ids_by_line[key].add(doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        doc_id_sets = [
            doc_ids_by_line[lower(line).strip(string.whitespace)] for line in lines
        ]
        dropped = {
            i
            for i, ids in enumerate(doc_id_sets)
            if len(ids) >= min_docs and max(ids) != doc_id
        }
        kept_text = "\n".join(line for i, line in enumerate(lines) if i not in dropped)
        result.append((doc_id, len(lines), sorted(dropped), kept_text))
    return result


def contamination(docs, items, ngram_size: int) -> list[tuple]:
    """Return each document's ID, word count, matched spans and matched benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_ngram, result = defaultdict(set), []
    for item_id, text in items:
        for ngram in windows(tokenize(text), min(ngram_size, len(tokenize(text)) or 1)):
            item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        ngrams = (
            pair
            for width in widths
            for pair in enumerate(windows(tokenize(text), width))
        )
        matches = [(i, ngram) for i, ngram in ngrams if ngram in item_ids_by_ngram]
        hit_positions = {p for i, ngram in matches for p in range(i, i + len(ngram))}
        item_ids = {
            str(item)
            for _, ngram in matches
            for item in item_ids_by_ngram[ngram]
            if item is not None
        }
        result.append(
            (
                doc_id,
                len(tokenize(text)),
                positions_to_spans(hit_positions),
                sorted(item_ids),
            )
        )
    return result


def fingerprint(text: str | None) -> int:
    all_words = words(lower(text))
    shingles = windows(all_words, min(4, len(all_words) or 1))
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to its connected component, a single set shared by all its members."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_hamming_pairs(values, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_near_duplicates(docs) -> list[tuple]:
    """Return each document's ID, unsigned SimHash fingerprint and its component's minimum ID."""
    simhashes = [fingerprint(text) for _, text in docs]
    components = find_connected_components(
        set(simhashes), find_hamming_pairs(set(simhashes), 4)
    )
    ids_by_component = defaultdict(set)
    for (doc_id, _), simhash in zip(docs, simhashes):
        ids_by_component[min(components[simhash])].add(doc_id)
    return [
        (
            doc_id,
            simhash,
            min(ids_by_component[min(components[simhash])] - {None}, default=None),
        )
        for (doc_id, _), simhash in zip(docs, simhashes)
    ]


def compute_unigram_scores(docs, training_docs) -> list[tuple]:
    """Return each document's ID, token count, known token count, training token count and score."""
    counts = Counter(
        token for _, text in training_docs for token in [*words(lower(text)), None]
    )
    total, result = counts.total(), []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*words(lower(text)), None]]
        score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        result.append(
            (doc_id, len(token_counts), sum(c > 0 for c in token_counts), total, score)
        )
    return result


def compute_text_stats(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    all_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(all_words),
        sum(map(len, all_words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(find_repeated_positions([tuple(all_words)], 3)[0]),
    )
