"""Brute-force reference implementations, suitable only for small inputs."""

import math
import re
from collections import Counter
from itertools import combinations


def compute_unit_vectors(
    documents: list[list], min_df: int = 5, longest: int = 5
) -> list[dict]:
    term_counts = []
    for nouns in documents:
        tokens = re.findall(
            r"\w{2,}", " ".join(n for n in nouns if n is not None).lower()
        )
        spans = (
            (i, i + n)
            for n in range(1, longest + 1)
            for i in range(len(tokens) - n + 1)
        )
        term_counts.append(Counter(" ".join(tokens[start:end]) for start, end in spans))
    doc_freq = Counter(term for terms in term_counts for term in terms)
    vectors = []
    for terms in term_counts:
        tfidf = {
            term: n * (math.log((1 + len(documents)) / (1 + doc_freq[term])) + 1)
            for term, n in terms.items()
            if doc_freq[term] >= min_df
        }
        norm = math.hypot(*tfidf.values())
        vectors.append({term: weight / norm for term, weight in tfidf.items()})
    return vectors


def similar_pairs(
    documents: list[list[str | None]], threshold: float
) -> dict[tuple, float]:
    pairs = {}
    for (i, a), (j, b) in combinations(enumerate(compute_unit_vectors(documents)), 2):
        cosine = sum(weight * b.get(term, 0.0) for term, weight in a.items())
        if cosine >= threshold - 1e-9:
            pairs[i, j] = cosine
    return pairs


def dbscan(n_points: int, pairs, min_samples: int) -> list[tuple[int, str]]:
    """Return each point's cluster label and type, expanding clusters in core point order."""
    neighbors = [set() for _ in range(n_points)]
    for a, b in pairs:
        neighbors[a].add(b)
        neighbors[b].add(a)
    is_core = [
        len(adjacent | {point}) >= min_samples
        for point, adjacent in enumerate(neighbors)
    ]
    labels, cluster = [-1] * n_points, 0
    for seed in range(n_points):
        if is_core[seed] and labels[seed] == -1:
            stack = [seed]
            while stack:
                point = stack.pop()
                if labels[point] == -1:
                    labels[point] = cluster
                    stack.extend(neighbors[point] if is_core[point] else ())
            cluster += 1
    point_types = (
        "core" if c else "border" if label >= 0 else "noise"
        for c, label in zip(is_core, labels)
    )
    return list(zip(labels, point_types))
