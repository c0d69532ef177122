import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import jobs, string_kernel
from newsloom.llm.string_kernel import KernelShape, LandmarkKernel
from newsloom.llm.toxicity import Training, learn_toxicity, score_toxicity
from tests.llm import plain
from tests.llm.samples import (
    make_documents_df,
    generate_text,
    read_parquet_tuples,
    rows,
)

# Synthetic insults used as test data.
INSULTS = ["blockhead", "numbskull", "halfwitch"]


def extract_features(word: str, shape: KernelShape) -> dict:
    padded, weights = f"^{word}$", Counter()
    for i, j, k in combinations(range(len(padded)), 3):
        if k - i - 2 <= shape.max_gaps:
            weights[padded[i], padded[j], padded[k]] += shape.decay ** (k - i - 2)
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def labels(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (i, generate_toxic_text(i, INSULTS) if i % 4 == 0 else generate_text(i, 60))
        for i in range(200)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(200)] + [
        (0, 1),
        (None, 1),
        (200, 1),
        (201, None),
    ]
    docs += [docs[0], (200, None), (201, "unjudged"), (None, "unnamed")]
    training_config = Training(max_docs=100, landmarks=32)
    return learn_toxicity(
        make_documents_df(spark, docs), labels(spark, label_rows), training_config
    )


@pytest.mark.parametrize("block", [1, 5, 1000])
def test_kernel_matches_reference_and_nystrom_map_reconstructs_it(monkeypatch, block):
    monkeypatch.setattr(string_kernel, "_BLOCK_CHARACTERS", block)
    shape = KernelShape()
    words = ["banana", "bandana", "ban", "b", "añana", "한국어"]
    vectors = [extract_features(word, shape) for word in words]
    cosines = [
        [sum(w * b.get(key, 0) for key, w in a.items()) for b in vectors]
        for a in vectors
    ]
    kernel = LandmarkKernel(pa.array(words), shape)
    matrix = kernel.matrix(pa.array(words))
    assert matrix == pytest.approx(np.array(cosines) ** shape.degree, abs=1e-5)
    features = matrix @ kernel.nystrom_map()
    assert features @ features.T == pytest.approx(matrix, abs=1e-4)


def test_flags_obfuscated_insults_but_not_clean_text(spark, model):
    obfuscated = [
        "BLOCKHEAD!",
        "b.l.o.c.k.h.e.a.d",
        "n u m b s k u l l",
        "numb5skull",
        "blocxkhead",
    ]
    docs = [
        (i, generate_toxic_text(500 + i, [word]))
        for i, word in enumerate([*obfuscated, "halfwiitch"])
    ]
    docs += [(-i, generate_text(500 + i, 60)) for i in range(1, 20)]
    scored = rows(
        score_toxicity(make_documents_df(spark, docs), model), "doc_id", "predicted"
    )
    assert all(predicted == (doc_id >= 0) for doc_id, predicted in scored)


def test_flags_insults_split_by_space_at_any_position(spark, model):
    split_insults = [
        f"{word[:pos]} {word[pos:]}" for word in INSULTS for pos in range(1, len(word))
    ]
    docs = [
        (i, generate_toxic_text(700 + i, [insult]))
        for i, insult in enumerate(split_insults)
    ]
    assert rows(score_toxicity(make_documents_df(spark, docs), model), "predicted") == [
        (1,)
    ] * len(docs)


def compute_reference_score(text: str, model) -> float:
    """Score lowercase text with short lines, joining runs of single letters into one word."""
    classifier, shape = model.machine, KernelShape()
    landmarks = {
        word: extract_features(word, shape)
        for word in classifier.kernel.landmarks.to_pylist()
    }

    def margin(word: str) -> float:
        features = extract_features(word, shape).items()
        cosines = [
            sum(w * landmark.get(key, 0) for key, w in features)
            for landmark in landmarks.values()
        ]
        return np.array(cosines) ** shape.degree @ classifier.weights

    insults = " ".join(
        f"^{word}$" for word in landmarks if margin(word) > -classifier.bias / 2
    )
    text = re.sub(r"(?<=\b\w) (?=\w\b)", "", text)
    margins = []
    for words in map(str.split, text.splitlines()):
        merge_gains = [
            margin(a + b) - margin(a) - margin(b)
            for a, b in zip(words, words[1:])
            if f"^{a}"[-3:] + f"{b}$"[:2] in insults
            and margin(a + b) > -classifier.bias / 2
        ]
        margins.append(
            sum(map(margin, set(words))) + max([0, *merge_gains]) + classifier.bias
        )
    hinge_sums = [
        sum(max(m - threshold, 0) for m in margins) for threshold in (-0.5, 0)
    ]
    log_features = map(math.log1p, [*hinge_sums, len(text.split()) / 100])
    return 1 / (
        1 + math.exp(-model.curve @ [np.clip(max(margins), -1, 1), *log_features, 1])
    )


def test_document_scores_match_reference(spark, model):
    rng = random.Random(0)
    clean_words = generate_text(0, 80).replace(".", "").lower().split()
    words = [
        *clean_words,
        "blockhead",
        "numb skull",
        "h alfwitch",
        "blocxkhead",
        "block\nhead",
    ]
    texts = [
        "\n".join(" ".join(rng.choices(words, k=8)) for _ in range(3))
        for _ in range(30)
    ]
    scored = rows(
        score_toxicity(make_documents_df(spark, list(enumerate(texts))), model),
        "doc_id",
        "score",
    )
    expected = [compute_reference_score(text, model) for text in texts]
    assert [score for _, score in sorted(scored)] == pytest.approx(expected, abs=1e-4)
    assert min(expected) < 0.5 < max(expected)


def test_edge_case_rows_are_non_toxic(spark, docs, model):
    actual = rows(
        score_toxicity(make_documents_df(spark, docs), model),
        "text",
        "score",
        "predicted",
        "extra",
    )
    assert len(actual) == len(docs)
    assert all(0 <= score < 0.5 and predicted == 0 for _, score, predicted, _ in actual)
    assert all(score == 0 for text, score, _, _ in actual if not plain.words(text))


@pytest.mark.parametrize("judged", [[], [(1, 1), (2, 1)]])
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, judged):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "other words")])
    scored_df = score_toxicity(docs_df, learn_toxicity(docs_df, labels(spark, judged)))
    assert rows(scored_df, "score", "predicted") == [(0.0, 0)] * 2


@pytest.mark.parametrize("texts", [("blockhead", "fine"), ("?", "!"), (" ", "\n")])
def test_minimal_training_set_produces_valid_scores(spark, texts):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    scored_df = score_toxicity(
        docs_df, learn_toxicity(docs_df, labels(spark, [(0, 1), (1, 0)]))
    )
    assert all(0 <= score <= 1 for (score,) in rows(scored_df, "score"))


def test_job_meets_recall_and_specificity_targets_on_holdout_set(spark, data_root):
    true_labels = dict(
        read_parquet_tuples(f"{data_root}/sf0.1/labels.parquet", "doc_id", "toxic")
    )
    actual = rows(jobs.toxicity_scores(spark, f"{data_root}/sf0.1"))
    assert all(
        held_out == (plain.assign_fold(i, 5) == 0) and p == (s >= 0.5)
        for i, held_out, s, p in actual
    )
    confusion_matrix = Counter(
        (true_labels[i], p)
        for i, held_out, _, p in actual
        if held_out and i in true_labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.99 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
