"""Tests that themes, topics and related terms recover known structure in synthetic documents."""

import random

import numpy as np
import pytest

from newsloom.operators import themes
from newsloom.operators.components import NotConvergedError
from newsloom.plans import inputs
from tests.support import brute_force
from tests.support.builders import noun_doc
from tests.support.tables import write_tables

SUBJECTS = ("bank", "sport", "storm")


def generate_topic_documents(seed: int, size: int) -> list[dict]:
    """Generate single-subject documents, plus two duplicates and a few without usable nouns."""
    rng, rows = random.Random(seed), []
    for seq in range(size):
        subject = SUBJECTS[seq % 3]
        nouns = rng.sample([f"{subject}{n}" for n in range(25)], 12)
        rows.append(noun_doc(seq, [*nouns, None], keyword=subject))
    return (
        rows
        + rows[:2]
        + [noun_doc(-1, None), noun_doc(-2, [""]), noun_doc(-3, ["unique"])]
    )


def test_rarest_term_has_its_own_centroid_weight(spark, tmp_path):
    rows = generate_topic_documents(3, 90) + [
        noun_doc(100 + n, ["bank0", "bank1", "rarest"]) for n in range(5)
    ]
    documents = inputs.documents(spark, write_tables(tmp_path, noun_docs=rows))
    labels, model = themes.fit_themes(documents, n_themes=3)
    theme_by_seq = dict(labels.select("seq", "theme_id").collect())
    weights = dict(model.centres.collect())
    nouns = [row.nouns for row in documents.orderBy("seq").collect()]
    mean = 5 * brute_force.compute_unit_vectors(nouns, longest=1)[-1]["rarest"] / 35
    assert len(weights) == 76
    assert weights["rarest"] == pytest.approx(
        [mean * (n == theme_by_seq[100]) for n in range(3)]
    )


def test_fit_themes_raises_when_not_converged(spark, tmp_path):
    documents = inputs.documents(
        spark, write_tables(tmp_path, noun_docs=generate_topic_documents(3, 90))
    )
    with pytest.raises(NotConvergedError):
        themes.fit_themes(documents, n_themes=3, max_steps=1)
