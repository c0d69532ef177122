"""Tests for evaluating multiple clustering settings in one similarity pass over a tile."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from newsloom.operators.density import measure_density
from newsloom.operators.kernels import Density, Tile, compute_normalized_weights


@pytest.mark.parametrize("seed", range(5))
def test_grid_processes_pairs_once_per_eps_and_matches_individual_runs(seed):
    rng = np.random.default_rng(seed)
    n_docs = 300
    doc_length = 8
    terms = rng.integers(0, 40, (n_docs, 1)) * 3 + rng.integers(
        0, 9, (n_docs, doc_length)
    )
    entries = compute_normalized_weights(
        np.repeat(np.arange(n_docs), doc_length), terms.ravel(), np.ones(130)
    )
    tile = Tile(np.arange(n_docs), *entries, copies=rng.choice([1, 1, 1, 3], n_docs))
    grid = list(product((0.2, 0.3, 0.4), (2, 4, 6)))

    with patch.object(
        Density, "add", autospec=True, side_effect=Density.add
    ) as add_spy:
        grid_results = measure_density(tile, grid)
    assert len({id(call.args[0]) for call in add_spy.call_args_list}) == 3

    for setting, actual in zip(grid, grid_results):
        (expected,) = measure_density(tile, [setting])
        assert expected.clusters().max() > 0
        assert actual.is_core().tolist() == expected.is_core().tolist()
        assert actual.clusters().tolist() == expected.clusters().tolist()
