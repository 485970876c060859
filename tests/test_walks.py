"""Tests that random-walk probabilities between terms match a dense matrix multiplication."""

import numpy as np
import pytest

from cinefold.operators import walks


@pytest.mark.parametrize("blocks", [1, 3])
def test_top_walk_targets_are_exact_and_blocks_are_not_shuffled(
    spark, plan_of, monkeypatch, blocks
):
    monkeypatch.setattr(walks, "PATHS_AT_ONCE", 200)
    rng, size = np.random.default_rng(2), 120
    popularity = 1 / np.arange(1, size + 1)
    weights = rng.random((size, size)) ** 4 * (
        rng.random((size, size)) < 150 * np.outer(popularity, popularity)
    )
    np.fill_diagonal(weights, 0)
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-300)
    rows = [
        (str(src), str(dst), float(transition_matrix[src, dst]))
        for src, dst in np.argwhere(transition_matrix)
    ]
    transitions_df = spark.createDataFrame(
        rows, "term string, related_term string, chance double"
    )

    targets_df = walks.find_top_walk_targets(transitions_df, 5, 1e-9, blocks)
    assert "Exchange" not in plan_of(targets_df)
    actual = {
        (int(src), int(dst)): probability
        for src, dst, probability in targets_df.collect()
    }
    expected = transition_matrix + transition_matrix @ transition_matrix
    np.fill_diagonal(expected, 0)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, rel=1e-12)
    top_pairs = {
        (src, dst)
        for src in range(size)
        for dst in np.argsort(-expected[src])[:5]
        if expected[src, dst]
    }
    assert top_pairs <= actual.keys()
