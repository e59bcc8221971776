"""Tests for SetSketch, connected components and near-duplicate clustering."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quadtrail.llm import queries, sql
from quadtrail.llm.setsketch import JointLikelihood, merge_sketches, build_sketches
from quadtrail.llm.similarity import JaccardSimilarity
from tests.llm.corpus import generate_words


def generate_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def brute_force_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def test_sketches_are_mergeable_and_batch_independent():
    small_hashes = generate_hashes(0, 3)
    large_hashes = generate_hashes(1, 5000)
    small_sketch, empty_sketch, large_sketch, union_sketch = build_sketches(
        [
            small_hashes,
            small_hashes[:0],
            large_hashes,
            np.concatenate([large_hashes, small_hashes, small_hashes]),
        ],
        288,
    )
    assert (
        np.array_equal(merge_sketches(small_sketch, large_sketch), union_sketch)
        and not empty_sketch.any()
    )
    assert np.array_equal(build_sketches([small_hashes], 288)[0], small_sketch)


@pytest.mark.parametrize(
    ("shared", "only_one", "only_other"),
    [(4, 1, 0), (80, 10, 10), (800, 150, 50), (50, 30, 20)],
)
def test_estimate_maximizes_likelihood_and_approximates_true_jaccard(
    shared, only_one, only_other
):
    unions = [
        generate_hashes(seed, shared + only_one + only_other) for seed in range(200)
    ]
    left_sets = [union[: shared + only_one] for union in unions]
    right_sets = [union[only_one:] for union in unions]
    likelihood = JointLikelihood(
        build_sketches(left_sets, 288),
        build_sketches(right_sets, 288),
        np.array(len(left_sets[0])),
        np.array(len(right_sets[0])),
    )
    true_jaccard = shared / len(unions[0])
    estimates = likelihood.estimate()
    assert (
        estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
        and estimates.std() < 0.035
    )
    assert np.all(
        likelihood.log_likelihood(estimates)
        >= likelihood.log_likelihood(true_jaccard) - 1e-6
    )
    assert np.all(likelihood.allows(0.8) == (true_jaccard >= 0.8))


def test_verify_emits_spanning_tree_for_tile_of_near_duplicates():
    similarity, num_docs = JaccardSimilarity(), 50
    texts = pa.array(
        [" ".join([*generate_words(0, 200), str(doc_id)]) for doc_id in range(num_docs)]
    )
    columns = dict.fromkeys(["doc_id", "component", "party"], range(num_docs))
    columns |= dict.fromkeys(["band", "low", "high", "block"], [0] * num_docs)
    columns |= dict(
        zip(["text", "n_shingles", "registers"], [texts, *similarity.summarise(texts)])
    )
    assert len(similarity.verify(pa.table(columns))) == num_docs - 1


def test_rejects_lsh_bands_that_would_miss_pairs():
    with pytest.raises(ValueError, match="would miss"):
        JaccardSimilarity(threshold=0.4)
