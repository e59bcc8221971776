"""SetSketch, a mergeable, locality-sensitive sketch of a set.

Every element draws an exponentially distributed value for each register. The register stores the
negated logarithm of the minimum, quantised to a 16-bit integer. Two sketches match in a register
with probability close to their sets' Jaccard similarity, and their element-wise maximum is the
sketch of the union.
See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021.
"""

from collections.abc import Sequence

import numpy as np

REGISTER_DTYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0


def build_sketches(hash_sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Build one row of registers for each array of 64-bit element hashes. An empty set gives all zeros.

    Each element draws increasing values with exponential spacings and assigns them to random
    registers. It stops once its values exceed the set's largest register minimum, so a set of n
    elements needs O(n + m log m) draws for m registers instead of n * m.
    """
    elements = np.concatenate([np.empty(0, np.uint64), *hash_sets])
    set_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hashes) for hashes in hash_sets]
    )
    minima = np.full((len(hash_sets), n_registers), np.inf)
    last_values = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draw_indices = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
        bits = _random_bits(elements, draw_indices)
        spacings = np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32) / (
            -RATE * n_registers
        )
        values = last_values + np.cumsum(spacings, axis=0)
        register_indices = set_indices * n_registers + (
            (bits & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), values.ravel())
        active = values[-1] < minima.max(axis=1)[set_indices]
        elements = elements[active]
        set_indices = set_indices[active]
        last_values = values[-1][active]
        n_drawn += len(draw_indices)
    return np.clip(
        np.floor(1 - np.log(minima) / np.log(BASE)), 0, np.iinfo(REGISTER_DTYPE).max
    ).astype(REGISTER_DTYPE)


def merge_sketches(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(one, other)


class JointLikelihood:
    """The likelihood of the Jaccard similarity, given pairs of sketches and the exact sizes of their non-empty sets.

    For sizes in the ratio u : v, where u + v = 1, and similarity J, a register of the first sketch
    is greater with probability u - vJ, less with probability v - uJ, and equal with probability J.
    This is the limit as the base approaches 1; the error at `BASE` is below 0.0003. Arguments
    follow NumPy broadcasting rules.
    """

    def __init__(
        self,
        one: np.ndarray,
        other: np.ndarray,
        one_size: np.ndarray,
        other_size: np.ndarray,
    ):
        self.registers = one.shape[-1]
        self.greater = np.count_nonzero(one > other, axis=-1)
        self.less = np.count_nonzero(one < other, axis=-1)
        self.equal = self.registers - self.greater - self.less
        self.u = one_size / (one_size + other_size)
        self.v = 1 - self.u

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity: the smaller root of the quadratic where the derivative is zero."""
        uv = self.u * self.v
        linear_coef = self.u**2 * (self.equal + self.less) + self.v**2 * (
            self.equal + self.greater
        )
        discriminant = np.maximum(
            linear_coef**2 - 4 * self.registers * self.equal * uv**2, 0
        )
        return (linear_coef - np.sqrt(discriminant)) / (2 * self.registers * uv)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed registers at the given similarity."""
        outcomes = (
            (self.equal, similarity),
            (self.greater, self.u - self.v * similarity),
            (self.less, self.v - self.u * similarity),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def allows(self, similarity: float, max_log_ratio: float = 12.0) -> np.ndarray:
        """Return whether each pair could be at least this similar, using a likelihood-ratio test.

        The default `max_log_ratio` gives a false negative rate below one in a million.
        """
        mle = self.estimate()
        return (mle >= similarity) | (
            self.log_likelihood(mle) - self.log_likelihood(similarity) <= max_log_ratio
        )


def _random_bits(seeds: np.ndarray, draw_indices: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 outputs at `draw_indices` for each seed, with one row per draw."""
    bits = seeds + ((draw_indices + 1) * 0x9E3779B97F4A7C15)[:, None]
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31
