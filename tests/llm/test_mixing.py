"""Tests for temperature-based source mixing."""

import numpy as np
import pytest

from quadtrail.llm import queries
from quadtrail.llm.mixing import MixTarget, choose_exponent

SIZES = np.array([9000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)


def compute_tempered_weights(target):
    tempered_sizes = SIZES ** choose_exponent(SIZES, ONE_EACH, target)
    return tempered_sizes / tempered_sizes.sum()


def entropy(weights):
    return -(weights @ np.log(weights)) / np.log(len(weights))


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    assert entropy(
        compute_tempered_weights(MixTarget(0.8, max_epochs=100))
    ) == pytest.approx(0.8)
    capped_weights = compute_tempered_weights(MixTarget(0.8, max_epochs=4))
    assert entropy(capped_weights) < 0.8 and capped_weights[2] * SIZES.sum() / SIZES[
        2
    ] == pytest.approx(4)
    assert compute_tempered_weights(MixTarget(0.1)) == pytest.approx(
        SIZES / SIZES.sum()
    )
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=2, budget_share=3)
