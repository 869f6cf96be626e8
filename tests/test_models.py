"""Tests for dataset splits and classifiers on synthetic daily data where only ``signal`` is predictive."""

import random

import numpy as np
import pytest
from bathecast.models import newton
from tests.support import brute_force
from tests.support.rows import column, create_daily_series

FEATURES = ["signal", "noise", "constant", "empty"]


def create_labelled_df(spark, num_rows: int):
    rng = random.Random(0)
    signal = [rng.gauss(1000, 50) for _ in range(num_rows)]
    return create_daily_series(
        spark,
        pos_neg=[float(value + rng.gauss(0, 15) > 990) for value in signal],
        signal=signal,
        noise=[rng.choice([None, rng.random(), rng.random()]) for _ in signal],
        constant=[0.1] * num_rows,
        empty=[None] * num_rows,
        entro_mean=signal,
    )


@pytest.mark.parametrize("scale", [1e-3, 1, 1e4])
@pytest.mark.parametrize("rows", [2, 12, 400])
def test_newton_converges_even_on_separable_data(scale, rows):
    rng = np.random.default_rng(rows)
    features = rng.normal(size=(rows, 8)) * scale
    labels = np.arange(rows) % 2.0
    weights = rng.uniform(0.2, 1, rows)
    coefficients = newton.minimize(
        lambda params: newton.compute_loss_and_derivatives(
            features, labels, weights, params
        ),
        8,
    )
    residuals = weights * (
        brute_force.sigmoid(coefficients[0] + features @ coefficients[1:]) - labels
    )
    assert np.r_[
        residuals.sum(), features.T @ residuals + coefficients[1:]
    ] == pytest.approx(0, abs=1e-8)
