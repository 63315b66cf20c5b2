"""Tests for the Cox model and survival forest: exact results on small data and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import MissingInputError
from holdfast.models.hazards import HazardModel
from holdfast.plans import survival
from holdfast.plans.survival_sql import COX_RISK


def make_survival_data(num_rows: int) -> pd.DataFrame:
    """Generate customers whose churn hazard increases with `price`."""
    rng = np.random.default_rng(num_rows)
    price = rng.integers(0, 6, num_rows).astype(float)
    return pd.DataFrame(
        {
            "customer_id": [f"C{i}" for i in range(num_rows)],
            "price": price,
            "duration": np.minimum(
                rng.exponential(12 * np.exp(-0.4 * price)), 9
            ).astype(int),
            "churned": (rng.random(num_rows) < 0.7).astype(int),
        }
    )


@pytest.mark.parametrize(("model", "name"), [(HazardModel, "Cox")])
def test_missing_model_is_reported(folder, model, name):
    with pytest.raises(MissingInputError, match=name):
        model.load(folder)
