"""Tests for the offer readout against raw counts, matching within strata and a known effect."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import MissingInputError
from holdfast.jobs.readout import offer_readout_job
from tests import made_up

COMPARED_COLUMNS = [
    "dimension",
    "subgroup",
    "customers",
    "treated_customers",
    "raw_effect",
]


def confounded_readout(spark, _, output):
    """Run the readout on synthetic data confounded by internet service.

    The offer reduces churn by ten percentage points, but mostly goes to fibre customers, whose
    baseline churn is much higher.
    """
    rng = np.random.default_rng(0)
    subscribers = []
    outcomes = []
    for i in range(12_000):
        has_fibre = i % 2
        treated = int(rng.random() < (0.85 if has_fibre else 0.03))
        churned = int(rng.random() < 0.2 + 0.5 * has_fibre - 0.1 * treated)
        service = "Fiber optic" if has_fibre else "DSL"
        subscribers.append(made_up.make_subscriber(f"C{i}", internet_service=service))
        outcomes.append(
            {"customer_id": f"C{i}", "treated": treated, "churned": churned}
        )
    data_dir = made_up.write_tables(
        Path(output), subscribers=subscribers, offer_outcomes=outcomes
    )
    return offer_readout_job(spark, data_dir, output)


def test_missing_table_is_reported(spark, tmp_path):
    with pytest.raises(MissingInputError, match="table offer_outcomes"):
        offer_readout_job(spark, made_up.write_tables(tmp_path, subscribers=[]))
