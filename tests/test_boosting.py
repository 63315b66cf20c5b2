"""Test boosted tree training and saved tree scoring against row-by-row reference implementations."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import MissingInputError
from holdfast.jobs.score import score_job
from holdfast.models.features import Feature, treatment_features
from holdfast.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tests.made_up import make_subscriber, write_tables

FEATURES = treatment_features(
    [Feature("size"), *(Feature("plan", p) for p in "abc")], True
)


def traverse_tree(nodes: list[dict | None], row: dict) -> float:
    index = 0
    while index < len(nodes) and (node := nodes[index]):
        column = node["source_column"]
        if column is None:
            return (
                node["leaf_value"]
                if math.isfinite(node["leaf_value"] or math.nan)
                else 0
            )
        if column not in (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, "treated"):
            return 0
        value = row[column]
        threshold = math.nan if node["threshold"] is None else node["threshold"]
        if value is None or not (isinstance(value, str) or math.isfinite(value)):
            child_index = node["if_missing"]
        else:
            matches = (
                value == node["category"]
                if isinstance(value, str)
                else value <= threshold
            )
            child_index = node["if_true" if matches else "if_false"]
        if child_index is None or child_index <= index:
            return 0
        index = child_index
    return 0


def test_error_identifies_missing_models(spark, tmp_path):
    with pytest.raises(MissingInputError, match="table saved_trees"):
        score_job(spark, write_tables(tmp_path, subscribers=[]))
    write_tables(
        tmp_path, saved_trees=[{"tree_id": 1, "model_name": "clv", "nodes": []}]
    )
    with pytest.raises(MissingInputError, match="s_learner, dr_learner"):
        score_job(spark, str(tmp_path))
