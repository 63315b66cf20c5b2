"""Tests for fitting, tuning, saving and loading the models as `pyspark.ml` pipeline stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import TrainValidationSplit

from holdfast.models.estimators import (
    BoostedRegression,
    CoxRegression,
    DenseFeatures,
    RandomSurvivalForest,
    SparseFeatures,
)
from holdfast.operators.preparation import targets
from holdfast.sources.tables import TableCatalog

COLUMNS = {
    "numericCols": ["monthly_charges"],
    "categoricalCols": ["contract", "payment_method"],
}
SCORES = ["dense_risk", "sparse_risk", "forest_risk", "months", "prediction"]


def customers(spark, data_dir):
    columns = (
        "study_group",
        *targets(),
        *COLUMNS["numericCols"],
        *COLUMNS["categoricalCols"],
    )
    return TableCatalog(spark, data_dir).distinct("subscribers", *columns).checkpoint()


def pipeline_round_trip(spark, data_dir, output):
    """Return a fitted pipeline's predictions before and after saving and reloading it.

    Covers every library stage and one built-in Spark stage, and also reloads the unfitted pipeline.
    """
    stages = [
        DenseFeatures(**COLUMNS),
        SparseFeatures(**COLUMNS, outputCol="sparse"),
        CoxRegression(regParam=0.3, predictionCol="dense_risk"),
        CoxRegression(regParam=0.3, predictionCol="sparse_risk", featuresCol="sparse"),
        RandomSurvivalForest(
            settings={"trees": 5, "depth": 3}, predictionCol="forest_risk"
        ),
        BoostedRegression(
            settings={"rounds": 30}, labelCol="duration", predictionCol="months"
        ),
        LogisticRegression(labelCol="churned", maxIter=3),
    ]
    Pipeline(stages=stages).save(f"{output}/unfitted")
    df = customers(spark, data_dir)
    model = Pipeline.load(f"{output}/unfitted").fit(df.where("study_group = 'train'"))
    model.save(f"{output}/fitted")
    vectors = [vector_to_array(name).alias(name) for name in ("features", "sparse")]
    original_df = model.transform(df).select(*df.columns, *vectors, *SCORES)
    reloaded_df = PipelineModel.load(f"{output}/fitted").transform(df)
    reloaded_scores_df = reloaded_df.selectExpr(
        "customer_id", f"array({', '.join(SCORES)}) AS again"
    )
    return original_df.join(reloaded_scores_df, "customer_id")


def test_train_validation_split_selects_best_settings(spark, tiny_tables):
    regressor = BoostedRegression(labelCol="monthly_charges")
    tuned_model = TrainValidationSplit(
        estimator=Pipeline(stages=[DenseFeatures(**COLUMNS), regressor]),
        estimatorParamMaps=[
            {regressor.settings: {"rounds": rounds}} for rounds in (1, 40)
        ],
        evaluator=RegressionEvaluator(labelCol="monthly_charges"),
        seed=1,
    ).fit(customers(spark, tiny_tables))
    assert tuned_model.bestModel.stages[1].fitted.tree_count == 40


def test_tree_estimator_requires_dense_features_column(spark, tiny_tables):
    with pytest.raises(ValueError, match="DenseFeatures"):
        RandomSurvivalForest(featuresCol="contract").fit(customers(spark, tiny_tables))
