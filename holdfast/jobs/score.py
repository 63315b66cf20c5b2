"""Batch scoring of current subscribers with previously saved models. No models are trained.

Outputs: `scores` and `value_predictions`, partitioned by study group, and `uplift_scores`,
partitioned by model and study group.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.uplift import UpliftModels
from holdfast.models.forest import SurvivalForest
from holdfast.models.hazards import HazardModel
from holdfast.models.preprocessor import Preprocessor
from holdfast.models.trees import delivered_models
from holdfast.models.value import ValueModel
from holdfast.operators import scores
from holdfast.plans.inputs import ATTRIBUTE_COLUMNS, KEYS, with_competition
from holdfast.session import run_concurrently
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import latest, publish

_BY = ["study_group"]


def score_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    value_models: str | None = None,
    uplift_models: str | None = None,
) -> DataFrame:
    """Return every subscriber's predicted value and uplift scores, without training.

    Models are loaded from the `saved_trees` table by default. If `value_models` and `uplift_models`
    point to the outputs of a value job and an uplift job, those models are used instead, and the
    Cox and survival forest churn risks are added.
    """
    if bool(value_models) != bool(uplift_models):
        raise ValueError("name both the value models and the uplift models, or neither")
    tables = TableCatalog(spark, data_dir)
    tree_inputs = (
        {} if value_models else {"saved_trees": ("tree_id", "model_name", "nodes")}
    )
    tables.require({"subscribers": (*KEYS, *ATTRIBUTE_COLUMNS)} | tree_inputs)
    subscribers = tables.distinct("subscribers", *_BY, *ATTRIBUTE_COLUMNS)
    if value_models:
        scored = _score_with_job_models(
            tables, subscribers, value_models, uplift_models
        )
    else:
        scored = _score_with_pretrained_trees(tables, subscribers)

    with publish(spark, output) as folder:
        stored = (folder / "scores").write_table(scored, _BY)
        value_df = stored.select(*KEYS, "predicted_clv")
        uplift_df = scores.unpivot_model_scores(stored, KEYS)
        run_concurrently(
            spark,
            lambda: (folder / "value_predictions").write_table(value_df, _BY),
            lambda: (folder / "uplift_scores").write_table(
                uplift_df, ["model_name", *_BY]
            ),
        )
    return stored


def _score_with_pretrained_trees(
    tables: TableCatalog, subscribers: DataFrame
) -> DataFrame:
    model_names = ["clv", "s_learner", "dr_learner"]
    clv_model, s_learner, dr_learner = delivered_models(
        tables.raw("saved_trees"), model_names
    )
    return subscribers.select(
        *KEYS,
        clv_model.prediction_if(treated=0).alias("predicted_clv"),
        (s_learner.prediction_if(treated=0) - s_learner.prediction_if(treated=1)).alias(
            "s_score"
        ),
        dr_learner.prediction_if(treated=0).alias("dr_score"),
    ).withColumn("tau_hat", scores.blend_scores())


def _score_with_job_models(
    tables: TableCatalog, subscribers: DataFrame, value_models: str, uplift_models: str
) -> DataFrame:
    """Score subscribers with the models saved by the value and uplift jobs.

    The jobs impute missing values differently, so each starts from the unimputed subscribers.
    """
    value_folder = latest(tables.spark, value_models, "saved value model")
    uplift = UpliftModels.load(
        latest(tables.spark, uplift_models, "saved uplift model")
    )
    predictions = ValueModel.load(value_folder / "value_model").predict(
        Preprocessor.load(value_folder).fill(subscribers)
    )
    value_df = predictions.select(
        *KEYS,
        HazardModel.load(value_folder / "cox").risk().alias("cox_risk"),
        SurvivalForest.load(value_folder / "forest").risk().alias("forest_risk"),
        "predicted_clv",
    )
    uplift_df = uplift.score(with_competition(subscribers, tables))
    uplift_df = uplift_df.select("customer_id", "s_score", "dr_score", "tau_hat")
    return value_df.join(uplift_df, "customer_id")
