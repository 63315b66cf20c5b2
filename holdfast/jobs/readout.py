"""Estimate how much a past offer reduced churn, overall and by contract and tenure.

Outputs: `readout`, and `propensity_overlap`, which checks whether every customer could have been
assigned to either treatment or control. Where overlap is lacking, the adjusted estimate relies
only on the churn outcome model.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from holdfast.models.effects import subgroup_effects, with_case_effects
from holdfast.models.preprocessor import Preprocessor
from holdfast.operators.diagnostics import propensity_overlap
from holdfast.plans.inputs import (
    ATTRIBUTE_COLUMNS,
    KEYS,
    OFFER_NUMERIC_COLUMNS,
    load_offer_cases,
)
from holdfast.session import run_concurrently
from holdfast.sources.schemas import CATEGORICAL_COLUMNS
from holdfast.sources.scratch import materialise, materialise_with_count
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import publish

log = logging.getLogger(__name__)

UNKNOWN = "unknown"
# Maps each tenure band to its inclusive lower bound in months.
TENURE_BANDS = {"0-11": 0, "12-35": 12, "36+": 36}

_SUBGROUPS = {"contract": "contract_group", "tenure": "tenure_band"}
_OUTCOME = ("treated", "churned")


def offer_readout_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the offer's raw and adjusted churn effect per subgroup, with 95% confidence intervals."""
    catalog = TableCatalog(spark, data_dir)
    outcome_columns = ("customer_id", *_OUTCOME, "market_competition")
    catalog.require(
        {"offer_outcomes": outcome_columns, "subscribers": (*KEYS, *ATTRIBUTE_COLUMNS)}
    )
    cases = _estimate_case_effects(load_offer_cases(catalog))
    effects = subgroup_effects(cases, {"overall": lit("all")} | _SUBGROUPS)
    with publish(spark, output) as folder:
        readout, overlap = run_concurrently(
            spark,
            lambda: (folder / "readout").write_csv(effects),
            lambda: (folder / "propensity_overlap")
            .write_json(propensity_overlap(cases))
            .first(),
        )
    if overlap.is_valid is False:
        pct_extreme = overlap.pct_below + overlap.pct_above
        log.warning(
            "the offer was all but certain or ruled out for %.1f%% of cases",
            pct_extreme,
        )
    return readout


def _tenure_band() -> Column:
    bands = reversed(TENURE_BANDS.items())
    return coalesce(
        *(when(col("tenure") >= start, b) for b, start in bands), lit(UNKNOWN)
    )


def _estimate_case_effects(cases: DataFrame) -> DataFrame:
    """Return each case's subgroups, outcome and estimated treatment effect.

    The models include the contract-by-tenure interaction (`cell`) as a categorical feature.
    """
    contract = coalesce("contract", lit(UNKNOWN))
    subgroups = {"contract_group": contract, "tenure_band": _tenure_band()}
    cases = cases.withColumns(subgroups).withColumn("cell", concat_ws("|", *subgroups))
    cases, row_count = materialise_with_count(cases)
    if row_count == 0:
        return cases.withColumns(dict.fromkeys(["propensity", "case_effect"], lit(0.0)))
    preprocessor = Preprocessor.fit(
        cases, OFFER_NUMERIC_COLUMNS, [*CATEGORICAL_COLUMNS, "cell"]
    )
    estimates = with_case_effects(
        preprocessor.fill(cases), preprocessor.complete_features
    )
    return materialise(
        estimates.select(*subgroups, *_OUTCOME, "propensity", "case_effect")
    )
