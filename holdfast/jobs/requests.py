"""Batch-process logged campaign planning requests using stored scores, without retraining.

Outputs: `results` (one row per request) and `rejected` (invalid requests with rejection reasons).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from holdfast.functions.numeric import is_finite, or_zero
from holdfast.operators import candidates, reporting, scores, selection
from holdfast.operators.candidates import CampaignRules
from holdfast.operators.skew import salt, salted_join, salt_bitmask
from holdfast.operators.validation import Rule, broken_rules
from holdfast.plans import inputs
from holdfast.plans.campaign import CAMPAIGN_INPUTS
from holdfast.session import run_concurrently
from holdfast.settings import DEFAULT_BUDGET, STUDY_GROUPS, UPLIFT_MODELS
from holdfast.sources.scratch import materialise, materialise_with_count
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import publish

_AUDIENCE = ["study_group", "model_name"]
_REQUEST_KEYS = [*_AUDIENCE, "budget"]


def optimize_requests_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Return each request's status and the metrics of its optimal campaign.

    The status is `rejected` for an invalid request, `fallback` if the budget cannot cover every
    segment, `unsolved` if the search exceeds the memory limit, and `complete` otherwise.
    """
    catalog = TableCatalog(spark, data_dir)
    required_columns = {
        name: CAMPAIGN_INPUTS[name] for name in ("uplift_scores", "clv_scores")
    }
    catalog.require(required_columns | {"campaign_requests": ["request_id"]})
    requests = validate_requests(catalog.declared("campaign_requests").distinct())

    latest_scores = scores.get_latest_learner_scores(catalog.raw("uplift_scores"))
    scored = latest_scores.join(
        inputs.load_customer_values(catalog, "study_group"), "customer_id"
    )
    eligible = candidates.filter_by_min_uplift(
        scores.unpivot_model_scores(scored, [*inputs.KEYS, "clv"]), rules
    )
    candidate_pool = candidates.add_offer_pricing(eligible, rules).where(
        candidates.is_profitable()
    )
    with publish(spark, output) as folder:
        results, _ = run_concurrently(
            spark,
            lambda: (folder / "results").write_table(
                answer_requests(requests, candidate_pool, rules)
            ),
            lambda: (folder / "rejected").write_table(
                requests.where(col("reasons") != "")
            ),
        )
    return results


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply the default model and budget, and list rule violations in `reasons` (empty if valid)."""
    group = col("study_group")
    budget = col("budget")
    rules = [
        Rule("study_group", "not_null", group.isNull()),
        Rule("study_group", "allowed", ~group.isin(*STUDY_GROUPS)),
        Rule("model_name", "allowed", ~col("model_name").isin(*UPLIFT_MODELS)),
        Rule("budget", "finite", ~is_finite(budget)),
        Rule("budget", "positive", budget <= 0),
    ]
    defaults = {
        "model_name": coalesce("model_name", lit("ensemble")),
        "budget": coalesce(budget, lit(float(DEFAULT_BUDGET))),
    }
    return requests.withColumns(defaults).withColumn("reasons", broken_rules(rules))


def answer_requests(
    requests: DataFrame,
    candidate_pool: DataFrame,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Solve each distinct (study group, model, budget) once and join the results to the requests."""
    is_valid = col("reasons") == ""
    request_salt = salt("request_id")
    distinct_requests = materialise(
        requests.where(is_valid).groupBy(_REQUEST_KEYS).agg(salt_bitmask(request_salt))
    )
    candidate_pool, candidate_count = materialise_with_count(candidate_pool)
    selected = selection.select(
        candidate_pool,
        distinct_requests.drop("salts"),
        by=_AUDIENCE,
        rules=rules,
        cheapest_first=True,
        size=candidate_count,
    )
    metric_columns = ("customers", "total_cost", "net_value", "roi")
    solutions = reporting.with_roi_metrics(selected.totals()).withColumnRenamed(
        "roi_ratio", "roi"
    )
    # Many requests share the same join key, so salt by request ID to mitigate skew.
    join_key = struct(*_REQUEST_KEYS)
    solutions = solutions.join(distinct_requests, _REQUEST_KEYS).select(
        join_key.alias("question"), "salts", "status", *metric_columns
    )
    joined = salted_join(
        requests, request_salt, solutions, [join_key == col("question")], "left"
    )
    # A key with no profitable candidates has no solution row; the empty selection is then optimal.
    status = when(is_valid, coalesce("status", lit("complete"))).otherwise("rejected")
    return joined.select(
        "request_id",
        status.alias("status"),
        *(when(is_valid, or_zero(name)).alias(name) for name in metric_columns),
    )
