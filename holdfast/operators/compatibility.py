"""Check that subscribers, uplift scores and value scores cover the same customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnotnull, struct, when

from holdfast.functions.numeric import finite_or_null
from holdfast.operators.reshaping import stack_variants
from holdfast.operators.scores import SCORE_COLUMNS, SCORE_ORDER


def check_input_compatibility(
    subscribers: DataFrame, score_log: DataFrame, value_scores: DataFrame
) -> DataFrame:
    """Count missing and invalid scores per study group and model, and assign a `status`.

    The status is `error` if a member has no uplift score, a member's CLV is null, or no member is
    usable. Other gaps, and value scores with no matching subscriber, produce a `warning`.
    """
    model = col("model_name")
    latest_score_aggs = [
        F.max(when(model == name, struct(*SCORE_ORDER, "tau_hat"))).alias(name)
        for name in SCORE_COLUMNS
    ]
    latest_scores = (
        score_log.where(model.isin(*SCORE_COLUMNS))
        .groupBy("customer_id")
        .agg(*latest_score_aggs)
    )
    members = subscribers.select("customer_id", struct("study_group").alias("member"))
    clv_records = value_scores.select(
        "customer_id", struct("study_group", "clv").alias("value")
    )
    customers = members.join(latest_scores, "customer_id", "left").join(
        clv_records, "customer_id", "full"
    )
    unpivoted = customers.select(
        coalesce("member.study_group", "value.study_group").alias("study_group"),
        "member",
        "value",
        stack_variants("model_name", "score", {name: name for name in SCORE_COLUMNS}),
    )

    is_member, has_score, has_value = (
        isnotnull(name) for name in ("member", "score", "value")
    )
    has_valid_score = isnotnull(finite_or_null("score.tau_hat"))
    has_valid_value = isnotnull("value.clv")
    conditions = {
        "members": is_member,
        "without_score": is_member & ~has_score,
        "bad_score": has_score & ~has_valid_score,
        "without_clv": ~has_value,
        "bad_clv": is_member & has_value & ~has_valid_value,
        "usable": has_valid_score & has_valid_value,
        "stray_clv": ~is_member,
    }
    counts = unpivoted.groupBy("study_group", "model_name").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    status = (
        when(expr("usable = 0 OR without_score + bad_clv > 0"), "error")
        .when(expr("bad_score + without_clv + stray_clv > 0"), "warning")
        .otherwise("ok")
    )
    return counts.where(col("members") > 0).withColumn("status", status)
