"""Schemas of the input tables."""

from typing import NamedTuple

# The billing system's subscriber fields, in file order.
SUBSCRIBER_FIELDS = {
    "customer_id": "string",
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection": "string",
    "tech_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
    "churn": "string",
}
ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
OPTIONAL_FIELDS = ("multiple_lines", *ADD_ONS, "total_charges")
REQUIRED_FIELDS = tuple(
    name for name in SUBSCRIBER_FIELDS if name not in OPTIONAL_FIELDS
)

NUMERIC_COLUMNS = ("monthly_charges", "senior_citizen", "tenure")
CATEGORICAL_COLUMNS = tuple(
    name
    for name in SUBSCRIBER_FIELDS
    if name not in ("customer_id", "total_charges", "churn", *NUMERIC_COLUMNS)
)

TREE_NODES = (
    "array<struct<source_column:string,category:string,threshold:double,"
    "if_true:int,if_false:int,if_missing:int,leaf_value:double>>"
)


class TableSchema(NamedTuple):
    """A table's column names and types. Rows with the same `key` are duplicates."""

    key: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


TABLE_SCHEMAS = {
    "subscribers": TableSchema(
        "customer_id", SUBSCRIBER_FIELDS | {"study_group": "string", "notes": "string"}
    ),
    "subscriber_lines": TableSchema(
        "line_id",
        {
            "line_id": "bigint",
            "file_name": "string",
            "exported_at": "timestamp",
            "received_at": "timestamp",
            "csv_line": "string",
        },
    ),
    "offer_outcomes": TableSchema(
        "customer_id",
        {
            "customer_id": "string",
            "treated": "int",
            "churned": "int",
            "market_competition": "double",
        },
    ),
    "uplift_scores": TableSchema(
        "score_id",
        {
            "score_id": "bigint",
            "customer_id": "string",
            "model_name": "string",
            "tau_hat": "double",
            "tau_se": "double",
            "scored_at": "timestamp",
            "received_at": "timestamp",
        },
    ),
    "clv_scores": TableSchema(
        "customer_id",
        {
            "customer_id": "string",
            "study_group": "string",
            "actual_clv": "double",
            "predicted_clv": "double",
        },
    ),
    "survival_backtest": TableSchema(
        "customer_id",
        {
            "customer_id": "string",
            "study_group": "string",
            "duration": "int",
            "churned": "int",
            "monthly_charges": "double",
            "risk": "double",
            "curve": "array<double>",
        },
    ),
    "uplift_backtest": TableSchema(
        "customer_id",
        {
            "customer_id": "string",
            "study_group": "string",
            "treated": "int",
            "churned": "int",
            "clv": "double",
            "true_uplift": "double",
            "propensity": "double",
            "s_score": "double",
            "dr_score": "double",
        },
    ),
    "campaign_requests": TableSchema(
        "request_id",
        {
            "request_id": "bigint",
            "received_at": "timestamp",
            "study_group": "string",
            "model_name": "string",
            "budget": "double",
        },
    ),
    "hazard_terms": TableSchema(
        "feature",
        {
            "feature": "string",
            "source_column": "string",
            "category": "string",
            "coefficient": "double",
            "train_mean": "double",
        },
    ),
    "saved_trees": TableSchema(
        "tree_id", {"tree_id": "bigint", "model_name": "string", "nodes": TREE_NODES}
    ),
}
