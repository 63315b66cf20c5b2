"""Tests for cleaning, validating, splitting and encoding subscriber data."""

import math

import pandas as pd
import pytest

from holdfast.errors import InvalidDataError, MissingInputError
from holdfast.jobs.merge import subscriber_merge
from holdfast.models.features import feature_array
from holdfast.models.preprocessor import Imputer, Preprocessor
from holdfast.operators.preparation import compute_fingerprint, with_targets
from holdfast.operators.summaries import create_local_dataframe
from holdfast.plans import preparation
from holdfast.sources.schemas import TABLE_SCHEMAS
from tests.compare import collect_by_key
from tests.made_up import make_csv_record, make_line, make_subscriber, write_tables

FOUR_SUBSCRIBERS = [
    make_subscriber("a", tenure=2, monthly_charges=20.0, contract="Two year"),
    make_subscriber(
        "b", tenure=9, monthly_charges=math.inf, churn="Yes", contract="One year"
    ),
    make_subscriber("c", tenure=40, monthly_charges=45.0, contract=None),
    make_subscriber("d", tenure=None, monthly_charges=None, churn="YES", contract=None),
]


def table(spark, name: str, rows: list[dict]):
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS[name].schema)


def assert_split_is_stratified(pdf: pd.DataFrame) -> None:
    assert pdf.customer_id.is_unique
    for _, stratum in pdf.groupby("churned"):
        n_holdout = math.ceil(3 * len(stratum) / 10)
        expected = {
            "train": len(stratum) - n_holdout,
            "val": n_holdout // 2,
            "test": n_holdout - n_holdout // 2,
        }
        assert stratum.split.value_counts().to_dict() == expected


def test_missing_tenure_defaults_to_zero_with_warning(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, subscribers=FOUR_SUBSCRIBERS * 2)
    actual = (
        preparation.survival_targets(spark, data_dir).orderBy("customer_id").collect()
    )
    assert [(row.churned, row.duration) for row in actual] == [
        (0, 2),
        (1, 9),
        (0, 40),
        (1, 0),
    ]
    assert "1 customers have no tenure" in caplog.text


def test_strict_validation_reports_all_violations(spark, tmp_path):
    data_dir = write_tables(tmp_path, subscribers=FOUR_SUBSCRIBERS)
    error_pattern = r"tenure:not_null in 1 rows \(first d\).*monthly_charges:not_null.*churn:allowed"
    with pytest.raises(InvalidDataError, match=error_pattern):
        preparation.validate_cleaned(spark, data_dir, strict=True)


def test_preprocessor_imputes_and_encodes(spark, folder, any_size):
    train_df = table(spark, "subscribers", FOUR_SUBSCRIBERS)
    columns = (["monthly_charges", "tenure"], ["contract", "notes"])
    Preprocessor.fit(train_df, *columns).save(folder)
    fitted = Preprocessor.load(folder)
    assert Imputer.fit(train_df, *columns) == Imputer(fitted.medians, fitted.modes)
    assert fitted.medians == {"monthly_charges": 32.5, "tenure": 9}
    assert fitted.modes == {"contract": "One year", "notes": None}
    assert fitted.feature_names[2:] == ["contract_One year", "contract_Two year"]

    new_df = table(
        spark,
        "subscribers",
        [FOUR_SUBSCRIBERS[3], make_subscriber("e", contract="one year")],
    )
    encoded = fitted.fill(new_df).select(feature_array(fitted.features)).collect()
    assert [row[0] for row in encoded] == [[32.5, 9, 1, 0], [50, 12, 0, 0]]


def test_missing_preprocessor_is_reported(spark, tiny_tables, tmp_path):
    with pytest.raises(MissingInputError, match="saved preprocessor"):
        preparation.encode_new_lines(spark, tiny_tables, prepared=str(tmp_path))


def test_leakage_audit_rejects_category_containing_tenure(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, subscribers=[make_subscriber("a", contract="long tenure")]
    )
    with pytest.raises(InvalidDataError, match="contract_long tenure"):
        preparation.feature_leakage_audit(spark, data_dir, strict=True)


def test_fingerprint_detects_changes_and_ignores_row_order(spark):
    def hash_rows(*rows) -> str:
        return compute_fingerprint(spark.createDataFrame(rows, "a string, b string"))

    row1, row2 = ("x", None), ("y", "z")
    assert hash_rows(row1, row2) == hash_rows(row2, row1)
    variants = [
        (row1, row2),
        (row1,),
        (row1, row2, row2, row2),
        ((None, "x"), row2),
        (row1, ("yz", "")),
    ]
    assert len({hash_rows(*rows) for rows in variants}) == len(variants)


def test_preprocessor_rejects_high_cardinality_at_any_size(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr("holdfast.models.preprocessor.MAX_LEVELS", 3)
    df = spark.range(4).selectExpr("id", "string(id) AS plan")
    assert len(Preprocessor.fit(df.limit(3), ["id"], ["plan"]).features) == 4
    with pytest.raises(InvalidDataError, match="more than 3 levels"):
        Preprocessor.fit(df, ["id"], ["plan"])


def test_merge_handles_out_of_order_batches_and_is_atomic(spark, tmp_path, folder):
    newer_batch = [
        make_line(1, make_csv_record("a", tenure=30), week=2),
        make_line(2, make_csv_record("new"), week=2),
    ]
    older_batch = [
        make_line(3, make_csv_record("a", tenure=20), week=1),
        make_line(4, make_csv_record("b"), week=1),
    ]

    def merge_batch(name: str, batch: list[dict]) -> dict:
        tables = {"subscribers": FOUR_SUBSCRIBERS[:3], "subscriber_lines": batch}
        merged_df = subscriber_merge(
            spark, write_tables(tmp_path / name, **tables), folder.path
        )
        return collect_by_key(merged_df, "customer_id")

    merge_batch("first", newer_batch)
    merged = merge_batch("second", older_batch)
    assert {
        key: (r["origin"], r["tenure"], r["study_group"]) for key, r in merged.items()
    } == {
        "a": ("updated", 30, "train"),
        "b": ("updated", 12, "train"),
        "c": ("kept", 40, "train"),
        "new": ("inserted", 12, None),
    }
    # Add a corrupt Parquet file to make the next merge fail.
    (tmp_path / "second" / "subscriber_lines.parquet" / "part-9.parquet").write_text(
        "damaged"
    )
    with pytest.raises(Exception, match="part-9"):
        merge_batch("second", [make_line(5, make_csv_record("c"), week=3)])
    assert merge_batch("again", newer_batch) == merged
