"""Queries that ingest, validate, split and encode subscriber data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
)

from holdfast.functions.text import DECIMAL, coerce_number, parse_number
from holdfast.models.features import check_target_leakage
from holdfast.models.preprocessor import (
    MAX_LEVELS,
    Imputer,
    Preprocessor,
    feature_audit,
    value_counts,
)
from holdfast.operators import lines, preparation, validation
from holdfast.operators.summaries import collect_parameters
from holdfast.plans.inputs import ATTRIBUTE_COLUMNS, load_train_subscribers
from holdfast.sources import group_files
from holdfast.sources.schemas import TABLE_SCHEMAS, NUMERIC_COLUMNS, SUBSCRIBER_FIELDS
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import latest, publish


def scan_subscriber_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = "subscriber_lines",
) -> DataFrame:
    """Parse each raw CSV line into a status and typed fields; also write out malformed lines."""
    raw_lines = (
        TableCatalog(spark, data_dir)
        .lines(source)
        .select("line_id", "file_name", "csv_line")
    )
    with publish(spark, output) as folder:
        malformed = raw_lines.where(lines.line_status() == "malformed")
        (folder / "malformed").write_table(malformed.distinct())
    parsed = lines.scan_lines(raw_lines.distinct())
    return parsed.select("line_id", "file_name", "status", *SUBSCRIBER_FIELDS)


def split_files_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write subscribers to CSV with headers, split by study group, and read them back."""
    table_schema = TABLE_SCHEMAS["subscribers"]
    subscribers = (
        TableCatalog(spark, data_dir).raw("subscribers").select(*table_schema.columns)
    )
    with publish(spark, output) as folder:
        group_files.write_groups(subscribers, folder / "subscribers")
    return group_files.read_groups(folder / "subscribers", table_schema.schema)


def dataset_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the subscriber table's lineage manifest to JSON and read it back."""
    tables = TableCatalog(spark, data_dir)
    levels = value_counts(
        preparation.filter_study_groups(tables.raw("subscribers"), "train"), numeric=()
    )
    feature_count = len(NUMERIC_COLUMNS) + levels.count()
    with publish(spark, output) as folder:
        manifest = preparation.build_manifest(
            tables.raw("subscribers"), "subscribers", feature_count
        )
        (folder / "manifest").write_json(manifest)
    return (
        (folder / "manifest")
        .read_json(preparation.MANIFEST_SCHEMA)
        .drop("input_name", "run_at")
    )


def survival_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's event indicator, duration and numeric total charges."""
    tables = TableCatalog(spark, data_dir)
    preparation.warn_on_missing_tenure(tables.raw("subscribers"))
    return tables.distinct(
        "subscribers",
        *preparation.targets(keep_negative=True),
        isnull("tenure").alias("tenure_missing"),
        coerce_number("total_charges").alias("total_billed"),
    )


def validate_cleaned(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations per rule for cleaned subscribers. If `strict`, raise on any violation."""
    subscribers = TableCatalog(spark, data_dir).raw("subscribers")
    cleaned = preparation.with_targets(subscribers, keep_negative=True)
    if strict:
        validation.CLEANED.enforce(cleaned)
    return validation.CLEANED.violations(cleaned)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70/15/15 split stratified by churn."""
    targets = preparation.with_targets(TableCatalog(spark, data_dir).raw("subscribers"))
    return preparation.stratified_split(
        targets.select("customer_id", "churned").distinct()
    )


def impute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values for all subscribers with the training split's medians and modes."""
    tables = TableCatalog(spark, data_dir)
    imputer = Imputer.fit(load_train_subscribers(tables, *ATTRIBUTE_COLUMNS))
    return imputer.fill(
        tables.distinct("subscribers", "study_group", *ATTRIBUTE_COLUMNS)
    )


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's non-zero features, indexed by the training vocabulary."""
    tables = TableCatalog(spark, data_dir)
    preprocessor = Preprocessor.fit(load_train_subscribers(tables, *ATTRIBUTE_COLUMNS))
    feature_name = get(lit(preprocessor.feature_names), "feature_index")
    return (
        preprocessor.fill(tables.distinct("subscribers", *ATTRIBUTE_COLUMNS))
        .select("customer_id", inline(preprocessor.entries()))
        .where(isnotnull("feature_index") & (col("feature_value") != 0))
        .select(
            "customer_id",
            "feature_index",
            feature_name.alias("feature"),
            "feature_value",
        )
    )


def feature_leakage_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report which models may use each feature. If `strict`, raise on CLV target leakage."""
    audit = feature_audit(
        load_train_subscribers(TableCatalog(spark, data_dir), *ATTRIBUTE_COLUMNS)
    )
    if strict:
        leaking_features = collect_parameters(
            audit.where("leaks"), "leaking features", MAX_LEVELS
        )
        check_target_leakage([row.feature for row in leaking_features])
    return audit


def encode_new_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prepared: str | None = None,
) -> DataFrame:
    """Encode delivered records with a saved preprocessor, which they never change.

    `prepared` is the output of an earlier preparation. Without it, a preprocessor is first fitted
    on the training subscribers and saved.
    """
    tables = TableCatalog(spark, data_dir)
    if prepared:
        folder = latest(spark, prepared, "saved preprocessor")
    else:
        with publish(spark, output) as folder:
            Preprocessor.fit(load_train_subscribers(tables, *ATTRIBUTE_COLUMNS)).save(
                folder
            )
    preprocessor = Preprocessor.load(folder)

    records = lines.text_records(
        tables.lines().select("line_id", "csv_line").distinct()
    )
    numeric_exprs = {name: parse_number(name, DECIMAL) for name in NUMERIC_COLUMNS}
    imputed = preprocessor.fill(records.withColumns(numeric_exprs))
    return imputed.withColumn("names", preprocessor.indicator_names()).select(
        "line_id",
        "customer_id",
        *NUMERIC_COLUMNS,
        array_join("names", "|").alias("indicators"),
        size(F.filter("names", isnull)).alias("unseen_levels"),
    )
