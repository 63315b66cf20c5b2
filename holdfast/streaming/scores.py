"""Streaming jobs over the scoring service's log, which has late, duplicate and out-of-order rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.operators import candidates, scores
from holdfast.operators.candidates import CampaignRules
from holdfast.plans.inputs import cached_values
from holdfast.sources.folders import Folder
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.scratch import resolve_output_folder
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import VersionStore
from holdfast.streaming.repeats import publish_deduplicated_batches
from holdfast.streaming.runner import StreamOptions, publish_batches


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the latest score per customer and model into a table, and return the table."""
    score_log = TableCatalog(spark, data_dir).stream(
        "uplift_scores", pace.files_per_batch
    )
    table = KeyedTable(
        VersionStore(resolve_output_folder(spark, output)), scores.latest_scores
    )
    publish_batches(score_log.drop("received_at"), table.versions, table.upsert, pace)
    return table.read()


def stream_campaign_pool(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Maintain and return the size, cost and value of the profitable audience per segment."""
    tables = TableCatalog(spark, data_dir)
    score_log = tables.stream("uplift_scores", pace.files_per_batch).drop("received_at")
    versions = VersionStore(resolve_output_folder(spark, output))
    table = KeyedTable(versions, scores.latest_scores, bucket_by="customer_id")
    with cached_values(tables) as customer_values:
        refresh = _CampaignPoolAggregator(table, customer_values, rules).refresh
        publish_batches(
            score_log.where(score_log.model_name == "dr_learner"),
            table.versions,
            refresh,
            pace,
        )
    return (table.versions.latest("campaign pool") / "pool").read_table("campaign pool")


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain and return weekly volume, reach and score metrics for each model."""
    versions = VersionStore(resolve_output_folder(spark, output))
    score_log = TableCatalog(spark, data_dir).stream(
        "uplift_scores", pace.files_per_batch
    )

    def write_batch(staging_dir: Folder, batch: DataFrame) -> None:
        sums = scores.aggregate_weekly_scores(batch)
        if versions.next_number():
            previous_sums = (versions.latest() / "weekly_sums").read_table(
                "weekly sums"
            )
            sums = scores.merge_weekly_aggregates(sums, previous_sums)
        sums = (staging_dir / "weekly_sums").write_table(sums)
        (staging_dir / "weekly_activity").write_table(
            scores.summarise_weekly_activity(sums)
        )

    publish_deduplicated_batches(
        score_log.drop("tau_se", "received_at"), "score_id", versions, write_batch, pace
    )
    return (versions.latest("weekly activity") / "weekly_activity").read_table(
        "weekly activity"
    )


@dataclass
class _CampaignPoolAggregator:
    """Incrementally aggregates the latest scores by segment, writing `pool` with every batch.

    Each batch retracts its customers' previous contributions and adds their new ones. It reads
    only those customers' buckets of the stored scores and shuffles no other customers' rows.

    Totals are fully recomputed at each snapshot, to stop rounding errors from accumulating, and
    in the first batch of a run, since values or rules may have changed between runs.
    """

    table: KeyedTable
    values: DataFrame
    rules: CampaignRules
    sums: DataFrame | None = None

    def refresh(self, staging_dir: Folder, batch: DataFrame) -> None:
        snapshot = self.table.upsert(staging_dir, batch)
        contributions = (
            self._updated(batch) if snapshot is None else self._contributions(snapshot)
        )
        agg_exprs = [
            F.sum(name).alias(name)
            for name in ("customers", "total_cost", "total_value")
        ]
        sums = (
            contributions.groupBy("segment").agg(*agg_exprs).where(col("customers") > 0)
        )
        net_value = col("total_value") - col("total_cost")
        stored_pool = (staging_dir / "pool").write_table(
            sums.withColumn("net_value", net_value)
        )
        self.sums = stored_pool.drop("net_value")

    def _updated(self, batch: DataFrame) -> DataFrame:
        if self.sums is None:
            all_scores = batch.unionByName(self.table.stored_rows())
            return self._contributions(scores.latest_scores(all_scores))
        previous_scores = self.table.stored_rows_like(batch)
        retractions = self._contributions(
            scores.latest_scores(previous_scores), sign=-1
        )
        additions = self._contributions(
            scores.latest_scores(batch.unionByName(previous_scores))
        )
        return self.sums.unionByName(retractions).unionByName(additions)

    def _contributions(self, scores_df: DataFrame, sign: int = 1) -> DataFrame:
        eligible = candidates.filter_by_min_uplift(scores_df, self.rules).join(
            self.values, "customer_id"
        )
        profitable = candidates.add_offer_pricing(eligible, self.rules).where(
            candidates.is_profitable()
        )
        return profitable.select(
            "segment",
            lit(sign).alias("customers"),
            (sign * col("treatment_cost")).alias("total_cost"),
            (sign * col("incremental_value")).alias("total_value"),
        )
