"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pandas as pd
import pytest

from holdfast.streaming import repeats, scores, subscribers
from holdfast.streaming.runner import StreamOptions
from tests import made_up
from tests.compare import assert_same_rows, run_sql

WEEKLY_ACTIVITY = """
SELECT model_name, date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE AS week_start,
       count(*) AS scores, count(*) - count(tau) AS bad_scores, avg(tau) AS mean_tau,
       100 * avg((tau < 0)::INT) AS negative_pct, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT *, if(isfinite(tau_hat), tau_hat, NULL) AS tau FROM uplift_scores)
GROUP BY model_name, week_start"""


def assert_result_matches_sql(result, sql: str) -> None:
    assert_same_rows(
        result.table.to_pylist(), run_sql(sql, result.data_dir).to_pylist()
    )


@pytest.mark.parametrize("pace", [StreamOptions(), StreamOptions(files_per_batch=1)])
def test_stream_deduplicates_without_dropping_late_rows(spark, tmp_path, folder, pace):
    def ingest_batch(*weeks: int) -> list[int]:
        rows = [
            made_up.make_line(week, made_up.make_csv_record("a"), week)
            for week in weeks
        ]
        data_dir = made_up.write_tables(
            tmp_path, subscriber_lines=rows, hazard_terms=[]
        )
        risks_df = subscribers.stream_risk_scoring(spark, data_dir, folder.path, pace)
        return sorted(row.line_id for row in risks_df.collect())

    assert ingest_batch(0, 5, 5) == [0, 5]
    assert ingest_batch(0, 1, 1, 5, 6) == [0, 1, 5, 6]


def test_bitmaps_distinguish_adjacent_negative_and_extreme_ids(spark):
    def make_ids_df(ids: list[int]):
        return spark.createDataFrame(pd.DataFrame({"id": ids}))

    seen_ids = [-(2**63), -65, -1, 0, 63, 128, 2**63 - 1]
    new_ids = [-64, -2, 1, 31, 64, 127, 2**63 - 2]
    bitmaps_df = repeats.merged_bitmaps(
        repeats.build_key_bitmaps(make_ids_df(seen_ids), "id")
    )
    batch_df = make_ids_df(2 * (seen_ids + new_ids))
    assert (
        sorted(
            row.id
            for row in repeats.deduplicate_batch(batch_df, "id", bitmaps_df).collect()
        )
        == new_ids
    )
    assert repeats.deduplicate_batch(batch_df.limit(0), "id", bitmaps_df).count() == 0


def test_consecutive_ids_use_one_bitmap_row_per_block(spark):
    bitmaps_df = repeats.merged_bitmaps(
        repeats.build_key_bitmaps(spark.range(6_400), "id")
    )
    assert sorted(bitmaps_df.collect()) == [(block, -1) for block in range(100)]
