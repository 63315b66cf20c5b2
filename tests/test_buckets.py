"""Tests for bucketed tables: round trips, bucket pruning and shuffle avoidance."""

import json
import os
from pathlib import Path

import pytest
from holdfast.sources import buckets
from holdfast.sources.buckets import BucketedTable, WantedKeys
from holdfast.sources.tables import TableCatalog
from holdfast.streaming.scores import stream_campaign_pool
from holdfast.streaming.scores_sql import CAMPAIGN_POOL
from tests.compare import assert_same_rows, collect_rows


def corrupt_buckets_except(table_dir: Path, bucket_ids: set[int]) -> int:
    """Corrupt bucket files not in `bucket_ids` so reading them fails, and return the file count."""
    other_files = [
        f
        for f in table_dir.glob("*.parquet")
        if int(f.name.split("_")[-1][:5]) not in bucket_ids
    ]
    for file in other_files:
        file.write_bytes(b"x" * file.stat().st_size)
    return len(other_files)


def make_range_df(spark, size: int = 500):
    return spark.range(size).selectExpr(
        "nullif(string(id), '7') AS `the key`", "array(id) AS ids"
    )


def test_round_trips_across_sessions_without_catalog_entries(spark, folder):
    table_dir = folder / "it's 100% odd"
    BucketedTable.write(table_dir, make_range_df(spark), "the key", 5)
    table = BucketedTable.find(type(table_dir)(spark.newSession(), table_dir.path))
    files = list(Path(table_dir.path).glob("*.parquet"))
    assert (table.key, table.buckets, len(files)) == ("the key", 5, 5)
    for df in (table.rows, table_dir.read_table("numbers")):
        assert_same_rows(collect_rows(df), collect_rows(make_range_df(spark)))
    assert spark.catalog.listTables() == [] and BucketedTable.find(folder) is None
    with pytest.raises(FileExistsError):
        BucketedTable.write(table_dir, make_range_df(spark), "the key")


@pytest.mark.parametrize("few", [1_000, 1], ids=["few_keys", "many_keys"])
def test_key_lookup_reads_only_matching_buckets(spark, folder, monkeypatch, few):
    monkeypatch.setattr(buckets, "FEW_KEYS", few)
    table = BucketedTable.write(folder, make_range_df(spark), "the key", 16)
    lookup_keys = WantedKeys(
        spark.createDataFrame([("3",), ("3",), ("404",), ("absent",), (None,)])
    )
    assert corrupt_buckets_except(Path(folder.path), set(lookup_keys.buckets(16))) >= 12
    assert sorted(table.matching(lookup_keys).collect()) == [("3", [3]), ("404", [404])]
    assert (
        table.matching(WantedKeys(make_range_df(spark, 0).select("the key"))).count()
        == 0
    )
