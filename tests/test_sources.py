"""Tests for reading tables and writing results safely across reruns and failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import rand

from holdfast.errors import MissingInputError
from holdfast.operators.reshaping import get_latest_rows
from holdfast.sources import group_files, scratch
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import VersionStore
from tests import made_up
from tests.compare import assert_same_rows, collect_rows

SCHEMA = "note string, amount double, study_group string"


@pytest.mark.parametrize("writer", ["write_table", "write_json", "write_csv"])
def test_write_read_round_trip_preserves_rows(spark, folder, writer):
    notes = [None, "", " a ", 'b,"c"', "d\\", "e\r\nf\n", "null", "é😀"]
    groups = ["train", "Train", "", "007", "a/b=c"]
    df = spark.createDataFrame(
        [(n, 0.1 + 0.2, g) for n in notes for g in groups], SCHEMA
    )
    assert_same_rows(
        collect_rows(getattr(folder, writer)(df, ["study_group"])), collect_rows(df)
    )


@pytest.mark.parametrize(
    "name", ["../subscribers", "/etc/lines.csv", "a/b", "*", "..\\x.csv"]
)
def test_rejects_path_traversal_and_globs_in_input_name(spark, tiny_tables, name):
    with pytest.raises(ValueError, match="not a plain name"):
        TableCatalog(spark, tiny_tables).lines(name)


def test_all_missing_inputs_are_reported_together(spark, tmp_path):
    tables = TableCatalog(spark, made_up.write_tables(tmp_path, subscribers=[]))
    with pytest.raises(
        MissingInputError, match="column subscribers.colour, table clv_scores"
    ):
        tables.require({"subscribers": ["tenure", "colour"], "clv_scores": []})
    with pytest.raises(MissingInputError, match="table subscriber_lines"):
        tables.lines()


def test_rejects_string_type_for_numeric_column(spark, folder):
    (folder / "clv_scores.parquet").write_table(
        spark.sql("SELECT '$12' AS predicted_clv")
    )
    with pytest.raises(
        MissingInputError, match="numeric column clv_scores.predicted_clv"
    ):
        TableCatalog(spark, folder.path).require({"clv_scores": ["predicted_clv"]})


def test_read_group_loads_only_requested_group(spark, folder):
    rows = [("a", 1.0, "train"), ("b", 2.0, "val")]
    group_files.write_groups(spark.createDataFrame(rows, SCHEMA), folder)
    assert collect_rows(group_files.read_group(folder, SCHEMA, "val", ["note"])) == [
        {"note": "b"}
    ]
    assert group_files.read_group(folder, SCHEMA, "test", required=False).isEmpty()
    with pytest.raises(MissingInputError, match="'test'"):
        group_files.read_group(folder, SCHEMA, "test")


def test_publish_replaces_latest_version_only_on_success(folder):
    versions = VersionStore(folder)
    with pytest.raises(MissingInputError):
        versions.latest()
    for text in ("first", "second"):
        with versions.publish() as staging_dir:
            (staging_dir / "note").write_text(text)
    names_before = folder.names()
    with pytest.raises(KeyboardInterrupt), versions.publish() as staging_dir:
        (staging_dir / "note").write_text("half-written")
        assert (versions.latest() / "note").read_text() == "second"
        raise KeyboardInterrupt
    assert (versions.latest() / "note").read_text() == "second"
    assert folder.names() == names_before


def test_upserts_are_compacted_into_snapshots(spark, folder):
    table = KeyedTable(
        VersionStore(folder), lambda df: get_latest_rows(df, ["key"], ["at"]), 2
    )
    expected = {}
    for batch in ([(1, 5), (2, 1)], [(1, 3), (2, 2)], [(3, 1), (3, 1)], [(1, 6)]):
        with table.versions.publish() as staging_dir:
            table.upsert(staging_dir, spark.createDataFrame(batch, "key int, at int"))
        expected |= {
            key: max(timestamp, expected.get(key, 0)) for key, timestamp in batch
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert [v.names() for v in table.versions.all()] == [["snapshot"], ["changes"]] * 2


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    materialised_df = scratch.materialise(spark.range(10).select(rand()))
    assert set(checkpoint_dir.rglob("part-*")) - files_before
    assert materialised_df.collect() == materialised_df.collect()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
