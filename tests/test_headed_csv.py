"""Tests for reading synthetic subscriber CSV exports whose headers define the column layout."""

import csv
import os
from pathlib import Path

import pytest

from holdfast.errors import MissingInputError
from holdfast.sources.folders import Folder
from holdfast.sources.headed_csv import HeadedCsv
from holdfast.sources.schemas import SUBSCRIBER_FIELDS
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_subscriber

STANDARD_HEADER = list(SUBSCRIBER_FIELDS)
REORDERED_HEADER = ["notes", *reversed(STANDARD_HEADER), "Partner"]
CUSTOMERS = [
    make_subscriber(f"C{n}", partner="Yes", tenure=n, notes='line one\n"two", three')
    for n in range(12)
]


def export(
    path: Path, columns: list[str], rows: list[dict], line_ending="\n", bom=""
) -> None:
    with path.open("w", newline="", encoding="utf-8") as file:
        file.write(bom)
        writer = csv.DictWriter(
            file, columns, "?", "ignore", lineterminator=line_ending
        )
        writer.writeheader()
        writer.writerows(rows)


def open_csv(spark, path: Path) -> HeadedCsv:
    return HeadedCsv.open(Folder(spark, str(path)))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    edge_cases = [
        make_subscriber(
            "#a", gender=' x\\"', contract="é,é\\", tenure=None, monthly_charges=1e-7
        ),
        make_subscriber("b", total_charges="1\n2", churn=None),
    ]
    export(
        tmp_path / "plain.csv",
        STANDARD_HEADER,
        edge_cases[:1],
        "\r\n",
        "\N{BYTE ORDER MARK}",
    )
    export(tmp_path / "wrapped [2] 100%.csv", STANDARD_HEADER, edge_cases, "\r\n")
    export(tmp_path / "reversed.txt", REORDERED_HEADER, edge_cases)
    export(tmp_path / "header only.csv", REORDERED_HEADER, [])
    (tmp_path / "empty.csv").touch()
    expected = [
        {name: row[name] for name in STANDARD_HEADER}
        for row in edge_cases[:1] + edge_cases + edge_cases
    ]
    assert_same_rows(collect_rows(open_csv(spark, tmp_path).records()), expected)


def test_content_hash_depends_only_on_file_bytes(spark, tmp_path):
    export(tmp_path / "a.csv", REORDERED_HEADER, CUSTOMERS)
    export(tmp_path / "b.csv", REORDERED_HEADER, CUSTOMERS)
    export(tmp_path / "reordered.csv", REORDERED_HEADER, CUSTOMERS[::-1])
    os.utime(tmp_path / "b.csv", (0, 0))
    expected = open_csv(spark, tmp_path / "a.csv").content_hash
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    assert (
        open_csv(small_partition_session, tmp_path / "b.csv").content_hash == expected
    )
    assert open_csv(spark, tmp_path / "reordered.csv").content_hash != expected


def test_missing_file_or_column_is_reported(spark, tmp_path):
    with pytest.raises(MissingInputError, match="CSV input"):
        open_csv(spark, tmp_path / "absent.csv")
    export(
        tmp_path / "short.csv",
        [name for name in REORDERED_HEADER if name != "partner"],
        CUSTOMERS,
    )
    with pytest.raises(MissingInputError, match="short.csv lacks column partner"):
        open_csv(spark, tmp_path)
