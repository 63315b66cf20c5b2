"""Test reading multiline CSV in splits against Python's csv reader. All data is synthetic."""

import csv
import io
import random

import pytest
from holdfast.sources.folders import Folder
from holdfast.sources.wrapped_csv import read_records
from tests.made_up import make_subscriber
from tests.test_headed_csv import export


def session_with_split_size(spark, split_bytes: int):
    """Create a session with the given file split size and small Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


def make_edge_case_csv(seed: int, line_ending: str) -> str:
    """Generate CSV text with record-like fields, a field longer than a split, and stray quotes."""
    rng, buffer = random.Random(seed), io.StringIO()
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        '\nx,"y",z\n',
        "\\",
    ]
    writer = csv.writer(buffer, lineterminator=line_ending)
    for row_index in range(150):
        fields = [
            "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(3)
        ]
        writer.writerow(["no quote\n" * 200, *fields] if row_index == 70 else fields)
        buffer.write(
            rng.choice(["", "", "", line_ending, f'5" disk,7",b{line_ending}'])
        )
    return buffer.getvalue()


def test_split_read_matches_python_csv_reader(spark, tmp_path, any_size):
    files = {
        "unix.csv": make_edge_case_csv(1, "\n"),
        "dos.csv": make_edge_case_csv(2, "\r\n"),
        "a.csv": '"\n"',
    }
    expected = []
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
        records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (name, n, [f or None for f in fields])
            for n, fields in enumerate(records, 1)
        ]
    records_df = read_records(
        Folder(session_with_split_size(spark, 600), str(tmp_path))
    )
    assert sorted(
        records_df.select("file_name", "number", "fields").collect()
    ) == sorted(expected)


def test_unclosed_quote_corrupts_one_record(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\nc,"d\n' + "e,f\n" * 20)
    records_df = read_records(
        Folder(session_with_split_size(spark, 30), str(tmp_path))
    ).orderBy("number")
    assert [row.fields for row in records_df.collect()] == [["a", "b"], ["c"]]
