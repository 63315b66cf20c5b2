"""Tests for the command-line interface."""

import inspect
import json
import math

import pandas as pd
import pytest

from holdfast import cli
from holdfast.operators.candidates import CampaignRules, Segment

COMMANDS = [
    "prepare --source export.csv",
    "merge --source export.csv",
    "value --prepared earlier",
    "uplift --trials 40",
    "backtest --trials 40",
    "wide-risk --categorical tariff bundle --numeric",
    "readout",
    "store --buckets 8",
    "score",
    "score --value-models a --uplift-models b",
    "campaign --group val --model ensemble --budgets 1 2",
    "campaign --sweep --scenarios --comparison --uncapped",
    "retention --split val --model ensemble --budget 5 --sweep --trials 9",
    "requests",
    "dashboard --cost 4",
    "stream-latest-scores --every 5m",
    "query kaplan_meier",
]


@pytest.mark.parametrize("command", COMMANDS)
def test_parsed_options_match_job_signature(command):
    options = vars(
        cli.parser().parse_args([*command.split(), "--data", "in", "--output", "out"])
    )
    inspect.signature(options.pop("run")).bind("session", **options)


def test_rules_file_is_loaded_and_validated(tmp_path, capsys):
    path = tmp_path / "rules.json"
    arguments = ["campaign", "--data", "in", "--output", "out", "--rules", str(path)]
    rules = CampaignRules(
        (Segment("low", 90, 2.5), Segment("high", math.inf, 4)), min_uplift=0.01
    )
    path.write_text(json.dumps(rules.to_document(), allow_nan=False))
    assert cli.parser().parse_args(arguments).rules == rules

    path.write_text('{"flat_cost": 0}')
    with pytest.raises(SystemExit):
        cli.parser().parse_args(arguments)
    assert "must be positive" in capsys.readouterr().err


def test_query_result_is_published_as_latest_version(
    spark, tiny_tables, folder, capsys
):
    output = f"--output={folder.path}"
    assert cli.main(["query", "effect_summary", "--data", tiny_tables, output]) == 0
    assert cli.main(["latest", output]) == 0
    version = capsys.readouterr().out.splitlines()[-1]
    assert sorted(pd.read_parquet(f"{version}/result").study_group) == [
        "test",
        "train",
        "val",
    ]


@pytest.mark.parametrize(
    ("command", "message"),
    [("campaign", "table subscribers"), ("retention --budget 0", "must be positive")],
)
def test_invalid_input_logs_error_and_exits_nonzero(
    spark, tmp_path, folder, caplog, command, message
):
    assert (
        cli.main([*command.split(), "--data", str(tmp_path), "--output", folder.path])
        == 1
    )
    assert message in caplog.text
