"""Command-line interface: one subcommand per job and stream, plus `query` for built-in queries.

Omitted options are not forwarded, so each job defines its own defaults.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import SparkSession

from holdfast.errors import MissingInputError
from holdfast.jobs.backtest import uplift_backtest_job
from holdfast.jobs.campaign import campaign_job
from holdfast.jobs.dashboard import dashboard_refresh_job
from holdfast.jobs.export import export_tables
from holdfast.jobs.merge import subscriber_merge
from holdfast.jobs.prepare import prepare_job
from holdfast.jobs.readout import offer_readout_job
from holdfast.jobs.requests import optimize_requests_job
from holdfast.jobs.retention import retention_job
from holdfast.jobs.runs import run_status
from holdfast.jobs.score import score_job
from holdfast.jobs.store import customer_store_job, look_up_scores
from holdfast.jobs.uplift import uplift_job
from holdfast.jobs.value import value_job
from holdfast.jobs.wide_risk import wide_risk_job
from holdfast.models.tuning import Search
from holdfast.operators.candidates import CampaignRules
from holdfast.plans import backtest, campaign, preparation, survival, uplift, value
from holdfast.session import is_local_mode, start_session
from holdfast.settings import DEFAULT_BUDGET, STUDY_GROUPS, UPLIFT_MODELS
from holdfast.shipping import distribute_package
from holdfast.sources.versions import latest, publish
from holdfast.streaming import scores, subscribers
from holdfast.streaming.runner import StreamOptions

log = logging.getLogger(__name__)


def _rules_file(path: str) -> CampaignRules:
    try:
        return CampaignRules.from_document(json.loads(Path(path).read_text()))
    except (OSError, ValueError, TypeError, KeyError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error!r}") from error


_OPTIONS = {
    "--data": {"dest": "data_dir", "required": True, "help": "folder of input tables"},
    "--output": {
        "required": True,
        "help": "folder in which each run publishes a version",
    },
    "--source": {
        "help": "subscribers, a table of lines, or a .csv file in the data folder"
    },
    "--prepared": {"help": "output of a preparation, to learn from"},
    "--value-models": {"help": "output of a value job, in place of the saved trees"},
    "--uplift-models": {"help": "output of an uplift job, in place of the saved trees"},
    "--retention": {"required": True, "help": "output of a retention run"},
    "--group": {"choices": STUDY_GROUPS, "help": "plan for this study group only"},
    "--split": {"choices": STUDY_GROUPS, "help": "plan for this split only"},
    "--model": {"choices": UPLIFT_MODELS, "help": "whose uplift scores to use"},
    "--budget": {"type": float, "help": "dollars to spend"},
    "--budgets": {
        "type": float,
        "nargs": "+",
        "help": "dollars to spend, one campaign each",
    },
    "--cost": {"type": float, "help": "dollars per offer"},
    "--categorical": {"nargs": "+", "help": "columns to give an indicator per level"},
    "--numeric": {"nargs": "*", "help": "columns to take as numbers"},
    "--buckets": {
        "type": int,
        "help": "buckets per table, in place of one per shuffle partition",
    },
    "--store": {"required": True, "help": "output of a store job"},
    "--rules": {
        "type": _rules_file,
        "help": "JSON file of segments, costs and other rules",
    },
    "--sweep": {"action": "store_true", "help": "also plan at 24 other budgets"},
    "--scenarios": {
        "action": "store_true",
        "help": "also plan under other assumptions",
    },
    "--comparison": {
        "action": "store_true",
        "help": "also time greedy against optimal",
    },
    "--uncapped": {"action": "store_true", "help": "do not cap uplift at base churn"},
    "--planted": {
        "action": "store_true",
        "help": "learn from a planted effect, as a dry run",
    },
    "--relative": {
        "action": "store_true",
        "help": "plant the effect as a share of churn",
    },
    "--fresh": {"action": "store_true", "help": "run stages again that are up to date"},
    "--trials": {
        "dest": "search",
        "type": lambda trials: Search(int(trials)),
        "help": "settings to try for each model, in place of 25",
    },
    "--every": {
        "dest": "pace",
        "type": lambda interval: StreamOptions(every=interval),
        "help": "keep running at an interval such as '5 minutes'",
    },
}


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, in definition order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


QUERIES = _get_public_functions(
    preparation, survival, value, uplift, backtest, campaign
)
STREAMS = _get_public_functions(subscribers, scores)


def _run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a built-in query and write its output to the `result` table."""
    result = QUERIES[name](spark, data_dir)
    with publish(spark, output) as folder:
        (folder / "result").write_table(result).show(truncate=False)


def _show_status(
    spark: SparkSession,
    output: str,
    split: str | None = None,
    model: str = "ensemble",
    budget: float = DEFAULT_BUDGET,
) -> None:
    """Print the last recorded state of a retention run."""
    state = run_status(spark, output, split, model, budget)
    if state is None:
        raise MissingInputError(f"no such run is recorded in {output}")
    print(json.dumps(state, indent=2))


def _show_scores(spark: SparkSession, store: str, customers: Sequence[str]) -> None:
    """Print the stored uplift and value scores for the given customers."""
    look_up_scores(spark, store, customers).show(len(customers), truncate=False)


def _show_latest(spark: SparkSession, output: str) -> None:
    """Print the path of an output's latest version."""
    print(latest(spark, output).path)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def parser() -> argparse.ArgumentParser:
    """Build the parser that maps a command to its handler (`run`) and keyword arguments."""
    main_parser = argparse.ArgumentParser(
        "holdfast", description="Customer retention on Spark."
    )
    subparsers = main_parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, summary: str, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=inspect.getdoc(run),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    def add_job(
        name: str, run: Callable, summary: str, options: str = ""
    ) -> argparse.ArgumentParser:
        return add_command(name, run, summary, "--data", "--output", *options.split())

    add_job(
        "prepare", prepare_job, "validate, split and encode delivered CSV", "--source"
    )
    add_job(
        "merge",
        subscriber_merge,
        "merge a delivery into the subscriber table",
        "--source",
    )
    add_job("value", value_job, "learn churn risk and customer value", "--prepared")
    add_job(
        "wide-risk",
        wide_risk_job,
        "learn churn risk from many levels",
        "--categorical --numeric",
    )
    add_job("readout", offer_readout_job, "measure the effect of a past offer")
    add_job("uplift", uplift_job, "learn whom an offer keeps", "--trials")
    add_job(
        "backtest",
        uplift_backtest_job,
        "try out a planted effect",
        "--relative --trials",
    )
    add_job(
        "score", score_job, "score with saved models", "--value-models --uplift-models"
    )
    add_job(
        "campaign",
        campaign_job,
        "choose targets from stored scores",
        "--group --model --budgets --rules --sweep --scenarios --comparison --uncapped",
    )
    add_job(
        "retention",
        retention_job,
        "prepare, learn and choose targets in one resumable run",
        "--split --model --budget --rules --sweep --scenarios --source --planted --fresh --trials",
    )
    add_job(
        "store",
        customer_store_job,
        "lay out customers and scores in buckets",
        "--buckets",
    )
    add_job(
        "requests",
        optimize_requests_job,
        "answer all logged planning requests",
        "--rules",
    )
    add_job(
        "dashboard", dashboard_refresh_job, "refresh the dashboard's tables", "--cost"
    )
    for name, stream in STREAMS.items():
        add_job(
            name.replace("_", "-"),
            stream,
            _docstring_summary(stream).lower().rstrip("."),
            "--every",
        )
    query_parser = add_job(
        "query", _run_query, "run one ready-made query; its help lists them"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.epilog = "\n".join(
        f"{name}\n    {_docstring_summary(run)}" for name, run in QUERIES.items()
    )

    add_command(
        "export",
        export_tables,
        "turn a run into input tables",
        "--retention",
        "--output",
    )
    lookup_parser = add_command(
        "lookup", _show_scores, "show some customers' stored scores", "--store"
    )
    lookup_parser.add_argument(
        "customers", nargs="+", metavar="ID", help="a customer's id"
    )
    run_options = ("--output", "--split", "--model", "--budget")
    add_command(
        "status", _show_status, "show the state of a retention run", *run_options
    )
    add_command(
        "latest", _show_latest, "show where the current version lies", "--output"
    )
    return main_parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On missing or invalid input, log a one-line error and return exit code 1."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    options = vars(parser().parse_args(argv))
    run = options.pop("run")
    try:
        spark = start_session()
        if not is_local_mode(spark):
            distribute_package(spark)
        run(spark, **options)
    except (MissingInputError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
