"""Run the stages of the bank's pipeline, or any single job."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from pathlib import Path

from ledgerloom.catalog import jobs
from ledgerloom.deployment import Deployment, SettingsError
from ledgerloom.ingest.export import to_messages
from ledgerloom.plans.daily import run_daily_insights
from ledgerloom.session import get_or_create_session
from ledgerloom.sources.scratch import clear_scratch
from ledgerloom.streaming.publication import publish_live_fraud_state

_Command = Callable[[Deployment, argparse.Namespace], None]


def _export(deployment: Deployment, arguments: argparse.Namespace) -> None:
    """Publish the operational table to the topic, one JSON message per row."""
    deployment.topic().send(
        to_messages(
            deployment.operational_rows(), zero_as_null=not arguments.keep_zeros
        )
    )


def _consume(deployment: Deployment, arguments: argparse.Namespace) -> None:
    """Ingest messages from the topic and detect fraud, resuming from the last checkpoint."""
    deployment.consumer().run(deployment.topic(), arguments.every)


def _reset_landing(deployment: Deployment, arguments: argparse.Namespace) -> None:
    """Reset to an empty landed table at the latest offsets. Stop the consumer first; its fraud totals are preserved."""
    deployment.consumer().landing.reset(deployment.topic())


def _publish(deployment: Deployment, arguments: argparse.Namespace) -> None:
    """Snapshot the consumer's daily activity and fraud status to plain tables. Safe while the consumer is running."""
    publish_live_fraud_state(deployment.consumer().detection, deployment.results())


def _daily(deployment: Deployment, arguments: argparse.Namespace) -> None:
    """Validate the input tables and rebuild the nine insight tables."""
    run_daily_insights(
        deployment.spark, deployment.inputs(), deployment.results()
    ).show(truncate=False)


def _run_job(deployment: Deployment, arguments: argparse.Namespace) -> None:
    """Run a single job and write its result to a table of the same name."""
    job = jobs()[arguments.job]
    result_store = deployment.results()
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name in ("output", "cutoff")
        if (value := getattr(arguments, name))
    }
    if unsupported_options := options.keys() - job_params:
        raise SettingsError(f"{arguments.job} takes no --{min(unsupported_options)}")
    if "limits" in job_params:
        options["limits"] = deployment.limits()
    result_store.replace(
        arguments.job, job(deployment.spark, deployment.inputs(), **options)
    ).show()


def _load_settings(path: str) -> dict:
    try:
        return tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_start_of_day(text: str) -> datetime:
    return datetime.combine(date.fromisoformat(text), time(), UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: _Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "settings", type=_load_settings, help="the installation's TOML file"
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("export", _export).add_argument(
        "--keep-zeros", action="store_true", help="send zero money as 0, not null"
    )
    add_command("consume", _consume).add_argument(
        "--every", help='keep following the topic, with a batch every "10 seconds"'
    )
    add_command("reset-landing", _reset_landing)
    add_command("publish", _publish)
    add_command("daily", _daily)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job",
        choices=jobs(),
        metavar="job",
        help="one of those that the command `jobs` lists",
    )
    run_parser.add_argument(
        "--output",
        help="a folder for the job's own tables and checkpoints, so that it can resume",
    )
    run_parser.add_argument(
        "--cutoff",
        type=_parse_start_of_day,
        help="the UTC day from which a model predicts, as 2024-02-01",
    )
    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is None:
        for name, job in jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = get_or_create_session(arguments.settings.get("spark"))
    try:
        arguments.command(Deployment(spark, arguments.settings), arguments)
    except SettingsError as error:
        parser.error(str(error))
    finally:
        clear_scratch()
