"""Click and purchase analytics on Spark."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clicktrail import plans
from clicktrail.operators.messages import decode_topic, encode_events
from clicktrail.session import build_session
from clicktrail.sources.shop import Shop
from clicktrail.streaming.application import JOBS, STATEFUL_JOBS, Application
from clicktrail.streaming.config import AppConfig
from clicktrail.streaming.progress import logged_progress

Plan = Callable[[SparkSession, str], DataFrame]


def find_plans() -> dict[str, Plan]:
    """Discover the built-in jobs in :mod:`clicktrail.plans` and return them keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                plans_by_name[name] = function
    return plans_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job failures propagate and terminate the process."""
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("clicktrail").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicktrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    publish = add_command("publish", _publish)
    stream = add_command("stream", _stream)
    state = add_command("state", _state)
    read_topic = add_command("read-topic", _read_topic)
    for subparser in (publish, stream, state, read_topic):
        subparser.add_argument("config", type=_config, help="a TOML configuration file")
    for subparser, jobs in ((stream, JOBS), (state, STATEFUL_JOBS)):
        subparser.add_argument(
            "--jobs", nargs="+", choices=jobs, default=jobs, help="only these jobs"
        )
    stream.add_argument(
        "--drain",
        action="store_true",
        help="stop after the messages that are there now",
    )

    run = add_command("run", _run)
    run.add_argument(
        "job",
        choices=sorted(find_plans()),
        metavar="job",
        help="one of the names that 'list' gives",
    )
    for subparser in (publish, run):
        subparser.add_argument(
            "data_dir", help="the folder that holds the shop's tables"
        )
    for subparser in (read_topic, run):
        subparser.add_argument(
            "--output",
            help="store the result in this new Parquet folder instead of showing it",
        )

    add_command("list", _list)
    return parser


def _config(path: str) -> AppConfig:
    try:
        return AppConfig.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _publish(arguments: argparse.Namespace) -> None:
    """Replay the archived events to the two input topics."""
    shop = Shop(build_session(), arguments.data_dir)
    arguments.config.clicks.publish(encode_events(shop.click_archive()))
    arguments.config.purchases.publish(encode_events(shop.purchase_archive()))


def _stream(arguments: argparse.Namespace) -> None:
    """Run the streaming application."""
    app = Application(build_session(), arguments.config)
    with logged_progress(app.spark):
        if arguments.drain:
            app.drain(arguments.jobs)
        else:
            app.run(arguments.jobs)


def _state(arguments: argparse.Namespace) -> None:
    """Count the state store entries in the streaming jobs' checkpoints."""
    Application(build_session(), arguments.config).state(arguments.jobs).show(
        truncate=False
    )


def _read_topic(arguments: argparse.Namespace) -> None:
    """Read the attribution topic as a typed table, with each message's partition and offset."""
    _deliver(
        decode_topic(arguments.config.attributions.read(build_session())),
        arguments.output,
    )


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job on the tables in a data directory."""
    _deliver(
        find_plans()[arguments.job](build_session(), arguments.data_dir),
        arguments.output,
    )


def _list(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, plan in find_plans().items():
        print(f"{name:<32} {inspect.getdoc(plan).splitlines()[0]}")


def _deliver(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
