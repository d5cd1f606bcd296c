"""Ingest, monitor and aggregate weather readings on Spark."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from stationwatch.deployment import MONITORS, Deployment
from stationwatch.functions.bands import BANDS
from stationwatch.jobs import upkeep
from stationwatch.jobs.aggregator import MonthlyAggregator
from stationwatch.operators.series import get_station_history
from stationwatch.plans.catalog import PLANS
from stationwatch.session import create_session
from stationwatch.settings import Settings
from stationwatch.sources.folders import read_folder, watch_folder
from stationwatch.sources.stores import ReadingStore, get_cold_table
from stationwatch.sources.tables import AppendOnlyTable
from stationwatch.streaming.runner import Schedule

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Arguments and settings are validated before Spark starts."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    try:
        settings = _load_settings(arguments)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"bad settings: {error}")
    if not settings.home and arguments.command not in (list_plans, run_plan):
        parser.error("name a home folder, with --home or in the settings file")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.command(arguments, settings)


def feed(arguments: Arguments, settings: Settings) -> None:
    """Publish lines from a folder of station files as keyed messages."""
    deployment = Deployment(_create_spark_session(arguments), settings)
    if arguments.new_files or arguments.follow:
        job = deployment.folder_feeder()
        with _schedule(arguments, settings) as schedule:
            job.run(
                watch_folder(
                    deployment.spark, settings.feeder.folder, job.path("source")
                ),
                schedule,
            )
    else:
        print(
            deployment.feeder().send(
                read_folder(deployment.spark, settings.feeder.folder)
            )
        )


def analyze(arguments: Arguments, settings: Settings) -> None:
    """Store streamed readings, maintain their moving averages and publish alerts."""
    deployment = Deployment(_create_spark_session(arguments), settings)
    analyzer = deployment.analyzer(wall_clock=arguments.clock == "wall")
    with _schedule(arguments, settings) as schedule:
        analyzer.run(deployment.messages(analyzer), schedule)


def aggregate(arguments: Arguments, settings: Settings) -> None:
    """Compute and upsert per-station temperature statistics for one month."""
    deployment = Deployment(_create_spark_session(arguments), settings)
    readings = deployment.stores.readings.readings()
    print(
        deployment.aggregator().aggregate_month(
            readings, arguments.year, arguments.month
        )
    )


def monitor(arguments: Arguments, settings: Settings) -> None:
    """Run an additional streaming job on the analyzer's topics."""
    deployment = Deployment(_create_spark_session(arguments), settings)
    job = deployment.monitor(arguments.name)
    deployment.prime(job)
    with _schedule(arguments, settings) as schedule:
        job.run(deployment.messages(job), schedule)


def show(arguments: Arguments, settings: Settings) -> None:
    """Show a table, the alert topic, or a monitor's current results."""
    deployment = Deployment(_create_spark_session(arguments), settings)
    if arguments.name in MONITORS:
        _output(deployment.monitor(arguments.name).result(), arguments)
    else:
        _output(_TABLES[arguments.name](deployment), arguments)


def lookup(arguments: Arguments, settings: Settings) -> None:
    """Show one station's stored readings, newest first."""
    readings = Deployment(
        _create_spark_session(arguments), settings
    ).stores.readings.readings()
    _output(get_station_history(readings, arguments.wsid).orderBy("recency"), arguments)


def export(arguments: Arguments, settings: Settings) -> None:
    """Export a month of readings to a new folder as files that can be re-ingested."""
    readings = Deployment(
        _create_spark_session(arguments), settings
    ).stores.readings.readings()
    upkeep.export_month(readings, arguments.year, arguments.month, arguments.target)


def compact(arguments: Arguments, settings: Settings) -> None:
    """Compact the upsert tables in the home folder so that reads avoid a shuffle."""
    _report_obsolete_folders(
        upkeep.compact_stores(_create_spark_session(arguments), settings.home)
    )


def repair(arguments: Arguments, settings: Settings) -> None:
    """Repair and republish quarantined lines that have only formatting errors."""
    deployment = Deployment(_create_spark_session(arguments), settings)
    print(
        f"published {deployment.repairer().work_off(deployment.analyzer().quarantine.read())} repaired messages"
    )


def expire(arguments: Arguments, settings: Settings) -> None:
    """Archive the home folder's readings from before the given month to a cold table."""
    spark = _create_spark_session(arguments)
    home = settings.home
    store = ReadingStore(spark, home)
    cold_table = get_cold_table(spark, home)
    upkeep.expire_readings(
        store,
        cold_table,
        MonthlyAggregator(spark, home),
        arguments.year,
        arguments.month,
    )
    _report_obsolete_folders([store])


def list_plans(arguments: Arguments, settings: Settings) -> None:
    """List the plans that can be run over a dataset folder."""
    for name, plan in PLANS.items():
        print(f"{name:34}{inspect.getdoc(plan).splitlines()[0]}")


def run_plan(arguments: Arguments, settings: Settings) -> None:
    """Run one plan over a dataset folder."""
    _output(
        PLANS[arguments.plan](_create_spark_session(arguments), arguments.data_dir),
        arguments,
    )


_TABLES: dict[str, Callable[[Deployment], DataFrame]] = {
    "readings": lambda deployment: deployment.stores.readings.readings(),
    "averages": lambda deployment: deployment.stores.averages.read(),
    "monthly": lambda deployment: deployment.stores.monthly.read(),
    "quarantine": lambda deployment: deployment.analyzer().quarantine.read(),
    "alerts": lambda deployment: deployment.analyzer().published_alerts(),
    "repairs": lambda deployment: deployment.repairer().report(),
    "stopped_files": lambda deployment: deployment.feeder().stopped_files.read(),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationwatch", description=__doc__)
    parser.add_argument(
        "--settings", metavar="FILE", help="a TOML file; options override it"
    )
    parser.add_argument(
        "--home", help="the shared folder for tables and saved progress"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(
        required=True, dest="command_name", metavar="COMMAND"
    )

    stream_options = argparse.ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--follow", action="store_true", help="keep running until SIGINT or SIGTERM"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    output_options.add_argument(
        "--output", metavar="FOLDER", help="write all rows to this new Parquet folder"
    )
    month_options = argparse.ArgumentParser(add_help=False)
    month_options.add_argument("year", type=int)
    month_options.add_argument("month", type=int)
    alert_options = argparse.ArgumentParser(add_help=False)
    alert_options.add_argument(
        "--topics", help="the topics to read, as a comma-separated list"
    )
    alert_options.add_argument("--alert-topic", help="the topic to publish alerts to")
    alert_options.add_argument(
        "--window", type=int, help="the length of the alerts' window, in batches"
    )
    alert_options.add_argument(
        "--slide", type=int, help="the step of that window, in batches"
    )
    alert_options.add_argument(
        "--threshold", type=float, help="the band, as a share of the average"
    )
    alert_options.add_argument("--band", choices=BANDS)
    alert_options.add_argument(
        "--max-rate", type=int, help="the most messages per second from each partition"
    )

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    feed_parser = add_command("feed", feed, stream_options)
    feed_parser.add_argument("folder", nargs="?")
    feed_parser.add_argument("--topic")
    feed_parser.add_argument(
        "--key", help="one key for all lines, instead of their station ids"
    )
    feed_parser.add_argument(
        "--new-files", action="store_true", help="skip files that such a run has sent"
    )

    analyze_parser = add_command("analyze", analyze, stream_options, alert_options)
    analyze_parser.add_argument(
        "--clock",
        choices=("wall", "arrival"),
        default="wall",
        help="what windows go by",
    )

    add_command("aggregate", aggregate, month_options)
    add_command("monitor", monitor, stream_options, alert_options).add_argument(
        "name", choices=MONITORS
    )
    add_command("show", show, output_options).add_argument(
        "name", choices=[*_TABLES, *MONITORS]
    )
    add_command("lookup", lookup, output_options).add_argument("wsid")
    add_command("export", export, month_options).add_argument("target")
    add_command("compact", compact)
    add_command("repair", repair)
    add_command("expire", expire, month_options)
    add_command("plans", list_plans)
    run_parser = add_command("run", run_plan, output_options)
    run_parser.add_argument("plan", choices=PLANS, metavar="plan")
    run_parser.add_argument("data_dir")
    return parser


def _load_settings(arguments: Arguments) -> Settings:
    """Load the settings file or defaults, then apply overrides from CLI options with matching names."""
    cli_options = {
        name: value for name, value in vars(arguments).items() if value is not None
    }

    def apply_overrides(section, **subsections):
        overrides = {
            field.name: cli_options[field.name]
            for field in fields(section)
            if field.name in cli_options
        }
        return replace(section, **overrides, **subsections)

    settings = (
        Settings.from_file(arguments.settings) if arguments.settings else Settings()
    )
    return apply_overrides(
        settings,
        feeder=apply_overrides(settings.feeder),
        analyzer=apply_overrides(settings.analyzer),
    )


def _create_spark_session(arguments: Arguments) -> SparkSession:
    return create_session(f"stationwatch {arguments.command_name}", arguments.master)


@contextmanager
def _schedule(arguments: Arguments, settings: Settings) -> Iterator[Schedule]:
    """Yield a schedule that stops gracefully after the current batch on SIGINT or SIGTERM."""
    if arguments.follow:
        schedule = Schedule(every=settings.analyzer.sliding_window.slide, follow=True)
    else:
        schedule = Schedule(input_ends=True)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: schedule.stop.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield schedule
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _report_obsolete_folders(tables: Sequence[AppendOnlyTable]) -> None:
    """Print obsolete folders left by other runs, since a run deletes only what it wrote itself."""
    for table in tables:
        for folder in table.replaced_folders():
            print(f"no longer needed: {folder}")


def _output(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=False)
