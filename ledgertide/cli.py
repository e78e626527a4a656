"""The command line: one subcommand for each job that a team would deploy or schedule."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgertide.functions.times import DAY, MINUTE, SECOND, utc_now
from ledgertide.jobs.history import HistoryTable, publish_history
from ledgertide.jobs.housekeeping import replay_quarantine, tidy_store
from ledgertide.jobs.indicators import (
    MidnightSnapshots,
    backfill_rolling,
    write_snapshot,
)
from ledgertide.operators.records import parse_text_fields
from ledgertide.operators.views import RollingTables
from ledgertide.plans.catalog import all_queries
from ledgertide.session import build_session
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location
from ledgertide.sources.history import read_history_text, read_csv_files
from ledgertide.sources.keyed_table import open_table
from ledgertide.sources.layouts import ARCHIVE, HISTORY
from ledgertide.sources.topics import FolderTopic, KafkaTopic, Topic
from ledgertide.streaming.landing import ArchiveJob, HistoryAppendJob
from ledgertide.streaming.reorder import ReorderJob
from ledgertide.streaming.rolling import LateRoutingJob, RollingJob
from ledgertide.streaming.runtime import Subscription
from ledgertide.streaming.snapshots import SnapshotJob
from ledgertide.streaming.totals import DailyTotalsJob, snapshot_from_daily_table

_FOLDER_HELP = {
    "history": "the CSV history, in dt= folders",
    "archive": "the CSV archive of raw messages, in dt= folders",
    "indicators": "where the indicators go",
    "quarantine": "where unusable rows go",
    "metrics": "where load times, latencies and throughput go",
    "checkpoint": "where the job keeps its position and state",
    "files": "a folder of CSV history files",
    "table": "the folder of a versioned table",
    "output": "a new folder for the result",
    "cold": "where expired history goes",
    "ordered": "where transactions go once the watermark has passed them",
    "late": "where transactions go that arrive behind the watermark",
    "totals": "the table of daily totals",
    "report": "where the outcome for each dead letter goes; use the same folder for every replay",
}


class _Call:
    """The parsed arguments of one command, as the objects that the jobs take."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def folders(self, *names: str) -> list[Location]:
        return [Location(self.spark, getattr(self.args, name)) for name in names]

    def spec(self) -> IndicatorSpec:
        return IndicatorSpec(
            self.args.window_days, self.args.types, self.args.directions
        )

    def history(self) -> DataFrame:
        return parse_text_fields(read_history_text(*self.folders("history")))

    def topic(self) -> Topic:
        args = self.args
        if args.brokers is None:
            return FolderTopic(*self.folders("topic"))
        return KafkaTopic(
            self.spark, args.brokers, args.topic, args.group, dict(args.kafka_option)
        )

    def subscription(self) -> Subscription:
        return Subscription(
            self.topic(),
            *self.folders("checkpoint"),
            trigger=None if self.args.catch_up else self.args.trigger_seconds * SECOND,
            from_newest=not self.args.from_oldest,
            wall_clock=None if self.args.arrival_clock else utc_now,
        )

    def housekeeping(self, store: AppendTable) -> Callable[[date], None]:
        """What the options ask to be done to `store` as days close."""
        if not (self.args.tidy or self.args.cold):
            return lambda today: None
        cold = (
            AppendTable(*self.folders("cold"), store.layout) if self.args.cold else None
        )
        return partial(tidy_store, store, cold=cold, keep_days=self.args.keep_days)

    def deliver(self, result: DataFrame) -> None:
        if self.args.output is None:
            result.show(truncate=False)
        else:
            result.write.parquet(self.args.output)


def snapshot_stream(call: _Call) -> None:
    """Store live transactions in the history, and append every active user's indicators at each tick."""
    folders = call.folders("history", "indicators", "quarantine", "metrics")
    period = (call.args.tick_seconds or call.args.trigger_seconds) * SECOND
    job = SnapshotJob(
        call.subscription(), *folders, period, call.spec(), call.args.frozen_history
    )
    job.after_each_batch(call.housekeeping(job.history)).serve()


def rolling_stream(call: _Call) -> None:
    """Archive live transactions, and append the rolling indicators of each as it arrives."""
    folders = call.folders("archive", "indicators", "quarantine", "metrics")
    ttl = call.args.ttl_days * DAY
    job = RollingJob(
        call.subscription(), *folders, call.spec(), ttl, run_number=call.args.run_number
    )
    job.after_each_batch(call.housekeeping(job.archive)).run()


def late_routing_stream(call: _Call) -> None:
    """Append the rolling indicators of transactions that are on time for their user, and set the others aside."""
    lateness = call.args.watermark_minutes * MINUTE
    LateRoutingJob(
        call.subscription(), *call.folders("indicators", "late"), call.spec(), lateness
    ).run()


def reorder_stream(call: _Call) -> None:
    """Release live transactions in event-time order as the watermark passes them, and set late ones aside."""
    delay = call.args.watermark_minutes * MINUTE
    ReorderJob(
        call.subscription(), *call.folders("ordered", "late", "quarantine"), delay
    ).run()


def totals_stream(call: _Call) -> None:
    """Keep each user's daily totals current, starting from the history."""
    DailyTotalsJob(call.subscription(), call.history(), *call.folders("totals")).run()


def history_stream(call: _Call) -> None:
    """Only append live transactions to the history."""
    job = HistoryAppendJob(call.subscription(), *call.folders("history", "quarantine"))
    job.after_each_batch(call.housekeeping(job.history)).run()


def archive_stream(call: _Call) -> None:
    """Only append live transactions, with their original text, to the archive."""
    job = ArchiveJob(call.subscription(), *call.folders("archive", "quarantine"))
    job.after_each_batch(call.housekeeping(job.archive)).run()


def snapshot(call: _Call) -> None:
    """Write every active user's indicators as of one instant."""
    write_snapshot(
        *call.folders("history", "indicators", "quarantine"),
        call.args.as_of or utc_now(),
        call.spec(),
    )


def snapshot_from_totals(call: _Call) -> None:
    """Sum a snapshot over whole days from the daily totals, without reading transactions."""
    call.deliver(
        snapshot_from_daily_table(
            open_table(*call.folders("totals")), call.args.end, call.spec()
        )
    )


def snapshot_backfill(call: _Call) -> None:
    """Rebuild the midnight snapshots of a range of dates."""
    snapshots = MidnightSnapshots(*call.folders("indicators"), call.spec())
    snapshots.backfill(call.history(), call.args.first, call.args.last)


def rolling_backfill(call: _Call) -> None:
    """Write the rolling indicators of every stored transaction."""
    backfill_rolling(
        call.history(), *call.folders("indicators", "quarantine"), call.spec()
    )


def publish(call: _Call) -> None:
    """Send the stored transactions to a topic, to feed a new consumer."""
    publish_history(call.history(), call.topic(), *call.folders("quarantine"))


def replay(call: _Call) -> None:
    """Read the dead letters again under other field names, and move those that are now valid to the history."""
    replay_quarantine(
        *call.folders("quarantine", "history", "report"), dict(call.args.alias)
    )


def tidy(call: _Call) -> None:
    """Merge the small files of the CSV history or archive, and move old dates out, while its stream is stopped."""
    name, layout = ("history", HISTORY) if call.args.history else ("archive", ARCHIVE)
    store = AppendTable(*call.folders(name), layout.compressed())
    call.housekeeping(store)(call.args.today or utc_now().date())
    for location in store.superseded():
        print(f"no longer needed: {location}")


def merge_files(call: _Call) -> None:
    """Add the transactions in CSV files that the maintained history lacks."""
    files, table, quarantine = call.folders("files", "table", "quarantine")
    HistoryTable(table).merge_missing(read_csv_files(files), quarantine)


def compact(call: _Call) -> None:
    """Rewrite the maintained history into few files, without copies."""
    HistoryTable(*call.folders("table")).compact()


def purge(call: _Call) -> None:
    """Move old rows of the maintained history to cold storage."""
    table, cold = map(HistoryTable, call.folders("table", "cold"))
    table.purge(cold, call.args.before)


def export(call: _Call) -> None:
    """Copy the current version of a table whose rows change into a plain Parquet folder."""
    table, output = call.folders("table", "output")
    open_table(table).read().write.parquet(output.uri)


def sql(call: _Call) -> None:
    """Answer SQL over the rolling job's tables: transaction_archive, rolling_indicators and rolling_rows."""
    call.deliver(
        RollingTables(*call.folders("archive", "indicators"), call.spec()).sql(
            call.args.statement
        )
    )


def query(call: _Call) -> None:
    """Run a ready-made query on a folder of exported tables."""
    call.deliver(all_queries()[call.args.name](call.spark, call.args.data))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgertide", description="Per-user transaction indicators on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        job: Callable[[_Call], None], folders: str, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in folders.split():
            command.add_argument(
                f"--{name}", required=True, metavar="URI", help=_FOLDER_HELP[name]
            )
        for add_options in option_groups:
            add_options(command)
        _add_key_value_option(command, "--conf", "a Spark setting")
        return command

    consumer = (_topic_options, _stream_options)
    storing = (*consumer, _housekeeping_options)
    command = add(
        snapshot_stream,
        "history indicators quarantine metrics checkpoint",
        *storing,
        _spec_options,
    )
    command.add_argument(
        "--tick-seconds",
        type=float,
        help="the time between snapshots (default: the trigger's)",
    )
    command.add_argument(
        "--frozen-history",
        action="store_true",
        help="let a tick see no earlier batch of this run",
    )
    command = add(
        rolling_stream,
        "archive indicators quarantine metrics checkpoint",
        *storing,
        _spec_options,
    )
    command.add_argument(
        "--ttl-days",
        type=float,
        default=2,
        help="how long a transaction is remembered (default: 2)",
    )
    command.add_argument(
        "--run-number", type=int, default=1, help="marks the rows of this deployment"
    )
    add(
        late_routing_stream,
        "indicators late checkpoint",
        *consumer,
        _watermark_options,
        _spec_options,
    )
    add(
        reorder_stream,
        "ordered late quarantine checkpoint",
        *consumer,
        _watermark_options,
    )
    add(totals_stream, "history totals checkpoint", *consumer)
    add(history_stream, "history quarantine checkpoint", *storing)
    add(archive_stream, "archive quarantine checkpoint", *storing)

    command = add(snapshot, "history indicators quarantine", _spec_options)
    command.add_argument(
        "--as-of",
        type=_utc_time,
        metavar="TIME",
        help="the window's end (default: now)",
    )
    command = add(snapshot_from_totals, "totals", _spec_options, _output_options)
    command.add_argument(
        "--end",
        type=date.fromisoformat,
        required=True,
        metavar="DATE",
        help="the first day left out",
    )
    command = add(snapshot_backfill, "history indicators", _spec_options)
    for end in ("first", "last"):
        command.add_argument(
            f"--{end}", type=date.fromisoformat, required=True, metavar="DATE"
        )
    add(rolling_backfill, "history indicators quarantine", _spec_options)

    add(publish, "history quarantine", _topic_options)
    _add_key_value_option(
        add(replay, "quarantine history report"),
        "--alias",
        "a field, and the name that senders use for it",
    )
    command = add(tidy, "", _housekeeping_options)
    command.set_defaults(tidy=True)
    command.add_argument(
        "--today",
        type=date.fromisoformat,
        metavar="DATE",
        help="the open date (default: today)",
    )
    store = command.add_mutually_exclusive_group(required=True)
    for name in ("history", "archive"):
        store.add_argument(f"--{name}", metavar="URI", help=_FOLDER_HELP[name])
    add(merge_files, "files table quarantine")
    add(compact, "table")
    add(purge, "table cold").add_argument(
        "--before", type=_utc_time, required=True, metavar="TIME"
    )
    add(export, "table output")
    add(sql, "archive indicators", _spec_options, _output_options).add_argument(
        "statement", metavar="SQL"
    )
    add(query, "", _query_options, _output_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgertide").setLevel(logging.INFO)
    args.job(
        _Call(build_session(f"ledgertide {args.job.__name__}", dict(args.conf)), args)
    )


def _spec_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("indicators")
    group.add_argument(
        "--window-days",
        type=int,
        default=STANDARD_SPEC.window_days,
        help="(default: %(default)s)",
    )
    group.add_argument(
        "--types", nargs="+", default=STANDARD_SPEC.types, help="(default: %(default)s)"
    )
    group.add_argument(
        "--directions",
        nargs="+",
        default=STANDARD_SPEC.directions,
        help="(default: %(default)s)",
    )


def _topic_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("topic")
    group.add_argument(
        "--topic", required=True, help="a Kafka topic, or without --brokers a folder"
    )
    group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="Kafka bootstrap servers"
    )
    group.add_argument("--group", help="the Kafka consumer group (default: a new one)")
    _add_key_value_option(
        group,
        "--kafka-option",
        "an option of Spark's Kafka connector, such as maxOffsetsPerTrigger",
    )


def _stream_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("stream")
    group.add_argument(
        "--trigger-seconds",
        type=float,
        default=1,
        help="the time between batches (default: 1)",
    )
    group.add_argument(
        "--catch-up",
        action="store_true",
        help="stop after what has been published so far",
    )
    group.add_argument(
        "--from-oldest",
        action="store_true",
        help="without a checkpoint, do not skip old messages",
    )
    group.add_argument(
        "--arrival-clock",
        action="store_true",
        help="tell time by the messages, for repeatable runs",
    )


def _watermark_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--watermark-minutes",
        type=float,
        default=5,
        help="the tolerated disorder (default: 5)",
    )


def _housekeeping_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("housekeeping")
    group.add_argument(
        "--tidy",
        action="store_true",
        help="merge the small files of each load date once it is over",
    )
    group.add_argument(
        "--cold", metavar="URI", help="as --tidy, and move expired load dates here"
    )
    group.add_argument(
        "--keep-days",
        type=int,
        default=2,
        help="how many dates before today stay (default: 2)",
    )


def _output_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        metavar="URI",
        help="a new folder for the result (default: show its first rows)",
    )


def _query_options(command: argparse.ArgumentParser) -> None:
    queries = all_queries()
    command.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    command.add_argument(
        "--data", required=True, metavar="URI", help="the folder of Parquet tables"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    )


def _add_key_value_option(options, flag: str, meaning: str) -> None:
    options.add_argument(
        flag, type=_pair, action="append", default=[], metavar="KEY=VALUE", help=meaning
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _utc_time(text: str) -> datetime:
    """An ISO time, which is in UTC unless it names an offset."""
    try:
        moment = datetime.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected a time such as 2024-03-13T00:00:00, not {text!r}"
        ) from None
    return (
        moment if moment.tzinfo is None else moment.astimezone(UTC).replace(tzinfo=None)
    )
