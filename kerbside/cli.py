"""Command-line interface. A scheduler invokes one command per run and detects failures from the exit code."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside import scratch
from kerbside.audits.star import check_references
from kerbside.catalog import JOBS, JOBS_BY_SUBJECT
from kerbside.plans.archive import archive_files, summarize_archive
from kerbside.plans.raw_store import RawStore
from kerbside.plans.schedule import RunsFailed, run_on_schedule
from kerbside.plans.star_history import StarHistory
from kerbside.plans.warehouse import Warehouse, load_report, run_no_from_clock
from kerbside.session import build_session
from kerbside.sources.tables import read_responses
from kerbside.streaming.warehouse import LiveWarehouse


def _utc(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land logged responses in the lake, then transform and load its raw layer."""
    warehouse = Warehouse(
        spark, args.lake, pool_stops=args.pool_stops, database=args.database
    )
    responses_df = read_responses(spark, args.data)
    if not args.fail_fast:
        return load_report(spark, warehouse.run(responses_df, args.run_no, args.since))
    try:
        return run_on_schedule(warehouse, responses_df, args.run_no, args.since)
    except RunsFailed as error:
        raise SystemExit(str(error)) from error


def _refine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Transform and load the raw files that are already in the lake."""
    warehouse = Warehouse(spark, args.lake, database=args.database)
    return load_report(spark, warehouse.refine(args.run_no, args.since, args.before))


def _adopt(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import star schema tables from another loader, or compact those of another lake."""
    return load_report(
        spark, Warehouse(spark, args.lake, database=args.database).adopt(args.source)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update the live star schema tables, reading each raw file once."""
    live_warehouse = LiveWarehouse.of_lake(spark, args.lake)
    live_warehouse.start(
        RawStore(spark, args.lake).stream(), every=args.every
    ).awaitTermination()
    return live_warehouse.current().groupBy("feed", "table_name").count()


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive raw records as typed Parquet, by feed and landing date."""
    archive_files(
        RawStore(spark, args.lake).read(since=args.since, before=args.before), args.lake
    )
    return summarize_archive(spark, args.lake)


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the referential integrity of the stored tables, and fail on orphaned fact rows."""
    audit_df = scratch.materialize(check_references(Warehouse(spark, args.lake).read))
    violations = [
        f"{row.feed}.{row.fact_column}"
        for row in audit_df.filter("orphan_rows > 0").collect()
    ]
    if violations:
        raise SystemExit(
            f"Facts without a dimension row: {', '.join(sorted(violations))}"
        )
    return audit_df


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement on the lake's tables."""
    Warehouse(spark, args.lake).register_views()
    LiveWarehouse.of_lake(spark, args.lake).register_views()
    StarHistory(spark, args.lake).register_views(args.as_of)
    return spark.sql(args.statement)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job from the catalog on a directory of input tables."""
    job = JOBS[args.job]
    return job(
        spark,
        args.data,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)},
    )


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_catalog() -> str:
    lines = []
    for subject, jobs in JOBS_BY_SUBJECT.items():
        lines += [
            "",
            f"{subject}:",
            *(f"  {job.__name__:30}{_get_doc_summary(job)}" for job in jobs),
        ]
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--master": {
            "help": "Spark master, such as 'local[*]'; leave it out under spark-submit"
        },
        "--conf": {
            "action": "append",
            "default": [],
            "type": _setting,
            "help": "a Spark setting, as KEY=VALUE",
        },
        "--save": {
            "help": "write the result as Parquet to this new folder instead of showing it"
        },
        "--show": {
            "type": int,
            "default": 50,
            "help": "how many rows of the result to show",
        },
        "--lake": {
            "required": True,
            "help": "the folder that holds the raw layer and the stored tables",
        },
        "--data": {"required": True, "help": "the folder of the input tables"},
        "--source": {
            "required": True,
            "help": "the folder that holds the tables as <feed>/<table>",
        },
        "--run-no": {
            "type": int,
            "default": run_no_from_clock(),
            "help": "by default, the minutes since 1970",
        },
        "--since": {
            "type": _utc,
            "help": "skip raw files that landed before this time (ISO 8601, UTC)",
        },
        "--before": {
            "type": _utc,
            "help": "skip raw files that landed at or after this time",
        },
        "--every": {
            "help": "keep running at this interval, such as '15 minutes'; by default, catch up and stop"
        },
        "--pool-stops": {
            "action": "store_true",
            "help": "land all stops in shared files, not in a folder each",
        },
        "--fail-fast": {
            "action": "store_true",
            "help": "a failed bike or status request fails its quarter hour's run",
        },
        "--database": {
            "help": "publish the tables in this database of the catalog after the load"
        },
        "--as-of": {
            "type": date.fromisoformat,
            "help": "the day that the star_ views show; by default, the last",
        },
        "statement": {
            "help": "SQL on <feed>_<table>, also with the suffix _newest or prefix live_, star_ or history_"
        },
    }
    lake_commands = {
        "run": (
            _run,
            "--data",
            "--run-no",
            "--since",
            "--pool-stops",
            "--fail-fast",
            "--database",
        ),
        "refine": (_refine, "--run-no", "--since", "--before", "--database"),
        "stream": (_stream, "--every"),
        "archive": (_archive, "--since", "--before"),
        "adopt": (_adopt, "--source", "--database"),
        "check": (_check,),
        "sql": (_sql, "statement", "--as-of"),
    }

    def configure_subparser(
        subparser: argparse.ArgumentParser, handler: Callable, *option_names: str
    ) -> None:
        subparser.set_defaults(handler=handler)
        for name in (*option_names, "--master", "--conf", "--save", "--show"):
            subparser.add_argument(name, **options[name])

    parser = argparse.ArgumentParser(
        prog="kerbside", description="A Spark warehouse for public-transport feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *option_names) in lake_commands.items():
        configure_subparser(
            subparsers.add_parser(name, help=_get_doc_summary(handler)),
            handler,
            "--lake",
            *option_names,
        )

    job_subparsers = subparsers.add_parser(
        "job",
        help=_get_doc_summary(_job),
        epilog=_format_catalog(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    ).add_subparsers(dest="job", required=True, metavar="name")
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        configure_subparser(job_parser, _job, "--data")
        for option in _get_job_options(job):
            arg_type = {datetime: _utc, date: date.fromisoformat, int: int}.get(
                option.annotation, str
            )
            kwargs = (
                {"action": "store_true"}
                if option.annotation is bool
                else {"type": arg_type}
            )
            flag = "--" + option.name.replace("_", "-")
            job_parser.add_argument(
                flag, default=option.default, help="default: %(default)s", **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    result_df = args.handler(spark, args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=70)
    return 0
