"""CLI to ingest files, run and repair loads, run streams, build reports, and publish or erase data."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.jobs.audience.erasure import erase_visitors
from footfall.jobs.landed.ingest import load_attribution_files, load_response_files
from footfall.jobs.traffic.corrections import correct_hits
from footfall.jobs.traffic.requests import ReportRequest, custom_report
from footfall.jobs.traffic.saved_reports import SavedReport, read_saved_reports
from footfall.operators.filters import DimensionFilter
from footfall.operators.metrics import DIMENSIONS, METRICS
from footfall.operators.own_metrics import Aggregate, Goal, Ratio
from footfall.operators.page_rules import load_rules
from footfall.operators.selection import Selection
from footfall.plans.nightly import Loader, run_loads
from footfall.plans.run import Run
from footfall.plans.target import LoadAbortedError, RepairOptions
from footfall.registry import (
    CORRECTIONS,
    DATABASE_LOADS,
    LOADS,
    AFFECTED_DATES_BY_LOAD,
    REPORTS,
    STREAMS,
)
from footfall.session import build_session, temporary_stages
from footfall.sinks.warehouse import open_table, read_warehouse_table, register_tables
from footfall.sources.jdbc import Database
from footfall.sources.tables import Inputs, read_stream
from footfall.streaming.daily_loads import DailyLoads, AffectedDatesFn

_FEED_LOADERS = {
    "attribution": load_attribution_files,
    "responses": load_response_files,
}

# Maps each configurable job parameter to the CLI flags that set it.
_OPTION_FLAGS = {
    "days": "--first-day or --last-day",
    "views": "--views",
    "rules": "--rules",
    "app": "--app",
    "sandbox": "--sandbox",
    "append_only": "--append-only",
    "ingested": "--ingested",
    "withdrawals": "--withdrawals",
    "retry": "--retry",
    "cutoff": "--cutoff",
    "database": "--url",
}


class UsageError(Exception):
    """Raised when the CLI options are invalid for the selected jobs."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a load failed, otherwise 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        return args.command(args)
    except UsageError as error:
        parser.error(str(error))
    except LoadAbortedError as error:
        logging.getLogger("footfall").error("%s", error)
        return 1


def _cmd_list_jobs(_: argparse.Namespace) -> int:
    jobs_by_category = {
        "load": LOADS,
        "load, if named": CORRECTIONS,
        "load --url": DATABASE_LOADS,
        "export": REPORTS,
        "stream": STREAMS,
    }
    for category, jobs in jobs_by_category.items():
        print(f"{category}:")
        for name, job in jobs.items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _cmd_ingest(args: argparse.Namespace) -> int:
    (load,) = _bind_job_options(
        {args.feed: _FEED_LOADERS[args.feed]}, args, ALL_DAYS
    ).values()
    spark = build_session()
    with temporary_stages(spark):
        load(spark, args.landing, Run(warehouse=args.warehouse))
    return 0


def _cmd_load(args: argparse.Namespace) -> int:
    return _run_loads(
        args, RepairOptions(repair=args.repair), _date_range_from_args(args)
    )


def _cmd_reload(args: argparse.Namespace) -> int:
    if not _date_range_from_args(args).days():
        raise UsageError(
            "a reload needs --first-day and a --last-day that is not before it"
        )
    return _run_loads(args, RepairOptions(reload=_date_range_from_args(args)), ALL_DAYS)


def _cmd_backfill(args: argparse.Namespace) -> int:
    return _run_loads(args, RepairOptions(backfill=True), _date_range_from_args(args))


def _run_loads(
    args: argparse.Namespace, repair_options: RepairOptions, days: DateRange
) -> int:
    nightly_loads = LOADS | {
        name: report.load for name, report in _get_saved_reports(args).items()
    }
    job_names = args.jobs or list(nightly_loads)
    available_loads = nightly_loads | CORRECTIONS | DATABASE_LOADS
    if not args.url and not DATABASE_LOADS.keys().isdisjoint(job_names):
        raise UsageError("a load into a database needs --url")
    args.database = _database_from_args(args) if args.url else None
    loads = _bind_job_options(
        {name: available_loads[name] for name in job_names if name in available_loads},
        args,
        days,
    )
    run = replace(
        _run_from_args(args),
        mending=repair_options,
        traced=args.traced,
        namespace=args.namespace,
    )
    return 1 if run_loads(build_session(), _inputs(args), run, job_names, loads) else 0


def _cmd_correct(args: argparse.Namespace) -> int:
    loads = _get_loads_with_affected_dates(args)
    run = replace(_run_from_args(args), traced=args.traced)
    for table, days in correct_hits(build_session(), _inputs(args), run, loads).items():
        print(
            f"{table}: {len(days)} days were affected, from {min(days)} to {max(days)}"
        )
    return 0


def _get_saved_reports(args: argparse.Namespace) -> dict[str, SavedReport]:
    try:
        reports = read_saved_reports(args.saved) if args.saved else {}
    except (OSError, ValueError) as error:
        raise UsageError(error) from error
    if conflicting_names := reports.keys() & (
        LOADS | CORRECTIONS | DATABASE_LOADS | STREAMS
    ):
        raise UsageError(
            f"{', '.join(sorted(conflicting_names))} already names a built-in job"
        )
    return reports


def _get_loads_with_affected_dates(
    args: argparse.Namespace,
) -> dict[str, tuple[Loader, AffectedDatesFn]]:
    """Return the selected daily hit loads, each with its function for the dates a hit can affect."""
    available_loads = {
        name: (LOADS[name], dates_fn)
        for name, dates_fn in AFFECTED_DATES_BY_LOAD.items()
    }
    available_loads |= {
        name: (report.load, report.reach)
        for name, report in _get_saved_reports(args).items()
    }
    if unknown_jobs := [name for name in args.jobs if name not in available_loads]:
        raise UsageError(
            f"{', '.join(unknown_jobs)} is no daily load of hits; use {', '.join(available_loads)}"
        )
    loads = _bind_job_options(
        {name: available_loads[name][0] for name in args.jobs}, args, ALL_DAYS
    )
    return {name: (load, available_loads[name][1]) for name, load in loads.items()}


def _cmd_export(args: argparse.Namespace) -> int:
    (job,) = _bind_job_options(
        {args.job: REPORTS[args.job]}, args, _date_range_from_args(args)
    ).values()
    job_kwargs = {"run": _run_from_args(args)} if _accepts_parameter(job, "run") else {}
    spark = build_session()
    with temporary_stages(spark):
        return _output_result(job(spark, _inputs(args), **job_kwargs), args)


def _cmd_report(args: argparse.Namespace) -> int:
    if any(len(tokens) < 3 for tokens in args.filter):
        raise UsageError("--filter needs a column, an operator and at least one value")
    if any(not 2 <= len(tokens) <= 4 for tokens in args.aggregate):
        raise UsageError(
            "--aggregate takes a name, a function and perhaps a value and a test"
        )
    custom_metrics = (
        *(
            Goal(name, int(condition) if condition.isdecimal() else condition)
            for name, condition in args.goal
        ),
        *(Aggregate(*tokens) for tokens in args.aggregate),
        *(Ratio(*tokens) for tokens in args.ratio),
    )
    try:
        request = ReportRequest(
            tuple(args.dimensions),
            tuple(args.metrics),
            tuple(
                DimensionFilter(name, operator, tuple(values))
                for name, operator, *values in args.filter
            ),
            tuple(args.views or ()),
            _date_range_from_args(args),
            tuple(args.order.split(",")) if args.order else (),
            custom_metrics,
        )
    except ValueError as error:
        raise UsageError(error) from error
    spark = build_session()
    run = Run(warehouse=args.warehouse)
    with temporary_stages(spark):
        return _output_result(custom_report(spark, _inputs(args), run, request), args)


def _cmd_stream(args: argparse.Namespace) -> int:
    job_class = STREAMS[args.job]
    if _accepts_parameter(job_class, "data_dir") != bool(args.data):
        raise UsageError(
            f"{args.job} {'does not take' if args.data else 'needs'} --data"
        )
    spark = build_session()
    job_kwargs = {"data_dir": args.data} if args.data else {}
    streaming_job = job_class(spark, run=Run(warehouse=args.warehouse), **job_kwargs)
    stream_df = read_stream(
        spark, args.landing, streaming_job.source, args.files_per_batch
    )
    streaming_job.start(stream_df, args.every).awaitTermination()
    return 0


def _cmd_follow(args: argparse.Namespace) -> int:
    loads = _get_loads_with_affected_dates(args)
    spark = build_session()
    run = Run(warehouse=args.warehouse, namespace=args.namespace)
    stream_df = read_stream(spark, args.landing, "hits", args.files_per_batch)
    DailyLoads(spark, args.data or "", loads, run).start(
        stream_df, args.every
    ).awaitTermination()
    return 0


def _cmd_sql(args: argparse.Namespace) -> int:
    spark = build_session()
    register_tables(spark, args.warehouse, args.namespace)
    return _output_result(spark.sql(args.statement), args)


def _cmd_erase(args: argparse.Namespace) -> int:
    spark = build_session()
    run = Run(warehouse=args.warehouse)
    for table, deleted_count in erase_visitors(
        spark, run, _read_keys(args.visitors), args.before
    ).items():
        print(f"{table}: {deleted_count} rows removed")
    return 0


def _cmd_lookup(args: argparse.Namespace) -> int:
    spark = build_session()
    table = open_table(spark, Run(warehouse=args.warehouse).path(spark, args.table))
    return _output_result(table.lookup(Selection(_read_keys(args.keys))), args)


def _cmd_remove(args: argparse.Namespace) -> int:
    spark = build_session()
    run = Run(warehouse=args.warehouse)
    table = open_table(spark, run.path(spark, args.table))
    if not table.exists():
        raise UsageError(f"the warehouse has no table {args.table}")
    deleted_count = table.erase(Selection(_read_keys(args.keys)))
    run.audit(spark).removed("remove", args.table, deleted_count)
    print(f"{args.table}: {deleted_count} rows removed")
    return 0


def _read_keys(path: str) -> DataFrame:
    reader = build_session().read
    is_csv = path.endswith(".csv")
    return (
        reader.csv(path, header=True, inferSchema=True)
        if is_csv
        else reader.parquet(path)
    )


def _cmd_publish(args: argparse.Namespace) -> int:
    spark = build_session()
    table_df = read_warehouse_table(
        spark, Run(warehouse=args.warehouse).path(spark, args.table)
    )
    _database_from_args(args).replace_days(
        table_df, args.table, _date_range_from_args(args), args.date_column
    )
    return 0


def _database_from_args(args: argparse.Namespace) -> Database:
    return Database(
        args.url, {"user": args.user} if args.user else {}, args.password_variable
    )


def _inputs(args: argparse.Namespace) -> Inputs:
    return Inputs(args.data, dict(entry.split("=", 1) for entry in args.table))


def _run_from_args(args: argparse.Namespace) -> Run:
    return Run(args.run_date.date(), args.warehouse, args.run_date.time())


def _date_range_from_args(args: argparse.Namespace) -> DateRange:
    return DateRange(args.first_day, args.last_day)


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _bind_job_options(
    jobs: dict[str, Callable], args: argparse.Namespace, days: DateRange
) -> dict[str, Callable]:
    """Bind the options each job accepts. Raise `UsageError` for an option that no job accepts."""
    options = {name: getattr(args, name, None) for name in _OPTION_FLAGS} | {
        "days": days
    }
    options = {
        name: value for name, value in options.items() if value not in (None, ALL_DAYS)
    }
    for name in options:
        if not any(_accepts_parameter(job, name) for job in jobs.values()):
            raise UsageError(f"none of the named jobs takes {_OPTION_FLAGS[name]}")
    return {
        name: partial(
            job,
            **{
                option: options[option]
                for option in options
                if _accepts_parameter(job, option)
            },
        )
        for name, job in jobs.items()
    }


def _output_result(df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        df.write.save(args.output, args.format, header=True)
    else:
        df.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _cmd_list_jobs, "show every job and what it does")

    ingest = add_command(
        "ingest", _cmd_ingest, "store the files that a service has delivered"
    )
    ingest.add_argument("feed", choices=_FEED_LOADERS)
    ingest.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    ingest.add_argument("--warehouse", required=True)
    _add_flag(
        ingest, "--withdrawals", "take back the rows of files that have left the folder"
    )
    _add_flag(ingest, "--retry", "read quarantined files again")
    _add_app_options(ingest)

    load = add_command("load", _cmd_load, "bring warehouse tables up to date")
    load.add_argument(
        "jobs", nargs="*", metavar="JOB", help="loads to run in order; default: all"
    )
    load.add_argument(
        "--repair", action="store_true", help="reload a day that blocks a load"
    )
    _add_flag(
        load,
        "--withdrawals",
        "take back the report pages of files that have left the input",
    )
    reload = add_command(
        "reload", _cmd_reload, "replace the stored rows of a range of days"
    )
    backfill = add_command(
        "backfill", _cmd_backfill, "load the days that restated tables have missed"
    )
    for command_parser in (reload, backfill):
        command_parser.add_argument("jobs", nargs="+", metavar="JOB")
    for command_parser in (load, reload, backfill):
        _add_load_options(command_parser)

    correct = add_command(
        "correct", _cmd_correct, "absorb late, replaced and withdrawn files of hits"
    )
    correct.add_argument(
        "jobs", nargs="+", metavar="JOB", help="daily loads to put right"
    )
    correct.add_argument("--warehouse", required=True)
    correct.add_argument(
        "--traced", action="store_true", help="for tables that are loaded so"
    )
    _add_flag(correct, "--append-only", "for tables that are loaded so")
    _add_table_options(correct)
    _add_job_options(correct)

    export = add_command("export", _cmd_export, "compute a report or an extract")
    export.add_argument("job", choices=REPORTS, metavar="JOB")
    export.add_argument(
        "--cutoff", type=dt.date.fromisoformat, help="models learn until this day"
    )
    _add_input_options(export)
    _add_job_options(export)
    _add_output_options(export)

    report = add_command("report", _cmd_report, "compute any metrics by any dimensions")
    report.add_argument("--dimensions", nargs="+", default=[], choices=DIMENSIONS)
    report.add_argument("--metrics", nargs="+", required=True, help=", ".join(METRICS))
    custom_metrics_group = report.add_argument_group("own metrics")
    add_metric_option = partial(
        custom_metrics_group.add_argument, action="append", default=[]
    )
    add_metric_option("--goal", nargs=2, metavar=("NAME", "ID_OR_TEST"))
    add_metric_option("--aggregate", nargs="+", metavar=("NAME FUNCTION", "VALUE TEST"))
    add_metric_option("--ratio", nargs=3, metavar=("NAME", "NUMERATOR", "DENOMINATOR"))
    report.add_argument(
        "--filter",
        nargs="+",
        action="append",
        default=[],
        metavar=("COLUMN OPERATOR", "VALUE"),
    )
    report.add_argument(
        "--order", help="columns to sort by, such as --order=-users,date"
    )
    _add_input_options(report)
    _add_output_options(report)

    stream = add_command(
        "stream", _cmd_stream, "keep a table current from arriving files"
    )
    stream.add_argument("job", choices=STREAMS)
    follow = add_command(
        "follow", _cmd_follow, "keep daily loads current from arriving hits"
    )
    follow.add_argument("jobs", nargs="+", metavar="JOB")
    follow.add_argument(
        "--rules", type=load_rules, metavar="FILE", help="URL rules as JSON"
    )
    for command_parser in (stream, follow):
        command_parser.add_argument(
            "--landing", required=True, help="folder in which Parquet files arrive"
        )
        command_parser.add_argument(
            "--warehouse", required=True, help="folder of the tables and the state"
        )
        command_parser.add_argument(
            "--data", help="folder of the other inputs, for jobs that join them"
        )
        command_parser.add_argument(
            "--every", help="such as '5 minutes'; default: catch up, then stop"
        )
        command_parser.add_argument("--files-per-batch", type=int)

    sql = add_command("sql", _cmd_sql, "query the published tables of a warehouse")
    sql.add_argument("statement")
    for command_parser in (load, reload, backfill, follow, sql):
        command_parser.add_argument(
            "--namespace", help="where SQL is to find the tables by name"
        )
    for command_parser in (load, reload, backfill, follow, correct):
        command_parser.add_argument(
            "--saved", metavar="FILE", help="your own daily reports, as JSON"
        )

    erase = add_command(
        "erase", _cmd_erase, "erase visitors, and keep their history from coming back"
    )
    erase.add_argument(
        "--visitors", required=True, help="Parquet or .csv table with a user_id"
    )
    erase.add_argument(
        "--before", type=dt.datetime.fromisoformat, required=True, help="in UTC"
    )
    lookup = add_command("lookup", _cmd_lookup, "find rows of a warehouse table by key")
    remove = add_command(
        "remove", _cmd_remove, "remove rows from a warehouse table by key"
    )
    for command_parser in (lookup, remove):
        command_parser.add_argument("table")
        command_parser.add_argument(
            "--keys", required=True, help="Parquet or .csv table of key columns"
        )
    for command_parser in (erase, remove):
        command_parser.add_argument("--warehouse", required=True)
    for command_parser in (sql, lookup):
        _add_output_options(command_parser, needs_warehouse=True)

    publish = add_command(
        "publish", _cmd_publish, "copy days of a warehouse table to a database"
    )
    publish.add_argument("table")
    publish.add_argument("--warehouse", required=True)
    publish.add_argument("--date-column", default="date")
    _add_database_options(publish, required=True)
    _add_day_options(publish)
    return parser


def _add_flag(parser: argparse.ArgumentParser, option: str, help_text: str) -> None:
    parser.add_argument(option, action="store_true", default=None, help=help_text)


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the tables and the audit log"
    )
    _add_flag(parser, "--append-only", "catch up instead of restating")
    _add_flag(
        parser,
        "--ingested",
        "take attribution lines from the files that `ingest` stored",
    )
    parser.add_argument(
        "--traced", action="store_true", help="mark rows with the run and its mode"
    )
    _add_database_options(parser, required=False)
    _add_input_options(parser)
    _add_job_options(parser)


def _add_database_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument("--url", required=required, help="JDBC URL")
    parser.add_argument("--user")
    parser.add_argument(
        "--password-variable", help="environment variable with the password"
    )


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="an input kept elsewhere",
    )


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    _add_table_options(parser)
    parser.add_argument("--views", nargs="+", help="only these views")
    _add_day_options(parser)


def _add_day_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--first-day", type=dt.date.fromisoformat)
    parser.add_argument("--last-day", type=dt.date.fromisoformat)


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        type=dt.datetime.fromisoformat,
        required=True,
        help="with or without a time",
    )
    parser.add_argument(
        "--rules", type=load_rules, metavar="FILE", help="URL rules as JSON"
    )
    _add_app_options(parser)


def _add_app_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--app", help="only this app of the attribution feeds")
    parser.add_argument("--sandbox", action=argparse.BooleanOptionalAction)


def _add_output_options(
    parser: argparse.ArgumentParser, needs_warehouse: bool = False
) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; default: print its first rows"
    )
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "csv", "json")
    )
    parser.add_argument(
        "--warehouse", required=needs_warehouse, help="folder of tables and models"
    )
