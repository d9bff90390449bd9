"""Command-line interface with one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidebook.errors import ConfigurationError, TidebookError
from tidebook.operators.shape import normalize_columns, trim_columns
from tidebook.plans import (
    exports,
    ingest,
    loading,
    migration,
    upkeep,
    validation,
    weekly,
)
from tidebook.queries.catalog import all_queries
from tidebook.session import session_builder
from tidebook.settings import (
    DEFAULT_CHART_SETTINGS,
    DEFAULT_RETRY_POLICY,
    DEFAULT_TOLERANCE,
    ChartSettings,
    RetryPolicy,
    Tolerance,
)
from tidebook.sources.fetch import SnapshotSource
from tidebook.sources.inputs import read_with_arrival_order, read_input
from tidebook.sources.recorded import LatestRecordedSource, RecordedSource
from tidebook.sources.store import Store
from tidebook.sources.table import Table
from tidebook.sources.web import WebSource
from tidebook.streaming import monitors, views
from tidebook.streaming.ingest import ingest_responses, ingest_rows
from tidebook.streaming.landing import LandingZone

Command = Callable[[SparkSession, Namespace], None]
Options = Callable[[ArgumentParser], object]

_COMMANDS: dict[str, tuple[Command, Sequence[Options]]] = {}

_HEADER_NORMALIZERS = {"trim": trim_columns, "normalize": normalize_columns}

# Maps each streaming job name to its entry point and the options it accepts.
_STREAMS = {
    "responses": (ingest_responses, "amounts", "keys"),
    "rows": (ingest_rows,),
    "trend": (views.maintain_trend_view, "keys"),
    "latest": (views.maintain_latest_view, "keys"),
    "quality": (monitors.monitor_quality, "keys"),
    "health": (monitors.monitor_source, "amounts"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. On a Tidebook or Spark analysis error, print it and return exit status 1."""
    parser = ArgumentParser(
        prog="tidebook", description="Jobs for weekly holdings snapshots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidebook").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
    except (TidebookError, AnalysisException) as error:
        print(f"tidebook: {error}", file=sys.stderr)
        return 1
    return 0


def _register_command(name: str, *options: Options) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(flag: str, help_text: str, **kwargs: object) -> Options:
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return lambda parser: parser.add_argument(
        flag, help=help_text + default_suffix, **kwargs
    )


def _day(flag: str, help_text: str, default: date | None = None) -> Options:
    return _option(
        flag, help_text, type=date.fromisoformat, default=default, required=not default
    )


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="address template with {date}, and {id} or {KEY} per series"
    )
    source_group.add_argument(
        "--responses", help="Parquet log of responses to replay instead"
    )


_STORE_OPTION = _option("store", "folder of the store")
_INPUT_OPTION = _option(
    "input", "CSV or Parquet file or folder, or a table written by another job"
)
_OUTPUT_OPTION = _option("output", "folder to write")
_KEYS_OPTION = _option(
    "--keys", "columns that name a series; none for one series", nargs="+", default=[]
)
_AMOUNTS_OPTION = _option("--amounts", "the amount columns, including total", nargs="+")
_LAYOUT_OPTION = _option(
    "--layout", "form of the input", choices=("wide", "long"), default="wide"
)
_STRICT_OPTION = _option(
    "--strict", "end with status 1 on a failure", action="store_true"
)
_SOURCE_OPTIONS = (
    _add_source_options,
    _option(
        "--connections", "calls in flight", type=int, default=WebSource.max_connections
    ),
    _option(
        "--timeout",
        "seconds to wait for an answer",
        type=float,
        default=DEFAULT_RETRY_POLICY.timeout,
    ),
    _option(
        "--attempts",
        "calls per request",
        type=int,
        default=DEFAULT_RETRY_POLICY.attempts,
    ),
    _option(
        "--backoff",
        "base of the pause between calls",
        type=float,
        default=DEFAULT_RETRY_POLICY.backoff,
    ),
)
_RANGE_OPTIONS = (
    _day("--start", "first day"),
    _day("--end", "last day", date.today()),
    _option("--series", "table that lists the series to ask for"),
)
_UPDATE_OPTIONS = (
    _STORE_OPTION,
    *_SOURCE_OPTIONS,
    _day("--run-date", "the day up to which weeks are fetched", date.today()),
    _option(
        "--portfolios",
        "table with each series' end_date, after which it is not asked for",
    ),
)
_CHART_OPTIONS = (
    _day(
        "--anchor", "baseline of the cumulative change", DEFAULT_CHART_SETTINGS.anchor
    ),
    _option(
        "--window",
        "rows in the rolling mean",
        type=int,
        default=DEFAULT_CHART_SETTINGS.window,
    ),
    _option(
        "--years",
        "years shown by the recent charts",
        type=int,
        default=DEFAULT_CHART_SETTINGS.years,
    ),
)
_TOLERANCE_OPTIONS = (
    _option(
        "--absolute",
        "dollars a sum may be off",
        type=Decimal,
        default=DEFAULT_TOLERANCE.absolute,
    ),
    _option(
        "--relative",
        "plus this share of the total",
        type=Decimal,
        default=DEFAULT_TOLERANCE.relative,
    ),
)


@_register_command(
    "backfill",
    _STORE_OPTION,
    *_SOURCE_OPTIONS,
    *_RANGE_OPTIONS,
    _KEYS_OPTION,
    _AMOUNTS_OPTION,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing weeks in a date range into a new or existing store."""
    if bool(args.series) != bool(args.keys):
        raise ConfigurationError("give both --series and --keys, or neither")
    series_df = (
        read_input(spark, args.series).select(*args.keys) if args.series else None
    )
    source = _build_source(spark, args)
    policy = _build_retry_policy(args)
    ingest.backfill(
        spark, args.store, source, args.start, args.end, series_df, args.amounts, policy
    )
    _status(spark, args)


@_register_command(
    "update",
    *_UPDATE_OPTIONS,
    _option("--export", "also rewrite the exports", action="store_true"),
)
def _update(spark: SparkSession, args: Namespace) -> None:
    """Fetch the weeks after each series' latest stored date."""
    job = weekly.refresh_outputs if args.export else ingest.update
    job(spark, *_build_update_arguments(spark, args))
    _status(spark, args)


@_register_command("status", _STORE_OPTION)
def _status(spark: SparkSession, args: Namespace) -> None:
    """Summarize a store's contents and count unresolved skipped weeks by reason."""
    store = Store.open(spark, args.store)
    _show(store.contents())
    if store.audit(ingest.SKIPPED_WEEKS).exists():
        _show(ingest.get_unresolved_skips(store).groupBy("reason").count())


@_register_command("weekly", *_UPDATE_OPTIONS, *_CHART_OPTIONS, *_TOLERANCE_OPTIONS)
def _weekly(spark: SparkSession, args: Namespace) -> None:
    """Update, export and validate a store, then write chart data and per-series summaries."""
    settings = _build_chart_settings(args), _build_tolerance(args)
    _show(
        weekly.run_weekly_pipeline(
            spark, *_build_update_arguments(spark, args), *settings
        )
    )


@_register_command(
    "refetch",
    _STORE_OPTION,
    *_SOURCE_OPTIONS,
    _option(
        "--refetch-rounds",
        "sets of attempts that a live source gets per week",
        type=int,
        default=WebSource.refetch_rounds,
    ),
)
def _refetch(spark: SparkSession, args: Namespace) -> None:
    """Refetch missing weeks to fill gaps within each series."""
    source = _build_source(spark, args)
    if isinstance(source, WebSource):
        source = replace(source, refetch_rounds=args.refetch_rounds)
    _show(
        ingest.refetch_gaps(spark, args.store, source, _build_retry_policy(args))
        .groupBy("status")
        .count()
    )


@_register_command(
    "rebuild",
    _STORE_OPTION,
    *_SOURCE_OPTIONS,
    *_RANGE_OPTIONS,
    _option(
        "--accept-losses", "remove stored weeks whose fetch fails", action="store_true"
    ),
)
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a date range for all series with the latest source data."""
    source = _build_source(spark, args, LatestRecordedSource)
    series_df = _read_optional_input(spark, args.series)
    changes_df = ingest.rebuild(
        spark,
        args.store,
        source,
        args.start,
        args.end,
        series_df,
        _build_retry_policy(args),
        args.accept_losses,
    )
    _show(changes_df.groupBy("change").count())


@_register_command(
    "migrate",
    _STORE_OPTION,
    _option("responses", "Parquet log of responses"),
    _option("--add", "components that the source has added", nargs="+", default=[]),
    _option(
        "--rename",
        "the name it sends, and the store's",
        nargs=2,
        action="append",
        default=[],
    ),
)
def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a store after a source schema change and load the previously rejected weeks."""
    migration.migrate_schema(
        spark, args.store, args.responses, args.add, dict(args.rename)
    )
    _status(spark, args)


@_register_command(
    "import",
    _STORE_OPTION,
    _INPUT_OPTION,
    _KEYS_OPTION,
    _option(
        "--quarantine", "set aside rows that break a hard rule", action="store_true"
    ),
    _option("--headers", "tidy the column names first", choices=_HEADER_NORMALIZERS),
)
def _import(spark: SparkSession, args: Namespace) -> None:
    """Import a wide table into a new or existing store."""
    job = loading.quarantine_load if args.quarantine else loading.import_history
    df = read_with_arrival_order(spark, args.input, args.keys)
    job(
        spark,
        args.store,
        _HEADER_NORMALIZERS[args.headers](df) if args.headers else df,
        args.keys,
    )


@_register_command(
    "merge",
    _STORE_OPTION,
    _INPUT_OPTION,
    _option("--latest-wins", "let revisions replace stored rows", action="store_true"),
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of wide rows into a store."""
    job = loading.upsert_revisions if args.latest_wins else loading.merge_incoming
    job(spark, args.store, args.input)


@_register_command(
    "export",
    _STORE_OPTION,
    _option("--to", "folder for them; by default STORE/exports"),
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a store's wide and long exports as CSV and Parquet."""
    exports.export_store(spark, args.store, args.to)


@_register_command(
    "csv",
    _INPUT_OPTION,
    _option(
        "table",
        "the CSV store: a folder or a file, which another tool may have written",
    ),
    _option(
        "--replace", "put the rows in place of the stored ones", action="store_true"
    ),
)
def _csv(spark: SparkSession, args: Namespace) -> None:
    """Append rows to a plain CSV store, matching columns by name."""
    (exports.replace_csv if args.replace else exports.append_csv)(
        spark, args.input, args.table
    )


@_register_command(
    "convert", _INPUT_OPTION, _OUTPUT_OPTION, _LAYOUT_OPTION, _KEYS_OPTION
)
def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert CSV text to typed Parquet."""
    job = exports.convert_long if args.layout == "long" else exports.convert_wide
    job(spark, args.input, args.output, args.keys)


@_register_command(
    "scan",
    _option("archive", "folder of small CSV files"),
    _OUTPUT_OPTION,
    _LAYOUT_OPTION,
)
def _scan(spark: SparkSession, args: Namespace) -> None:
    """Read CSV files with differing headers into one long table."""
    exports.load_archive(spark, args.archive, args.output, layout=args.layout)


@_register_command(
    "validate",
    _OUTPUT_OPTION,
    _option("--wide", "wide input to check"),
    _option("--long", "long input to check"),
    _KEYS_OPTION,
    *_TOLERANCE_OPTIONS,
    _STRICT_OPTION,
)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate a wide table, a long table or both, and write the findings and failing cells."""
    if not args.wide and not args.long:
        raise ConfigurationError("give --wide, --long or both")
    common_kwargs = {"folder": args.output, "keys": args.keys, "strict": args.strict}
    if args.wide:
        validation.list_failing_cells(spark, args.wide, "wide", args.output, args.keys)
        _show(
            validation.validate_wide(
                spark, args.wide, tolerance=_build_tolerance(args), **common_kwargs
            )
        )
    if args.long:
        validation.list_failing_cells(spark, args.long, "long", args.output, args.keys)
        _show(validation.validate_long(spark, args.long, **common_kwargs))


@_register_command(
    "gate",
    _option("wide", "wide input"),
    _option("long", "long input"),
    _OUTPUT_OPTION,
    _KEYS_OPTION,
    *_TOLERANCE_OPTIONS,
)
def _gate(spark: SparkSession, args: Namespace) -> None:
    """Write per-series validation results for both layouts; exit with status 1 unless all pass."""
    validation.validate_delivery(
        spark,
        args.wide,
        args.long,
        args.output,
        args.keys,
        _build_tolerance(args),
        strict=True,
    )


@_register_command(
    "drift",
    _STORE_OPTION,
    _option("responses", "Parquet log of responses"),
    _STRICT_OPTION,
)
def _drift(spark: SparkSession, args: Namespace) -> None:
    """Write the responses whose columns differ from the store's to audit/drifted_responses."""
    store = Store.open(spark, args.store)
    drift_args = (args.responses, store.amounts(), store.keys, args.strict)
    _show(
        validation.check_drift(
            spark, *drift_args, report=store.audit("drifted_responses")
        )
    )


@_register_command(
    "charts", _INPUT_OPTION, _OUTPUT_OPTION, _KEYS_OPTION, *_CHART_OPTIONS
)
def _charts(spark: SparkSession, args: Namespace) -> None:
    """Write the data points and annotations for the five dashboard charts."""
    weekly.write_charts(
        spark, args.input, args.output, args.keys, _build_chart_settings(args)
    )


@_register_command("versions", _INPUT_OPTION, _OUTPUT_OPTION, _KEYS_OPTION)
def _versions(spark: SparkSession, args: Namespace) -> None:
    """Build a version history of each week's values from a log of wide deliveries."""
    upkeep.write_version_history(spark, args.input, args.output, args.keys)


@_register_command("trend", _INPUT_OPTION, _OUTPUT_OPTION, _KEYS_OPTION)
def _trend(spark: SparkSession, args: Namespace) -> None:
    """Create a trend table, or incrementally refresh the rows affected by new weeks."""
    job = (
        upkeep.refresh_trend
        if Table(spark, args.output).exists()
        else upkeep.write_trend
    )
    job(spark, args.input, args.output, args.keys)


@_register_command(
    "compact",
    _option("table", "a table such as STORE/wide, or plain CSV or Parquet files"),
    _option(
        "--key", "columns that identify a row; by default the table's own", nargs="+"
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into a few sorted files, keeping the first row per key."""
    upkeep.compact(spark, args.table, args.key)


@_register_command(
    "stream",
    _option("job", "what the stream ingests or keeps current", choices=_STREAMS),
    _option("landing", "folder in which files arrive"),
    _option("folder", "the store, or the folder for the job's tables"),
    _option(
        "--format",
        "of the files",
        choices=("parquet", "csv", "json"),
        default="parquet",
    ),
    _option("--schema", "columns of the landed files, as SQL DDL", required=True),
    _KEYS_OPTION,
    _AMOUNTS_OPTION,
    _option("--files-per-batch", "most files to take at once", type=int),
    _option("--interval", "keep running and look this often, such as '10 minutes'"),
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a store or derived table from a landing zone."""
    start_stream, *option_names = _STREAMS[args.job]
    if "amounts" in option_names and not args.amounts:
        raise ConfigurationError(f"the {args.job} stream needs --amounts")
    job_kwargs = {name: getattr(args, name) for name in option_names}
    landing = LandingZone(
        args.landing, args.schema, args.files_per_batch, args.interval, args.format
    )
    start_stream(spark, landing, args.folder, **job_kwargs).awaitTermination()


@_register_command("queries")
def _queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


@_register_command(
    "query",
    _option("name", "see the queries command", choices=all_queries(), metavar="name"),
    _option("data_dir", "folder of the dataset's Parquet tables"),
    _option(
        "--output",
        "write the result as Parquet to this new folder instead of showing it",
    ),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a dataset directory."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _build_source(
    spark: SparkSession,
    args: Namespace,
    replay_factory: Callable[[DataFrame], SnapshotSource] = RecordedSource,
) -> SnapshotSource:
    if args.responses:
        return replay_factory(read_input(spark, args.responses))
    return WebSource(args.url, args.connections)


def _build_update_arguments(spark: SparkSession, args: Namespace) -> tuple:
    portfolios_df = _read_optional_input(spark, args.portfolios)
    return (
        args.store,
        _build_source(spark, args),
        args.run_date,
        portfolios_df,
        _build_retry_policy(args),
    )


def _read_optional_input(spark: SparkSession, path: str | None) -> DataFrame | None:
    return read_input(spark, path) if path else None


def _build_retry_policy(args: Namespace) -> RetryPolicy:
    return RetryPolicy(args.timeout, args.attempts, args.backoff)


def _build_chart_settings(args: Namespace) -> ChartSettings:
    return ChartSettings(args.anchor, args.window, args.years)


def _build_tolerance(args: Namespace) -> Tolerance:
    return Tolerance(args.absolute, args.relative)


def _show(df: DataFrame) -> None:
    df.show(truncate=False)
