"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.boosting import Churn, LifetimeValue
from tillmark.models.tuning import QUICK_SEARCH, Search
from tillmark.plans.corrections import MetricsTable, PurchaseTable
from tillmark.plans.dimensions import (
    PURCHASES_TABLE,
    VERSIONS_TABLE,
    publish_customer_history,
)
from tillmark.plans.ingest import IncrementalExportLoader
from tillmark.plans.modelling import run_modelling
from tillmark.plans.preparation import (
    kpis_path,
    prepare_exports,
    prepare_purchases,
    prepared_path,
    replace_prepared,
)
from tillmark.plans.profiles import ProfileTable
from tillmark.plans.publishing import audit, publish
from tillmark.plans.refresh import refresh
from tillmark.plans.retraining import retrain
from tillmark.plans.scoring import score_with_saved_models
from tillmark.plans.training import model_path, result_path
from tillmark.queries.index import get_all_queries
from tillmark.schema import RAW_COLUMNS, MissingColumnsError
from tillmark.session import get_session, materialise
from tillmark.settings import MAX_CLV
from tillmark.sources.catalog import Warehouse
from tillmark.sources.csv_files import read_csv, scan_csv
from tillmark.sources.exports import read_export_files
from tillmark.sources.versions import resolve_current_path, read_parquet, write_parquet
from tillmark.streaming.alerts import WinBackAlerts
from tillmark.streaming.feed import FEED_SCHEMA, Feed, FeedJob
from tillmark.streaming.ingest import CleanIngest
from tillmark.streaming.scoring import ChurnScores
from tillmark.streaming.totals import CustomerValues, DailyKpis

_SEARCHES = {"full": Search(), "quick": QUICK_SEARCH}

# An option without a default is required by the commands that take it.
_OPTIONS = {
    "exports": {
        "help": "raw CSV exports: a file, a folder of files, or a .parquet table of their lines"
    },
    "multiline": {
        "action": "store_true",
        "default": False,
        "help": "values may hold line breaks; all files must then share one header, and a bad record fails the job",
    },
    "purchases": {"help": "Parquet table of raw purchases with a unique row_id"},
    "corrections": {"help": "Parquet table of corrections to purchases"},
    "feed": {"help": "folder at which Parquet files of raw purchases arrive"},
    "prepared": {"help": "the prepared CSV"},
    "predictions": {"help": "the predictions CSV"},
    "models": {"help": "folder of the saved models"},
    "results": {"help": "folder for predictions, reports and diagnostics"},
    "output": {"help": "folder to write to"},
    "folder": {
        "help": "folder that keeps the job's output and progress; reuse it to resume"
    },
    "snapshot": {
        "default": None,
        "help": "when the job ends, also store its whole table here as plain Parquet",
    },
    "database": {
        "default": "default",
        "help": "catalog database of the reporting tables",
    },
    "tables": {"help": "folder for the files of the reporting tables"},
    "as-of": {
        "type": datetime.fromisoformat,
        "default": datetime.now(),
        "help": "the moment from which recency is measured, such as 2023-12-31T12:00 (default: now)",
    },
    "search": {
        "choices": _SEARCHES,
        "default": "full",
        "help": "20 settings of up to 400 trees, or 2 of up to 100",
    },
    "max-clv": {
        "type": float,
        "default": MAX_CLV,
        "help": "cap on predicted lifetime value",
    },
    "no-log": {
        "action": "store_true",
        "default": False,
        "help": "learn lifetime value in money, without log or cap",
    },
    "interval": {
        "default": None,
        "help": "keep running with this trigger interval, such as '1 minute'",
    },
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "a name that the list command shows",
    },
    "data-dir": {"help": "folder with one <table>.parquet per input table"},
}
_STREAM_OPTIONS = ("feed", "folder", "interval", "snapshot")
_COMMANDS = {}


def _register_command(name: str, *options: str):
    def register(job):
        _COMMANDS[name] = job, options
        return job

    return register


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_parquet(spark, path)
        if _is_parquet_path(path)
        else read_export_files(spark, resolve_current_path(spark, path))
    )


def _create_feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    return Feed(spark, args.feed, args.interval)


def _write_snapshot(read_fn: Callable[[], DataFrame], args: argparse.Namespace) -> None:
    if args.snapshot:
        snapshot_df = write_parquet(read_fn(), args.snapshot)
        print(resolve_current_path(snapshot_df.sparkSession, args.snapshot))


def _run_merge(
    spark: SparkSession, table: PurchaseTable | MetricsTable, args: argparse.Namespace
) -> None:
    table.create(read_parquet(spark, args.purchases))
    table.correct(read_parquet(spark, args.corrections))
    _write_snapshot(table.read, args)


def _run_stream(job: FeedJob, args: argparse.Namespace) -> None:
    job.start().awaitTermination()
    _write_snapshot(job.read, args)


@_register_command("prepare", "exports", "output", "multiline")
def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw exports, add lifetime value, and report the churn and conversion rates."""
    if args.multiline:
        prepare_purchases(
            materialise(read_csv(spark, args.exports, RAW_COLUMNS)), args.output, ids=()
        )
    else:
        prepare_exports(_read_export_lines(spark, args.exports), args.output)
    scan_csv(spark, kpis_path(args.output)).select(
        "row_count", "churn_rate_text", "conversion_rate_text"
    ).show()
    print(prepared_path(args.output))


@_register_command(
    "model", "prepared", "models", "results", "as-of", "search", "max-clv", "no-log"
)
def _model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune and save both models, and write their predictions and diagnostics."""
    clv_task = LifetimeValue(not args.no_log, args.max_clv)
    search = _SEARCHES[args.search]
    run_modelling(
        spark,
        args.prepared,
        args.models,
        args.results,
        args.as_of,
        search,
        clv_task=clv_task,
    )
    for task in (Churn(), clv_task):
        report_df = scan_csv(spark, result_path(args.results, task, "report"))
        report_df.orderBy(report_df.columns[0]).show(truncate=False)


@_register_command("publish", "prepared", "predictions", "tables", "database")
def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite and audit both reporting tables."""
    warehouse = Warehouse(spark, args.database, args.tables)
    publish(warehouse, args.prepared, args.predictions)
    audit(warehouse).show(truncate=False)


@_register_command(
    "refresh", "exports", "folder", "tables", "database", "as-of", "search"
)
def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the prepare, model and publish stages, skipping any marked complete in the job folder."""
    warehouse = Warehouse(spark, args.database, args.tables)
    stages = refresh(
        _read_export_lines(spark, args.exports),
        args.folder,
        warehouse,
        args.as_of,
        _SEARCHES[args.search],
    )
    print("stages run:", ", ".join(stages) or "none")


@_register_command("re-export", "purchases", "prepared", "output")
def _re_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the prepared CSV in place and write a per-customer change report."""
    write_parquet(
        replace_prepared(read_parquet(spark, args.purchases), args.prepared),
        args.output,
    )
    print(resolve_current_path(spark, args.output))


@_register_command("publish-history", "purchases", "tables", "database")
def _publish_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite and audit the customer history dimension and its linked purchase fact table."""
    warehouse = Warehouse(spark, args.database, args.tables)
    publish_customer_history(read_parquet(spark, args.purchases), warehouse)
    audit(warehouse, (VERSIONS_TABLE, PURCHASES_TABLE)).show(30, truncate=False)


@_register_command("score", "purchases", "models", "output", "as-of")
def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score raw purchases with both saved models."""
    score_with_saved_models(
        read_parquet(spark, args.purchases), args.models, args.output, args.as_of
    )
    print(resolve_current_path(spark, args.output))


@_register_command("retrain", "purchases", "models", "as-of")
def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train new models and promote those that outperform the saved ones."""
    retrain(read_parquet(spark, args.purchases), args.models, args.as_of).show()


@_register_command("ingest", "exports", "folder", "snapshot")
def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load export files not yet recorded in the ingestion ledger."""
    loader = IncrementalExportLoader(spark, args.folder)
    if _is_parquet_path(args.exports):
        loader.ingest(read_parquet(spark, args.exports))
    else:
        loader.ingest_files(args.exports)
    loader.ledger().groupBy("file_status").count().show()
    _write_snapshot(loader.rows, args)


@_register_command("correct", "purchases", "corrections", "folder", "snapshot")
def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge corrections into the raw purchases table (created on the first run)."""
    _run_merge(spark, PurchaseTable(spark, f"{args.folder}/purchases"), args)


@_register_command("restate", "purchases", "corrections", "folder", "snapshot")
def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge corrections into the folder's metrics table, which the first run builds, and restate lifetime value."""
    _run_merge(spark, MetricsTable(spark, f"{args.folder}/metrics"), args)


@_register_command("profile", "purchases", "feed", "folder", "as-of", "snapshot")
def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge unprocessed feed purchases into the customer profile table (created on the first run)."""
    table = ProfileTable(spark, args.folder)
    table.create(read_parquet(spark, args.purchases))
    table.fold_in(spark.read.schema(FEED_SCHEMA).parquet(args.feed))
    _write_snapshot(lambda: table.read(args.as_of), args)


@_register_command("stream-clean", *_STREAM_OPTIONS)
def _stream_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean purchases from the feed and append them to a table."""
    _run_stream(CleanIngest(_create_feed(spark, args), args.folder), args)


@_register_command("stream-kpis", *_STREAM_OPTIONS)
def _stream_kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the KPIs for each purchase date."""
    _run_stream(DailyKpis(_create_feed(spark, args), args.folder), args)


@_register_command("stream-clv", "purchases", *_STREAM_OPTIONS)
def _stream_clv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep every customer's lifetime value current."""
    _run_stream(
        CustomerValues(
            _create_feed(spark, args), read_parquet(spark, args.purchases), args.folder
        ),
        args,
    )


@_register_command("stream-alerts", "purchases", *_STREAM_OPTIONS)
def _stream_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record a win-back alert for each paid purchase by a churned customer."""
    _run_stream(
        WinBackAlerts(
            _create_feed(spark, args), read_parquet(spark, args.purchases), args.folder
        ),
        args,
    )


@_register_command("stream-scores", "purchases", "models", "as-of", *_STREAM_OPTIONS)
def _stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score each purchase from the feed with the saved churn model."""
    history_df = read_parquet(spark, args.purchases)
    churn_model_path = model_path(args.models, Churn())
    _run_stream(
        ChurnScores(
            _create_feed(spark, args),
            history_df,
            args.folder,
            churn_model_path,
            args.as_of,
        ),
        args,
    )


@_register_command("query", "name", "data-dir", "output")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a built-in query as Parquet and show its first rows."""
    write_parquet(
        get_all_queries()[args.name](spark, args.data_dir), args.output
    ).show()
    print(resolve_current_path(spark, args.output))


def _list_queries() -> None:
    """List the name and description of every built-in query."""
    for name, query in get_all_queries().items():
        print(f"{name}: {query.__doc__}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="tillmark", description="Customer value and churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    subparsers.add_parser("list", help=_list_queries.__doc__).set_defaults(job=None)
    args = parser.parse_args(argv)
    if args.job is None:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    try:
        args.job(get_session(), args)
    except (FileNotFoundError, MissingColumnsError) as error:
        parser.exit(1, f"tillmark: {error}\n")
