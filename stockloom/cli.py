"""Retail inventory analytics on Spark: refresh a warehouse, stream the feed, or run a query."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockloom import tables
from stockloom.operators.corrections import with_feed_rows
from stockloom.operators.layout import layout_report
from stockloom.plans import analytics, incremental, refresh
from stockloom.plans.dashboard import refresh_dashboard
from stockloom.plans.questions import QUESTIONS, answer_question
from stockloom.queries.index import discover_queries
from stockloom.rules import CENT_RULES, DEFAULT_RULES
from stockloom.schema import BRONZE_SCHEMA, FEED_SCHEMA
from stockloom.session import build_session
from stockloom.sources.landing import stream_export_lines, stream_feed
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming import exports, records, stock, weekly

_DEFAULT_SHOW_ROWS = 20
_FEED_JOBS = {
    "silver": records.append_silver,
    "weekly": weekly.track_category_weeks,
    "positions": stock.track_positions,
    "alerts": stock.raise_stockout_alerts,
}
_ML_JOBS = {
    "assortment": analytics.refresh_assortment,
    "demand": analytics.refresh_demand_forecast,
    "stockouts": analytics.refresh_stockout_risk,
}


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze, silver and gold from a folder of CSV exports."""
    warehouse = _create_warehouse(spark, args)
    refresh.full_refresh(warehouse, args.landing, args.rules, args.run_id).show(
        truncate=False
    )


def _run_reload(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze, silver and gold from typed Parquet rows, optionally with the feed added."""
    bronze_df = spark.read.schema(BRONZE_SCHEMA).parquet(args.bronze)
    if args.feed:
        bronze_df = with_feed_rows(
            bronze_df, spark.read.schema(FEED_SCHEMA).parquet(args.feed)
        )
    warehouse = _create_warehouse(spark, args)
    refresh.reload_layers(warehouse, bronze_df, args.rules, args.run_id).show(
        truncate=False
    )


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Move quarantined lines whose discount is written as a fraction into bronze."""
    warehouse = _create_warehouse(spark, args)
    refresh.replay_quarantine(warehouse).groupBy("file_name").count().show(
        truncate=False
    )
    if args.rebuild:
        refresh.rebuild_from_bronze(warehouse, args.rules)


def _run_cluster(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the silver table with clustering and preview its file layout."""
    warehouse = _create_warehouse(spark, args)
    refresh.cluster_silver(warehouse, args.files)
    layout_report(warehouse.read(tables.SILVER)).orderBy("file_name").show(
        truncate=False
    )


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dashboard datasets from silver and gold."""
    target = Warehouse(spark, args.target or args.warehouse, args.prefix)
    refresh_dashboard(_create_warehouse(spark, args), target).show(truncate=False)


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge feed records into a copy of silver and update its store KPIs."""
    warehouse = _create_warehouse(spark, args)
    incremental.start_merging(warehouse, args.rules, anew=args.start_over)
    feed_df = spark.read.schema(FEED_SCHEMA).parquet(args.feed)
    incremental.catch_up(warehouse, feed_df, args.batches, args.rules)
    if args.compact:
        incremental.merged_silver(warehouse).compact()
    if args.publish:
        incremental.publish_merged(warehouse, args.rules)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream from a landing folder: CSV exports for the bronze job, feed files for the others."""
    warehouse = _create_warehouse(spark, args)
    if args.job == "bronze":
        lines_df = stream_export_lines(spark, args.landing, args.files_per_batch)
        exports.load_exports(warehouse, lines_df, args.every)
    else:
        feed_df = stream_feed(spark, args.landing, args.files_per_batch)
        _FEED_JOBS[args.job](warehouse, feed_df, args.rules, args.every)


def _run_learn(spark: SparkSession, args: Namespace) -> None:
    """Compute and save assortment sketches, demand predictions or stockout risks from silver."""
    warehouse = _create_warehouse(spark, args)
    _ML_JOBS[args.job](warehouse, warehouse.read(tables.SILVER)).show(truncate=False)


def _run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders and records no longer referenced by any table."""
    for path in _create_warehouse(spark, args).superseded_paths():
        print(path)


def _write_or_show(
    df: DataFrame, args: Namespace, num_rows: int = _DEFAULT_SHOW_ROWS
) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(num_rows, truncate=False)


def _run_ask(spark: SparkSession, args: Namespace) -> None:
    """Answer a planner's question from the published tables, for any as-of date and row limit."""
    answer_df = answer_question(
        _create_warehouse(spark, args), args.question, args.as_of, args.n
    )
    _write_or_show(answer_df, args, args.n or _DEFAULT_SHOW_ROWS)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder, then preview the result or save it in full."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to its ``(spark, args)`` handler."""
    warehouse_options = ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    warehouse_options.add_argument(
        "--prefix", default="", help="put before each schema's name"
    )
    rules_options = ArgumentParser(add_help=False)
    rules_options.add_argument(
        "--cents",
        dest="rules",
        action="store_const",
        const=CENT_RULES,
        default=DEFAULT_RULES,
        help="keep the cents of prices and forecasts inside the metrics",
    )
    resume_options = ArgumentParser(add_help=False)
    resume_options.add_argument(
        "--run-id", help="give it again to resume a stopped run"
    )
    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--out", help="new folder to write the whole result to, as Parquet"
    )

    parser = ArgumentParser(prog="stockloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    sub = add_command(
        "refresh", _run_refresh, warehouse_options, rules_options, resume_options
    )
    sub.add_argument("--landing", required=True, help="folder of CSV exports")

    sub = add_command(
        "reload", _run_reload, warehouse_options, rules_options, resume_options
    )
    sub.add_argument(
        "--bronze", required=True, help="Parquet rows with the bronze columns"
    )
    sub.add_argument("--feed", help="Parquet feed records to add")

    sub = add_command("replay", _run_replay, warehouse_options, rules_options)
    sub.add_argument(
        "--rebuild", action="store_true", help="then rebuild silver and gold"
    )

    sub = add_command("cluster", _run_cluster, warehouse_options)
    sub.add_argument(
        "--files", type=int, help="number of files; by default Spark chooses"
    )

    sub = add_command("dashboard", _run_dashboard, warehouse_options)
    sub.add_argument(
        "--target", help="root folder of the datasets; by default the warehouse"
    )

    sub = add_command("merge", _run_merge, warehouse_options, rules_options)
    sub.add_argument("--feed", required=True, help="Parquet feed records")
    sub.add_argument(
        "--batches", type=int, default=1, help="spans of receipt time to work in"
    )
    sub.add_argument(
        "--start-over", action="store_true", help="copy silver anew, after a refresh"
    )
    sub.add_argument(
        "--compact", action="store_true", help="then rewrite every changed month"
    )
    sub.add_argument(
        "--publish", action="store_true", help="then replace silver and gold with it"
    )

    sub = add_command("stream", _run_stream, warehouse_options, rules_options)
    sub.add_argument("job", choices=["bronze", *_FEED_JOBS])
    sub.add_argument("--landing", required=True, help="folder in which files arrive")
    sub.add_argument("--every", help='keep running at an interval such as "5 minutes"')
    sub.add_argument("--files-per-batch", type=int, help="most files to take at a time")

    sub = add_command("learn", _run_learn, warehouse_options)
    sub.add_argument("job", choices=list(_ML_JOBS))

    add_command("superseded", _run_superseded, warehouse_options)

    sub = add_command("ask", _run_ask, warehouse_options, output_options)
    sub.add_argument(
        "question", choices=list(QUESTIONS), metavar="question", help="see below"
    )
    sub.add_argument(
        "--as-of", type=date.fromisoformat, help="a day of the month or week meant"
    )
    sub.add_argument("-n", type=int, help="length of a ranked list")
    sub.epilog = "\n".join(
        f"{name}\n    {answer.__doc__.splitlines()[0]}"
        for name, (answer, _) in QUESTIONS.items()
    )

    sub = add_command("query", _run_query, output_options)
    sub.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="one of those below",
    )
    sub.add_argument("--data", required=True, help="folder of the input tables")
    sub.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stockloom").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
