"""Command-line interface for running a single layer, the full pipeline, or a query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import parse_sale_date
from starmart.functions.free_dates import parse_free_form_date
from starmart.ingest.folders import read_bucket, read_landing_area
from starmart.plans import jobs
from starmart.plans.gold import ALL_KPIS, CORE_KPIS
from starmart.plans.warehouse import Warehouse
from starmart.registry import discover_queries
from starmart.session import get_session
from starmart.sources.inputs import Extract, read_extract, read_input
from starmart.sources.tables import list_stored_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    args.run(args)


def _bronze(args: argparse.Namespace) -> None:
    """Clean the source data and overwrite the bronze tables."""
    warehouse = _get_warehouse(args)
    jobs.run_bronze(
        _read_source(warehouse.spark, args),
        warehouse.location("bronze"),
        args.read_date,
        typed=args.typed,
    )


def _run_silver(args: argparse.Namespace) -> None:
    """Rebuild the star schema from the stored bronze tables."""
    warehouse = _get_warehouse(args)
    jobs.run_silver(
        warehouse.spark, warehouse.location("bronze"), warehouse.location("silver")
    )


def _run_gold(args: argparse.Namespace) -> None:
    """Rebuild the KPI tables from the stored star schema."""
    warehouse = _get_warehouse(args)
    jobs.run_gold(
        warehouse.spark,
        warehouse.location("silver"),
        warehouse.location("gold"),
        args.kpis,
    )


def _run_refresh(args: argparse.Namespace) -> None:
    """Run bronze, silver and gold in order, retrying a failed layer once."""
    warehouse = _get_warehouse(args)
    warehouse.refresh(
        _read_source(warehouse.spark, args),
        kpis=args.kpis,
        read_date=args.read_date,
        typed=args.typed,
    )


def _run_sql(args: argparse.Namespace) -> None:
    """Materialise a SQL query over the star schema as a gold table that later runs refresh."""
    _get_warehouse(args).define_table(args.table, args.statement)


def _register_tables(args: argparse.Namespace) -> None:
    """Register the tables of all three layers as SQL views that stay current across runs."""
    _get_warehouse(args).name_tables(args.database)


def _publish(args: argparse.Namespace) -> None:
    """Write the star schema in catalog format and register views of it and the KPI tables. Refreshes update both."""
    _get_warehouse(args).publish_catalog(args.database)


def _query(args: argparse.Namespace) -> None:
    """Run a query on a folder of input tables, and show or write its result."""
    query = discover_queries()[args.name]
    options = {"location": args.location} if args.location else {}
    if options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} keeps no tables, so it takes no --location")
    result = query(get_session(), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _list_queries(_args: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name:40}{query.__doc__.splitlines()[0]}")


def _list_superseded(args: argparse.Namespace) -> None:
    """List the folders of old table versions that current readers no longer need."""
    for table in list_stored_tables(get_session(), args.location):
        for folder in table.superseded_folders():
            print(folder)


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), args.warehouse)


def _read_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame | Extract:
    if args.bucket:
        return read_bucket(spark, args.bucket)
    if args.landing:
        return read_landing_area(spark, args.landing)
    if args.uploads:
        return read_input(spark, args.uploads, "landing_files")
    return read_extract(spark, args.extract)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument("warehouse", help="the folder that holds the layers")

    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--bucket", help="a folder with a sales file and a channel file under raw/"
    )
    source_group.add_argument("--landing", help="a folder of many such buckets")
    source_group.add_argument("--uploads", help="a folder with landing_files.parquet")
    source_group.add_argument(
        "--extract", help="a folder with sales_raw.parquet and channel_raw.parquet"
    )
    source_parser.add_argument(
        "--lenient-dates",
        dest="read_date",
        action="store_const",
        const=parse_free_form_date,
        default=parse_sale_date,
        help="also read dates with month names, dots and other spellings",
    )
    source_parser.add_argument(
        "--typed",
        action="store_true",
        help="store the files' extra columns with inferred types",
    )

    kpi_parser = argparse.ArgumentParser(add_help=False)
    kpi_parser.add_argument(
        "--all-kpis",
        dest="kpis",
        action="store_const",
        const=ALL_KPIS,
        default=CORE_KPIS,
        help="store all seven KPI tables and not just the core three",
    )

    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for name, handler, parents in (
        ("bronze", _bronze, [warehouse_parser, source_parser]),
        ("silver", _run_silver, [warehouse_parser]),
        ("gold", _run_gold, [warehouse_parser, kpi_parser]),
        ("refresh", _run_refresh, [warehouse_parser, source_parser, kpi_parser]),
        ("sql", _run_sql, [warehouse_parser]),
        ("name", _register_tables, [warehouse_parser]),
        ("publish", _publish, [warehouse_parser]),
        ("query", _query, []),
        ("list", _list_queries, []),
        ("superseded", _list_superseded, []),
    ):
        commands[name] = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__
        )
        commands[name].set_defaults(run=handler)

    commands["sql"].add_argument("table", help="the gold table to replace")
    commands["sql"].add_argument(
        "statement", help="a SELECT that names tables in braces, as in {fact_sales}"
    )
    commands["name"].add_argument(
        "--database", default="starmart_layers", help="the database for the views"
    )
    commands["publish"].add_argument(
        "--database", default="starmart", help="the database for the views"
    )
    commands["query"].add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    commands["query"].add_argument("data_dir", help="the folder of input tables")
    commands["query"].add_argument(
        "--location", help="where a job keeps its tables between runs"
    )
    commands["query"].add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )
    commands["superseded"].add_argument(
        "location", help="a layer, or the location of a job"
    )
    return parser
