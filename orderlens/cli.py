"""Clean order exports and report on sales."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import DataQualityError, OrderlensError
from orderlens.jobs import ingest, maintenance, publish, reporting
from orderlens.jobs.refresh import refresh_from_exports
from orderlens.plans.cleaning import get_strict_cleaners
from orderlens.plans.spellings import generate_typo_rules
from orderlens.plans.updates import REPAIRS
from orderlens.queries import get_all_queries
from orderlens.session import build_session
from orderlens.sources.lookups import create_city_zip_table, read_lookups
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.imports import start_import
from orderlens.streaming.monitors import LiveLoadQuality, LiveUnknownCities
from orderlens.streaming.orders import LiveOrders
from orderlens.streaming.revenue import LiveRevenue

log = logging.getLogger(__name__)

_SHARED_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--exports": {"required": True, "help": "folder of CSV exports"},
    "--load-id": {
        "required": True,
        "help": "name of the delivery; each is loaded only once",
    },
    "--lookups": {
        "help": "folder with city_rules and city_zip_mapping, each as .csv or .parquet; "
        "by default 33 European cities and rules derived from their names"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job refused to go on."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    try:
        options.run(options)
    except OrderlensError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Namespace], None], *shared: str) -> ArgumentParser:
        name = run.__name__[1:].replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for option in shared:
            added.add_argument(option, **_SHARED_OPTIONS[option])
        return added

    command(_refresh, "--exports", "--warehouse", "--lookups")
    watch = command(_watch, "--exports", "--warehouse", "--lookups")
    watch.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    command(_import, "--exports", "--warehouse", "--load-id")
    staging = command(_stage, "--warehouse", "--load-id")
    staging.add_argument(
        "--exports", help="land this folder first, and drop the landed copy after"
    )

    publishing = command(_publish, "--warehouse", "--lookups")
    publishing.add_argument(
        "--register", metavar="VIEW", help="point this catalog view at it"
    )
    how = publishing.add_mutually_exclusive_group()
    how.add_argument(
        "--merge", action="store_true", help="upsert, keeping the ids that are there"
    )
    how.add_argument(
        "--as-written", action="store_true", help="clean by the legacy rules"
    )
    how.add_argument(
        "--strict", action="store_true", help="fail on an unreadable value"
    )

    command(_validate, "--warehouse", "--lookups")
    command(_dashboard, "--warehouse", "--lookups")
    command(_backup, "--warehouse").add_argument(
        "name", help="a name that no backup has yet"
    )
    repair = command(_repair, "--warehouse", "--lookups")
    repair.add_argument("repairs", nargs="+", choices=REPAIRS)
    repair.add_argument(
        "--since", type=datetime.fromisoformat, help="spare older rows' prices"
    )
    reset = command(_reset_prices, "--warehouse").add_mutually_exclusive_group(
        required=True
    )
    reset.add_argument(
        "--since", type=datetime.fromisoformat, help="UTC time of the faulty run"
    )
    reset.add_argument(
        "--all", action="store_true", help="reset the prices of every row"
    )
    command(_narrow, "--warehouse").add_argument(
        "backup", help="a name for the backup made first"
    )
    command(_list)

    query = command(_query)
    query.add_argument("name", choices=sorted(get_all_queries()), metavar="NAME")
    query.add_argument("--data", required=True, help="folder with the input tables")
    query.add_argument(
        "--output", help="new folder for the whole result; else 20 rows are shown"
    )
    return parser


def _refresh(options: Namespace) -> None:
    """Stage new exports, rebuild the production table and refresh the dashboard's figures."""
    spark = build_session()
    lookups = _load_lookups(spark, options)
    figures = refresh_from_exports(spark, options.exports, options.warehouse, *lookups)
    figures.filter("panel = 'kpi'").show()


def _watch(options: Namespace) -> None:
    """Stage exports as they arrive and keep the live tables current."""
    warehouse = _open_warehouse(options)
    interval = options.interval
    lookups = _load_lookups(warehouse.spark, options)
    importing = start_import(
        warehouse, options.exports, warehouse.staging, interval=interval
    )
    if interval is None:
        importing.awaitTermination()
    followers = (
        LiveLoadQuality(warehouse),
        LiveOrders(warehouse, *lookups),
        LiveRevenue(warehouse),
        LiveUnknownCities(warehouse, *lookups),
    )
    streams = [
        live.start(warehouse.staging.read_stream(), interval) for live in followers
    ]
    if interval is None:
        for stream in streams:
            stream.awaitTermination()
    else:
        warehouse.spark.streams.awaitAnyTermination()


def _import(options: Namespace) -> None:
    """Read one delivery of exports into the landing table."""
    ingest.import_exports(_open_warehouse(options), options.exports, options.load_id)


def _stage(options: Namespace) -> None:
    """Append a delivery to staging, from its exports or from the landing table."""
    warehouse = _open_warehouse(options)
    if options.exports:
        ingest.stage_exports(warehouse, options.exports, options.load_id)
    else:
        ingest.stage_delivery(warehouse, options.load_id)


def _publish(options: Namespace) -> None:
    """Clean staging into the production table."""
    warehouse = _open_warehouse(options)
    inputs = (
        warehouse,
        warehouse.staging.read(),
        *_load_lookups(warehouse.spark, options),
    )
    if options.merge:
        warehouse.production.create()
        publish.merge_orders(*inputs)
    elif options.as_written:
        publish.publish_orders_as_written(*inputs)
    elif options.strict:
        publish.publish_orders(*inputs, cleaners=get_strict_cleaners())
    else:
        publish.publish_orders(*inputs)
    if options.register:
        warehouse.register_production(options.register)


def _validate(options: Namespace) -> None:
    """Run the acceptance checks on the production table, and fail if any row fails one."""
    warehouse = _open_warehouse(options)
    _, city_zips = _load_lookups(warehouse.spark, options)
    checks = publish.validate_production(
        warehouse.production.read(), city_zips
    ).collect()
    for check in checks:
        print(f"{check.check_name:24}{check.failed_rows:12}")
    if failed := [check.check_name for check in checks if not check.passed]:
        raise DataQualityError(f"failed checks: {', '.join(failed)}")


def _dashboard(options: Namespace) -> None:
    """Refresh all dashboard tables from the production table."""
    warehouse = _open_warehouse(options)
    orders = warehouse.production.read()
    _, city_zips = _load_lookups(warehouse.spark, options)
    reporting.refresh_data_model(warehouse, orders, city_zips)
    reporting.refresh_id_sketches(warehouse, orders)
    reporting.refresh_slices(warehouse, orders)
    reporting.refresh_dashboard(warehouse, orders)


def _backup(options: Namespace) -> None:
    """Copy the production table to a new backup table."""
    maintenance.back_up_production(_open_warehouse(options), options.name)


def _repair(options: Namespace) -> None:
    """Back up the production table, then repair it from staging and the list of zip codes."""
    warehouse = _open_warehouse(options)
    staged, (_, city_zips) = warehouse.staging.read(), _load_lookups(
        warehouse.spark, options
    )
    maintenance.repair_production(
        warehouse, staged, city_zips, options.repairs, options.since
    )


def _reset_prices(options: Namespace) -> None:
    """Null both prices in the production rows that a faulty run wrote."""
    maintenance.reset_prices(_open_warehouse(options), options.since)


def _narrow(options: Namespace) -> None:
    """Back up a production table in the old, wide layout and convert it."""
    maintenance.narrow_column_types(_open_warehouse(options), options.backup)


def _list(_options: Namespace) -> None:
    """List the named queries."""
    for name, query in get_all_queries().items():
        print(f"{name:33}{query.__doc__}")


def _query(options: Namespace) -> None:
    """Run a named query over a folder of tables."""
    result = get_all_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _load_lookups(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    if options.lookups:
        return read_lookups(spark, options.lookups)
    city_zips = create_city_zip_table(spark)
    return generate_typo_rules(city_zips), city_zips
